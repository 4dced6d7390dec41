"""Reliability metrics for vendor polling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.payloads import with_json_object
from tickloom.functions.times import HOUR, floor_time, seconds_between
from tickloom.sources.tables import union_feeds, read_responses

OK = 200
HTTP_TOO_MANY_REQUESTS = 429


def count_hourly_polls(responses: DataFrame) -> DataFrame:
    """Count one vendor's polls and their outcomes, grouped by the hour of the first attempt."""
    status = F.col("http_status")
    # Parse the bodies before deduplicating to keep them out of the shuffle.
    unique_responses = (
        with_json_object(
            responses, "answer", F.when(status == OK, F.col("body")), "success boolean"
        )
        .select(
            "poll_id",
            "response_id",
            "fetched_at",
            status,
            F.col("answer").isNotNull().alias("readable"),
        )
        .distinct()
    )
    polls = unique_responses.groupBy("poll_id").agg(
        F.min("fetched_at").alias("started_at"),
        F.min(F.when(status == OK, F.col("fetched_at"))).alias("answered_at"),
        F.count("*").alias("responses"),
        F.count_if(status == HTTP_TOO_MANY_REQUESTS).alias("throttled"),
        F.count_if(status.isNull()).alias("unanswered"),
        F.count_if((status == OK) & ~F.col("readable")).alias("unreadable"),
    )
    return polls.groupBy(floor_time("started_at", HOUR).alias("hour_start")).agg(
        F.count("*").alias("polls"),
        F.sum("responses").alias("responses"),
        F.count_if(F.col("responses") > 1).alias("retried_polls"),
        F.count_if(F.col("answered_at").isNull()).alias("lost_polls"),
        *(
            F.sum(name).alias(name)
            for name in ("throttled", "unanswered", "unreadable")
        ),
        F.max(seconds_between("started_at", "answered_at")).alias(
            "longest_wait_seconds"
        ),
    )


def poll_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each vendor's retried, throttled and lost polls per hour.

    One row per feed and hour in which polls started. Duplicate responses are counted once.
    """
    return union_feeds(
        lambda feed: count_hourly_polls(read_responses(spark, data_dir, feed))
    )
