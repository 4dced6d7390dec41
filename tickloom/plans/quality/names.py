"""Normalization of names that differ only in case or padding and so split one price series into several."""

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.market import FEEDS
from tickloom.operators.ticks import SERIES_KEY
from tickloom.sources.tables import union_feeds, ticks_path
from tickloom.workspace import materialize


def find_name_variants(ticks: DataFrame) -> DataFrame:
    """Return each base or quote ``spelling`` with its frequency (``mentions``) and canonical form (``usual``).

    Spellings are variants of one name if they match after trimming spaces and ignoring ASCII case. The most
    frequent variant is canonical, with ties broken by code point order. Blank names are excluded.
    """
    normalized = F.translate(
        F.trim("spelling"), string.ascii_lowercase, string.ascii_uppercase
    )
    spellings = ticks.select(F.explode(F.array(*SERIES_KEY)).alias("spelling"))
    counts = (
        spellings.groupBy("spelling")
        .agg(F.count("*").alias("mentions"), normalized.alias("name"))
        .filter("name != ''")
    )
    canonical = counts.groupBy("name").agg(
        F.min_by("spelling", F.struct(-F.col("mentions"), "spelling")).alias("usual")
    )
    return counts.join(canonical, "name").drop("name")


def with_canonical_names(ticks: DataFrame, variants: DataFrame) -> DataFrame:
    """Return all ticks with canonical names, adding ``old_base``, ``old_quote`` and a ``changed`` flag.

    Only the non-canonical ``variants`` are joined, which keeps the lookup table small.
    """
    lookup = variants.filter("spelling != usual").select("spelling", "usual")
    for name in SERIES_KEY:
        ticks = ticks.withColumn(f"old_{name}", F.col(name)).join(
            lookup.toDF(name, f"usual_{name}"), name, "left"
        )
    return (
        ticks.withColumn("changed", F.coalesce("usual_base", "usual_quote").isNotNull())
        .withColumns({name: F.coalesce(f"usual_{name}", name) for name in SERIES_KEY})
        .withColumn(
            "symbol",
            F.when(F.col("changed"), F.concat(*SERIES_KEY)).otherwise(F.col("symbol")),
        )
        .drop("usual_base", "usual_quote")
    )


def repair_symbol_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write copies of both archives with canonical names, and return the rows that changed.

    One row per changed delivery, with its old and new names. The name variant table is also materialized.
    """
    archives = {feed: spark.read.parquet(ticks_path(data_dir, feed)) for feed in FEEDS}
    variants = materialize(find_name_variants(union_feeds(archives.get)), "spellings")

    def repair_feed(feed: str) -> DataFrame:
        ticks = with_canonical_names(archives[feed], variants)
        materialize(ticks.select(*archives[feed].columns), f"repaired-{feed}-ticks")
        return ticks.filter("changed").select(
            "tick_id", "ts", "old_base", "old_quote", *SERIES_KEY, "symbol"
        )

    return union_feeds(repair_feed)
