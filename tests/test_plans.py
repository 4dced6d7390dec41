"""Check physical query plans for performance problems that would only surface on large tables."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tickloom.catalog import JOBS
from tickloom.market import ASSET
from tickloom.operators.ordered import with_bounded_window_columns
from tickloom.plans.collection.publishing import publish_listings
from tickloom.plans.inputs import read_topic_ticks
from tickloom.session import scoped_settings
from tickloom.sources.tables import read_responses
from tickloom.sources.topics import FolderTopic

JOBS_WITH_JOINS = (
    "convert_prices",
    "convert_at_last_rate",
    "tolerance_audit",
    "preview_market_cap",
    "market_cap_overcount",
    "home_market_cap",
    "lead_asset_beta",
    "return_correlations",
    "feed_gaps",
    "triangular_gaps",
    "stable_coin_pegs",
    "reconcile_topic_archive",
    "compaction_losses",
)


@pytest.fixture
def plan(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize("name", JOBS_WITH_JOINS)
def test_joins_avoid_cartesian_products_and_forced_broadcasts(
    spark, odd_dir, plan, name
):
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert not re.search("Cartesian|Broadcast", plan(JOBS[name](spark, odd_dir)))


def test_skewed_quote_key_is_partitioned_by_time_bucket(spark, odd_dir, plan):
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        physical_plan = plan(JOBS["convert_prices"](spark, odd_dir))
    assert re.search(r"hashpartitioning\(asset_quote#\d+, _left_bucket", physical_plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, odd_dir, plan):
    physical_plan = plan(JOBS["convert_prices"](spark, odd_dir))
    read_schemas = set(re.findall("ReadSchema: struct<(.*)>", physical_plan))
    assert read_schemas == {
        "tick_id:bigint,base:string,quote:string,price:double,ts:timestamp",
        "base:string",
    }
    assert (
        len(re.findall(r"PushedFilters: .*LessThan\(price,Infinity\)", physical_plan))
        == 2
    )
    assert "BroadcastHashJoin LeftSemi" in physical_plan


def test_json_is_parsed_once_despite_downstream_filters(spark, odd_dir, plan):
    assert plan(read_topic_ticks(spark, odd_dir, ASSET)).count("from_json(") == 1


def test_topic_records_are_parsed_without_a_shuffle(spark, odd_dir, plan):
    assert shuffles(plan(read_topic_ticks(spark, odd_dir, ASSET))) == 0


def test_publishing_shuffles_once(spark, odd_dir, plan, tmp_path, monkeypatch):
    plans = []
    original_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: (
            plans.append(plan(writer._df)),
            original_parquet(writer, path),
        ),
    )
    publish_listings(
        read_responses(spark, odd_dir, ASSET),
        FolderTopic(spark, ASSET, str(tmp_path / "topic")),
    )
    assert list(map(shuffles, plans)) == [1, 0]


def test_hot_key_is_split_even_when_input_is_partitioned_by_key(spark, plan):
    partitioned_df = (
        spark.range(9).withColumn("key", F.col("id") % 2).repartition("key")
    )
    result_df = with_bounded_window_columns(
        partitioned_df,
        ["key"],
        "id",
        F.shiftright("id", 2),
        lambda window: {"before": F.lag("id").over(window)},
    )
    assert re.search(r"hashpartitioning\(key#\w+, _block", plan(result_df))


def test_top_n_limit_is_applied_before_shuffle(spark, odd_dir, plan):
    assert "row_number(), 10, Partial" in plan(JOBS["top_movers"](spark, odd_dir))
