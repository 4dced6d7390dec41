"""Tests for table storage: which files a write affects, idempotency and recovery from partial failures."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.building import Tick, at, list_parquet_files, collect_sorted, make_ticks_df
from tests.comparing import assert_same_rows, run_sql
from tickloom import sql, workspace
from tickloom.functions.times import MINUTE, utc_day
from tickloom.market import ASSET, FEEDS
from tickloom.operators.candles import converted_candles
from tickloom.operators.pairs import PAIR_KEY, pair_archived_ticks, pair_ticks
from tickloom.operators.ticks import is_on_time
from tickloom.plans.inputs import read_archives, read_topic_ticks
from tickloom.plans.market_cap.totals import compute_convertible_totals
from tickloom.plans.topics.cleanup import get_latest_record_per_key, apply_retention
from tickloom.plans.topics.decoding import validate_and_quarantine
from tickloom.plans.upkeep import archive, converted, summaries
from tickloom.session import scoped_settings
from tickloom.sources import compaction, files
from tickloom.sources.day_table import DayTable
from tickloom.sources.lake import Lake
from tickloom.sources.records import decode
from tickloom.sources.tables import union_feeds, read_records

MARCH_DATES = [None, *(date(2024, 3, day) for day in range(1, 10))]


def make_ticks_with_day(spark, *rows):
    return make_ticks_df(spark, rows).withColumn("day", utc_day("ts"))


def changed_partition_days(files_before, files_after):
    return sorted(
        {date.fromisoformat(name[4:14]) for name in files_before ^ files_after}
    )


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path))


@pytest.fixture
def store(spark, tmp_path):
    return archive.delivery_table(spark, str(tmp_path / "deliveries"))


def test_each_base_gets_its_own_partition_and_round_trips(spark, store):
    bases = [
        "007",
        "7",
        "1e3",
        "a",
        "A",
        "a/b",
        "a_b",
        "..",
        " ",
        "Ü" * 200,
        "NULL",
        "__HIVE_DEFAULT_PARTITION__",
    ]
    df = make_ticks_with_day(
        spark, *(Tick(base, "PEGX", at("00:00"), 1.0) for base in bases)
    )
    assert (
        archive.append_deliveries(
            store,
            df.union(make_ticks_with_day(spark, Tick("", "PEGX", at("00:00"), 1.0))),
        )
        == 1
    )
    assert collect_sorted(store.read(), "base") == [(base,) for base in sorted(bases)]
    assert len(
        {str(Path(name).parent).lower() for name in list_parquet_files(store.path)}
    ) == len(bases)


def test_read_latest_days_prunes_older_partitions(spark, store):
    store.append(
        make_ticks_with_day(
            spark, *(Tick("A", "PEGX", at("23:59:59", day), 1.0) for day in (1, 2, 4))
        )
    )
    # Corrupt an older file so that the test fails if it is read.
    next(Path(store.path, "day=2024-03-02").rglob("*.parquet")).write_bytes(b"damaged")
    assert collect_sorted(archive.read_latest_days(store), "day") == [(MARCH_DATES[4],)]


def test_files_are_sorted_by_timestamp(spark, odd_dir, lake):
    lake.market_cap.overwrite(
        compute_convertible_totals(*read_archives(spark, odd_dir))
    )
    for name in list_parquet_files(lake.market_cap.path):
        timestamps = pq.read_table(f"{lake.market_cap.path}/{name}")["ts"].to_pylist()
        assert timestamps == sorted(timestamps)


def test_overwrite_retry_leaves_only_new_rows(spark, store):
    store.overwrite(
        make_ticks_with_day(spark, Tick("OLD", "PEGX", at("00:00", 1), 1.0))
    )
    df = make_ticks_with_day(
        spark, *(Tick(base, "PEGX", at("00:00", 2), 1.0) for base in "AB")
    )
    with pytest.raises(PySparkException):
        store.overwrite(
            df.repartition(2).where(F.assert_true(F.col("base") == "A").isNull())
        )
    assert store.overwrite(df) == [MARCH_DATES[2]]
    assert collect_sorted(store.read(), "base") == [("A",), ("B",)]


def test_append_does_not_commit_orphaned_task_output(spark, store):
    df = make_ticks_with_day(spark, Tick("A", "PEGX", at("00:00"), 1.0))
    # Output from a completed task is staged here until its job commits.
    replace(
        store, path=f"{store.path}/_temporary/0/task_202403010000_0001_m_000000"
    ).append(df)
    store.append(df)
    assert store.read().count() == 1


def test_upsert_rewrites_only_changed_partitions_and_is_idempotent(spark, tmp_path):
    table = archive.tick_table(spark, str(tmp_path))
    existing = [Tick("A", "PEGX", at("12:00", day), 1.0) for day in (1, 2, 3)]
    table.overwrite(archive.to_archive_rows(make_ticks_df(spark, existing)))
    files_before = list_parquet_files(tmp_path)
    incoming = make_ticks_df(
        spark,
        [
            existing[0],
            existing[1]._replace(market_cap=5.0),
            existing[1]._replace(base="B"),
        ],
    )
    assert (
        archive.upsert_ticks(table, incoming)
        == changed_partition_days(files_before, list_parquet_files(tmp_path))
        == [MARCH_DATES[2]]
    )
    outcomes = [
        outcome for *_, outcome in collect_sorted(table.read(), "ts", "base", "outcome")
    ]
    assert outcomes == ["kept", "updated", "inserted", "kept"]
    assert archive.upsert_ticks(table, incoming) == []


def test_upsert_recovers_interrupted_partition_overwrite(spark, tmp_path, monkeypatch):
    table = archive.tick_table(spark, str(tmp_path / "ticks"))
    original_write = DayTable.write_arranged
    existing, first_batch, second_batch = (
        make_ticks_df(spark, [Tick(base, "PEGX", at("12:00"), 1.0)]) for base in "ABC"
    )
    table.overwrite(archive.to_archive_rows(existing))

    def fail_after_partial_write(self, df, mode, scope):
        written = original_write(
            self, df.where("base = 'B'") if self == table else df, mode, scope
        )
        return 1 / 0 if self == table else written

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(workspace, "shared_folder", lambda _: str(tmp_path / "scratch"))
        patch.setattr(DayTable, "write_arranged", fail_after_partial_write)
        archive.upsert_ticks(table, first_batch)
    # Corrupt the failed run's scratch tables: recovery must not depend on them.
    for name in list_parquet_files(tmp_path / "scratch"):
        (tmp_path / "scratch" / name).write_bytes(b"damaged")
    assert collect_sorted(spark.read.parquet(table.path), "base") == [("B",)]
    assert collect_sorted(table.read(), "base") == [("A",), ("B",)]
    archive.upsert_ticks(table, second_batch)
    assert collect_sorted(table.read(), "base", "outcome") == [
        ("A", "kept"),
        ("B", "inserted"),
        ("C", "inserted"),
    ]


def test_late_tick_before_midnight_refreshes_only_partition_of_matched_rate(
    spark, lake
):
    since = at("00:00", 5)
    rates = make_ticks_df(
        spark, [Tick("PEGX", "LCU", at("00:00:10", day), 2.0) for day in (1, 2, 3)]
    )
    existing = [Tick("A", "PEGX", at("00:00", day), 1.0) for day in (1, 2, 3)]
    assets = make_ticks_df(
        spark, [*existing, Tick("A", "PEGX", at("23:59:50", 1), 4.0, received_at=since)]
    )
    lake.candles.overwrite(
        converted_candles(pair_archived_ticks(make_ticks_df(spark, existing), rates))
    )
    files_before = list_parquet_files(lake.candles.path)
    assert summaries.refresh_candles(lake.candles, assets, rates, since) == [
        MARCH_DATES[2]
    ]
    assert changed_partition_days(
        files_before, list_parquet_files(lake.candles.path)
    ) == [MARCH_DATES[2]]
    assert collect_sorted(lake.candles.read()) == collect_sorted(
        converted_candles(pair_archived_ticks(assets, rates))
    )


def test_revise_totals_matches_full_rebuild_and_is_idempotent(spark, odd_dir, lake):
    since, (assets, rates) = at("00:00"), read_archives(spark, odd_dir)
    existing = (df.where(F.col("received_at") < since) for df in (assets, rates))
    lake.market_cap.overwrite(compute_convertible_totals(*existing))
    for _ in range(2):
        summaries.revise_totals(lake.market_cap, assets, rates, since)
        assert_same_rows(
            lake.market_cap.read().toArrow(),
            compute_convertible_totals(assets, rates).toArrow(),
        )


def test_backfill_adds_missing_pairs_and_is_idempotent(spark, odd_dir, lake):
    assets, rates = (read_topic_ticks(spark, odd_dir, feed) for feed in FEEDS)
    lake.converted.append(
        pair_ticks(assets.where(is_on_time()), rates.where(is_on_time()))
    )
    assert not converted.backfill(lake, assets, rates).isEmpty()
    assert converted.backfill(lake, assets, rates).isEmpty()
    assert collect_sorted(lake.converted.read(), *PAIR_KEY) == collect_sorted(
        pair_ticks(assets, rates), *PAIR_KEY
    )


def test_compaction_preserves_all_pairs_in_fewer_files(spark, data_dir):
    report = converted.compact_converted_table(spark, data_dir).toArrow()
    expected_sql = """SELECT day, base, count(*) AS pairs, min(rate_ts) AS first_ts, max(rate_ts) AS last_ts,
                         sum(converted_price) AS price_sum FROM priced_pairs GROUP BY ALL"""
    assert_same_rows(
        report.drop_columns(["files_before", "files_after"]),
        run_sql(data_dir, sql.prepend_views(expected_sql)),
    )
    assert set(report["files_after"].to_pylist()) == {1}
    assert max(report["files_before"].to_pylist()) > 1


@pytest.fixture
def fragmented(spark, store):
    for second in range(3):
        store.append(
            make_ticks_with_day(
                spark,
                *(
                    Tick("A", "PEGX", at(f"{hour:02}:00:0{second}"), 1.0)
                    for hour in range(24)
                ),
            )
        )
    return store


def test_compaction_splits_oversized_partition_by_time_range(fragmented):
    target_bytes = (
        sum(
            Path(fragmented.path, name).stat().st_size
            for name in list_parquet_files(fragmented.path)
        )
        // 2
        + 1
    )
    assert collect_sorted(
        compaction.compact(fragmented, target_bytes),
        "rows",
        "files_before",
        "files_after",
    ) == [(72, 3, 2)]
    table_path = fragmented.path
    earlier, later = sorted(
        pq.read_table(f"{table_path}/{name}")["ts"].to_pylist()
        for name in list_parquet_files(table_path)
    )
    assert earlier + later == [ts for (ts,) in collect_sorted(fragmented.read(), "ts")]


def test_compaction_meets_target_file_size_with_skewed_timestamps(spark, store):
    timestamps = [at("00:00") + minute * MINUTE for minute in range(1440)] + [
        at("12:00")
    ] * 30_000
    store.append(
        make_ticks_with_day(
            spark,
            *(Tick("A", "PEGX", ts, index**0.5) for index, ts in enumerate(timestamps)),
        )
    )
    target_bytes = (
        sum(
            Path(store.path, name).stat().st_size
            for name in list_parquet_files(store.path)
        )
        // 6
    )
    compaction.compact(store, target_bytes)
    assert all(
        0.5 < Path(store.path, name).stat().st_size / target_bytes < 1.5
        for name in list_parquet_files(store.path)
    )


@pytest.mark.parametrize(
    ("step", "calls"), [("write_once", 0), ("move", 0), ("move", 1), ("write_once", 2)]
)
def test_interrupted_compaction_preserves_rows_and_recovers_on_next_write(
    spark, fragmented, monkeypatch, step, calls
):
    expected_rows = collect_sorted(fragmented.read())
    remaining_calls = [getattr(files, step)] * calls
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(files, step, lambda *args: remaining_calls.pop()(*args))
        compaction.compact(fragmented)
    assert (collect_sorted(fragmented.read()), fragmented.days()) == (
        expected_rows,
        [MARCH_DATES[1]],
    )
    fragmented.append(make_ticks_with_day(spark, Tick("B", "PEGX", at("00:00"), 1.0)))
    assert len(pq.read_table(fragmented.path)) == len(expected_rows) + 1


def test_move_resumes_after_interruption(spark, tmp_path):
    for name in (
        "old/a/1.parquet",
        "old/a/2.parquet",
        "old/b/3.parquet",
        "new/a/0.parquet",
        "new/a/1.parquet",
    ):
        files.write_once(spark, str(tmp_path / name))
    files.move(spark, str(tmp_path / "old"), str(tmp_path / "new"))
    assert list_parquet_files(tmp_path / "new") == {
        "a/0.parquet",
        "a/1.parquet",
        "a/2.parquet",
        "b/3.parquet",
    }


def test_compaction_rewrites_only_selected_days_and_keeps_all_rows_at_table_path(
    spark, store
):
    def append_days(*days):
        store.append(
            make_ticks_with_day(
                spark, *(Tick("A", "PEGX", at("12:00", day), 1.0) for day in days)
            )
        )

    def compact_days(*days):
        files_before = list_parquet_files(store.path)
        report = compaction.compact(store, days=[MARCH_DATES[day] for day in days])
        assert changed_partition_days(files_before, list_parquet_files(store.path)) == [
            MARCH_DATES[day] for day in days
        ]
        return collect_sorted(report, "day", "files_before", "files_after")

    append_days(1, 2, 3)
    append_days(1, 2, 3)
    assert compact_days(1, 2) == [(MARCH_DATES[1], 2, 1), (MARCH_DATES[2], 2, 1)]
    append_days(2, 3, 4)
    assert compact_days(2) == [(MARCH_DATES[2], 2, 1)]
    assert pq.read_table(store.path).to_pandas()["day"].value_counts(
        sort=False
    ).tolist() == [2, 3, 3, 1]


def test_compaction_reads_source_files_only_during_rewrite(fragmented, monkeypatch):
    original_write = DayTable.write_arranged
    contents = {
        (path := Path(fragmented.path, name)): path.read_bytes()
        for name in list_parquet_files(fragmented.path)
    }

    # Keep the files corrupt except during the rewrite, so that any other read fails.
    def corrupt_files():
        for path, content in contents.items():
            path.write_bytes(bytes(len(content)))

    def write_with_restored_files(table, df):
        for path, content in contents.items():
            path.write_bytes(content)
        written = original_write(table, df)
        corrupt_files()
        return written

    corrupt_files()
    monkeypatch.setattr(DayTable, "write_arranged", write_with_restored_files)
    assert collect_sorted(
        compaction.compact(fragmented), "rows", "files_before", "files_after"
    ) == [(72, 3, 1)]


def test_large_append_writes_one_file_per_small_asset_partition(spark, store):
    tick_template = make_ticks_with_day(
        spark, Tick("A", "PEGX", at("12:00"), 1.0)
    ).drop("base", "price")
    df = spark.range(0, 40_000, 1, 8).selectExpr(
        "string(id % 40) AS base", "rand(1) AS price"
    )
    with scoped_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}
    ):
        store.append(df.crossJoin(F.broadcast(tick_template)))
    assert len(list_parquet_files(store.path)) == 40


def test_compacting_empty_table_returns_empty_report(store):
    assert compaction.compact(store).isEmpty()


def test_compaction_aborts_on_row_loss_and_keeps_original_files(
    fragmented, monkeypatch
):
    original_write = DayTable.write_arranged
    files_before = list_parquet_files(fragmented.path)
    monkeypatch.setattr(
        DayTable,
        "write_arranged",
        lambda table, df, *_: original_write(table, df.where("tick_id > 1")),
    )
    with pytest.raises(compaction.CompactionError):
        compaction.compact(fragmented)
    assert (
        list_parquet_files(fragmented.path) == files_before
        and fragmented.read().count() == 72
    )


def test_scratch_tables_are_deleted_unless_kept(spark):
    with workspace.ScratchTables() as scratch:
        first, second, third = (
            scratch.store(spark.range(1), "numbers") for _ in range(3)
        )
        paths = [
            table.inputFiles()[0] for table in (first, second, scratch.keep(third))
        ]
        scratch.release_all_but(second)
        assert [files.exists(spark, path) for path in paths] == [False, True, True]
    assert [files.exists(spark, path) for path in paths] == [False, False, True]


def test_validation_routes_each_record_to_one_table_and_preserves_quarantined_bytes(
    spark, odd_dir, tmp_path
):
    records = union_feeds(lambda feed: read_records(spark, odd_dir, feed))
    decoded = union_feeds(lambda feed: decode(read_records(spark, odd_dir, feed), feed))
    result = validate_and_quarantine(decoded, str(tmp_path / "screened"))
    accepted = result.accepted.read()
    quarantined = result.quarantined.read()
    key_columns = ["feed", "record_id"]
    assert collect_sorted(
        accepted.select(key_columns).union(quarantined.select(key_columns))
    ) == collect_sorted(records, *key_columns)
    assert collect_sorted(quarantined, *records.columns) == collect_sorted(
        records.join(accepted, key_columns, "left_anti")
    )


def test_topic_cleanup_preserves_retained_records_and_is_idempotent(
    spark, odd_dir, tmp_path
):
    records = read_records(spark, odd_dir, ASSET)
    compacted = get_latest_record_per_key(records).select(records.columns)
    assert compacted.exceptAll(records).isEmpty()
    assert collect_sorted(
        get_latest_record_per_key(compacted), *records.columns
    ) == collect_sorted(compacted)

    retention = apply_retention(records, str(tmp_path / "once"))
    retained = retention.retained.select(records.columns)
    assert retained.exceptAll(records).isEmpty()
    assert 0 < retention.expired == records.count() - retained.count()
    assert apply_retention(retained, str(tmp_path / "twice")).expired == 0
