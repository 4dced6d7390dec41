"""In-place compaction of a table's small files.

The selected days are written to a staging directory next to the table and validated. Only then are they
swapped in, with two renames per day, and the old files kept as a backup. A crash at any point loses no data.

Opening a small file costs more than reading it, so sizes come from the file listing, and the source row
count and checksum are computed in the same scan that copies the rows.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from tickloom.sources.day_table import DayTable
from tickloom.sources.table import (
    ASSET_FOLDER,
    asset_folder,
    create_empty_df,
    small_file_read_config,
)
from tickloom.workspace import ScratchTables

TARGET_FILE_BYTES = 128 * 2**20

# Partitions are assigned to tasks by hash, so the load is balanced only if each core gets several tasks.
_TASKS_PER_CORE = 2
# Approximate on-disk size of one tick field, used to estimate the size of rows not yet written.
_BYTES_PER_VALUE = 5


class CompactionError(RuntimeError):
    """Raised when the compacted copy does not match the source table, which is left unchanged."""


def compact(
    table: DayTable,
    target_bytes: int = TARGET_FILE_BYTES,
    days: Collection[date] | None = None,
    measures: Collection[Column] = (),
    adding: DataFrame | None = None,
) -> DataFrame:
    """Rewrite the partitions for ``days`` (default: all) as time-ordered files of about ``target_bytes``.

    No other day is read. The table's first sort column must be its timestamp. Returns one row per rewritten
    partition, with ``rows``, any extra ``measures`` over the new files, ``files_before`` and ``files_after``.

    Rows in ``adding`` are written directly into the compacted files to avoid creating more small files.
    Their days are also rewritten. ``adding`` is evaluated several times.
    """
    partition_columns = table.partition_columns
    new_rows = create_empty_df(table.spark, table.schema)
    if adding is not None:
        new_rows = adding.select(*new_rows.columns)
        days = None if days is None else {*days, *table.partitions_of(new_rows)}
    estimated_sizes = table.laid_out(new_rows).select(
        *partition_columns,
        F.lit(_BYTES_PER_VALUE * len(new_rows.columns)).alias("guess"),
    )
    with small_file_read_config(table.spark), ScratchTables() as scratch, table.staging(
        keep_files=True
    ) as staging_table:
        sizes = (
            table.file_sizes(days)
            .unionByName(estimated_sizes, allowMissingColumns=True)
            .groupBy(*partition_columns)
        )
        sizes = sizes.agg(
            F.count("length").alias("files_before"),
            F.sum(F.coalesce("length", "guess")).alias("bytes"),
        )
        stats_before, (total_bytes, large_partition_values) = scratch.store_measuring(
            sizes.withColumn("pieces", F.ceil(F.col("bytes") / target_bytes)),
            "inventory",
            F.struct(
                F.zeroifnull(F.sum("bytes")),
                F.collect_set(
                    F.when(F.col("pieces") > 1, F.col(partition_columns[-1]))
                ),
            ),
        )
        source_rows = table.read(days).union(new_rows)
        scan_metrics = Observation()
        indexed_rows = table.laid_out(
            source_rows.observe(scan_metrics, *_checksum_aggregates(source_rows)),
            F.lit(0).alias("piece"),
        )
        if large_partition_values:
            large_partition_rows = table.laid_out(
                table.read(
                    days, only=F.col(partition_columns[-1]).isin(large_partition_values)
                ).union(new_rows)
            )
            indexed_rows = _with_file_index(
                table,
                indexed_rows,
                large_partition_rows.join(
                    stats_before.filter("pieces > 1"), partition_columns
                ),
                scratch,
            )

        # Map a partition's file indexes to consecutive tasks so that each is written to a separate file.
        num_tasks = max(
            total_bytes // target_bytes + 1,
            _TASKS_PER_CORE * table.spark.sparkContext.defaultParallelism,
        )
        task_id = F.pmod(
            F.pmod(F.hash(*partition_columns), num_tasks) + F.col("piece"), num_tasks
        ).cast("int")
        written = staging_table.write_arranged(
            indexed_rows.repartitionById(num_tasks, task_id).drop("piece")
        )

        totals = F.struct(F.zeroifnull(F.sum("rows")), F.bit_xor("checksum"))
        report, staged_totals = scratch.store_measuring(
            _build_compaction_report(staging_table, stats_before, measures),
            "compaction",
            totals,
        )
        # Observed metrics double-count if Spark retries the scan, so confirm a mismatch with a separate read.
        if (
            not (written and staged_totals == tuple(scan_metrics.get.values()))
            and staged_totals
            != source_rows.agg(*_checksum_aggregates(source_rows)).first()
        ):
            raise CompactionError(
                f"{staging_table.path} does not hold the rows of {table.path}"
            )
        return scratch.keep(report).drop("checksum")


def _with_file_index(
    table: DayTable,
    df: DataFrame,
    large_partition_rows: DataFrame,
    scratch: ScratchTables,
) -> DataFrame:
    """Assign zero-based file indexes that spread each partition's rows evenly, even when ticks are bursty.

    A row's position is the cumulative row count of earlier seconds, plus a hash-based offset within its own
    second. This avoids sorting a whole partition and lets a single second span several files.
    ``large_partition_rows`` holds the rows of the partitions that need several files (``pieces > 1``).
    """
    partition_columns = table.partition_columns
    count = F.col("count")
    second = F.unix_seconds(table.order[0]).alias("second")
    partition_window = Window.partitionBy(*partition_columns)
    count_columns = {
        "earlier": F.sum(count).over(partition_window.orderBy("second")) - count,
        "rows": F.sum(count).over(partition_window),
    }
    counts_per_second = (
        large_partition_rows.groupBy(*partition_columns, "pieces", second)
        .count()
        .withColumns(count_columns)
    )
    row_position = F.col("earlier") + F.pmod(F.xxhash64(*df.columns), count)
    rows_with_counts = df.select("*", second).join(
        scratch.store(counts_per_second, "rows-per-second"),
        [*partition_columns, "second"],
        "left",
    )
    file_index = F.zeroifnull(F.floor(row_position * F.col("pieces") / F.col("rows")))
    return rows_with_counts.withColumn("piece", file_index).select(*df.columns)


def _checksum_aggregates(df: DataFrame) -> list[Column]:
    """Return row count and checksum aggregates. The hash includes day and asset to detect rows in the wrong partition."""
    return [
        F.count("*").alias("rows"),
        F.bit_xor(F.xxhash64(*df.columns)).alias("checksum"),
    ]


def _build_compaction_report(
    table: DayTable, stats_before: DataFrame, measures: Collection[Column]
) -> DataFrame:
    compacted = table.read(with_files=True)
    file_count = F.count("file_bytes").alias("files_after")
    stats_after = compacted.groupBy(*_partition_keys(table)).agg(
        *_checksum_aggregates(compacted.drop("file_bytes")), *measures, file_count
    )
    keyed_stats = (
        stats_after.withColumn(ASSET_FOLDER, asset_folder(F.col(table.asset_column)))
        if table.asset_column
        else stats_after
    )
    report = keyed_stats.join(stats_before, table.partition_columns, "left").fillna(
        0, "files_before"
    )
    return report.select(*stats_after.columns[:-1], "files_before", "files_after")


def _partition_keys(table: DayTable) -> list[str]:
    return ["day", table.asset_column] if table.asset_column else ["day"]
