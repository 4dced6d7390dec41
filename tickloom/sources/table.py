"""Partitioned Parquet tables that any reader can load by path, with crash-recoverable updates."""

import json
from collections.abc import Collection, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, replace
from typing import ClassVar, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tickloom.session import scoped_settings, filter_unset_configs
from tickloom.sources import files
from tickloom.workspace import draft_folder

ASSET_FOLDER = "asset"

_DONE_MARKER = ".done"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_WRITE_DEFAULTS = {
    # Unlike Spark's default encoding, this one has statistics, which enables data skipping on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Opening a file costs more than writing a few rows to it, so keep small writes parallel too.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
}
# On a mounted file system, Hadoop writes a checksum file for every data file, doubling an already
# high file count. Parquet pages have their own checksums.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
# On a mounted file system, listing this many directories on the driver is faster than launching a job.
_MOUNTED_READ_DEFAULTS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096"
}
# On a mounted file system, vectored I/O's thread handoff costs more than reading a few small columns.
_MOUNTED_READ_OPTIONS = {"parquet.hadoop.vectored.io.enabled": "false"}
# By default a task reads at most 32 files, however small, and launching it costs as much as opening them.
_SMALL_FILE_DEFAULTS = {"spark.sql.files.openCostInBytes": "256k"}
# Spark splits a skewed shuffle partition across all its keys, and each split opens a file for every asset
# in it. With this many partitions, only hot assets are split and the rest coalesce into balanced tasks.
_PARTITIONS_PER_CORE = 64


def asset_folder(base: Column) -> Column:
    """Return a unique directory name for a base asset that is valid on any file system.

    Uppercase names are used as is. Other names, which may be long, differ only in case or contain
    arbitrary characters, become a sanitized prefix plus a hash. The original base is stored in the rows.
    """
    sanitized = F.substring(F.regexp_replace(base, "[^A-Za-z0-9]", "_"), 1, 24)
    return F.when(base.rlike(r"\A[A-Z0-9]{1,64}\z"), base).otherwise(
        F.concat_ws("-", sanitized, F.md5(base))
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select(F.lit(None).cast(f"struct<{schema}>").alias("row"))
        .select("row.*")
        .limit(0)
    )


def small_file_read_config(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which scans read hundreds of small files per task and listings avoid a task per directory."""
    listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        )
    }
    return scoped_settings(
        spark, filter_unset_configs(spark, _SMALL_FILE_DEFAULTS | listing_conf)
    )


@dataclass(frozen=True)
class Table:
    """A table with an explicit schema, partitioned by the low-cardinality ``partition`` column.

    Supports one writer at a time. Each file is sorted by ``order``. If ``asset_column`` is set, each
    partition is subpartitioned by asset.

    Partitions rewritten from their own data are first staged in ``PATH.changes`` and recorded in a journal there.
    While such a change is pending, :meth:`read` uses the staged partitions, and the next write completes it.
    """

    partition: ClassVar[str]

    spark: SparkSession
    path: str
    schema: str
    order: Sequence[str] = ()
    asset_column: str | None = None

    @property
    def partition_columns(self) -> list[str]:
        """The partition column names, outermost first."""
        return [self.partition, ASSET_FOLDER] if self.asset_column else [self.partition]

    @classmethod
    def partitions_of(cls, df: DataFrame) -> list:
        """Collect the sorted, distinct partition values of ``df``. Their number does not grow with the row count."""
        return sorted(
            value for (value,) in df.select(cls.partition).distinct().collect()
        )

    def partition_names(self) -> list[str]:
        """Return the stored partition values as strings, using only directory names."""
        change = self._unfinished_change()
        partition_dirs = self._folders() | (
            self._beside(change["staged"])._folders() if change else set()
        )
        return sorted(name.partition("=")[2] for name in partition_dirs)

    def read(
        self,
        partitions: Collection | None = None,
        with_files: bool = False,
        only: Column | None = None,
    ) -> DataFrame:
        """Read the whole table, or only the given partitions without listing files in the others.

        ``with_files`` adds ``file_bytes``, which holds the file size in each file's first row and null elsewhere.
        ``only`` is a predicate on the :attr:`partition_columns`; files in pruned partitions are never opened.
        """
        requested_dirs = self._folder_names(partitions)
        if not (change := self._unfinished_change()):
            return self._scan(requested_dirs, with_files, only)
        staging_table = self._beside(change["staged"])
        unchanged_dirs = (
            self._folders() if requested_dirs is None else requested_dirs
        ) - staging_table._folders()
        return self._scan(unchanged_dirs, with_files, only).union(
            staging_table._scan(requested_dirs, with_files, only)
        )

    def file_sizes(self, partitions: Collection | None = None) -> DataFrame:
        """Return each data file's :attr:`partition_columns` and ``length`` in bytes, without opening it."""
        self.finish_change()
        partition_df = self.laid_out(create_empty_df(self.spark, self.schema)).select(
            *self.partition_columns
        )
        schema = (
            f"{_BINARY_FILE_SCHEMA}, {', '.join(map(' '.join, partition_df.dtypes))}"
        )
        files_df = self._load(self._folder_names(partitions), "binaryFile", schema)
        return files_df.select(*partition_df.columns, "length").coalesce(
            self.spark.sparkContext.defaultParallelism
        )

    def overwrite(self, df: DataFrame) -> list:
        """Overwrite the whole table with ``df``. Like the other write methods, returns the partitions written."""
        self.finish_change()
        return self._write(df, "overwrite")

    def append(self, df: DataFrame) -> list:
        """Append ``df`` to the table."""
        self.finish_change()
        return self._write(df, "append")

    def replace_partitions(self, df: DataFrame) -> list:
        """Overwrite the partitions present in ``df``, leaving all other files untouched."""
        self.finish_change()
        return self._write(df, "overwrite", scope="dynamic")

    def missing(
        self,
        df: DataFrame,
        key_columns: Sequence[str],
        partitions: Collection | None = None,
    ) -> DataFrame:
        """Return the rows of ``df`` whose key is not yet in their partition, for appending.

        ``df`` is evaluated twice unless its candidate ``partitions`` are given.
        """
        self.finish_change()
        existing_df = self.read(
            self.partitions_of(df) if partitions is None else partitions
        )
        return df.join(existing_df, list(key_columns), "left_anti")

    def upsert(self, df: DataFrame, key_columns: Sequence[str]) -> list:
        """Insert the rows of ``df``, replacing existing rows with the same key. ``df`` is evaluated three times."""
        if not (partitions := self.partitions_of(df)):
            return []
        with self.staging() as staging_table:
            unchanged_df = self.read(partitions).join(
                df, list(key_columns), "left_anti"
            )
            staging_table._write(
                unchanged_df.unionByName(df.select(*unchanged_df.columns)),
                "errorifexists",
            )
        return partitions

    @contextmanager
    def staging(self, keep_files: bool = False) -> Iterator[Self]:
        """Yield an empty staging table whose partitions replace this table's if the block succeeds.

        By default, Spark overwrites them with the staged rows. With ``keep_files``, the staged files are moved
        into place instead, and the superseded files are moved to ``PATH.changes`` for the table owner to delete.
        """
        self.finish_change()
        with draft_folder(self.spark, self._changes, "staged") as staging_dir:
            name = staging_dir.rpartition("/")[2]
            journal_dir = f"{self._changes}/journal"
            yield self._beside(name)
            entry_path = (
                f"{journal_dir}/{files.count_numbered_files(self.spark, journal_dir)}"
            )
            files.write_once(
                self.spark,
                entry_path,
                json.dumps({"staged": name, "keep_files": keep_files}),
            )
            self.finish_change()

    def finish_change(self) -> None:
        """Apply the latest staged change if it is still pending."""
        if not (change := self._unfinished_change()):
            return
        staging_table = self._beside(change["staged"])
        if change["keep_files"]:
            self._move_in(
                staging_table, f"{self._changes}/superseded-{change['number']}"
            )
        else:
            self._write(staging_table._scan(None), "overwrite", scope="dynamic")
        files.write_once(
            self.spark, f"{self._changes}/journal/{change['number']}{_DONE_MARKER}"
        )

    def laid_out(self, df: DataFrame, *extra_columns: Column) -> DataFrame:
        """Select the table's columns from ``df``, plus the asset partition column (if any) and ``extra_columns``."""
        asset_partition = (
            [asset_folder(F.col(self.asset_column)).alias(ASSET_FOLDER)]
            if self.asset_column
            else []
        )
        return df.select(
            *create_empty_df(self.spark, self.schema).columns,
            *asset_partition,
            *extra_columns,
        )

    def write_arranged(
        self, df: DataFrame, mode: str = "errorifexists", scope: str = "static"
    ) -> list:
        """Write a DataFrame that has the :meth:`laid_out` columns and is already partitioned for the output files."""
        spark = df.sparkSession
        options = files.isolated_write_options() | (
            _NO_CHECKSUM_OPTIONS if self.asset_column else {}
        )
        observation = Observation()
        with scoped_settings(spark, filter_unset_configs(spark, _WRITE_DEFAULTS)):
            (
                df.observe(
                    observation, F.collect_set(self.partition).alias("partitions")
                )
                .sortWithinPartitions(*self.partition_columns, *self.order)
                .write.mode(mode)
                .options(partitionOverwriteMode=scope, **options)
                .partitionBy(*self.partition_columns)
                .parquet(self.path)
            )
        return sorted(observation.get["partitions"])

    @property
    def _changes(self) -> str:
        return f"{self.path.rstrip('/')}.changes"

    def _beside(self, name: str) -> Self:
        return replace(self, path=f"{self._changes}/{name}")

    def _unfinished_change(self) -> dict | None:
        last_index = (
            files.count_numbered_files(self.spark, f"{self._changes}/journal") - 1
        )
        entry_path = f"{self._changes}/journal/{last_index}"
        if last_index < 0 or files.exists(self.spark, entry_path + _DONE_MARKER):
            return None
        return json.loads(files.read_text(self.spark, entry_path)) | {
            "number": last_index
        }

    def _move_in(self, staging_table: Self, superseded_dir: str) -> None:
        for name in sorted(staging_table._folders()):
            partition_path = f"{self.path}/{name}"
            marker_path = f"{superseded_dir}/{name}{_DONE_MARKER}"
            if not files.exists(self.spark, marker_path):
                files.move(self.spark, partition_path, f"{superseded_dir}/{name}")
                files.write_once(self.spark, marker_path)
            files.move(self.spark, f"{staging_table.path}/{name}", partition_path)

    def _folders(self) -> set[str]:
        return {
            name
            for name in files.list_child_names(self.spark, self.path)
            if name.startswith(f"{self.partition}=")
        }

    def _folder_names(self, partitions: Collection | None) -> set[str] | None:
        return (
            None
            if partitions is None
            else {f"{self.partition}={value}" for value in partitions}
        )

    def _scan(
        self,
        partition_dirs: set[str] | None,
        with_files: bool = False,
        only: Column | None = None,
    ) -> DataFrame:
        schema = (
            f"{self.schema}, {ASSET_FOLDER} string"
            if self.asset_column
            else self.schema
        )
        df = self._load(partition_dirs, "parquet", schema, with_files)
        columns = create_empty_df(
            self.spark,
            f"{self.schema}, file_bytes bigint" if with_files else self.schema,
        ).columns
        return (df if only is None else df.filter(only)).select(*columns)

    def _load(
        self,
        partition_dirs: set[str] | None,
        file_format: str,
        schema: str,
        with_files: bool = False,
    ) -> DataFrame:
        if partition_dirs is None:
            paths = [self.path] if files.exists(self.spark, self.path) else []
        else:
            paths = [
                f"{self.path}/{name}"
                for name in sorted(partition_dirs & self._folders())
            ]
        if not paths:
            return create_empty_df(
                self.spark, f"{schema}, file_bytes bigint" if with_files else schema
            )
        is_mounted = files.is_mounted(self.spark, self.path)
        defaults, options = (
            (_MOUNTED_READ_DEFAULTS, _MOUNTED_READ_OPTIONS) if is_mounted else ({}, {})
        )
        with scoped_settings(self.spark, filter_unset_configs(self.spark, defaults)):
            df = self.spark.read.load(
                paths, file_format, schema, basePath=self.path, **options
            )
        if with_files:
            df = df.withColumn(
                "file_bytes",
                F.expr("if(_metadata.row_index = 0, _metadata.file_size, null)"),
            )
        return df

    def _write(self, df: DataFrame, mode: str, scope: str = "static") -> list:
        # Rebalancing writes one file per small partition and splits a skewed day or asset into many. Spark
        # ignores the hint without adaptive query execution, which is disabled in a stateful stream's session.
        num_partitions = (
            [_PARTITIONS_PER_CORE * self.spark.sparkContext.defaultParallelism]
            if self.asset_column
            else []
        )
        with scoped_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "true"}):
            rebalanced_df = self.laid_out(df).hint(
                "rebalance", *num_partitions, *self.partition_columns
            )
            return self.write_arranged(rebalanced_df, mode, scope)


class ShardTable(Table):
    """A table sharded by key. Its schema must include ``shard int``, one of a fixed number of hash buckets."""

    partition = "shard"
