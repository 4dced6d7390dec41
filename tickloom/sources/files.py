"""File system utilities for operations the DataFrame API lacks. They work on any Hadoop file system."""

import secrets
import uuid
from bisect import bisect_left

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def matches(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path or glob pattern matches any file or directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden children, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def count_numbered_files(spark: SparkSession, folder: str) -> int:
    """Count the files named 0, 1, 2, ... in a directory, using exponential search to avoid listing it."""
    bound = 1
    while exists(spark, f"{folder}/{bound - 1}"):
        bound *= 2
    return bisect_left(
        range(bound - 1),
        True,
        bound // 2,
        key=lambda index: not exists(spark, f"{folder}/{index}"),
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory, or resume an interrupted object store rename by moving the files missing from the target."""
    (fs, source_path), (_, target_path) = resolve_hadoop_path(
        spark, source
    ), resolve_hadoop_path(spark, target)
    if fs.exists(source_path) and not fs.exists(target_path):
        if not (
            fs.mkdirs(target_path.getParent()) and fs.rename(source_path, target_path)
        ):
            raise OSError(f"could not move {source} to {target}")
    elif fs.isDirectory(source_path):
        for name in list_child_names(spark, source):
            move(spark, f"{source}/{name}", f"{target}/{name}")


def is_mounted(spark: SparkSession, path: str) -> bool:
    """Return whether the path is on a mounted file system (``file`` scheme) rather than a storage service."""
    fs, _ = resolve_hadoop_path(spark, path)
    return fs.getUri().getScheme() == "file"


def isolated_write_options() -> dict[str, str]:
    """Return options that isolate a write's uncommitted files from those of other writes.

    By default, all writes to a path share one temporary directory, so the next append would also
    commit any files left there by a killed application.
    """
    return {
        "mapreduce.job.application.attempt.id": str(1 + secrets.randbelow(2**31 - 1))
    }


def write_once(spark: SparkSession, path: str, text: str = "") -> None:
    """Atomically write a small file, such as a marker, unless it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        return
    _, temp_path = resolve_hadoop_path(
        spark, f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not write {path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
