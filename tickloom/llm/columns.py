"""Helpers for adding columns to DataFrames with arbitrary schemas and computing them with Arrow UDFs."""

import gc
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ELEMENTS_PER_SLICE = 2**20


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns, replacing existing columns with the same name."""
    temp_col = unique_column_name(df, "result")
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def null_to_empty(text_col: str) -> Column:
    """Replace nulls in ``text_col`` with empty strings."""
    return F.coalesce(F.col(text_col), F.lit(""))


def document_key(id_col: str, text_col: str) -> Column:
    """Build a composite key that distinguishes documents with null or duplicate ids. Sorts by id, nulls last."""
    fields = {
        "nameless": F.col(id_col).isNull(),
        "id": F.col(id_col),
        "digest": F.xxhash64(text_col),
    }
    return F.struct(*(field.alias(name) for name, field in fields.items()))


def sliced_udf(
    make_batch_fn: Callable[[], Callable[[pa.Array], pa.Array]], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF over a non-null string, binary or array column.

    Each task calls ``make_batch_fn`` once to get a function that maps an Arrow array to its results. To bound
    memory, that function receives slices of about a million bytes or elements. Rows are never split.
    """

    def process_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = make_batch_fn()
        for batch in batches:
            yield from map(batch_fn, _slice_batch(batch))
        # Workers are reused across tasks, and per-task caches form reference cycles that would otherwise accumulate.
        del batch_fn
        gc.collect()

    # The UDF is deterministic. Marking it nondeterministic only stops Spark from re-evaluating it for each reference.
    return F.arrow_udf(process_partition, return_type).asNondeterministic()


def _slice_batch(batch: pa.Array) -> Iterator[pa.Array]:
    lengths = (
        pc.list_value_length(batch)
        if pa.types.is_nested(batch.type)
        else pc.binary_length(batch)
    )
    _, starts, counts = np.unique(
        np.cumsum(lengths.to_numpy(), dtype=np.int64) // _ELEMENTS_PER_SLICE,
        return_index=True,
        return_counts=True,
    )
    return (
        batch.slice(start, count) for start, count in zip(starts, counts, strict=True)
    )
