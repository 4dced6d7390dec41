"""Helpers for comparing a job's output with its reference SQL query."""

from collections.abc import Callable
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom import sql

TABLES = (
    "asset_ticks",
    "rate_ticks",
    "asset_records",
    "rate_records",
    "listing_responses",
    "market_responses",
)


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a query in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return pa.table(connection.sql(query))


def select(data_dir: str, query: str) -> pd.DataFrame:
    """Run a query that may reference the library's views. Timestamps are returned as naive UTC."""
    return run_sql(data_dir, sql.prepend_views(query)).to_pandas()


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Convert a job's output to pandas, with naive UTC timestamps to match :func:`select`."""
    return _normalise_table(df.toArrow()).to_pandas()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and comparing floats with a tolerance."""
    actual = _normalise_table(actual)
    expected = _normalise_table(expected)
    assert (
        actual.schema == expected.schema
    ), f"columns differ:\n{actual.schema}\n\n{expected.schema}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            matches = np.isclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                rtol=1e-9,
                atol=1e-14,
                equal_nan=True,
            )
            matches &= (
                actual[name].is_null().to_numpy() == expected[name].is_null().to_numpy()
            )
        else:
            matches = actual[name].equals(expected[name]) or np.equal(
                actual[name].to_pylist(), expected[name].to_pylist()
            )
        if not np.all(matches):
            row_index = int(np.argmin(matches))
            raise AssertionError(
                f"{name}: {actual.slice(row_index, 1).to_pylist()} != {expected.slice(row_index, 1).to_pylist()}"
            )


def assert_matches_sql(df: DataFrame, job: Callable, data_dir: str) -> int:
    """Assert that ``df`` matches the result of the job's reference SQL, and return the row count."""
    actual = df.toArrow()
    assert_same_rows(actual, run_sql(data_dir, sql.load_statement(job)))
    return len(actual)


def _normalise_table(table: pa.Table) -> pa.Table:
    normalised_schema = pa.schema(
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    )
    sort_fields = sorted(
        normalised_schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.cast(normalised_schema).sort_by(
        [(field.name, "ascending") for field in sort_fields]
    )
