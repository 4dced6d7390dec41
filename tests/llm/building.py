"""Shared test helpers: small synthetic corpora and brute-force reference implementations."""

import itertools
from collections.abc import Callable, Iterable, Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import table

DOCUMENT_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
EMBEDDING_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
)

# Names that collide with the operators' intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key",
    "KEY_",
    "result",
    "share",
    "plan",
    "unit",
    "dropped",
    "line",
    "bucket",
    "node",
    "vector",
    "a.b",
)


def make_documents_df(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    return spark.createDataFrame(
        table(zip(ids or itertools.count(), texts, strict=False), DOCUMENT_SCHEMA)
    )


def make_embeddings_df(
    spark: SparkSession, vectors: Sequence, ids: Iterable[int | None] | None = None
) -> DataFrame:
    return spark.createDataFrame(
        table(zip(ids or itertools.count(), vectors, strict=False), EMBEDDING_SCHEMA)
    )


def with_extra_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS`` and ``extra_names`` as literal columns, each holding its own name."""
    return df.select(
        "*", *(F.lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *extra_names))
    )


def assert_extra_columns_preserved(rows: list[dict]) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def records(df: DataFrame, sort_column: str | None = None) -> list[dict]:
    """Collect rows as dicts, sorted by ``sort_column`` (default: the first column) with nulls last."""
    return df.toArrow().sort_by(sort_column or df.columns[0]).to_pylist()


def random_text(rng: Random, num_words: int) -> str:
    """Generate random words that are unlikely to overlap with any other text."""
    return " ".join(
        "".join(rng.choices("bcdfghjklmnpqrstvwxzaeiouéñ", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


def brute_force_components(
    num_nodes: int, has_edge: Callable[[int, int], bool]
) -> list[int]:
    """Label each node with the smallest node in its connected component by checking every pair."""
    labels = list(range(num_nodes))
    for i, j in itertools.combinations(range(num_nodes), 2):
        if labels[i] != labels[j] and has_edge(i, j):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out
