"""Test block-based top-k search against brute-force scoring of all pairs."""

import math

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from tests.building import collect_sorted
from tests.comparing import assert_same_rows
from tests.llm.building import with_extra_columns, make_embeddings_df
from tickloom import sql
from tickloom.llm import jobs, top_k


def brute_force_top_k(vectors, query_ids, k):
    results = []
    for query_id in query_ids:
        candidates = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(vectors @ vectors[query_id])
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(candidates[:k], 1)
        ]
    return results


def test_ties_break_by_smaller_id_across_blocks_shards_and_groups(spark):
    vectors = np.random.default_rng(0).integers(-2, 3, (300, 3))
    vectors[::3] = 1
    df = top_k.quantise(make_embeddings_df(spark, vectors.tolist()), 1)
    result_df = top_k.search(
        df.filter("vec_id % 7 = 0"), df, k=5, block_rows=4, shard_rows=50, group_rows=20
    )
    assert collect_sorted(result_df) == brute_force_top_k(vectors, range(0, 300, 7), 5)


def test_most_blocks_are_pruned_when_vectors_are_clustered_by_id():
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.integers(-500, 500, (50, 16)), 32, axis=0) + rng.integers(
        -30, 30, (1600, 16)
    )
    index = top_k.BlockIndex(np.arange(1600), vectors, 16)
    query_ids = np.arange(0, 1600, 100)
    expected = [
        [query_id, vec_id, score]
        for query_id, _, vec_id, score in brute_force_top_k(vectors, query_ids, 10)
    ]
    assert index.top(query_ids, vectors[query_ids], 10).T.tolist() == expected
    assert index.blocks_scored < 0.05 * 100 * len(query_ids)


def test_search_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark,
):
    vectors = [
        [-0.0001, 1],
        [-0.0001, 1],
        [1],
        [],
        None,
        [None, 1],
        [math.nan, 1],
        [math.inf, 1],
        [1, 1],
    ]
    df = top_k.quantise(
        with_extra_columns(
            make_embeddings_df(spark, vectors, [0, 0, 1, 2, 3, 4, 5, 6, None]),
            "score",
            "tile",
        ),
        1024,
    )
    assert collect_sorted(top_k.search(df.filter("vec_id in (0, 3)"), df)) == [
        (0, 1, 2, 0),
        (0, 2, 1, -1024),
    ]
    assert (
        top_k.search(df, df.limit(0)).isEmpty()
        and top_k.search(df.limit(0), df).isEmpty()
    )


def test_scores_are_exact_beyond_double_precision_and_bigint_overflow_raises(spark):
    df = top_k.quantise(make_embeddings_df(spark, [[2.0**30, 1], [2.0**30, 3]]), 1)
    assert collect_sorted(top_k.search(df, df), "score") == [(2**60 + 3,)] * 2
    with pytest.raises(PythonException, match="bigint"):
        top_k.search(df, top_k.quantise(df, 1024)).collect()


def test_job_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = pa.table(connection.sql(sql.load_statement(jobs.top_inner_products)))
    assert_same_rows(jobs.top_inner_products(spark, sample_dir).toArrow(), expected)
