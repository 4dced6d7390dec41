"""Test HNSW search and near-duplicate grouping against exact pairwise cosine similarity."""

import math

import numpy as np

from tests.building import collect_sorted
from tests.llm.building import (
    with_extra_columns,
    brute_force_components,
    make_embeddings_df,
)
from tickloom.llm import embedding_dedup, jobs
from tickloom.llm.embedding_dedup import SearchConfig, Shard
from tickloom.llm.hnsw import Graph


def l2_normalise(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def build_shard(unit_vectors, config):
    return Shard(
        unit_vectors,
        Graph.build(
            unit_vectors.astype(np.float32), config.degree, config.build_beam
        ).layers,
        config,
    )


def recall(shard, unit_vectors, queries, beam_width):
    actual = [
        pair
        for pairs in shard.links(queries, beam_width)
        for pair in zip(*pairs, strict=True)
    ]
    expected = set(zip(*np.nonzero(queries @ unit_vectors.T >= 0.95), strict=True))
    assert len(actual) == len(set(actual)) and set(actual) <= expected
    return len(actual) / len(expected)


def test_groups_and_link_counts_match_brute_force(spark):
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(400, 24))
    angles = np.arange(12)[:, None] * 0.25
    vector_sets = (
        base_vectors,
        base_vectors[:60] + 0.3 * rng.normal(size=(60, 24)),
        base_vectors[60] + 0.1 * rng.normal(size=(300, 24)),
        np.repeat(base_vectors[59:61], 40, axis=0),
        np.cos(angles) * np.eye(24)[0] + np.sin(angles) * np.eye(24)[1],
    )
    vectors = rng.permutation(np.vstack(vector_sets)).astype(np.float32)
    adjacency = (
        l2_normalise(vectors.astype(float)) @ l2_normalise(vectors.astype(float)).T
        >= 0.95
    )
    groups = brute_force_components(len(vectors), lambda i, j: adjacency[i, j])
    result_df = embedding_dedup.find_near_duplicate_groups(
        make_embeddings_df(spark, vectors.tolist()), SearchConfig(shard_rows=160)
    )
    assert collect_sorted(result_df) == [
        (i, adjacency[i].sum() - 1, group, i == group) for i, group in enumerate(groups)
    ]


def test_audit_increases_beam_width_when_recall_is_low():
    rng = np.random.default_rng(1)
    unit_vectors = l2_normalise(rng.normal(size=(2500, 48)))
    queries = l2_normalise(unit_vectors[:600] + 0.03 * rng.normal(size=(600, 48)))
    shard = build_shard(unit_vectors, SearchConfig(beam=1, degree=8))
    beam_width = shard.audited_beam(queries)
    assert recall(shard, unit_vectors, queries, 1) < 0.9
    assert (
        1 < beam_width <= 128
        and recall(shard, unit_vectors, queries, beam_width) >= 0.97
    )


def test_falls_back_to_exact_search_when_recall_audit_fails():
    unit_vectors = l2_normalise(np.random.default_rng(2).normal(size=(600, 48)))
    shard = build_shard(
        unit_vectors, SearchConfig(beam=1, max_beam=2, degree=2, build_beam=2)
    )
    assert shard.audited_beam(unit_vectors) is None
    assert recall(shard, unit_vectors, unit_vectors, None) == 1


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        None,
        [],
        [0, 0],
        [0, 0],
        [None, 1],
        [math.nan, 1],
        [math.nan, 1],
        [math.inf, 1],
    ]
    vectors = [*invalid_vectors, [1, 0], [1, 0], [1e30], [1e-30, 0], [0, 1], [1, 0]]
    ids = [*range(9), 20, 20, 21, 22, 23, None]
    df = with_extra_columns(
        make_embeddings_df(spark, vectors, ids), "kept", "copies", "shard"
    )
    expected_valid = [
        (20, 2, 20, True),
        (21, 2, 20, False),
        (22, 2, 20, False),
        (23, 0, 23, True),
    ]
    assert (
        collect_sorted(embedding_dedup.find_near_duplicate_groups(df))
        == [(i, 0, i, True) for i in range(9)] + expected_valid
    )
    assert embedding_dedup.find_near_duplicate_groups(df.limit(0)).isEmpty()


def test_job_link_counts_match_brute_force(spark, sample_dir):
    ids, vectors = zip(
        *collect_sorted(
            spark.read.parquet(f"{sample_dir}/embeddings.parquet"),
            "vec_id",
            "embedding",
        ),
        strict=True,
    )
    link_counts = (
        l2_normalise(np.array(vectors)) @ l2_normalise(np.array(vectors)).T >= 0.95
    ).sum(axis=1) - 1
    assert collect_sorted(
        jobs.embedding_groups(spark, sample_dir), "vec_id", "n_links"
    ) == list(zip(ids, link_counts, strict=True))
