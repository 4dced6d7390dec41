"""Test SimHash fingerprints, bit-sliced Hamming distances and grouping against reference implementations."""

import re
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from tests.building import collect_sorted
from tests.llm.building import (
    assert_extra_columns_preserved,
    with_extra_columns,
    brute_force_components,
    make_documents_df,
    random_text,
    records,
)
from tickloom.llm import jobs, simhash


def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(texts):
    fingerprints = list(map(plain_fingerprint, texts))
    return fingerprints, brute_force_components(
        len(texts), lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= 3
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 9])
def test_bit_sliced_counters_match_brute_force_hamming_distances(radius):
    rng = np.random.default_rng(radius)
    flip_masks = (
        np.packbits(rng.random((192, 64)) < rng.random((192, 1)) / 8, axis=1)
        .view(np.int64)
        .ravel()
    )
    fingerprints = flip_masks ^ -0x1234_5678_9ABC_DEF1
    probe, row = simhash.find_pairs_within_radius(
        simhash.to_bit_planes(fingerprints),
        np.repeat(fingerprints, 3),
        np.tile(np.arange(3), 192),
        radius,
    )
    expected = np.argwhere(
        np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
        <= radius
    )
    assert np.column_stack([probe // 3, row]).tolist() == expected.tolist()


def test_tiling_many_near_duplicates_preserves_connected_components(spark):
    rng = Random(5)
    words = random_text(rng, 100).split()
    texts = [None, "", " \x0b", "One", "one  TWO", "É\xa0x", "a b c a b c d"]
    for i in rng.choices(range(100), k=250):
        texts.append(" ".join([*words[:i], random_text(rng, 2), *words[i + 1 :]]))
    fingerprints, groups = reference_groups(texts)
    actual = collect_sorted(
        simhash.near_copy_groups(make_documents_df(spark, texts), part_rows=16)
    )
    assert [(value % 2**64, group) for _, value, group in actual] == list(
        zip(fingerprints, groups, strict=True)
    )
    assert 20 < len(set(groups)) < 200


def test_deduplication_keeps_one_row_per_group_on_edge_case_inputs(spark):
    long_text = random_text(Random(6), 200_000)
    texts = [
        long_text,
        long_text,
        long_text + " more",
        "",
        None,
        "no id",
        "no id",
        long_text,
    ]
    docs = with_extra_columns(
        make_documents_df(spark, texts, [1, 1, 2, 4, 3, None, None, None]),
        "fingerprint",
        "first",
    )
    rows = records(simhash.drop_near_duplicates(docs))
    assert [(row["doc_id"], row["text"]) for row in rows] == [
        (1, long_text),
        (3, None),
        (None, "no id"),
    ]
    assert list(rows[0]) == docs.columns
    assert_extra_columns_preserved(rows)
    assert simhash.drop_near_duplicates(docs.limit(0)).isEmpty()


def test_job_matches_reference_implementation(spark, sample_dir):
    docs = (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    ids, (fingerprints, groups) = docs["doc_id"], reference_groups(docs["text"])
    expected = [
        (doc_id, f"{value:016x}", ids[group])
        for doc_id, value, group in zip(ids, fingerprints, groups, strict=True)
    ]
    assert collect_sorted(jobs.simhash_groups(spark, sample_dir)) == expected
