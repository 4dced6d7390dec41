"""Near-duplicate document detection with SimHash and bit-sliced fingerprint comparison.

Fingerprints are deduplicated first, so exact duplicates cost one row. Fingerprints within the Hamming
radius match on some combination of bit ranges (Manku, Jain and Das Sarma, 2007) and so share a bucket.
Buckets are transposed into bit planes, so each word operation updates the distances to 64 fingerprints.
"""

import math
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tickloom.llm.columns import (
    document_key,
    null_to_empty,
    sliced_udf,
    unique_column_name,
)
from tickloom.llm.components import UnionFind, union_find, with_root
from tickloom.workspace import ScratchTables

BITS = 64
HASH_SEED = 42

_RANGES_PER_KEY = 3
_LANES = 64
_PROBE_BATCH_SIZE = 512
_PLANES_PER_CHECK = 8
_ALL_LANES_MASK = np.uint64(2**_LANES - 1)


def near_copy_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    part_rows: int = 4096,
) -> DataFrame:
    """Return the id, signed 64-bit ``fingerprint`` and ``component_id`` for each row of ``docs``.

    All fingerprints within Hamming distance ``radius`` are connected, with no false negatives. The component
    id is the smallest id in the connected component, or null if all its ids are null. Null, empty and blank
    texts have fingerprint zero and are matched like any other. Other columns are ignored. A task compares
    about twice ``part_rows`` fingerprints at a time, regardless of bucket skew.
    """
    groups = _assign_groups(docs, shingle_words, radius, id_col, text_col, part_rows)
    return groups.select(
        F.col("key.id").alias(id_col),
        "fingerprint",
        F.col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    part_rows: int = 4096,
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`near_copy_groups` group, preserving all columns.

    Null ids sort last. Ties between rows with the same id and text are broken arbitrarily.
    """
    key_col = unique_column_name(docs, "key")
    groups = _assign_groups(docs, shingle_words, radius, id_col, text_col, part_rows)
    duplicate_keys = (
        groups.filter(F.col("key") != F.col("first"))
        .select(F.col("key").alias(key_col))
        .distinct()
    )
    distinct_docs = docs.withColumn(
        key_col, document_key(id_col, text_col)
    ).dropDuplicates([key_col])
    return distinct_docs.join(duplicate_keys, key_col, "left_anti").drop(key_col)


def compute_fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash: the bitwise strict majority of the word shingles' XXH64 hashes, including repeats.

    Text is split on ASCII whitespace and only A to Z are lowercased. A text shorter than a shingle forms one shingle.
    """

    def hash_text(data: bytes) -> int:
        words = data.lower().split()
        shifted = (
            islice(words, shift, None)
            for shift in range(min(shingle_words, len(words)))
        )
        shingles = map(b" ".join, zip(*shifted, strict=False))
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint32)
        )
        return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(hash_text, texts.to_pylist()), pa.int64())

    return sliced_udf(lambda: hash_batch, "bigint")(text.cast("binary"))


def _assign_groups(
    docs: DataFrame,
    shingle_words: int,
    radius: int,
    id_col: str,
    text_col: str,
    part_rows: int,
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, with the smallest key of its group as ``first``."""
    if shingle_words < 1 or not 0 <= radius <= BITS - _RANGES_PER_KEY:
        raise ValueError(
            f"shingles need a word at least, and the radius must be 0 to {BITS - _RANGES_PER_KEY}"
        )
    with ScratchTables() as scratch:
        fingerprints = docs.select(
            document_key(id_col, text_col).alias("key"),
            compute_fingerprint(null_to_empty(text_col), shingle_words).alias(
                "fingerprint"
            ),
        )
        fingerprints = scratch.keep(scratch.store(fingerprints, "fingerprints"))
        distinct_fingerprints, num_fingerprints = scratch.store_measuring(
            fingerprints.groupBy("fingerprint").agg(F.min("key").alias("key")),
            "distinct-fingerprints",
            F.count("*"),
        )
        roots = union_find(
            _links(distinct_fingerprints, num_fingerprints, radius, part_rows, scratch)
        )
        components = with_root(distinct_fingerprints, "fingerprint", roots, "root")
        min_keys = scratch.keep(
            scratch.store(
                components.groupBy("root").agg(F.min("key").alias("first")),
                "first-documents",
            )
        )
        return with_root(fingerprints, "fingerprint", roots, "root").join(
            min_keys, "root"
        )


def _links(
    distinct_fingerprints: DataFrame,
    num_fingerprints: int,
    radius: int,
    part_rows: int,
    scratch: ScratchTables,
) -> DataFrame:
    """Return edges that give the same connected components as all pairs within the radius.

    Most buckets hold one row, so they are batched into cells to amortise the UDF call overhead. A cell
    made too large by a skewed bucket is split into parts, and each pair of parts forms its own tile.
    """
    masks = _key_masks(radius)
    bucket_keys = (
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask)) for mask in masks
    )
    num_cells = 1 + 2 * num_fingerprints * len(masks) // part_rows
    bucketed = distinct_fingerprints.select(
        "fingerprint", F.explode(F.array(*bucket_keys)).alias("bucket")
    )
    bucketed = bucketed.withColumn("cell", F.pmod("bucket", F.lit(num_cells)))
    skewed_cells = (
        bucketed.groupBy("cell")
        .agg(F.ceil(F.count("*") / part_rows).alias("parts"))
        .filter("parts > 2")
    )
    num_parts = F.coalesce("parts", F.lit(1))
    tiled = (
        bucketed.join(scratch.store(skewed_cells, "overfull-cells"), "cell", "left")
        .withColumn("own", F.pmod(F.xxhash64("fingerprint"), num_parts))
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_parts - 1)))
        .filter((num_parts == 1) | (F.col("own") != F.col("other")))
        .withColumn(
            "tile", F.least("own", "other") * num_parts + F.greatest("own", "other")
        )
        .select("fingerprint", "bucket", "cell", "tile")
    )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("bucket")
        fingerprints = tile["fingerprint"].to_numpy()
        buckets = tile["bucket"].to_numpy()
        rows, roots = _spanning_edges(
            fingerprints, np.searchsorted(buckets, buckets, "right"), radius
        )
        return pa.table({"one": fingerprints[rows], "other": fingerprints[roots]})

    return tiled.groupBy("cell", "tile").applyInArrow(
        find_tile_edges, "one bigint, other bigint"
    )


def _key_masks(radius: int) -> list[int]:
    """Return signed bit masks such that any set of ``radius`` bits is disjoint from at least one mask."""
    num_ranges = radius + _RANGES_PER_KEY
    range_masks = [
        (1 << end) - (1 << start)
        for start, end in pairwise(
            BITS * i // num_ranges for i in range(num_ranges + 1)
        )
    ]
    return [
        int(np.uint64(sum(subset)).view(np.int64))
        for subset in combinations(range_masks, _RANGES_PER_KEY)
    ]


def _spanning_edges(
    fingerprints: np.ndarray, bucket_ends: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find spanning forest edges by comparing each row with the 64-row blocks that cover the rest of its bucket."""
    planes = to_bit_planes(fingerprints)
    forest = UnionFind(len(fingerprints))
    rows_to_probe = np.flatnonzero(bucket_ends > np.arange(1, len(fingerprints) + 1))
    for start in range(0, len(rows_to_probe), _PROBE_BATCH_SIZE):
        rows = rows_to_probe[start : start + _PROBE_BATCH_SIZE]
        first_block = (rows + 1) // _LANES
        block_counts = (bucket_ends[rows] - 1) // _LANES - first_block + 1
        probes = np.repeat(rows, block_counts)
        blocks = np.arange(len(probes)) + np.repeat(
            first_block + block_counts - np.cumsum(block_counts), block_counts
        )
        left, right = find_pairs_within_radius(
            planes, fingerprints[probes], blocks, radius
        )
        in_bounds = right < len(fingerprints)
        forest.unite(probes[left[in_bounds]], right[in_bounds])
    return forest.links()


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose into zero-padded words ``[bit, block]``, where lane ``i`` is that bit of fingerprint ``64 * block + i``."""
    bits = np.zeros((BITS, math.ceil(len(fingerprints) / _LANES) * _LANES), np.uint8)
    bits[:, : len(fingerprints)] = (fingerprints >> np.arange(BITS)[:, None]) & 1
    return np.packbits(bits, axis=1, bitorder="little").view("<u8")


def find_pairs_within_radius(
    planes: np.ndarray, probes: np.ndarray, blocks: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return probe and row indices for the rows of each probe's block within Hamming distance ``radius``.

    Each lane has a bit-sliced counter, stored as one word per counter bit and initialised to overflow
    when the distance exceeds the radius. A carry-save adder processes two planes at a time. A block is
    pruned once all its lanes have overflowed.
    """
    counter_bits = max(1, radius.bit_length())
    initial_count = 2**counter_bits - 1 - radius
    counters = np.zeros((counter_bits, len(probes)), np.uint64)
    counters[[bool(initial_count >> digit & 1) for digit in range(counter_bits)]] = (
        _ALL_LANES_MASK
    )
    within_radius = np.full(len(probes), _ALL_LANES_MASK)
    probe_indices = np.arange(len(probes))
    for bit in range(0, BITS, 2):
        diff_a, diff_b = (
            planes[i, blocks] ^ (-(probes >> i & 1)).view(np.uint64)
            for i in (bit, bit + 1)
        )
        parity = diff_a ^ diff_b
        carry = diff_a & diff_b | parity & counters[0]
        counters[0] ^= parity
        for digit in counters[1:]:
            digit ^= carry
            carry &= ~digit
        within_radius &= ~carry
        if (bit + 2) % _PLANES_PER_CHECK == 0:
            active = within_radius != 0
            probes, blocks, within_radius, probe_indices = (
                probes[active],
                blocks[active],
                within_radius[active],
                probe_indices[active],
            )
            counters = counters[:, active]
    hit, lane = np.nonzero(
        within_radius[:, None] >> np.arange(_LANES, dtype=np.uint64) & np.uint64(1)
    )
    return probe_indices[hit], blocks[hit] * _LANES + lane
