"""Exact and near-duplicate line removal across a corpus, using only DataFrame operations.

1. Deduplicate identical lines, so a line that appears in every document costs a single row.
2. Compute a MinHash signature over each distinct line's character shingles and split it into LSH bands.
   Lines that match in a band share a bucket.
3. Verify the candidate pairs in each bucket with the exact Jaccard similarity.
4. Build connected components with union-find, and keep each component's first occurrence in the corpus.
"""

import string
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import evaluate_once
from tickloom.llm.columns import document_key, unique_column_name
from tickloom.llm.components import union_find, with_root
from tickloom.session import scoped_settings
from tickloom.workspace import ScratchTables

_HASHES_PER_BIN = 3
_VALUES_PER_ROUND = 2**32
_EMPTY_BIN = 2**62
_PARITY_COLUMNS = [f"parity_{word}" for word in range(32)]
_FOLDED_COLUMNS = [f"folded_{word}" for word in range(4)]
_PREFILTER_BITS = 22
# Prevents floating-point error from rejecting a similarity that is exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-14
# Fixed-width encodings, so a shingle can be extracted in constant time at any offset of a long line.
_BYTES_PER_CHAR = {"UTF-16BE": 2, "UTF-32": 4}

_SPARK_CONF = {
    # Each step is materialized, so its shuffle files can be removed without waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "100000",
    # The JVM does not JIT-compile larger methods, such as a whole join with its sketch comparison.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # The stored columns are hashes and distinct lines, which do not benefit from dictionary encoding.
    "parquet.enable.dictionary": "false",
}
# Lets tasks with very many small groups fit them into the aggregation's fast hash map. Every task pays to
# allocate that map, so these settings apply only to the steps that need them.
_HIGH_CARDINALITY_AGG_CONF = {
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "19",
    "spark.sql.codegen.aggregate.map.twolevel.partialOnly": "false",
}


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Lines are near-duplicates if the Jaccard similarity of their shingle sets is at least ``threshold``.
    A shingle is ``shingle_chars`` consecutive code points; a shorter line is a single shingle. Two lines with
    similarity s share a bucket with probability about 1 - (1 - s ** band_rows) ** bands: by default over 99%
    at 0.8. Large buckets are compared in blocks of about ``part_rows`` lines per side.
    """

    threshold: float = 0.8
    shingle_chars: int = 9
    bands: int = 10
    band_rows: int = 4
    part_rows: int = 256

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_chars, self.bands, self.band_rows, self.part_rows) < 1
        ):
            raise ValueError(
                "the threshold must be above 0 and at most 1, and all counts positive"
            )


def drop_duplicate_lines(
    docs: DataFrame,
    config: SimilarityConfig | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
    report: str | None = None,
) -> DataFrame:
    """Keep only the first line of each near-duplicate component, ordered by document id and then position.

    Lines are split on line feeds. Blank lines are treated as formatting and always kept. No rows are dropped:
    a document that loses all its lines gets an empty text, and null and empty texts are unchanged. Null ids
    sort last, and rows with the same id and text count as one document and get the same result. Other columns
    are preserved. If ``report`` is given, a column of that name lists the zero-based dropped line numbers.

    Lines and shingles are identified by 64-bit hashes, which collide for about one pair in 2 ** 64.
    """
    key_col = unique_column_name(docs, "key")
    dropped_col = unique_column_name(docs, "dropped")
    # The key hashes the whole text. In the same select as the explode, Spark would recompute it for every line.
    keyed = docs.withColumn(key_col, document_key(doc_id, text))
    lines = keyed.select(
        F.col(key_col).alias("key"),
        F.posexplode(F.split(text, "\n")).alias("number", "line"),
    )
    lines = lines.filter(F.ltrim("line", F.lit(string.whitespace)) != "").withColumn(
        "line_id", F.xxhash64("line")
    )
    with scoped_settings(docs.sparkSession, _SPARK_CONF), ScratchTables() as scratch:
        duplicates = scratch.keep(
            scratch.store(
                _find_duplicate_lines(lines, config or SimilarityConfig(), scratch),
                "repeated-lines",
            )
        )
    joined = keyed.join(
        duplicates.toDF(key_col, dropped_col).hint("shuffle_hash"), key_col, "left"
    )
    output_cols = {
        text: F.when(F.col(dropped_col).isNull(), F.col(text)).otherwise(
            _remove_lines(F.col(text), F.col(dropped_col))
        )
    }
    if report:
        output_cols[report] = F.coalesce(dropped_col, F.array())
    return joined.withColumns(output_cols).drop(
        *{key_col, dropped_col} - output_cols.keys()
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the lines at ``line_numbers`` from the text, in time linear in the number of lines."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(remaining, lambda i: lines[i]), "\n")

    return F.transform(F.array(F.split(text, "\n")), join_remaining_lines)[0]


def _find_duplicate_lines(
    lines: DataFrame, config: SimilarityConfig, scratch: ScratchTables
) -> DataFrame:
    """Return the ``key`` of each document with lines to drop, and the ``numbers`` of those lines."""
    signatures = with_lsh_buckets(lines, config, scratch)
    members = _bucket_members(signatures, scratch)
    lsh_candidate_ids = scratch.store(
        members.select("line_id").distinct(), "bucket-mates"
    )

    candidate_ids = lsh_candidate_ids.union(
        signatures.filter("copies > 1").select("line_id")
    )
    # Prefilter false positives form singleton components, so they are kept. Only LSH candidates need their text.
    occurrences = _apply_prefilter(lines, candidate_ids, "line_id").join(
        *_build_prefilter(lsh_candidate_ids, "line_id"), "left"
    )
    occurrences = occurrences.select(
        "key",
        "number",
        "line_id",
        F.when(F.col("mask").isNotNull(), F.col("line")).alias("line"),
    )
    occurrences = scratch.store(occurrences, "suspect-lines")
    scratch.release_all_but(members, lsh_candidate_ids, occurrences)

    position = F.struct("key", "number")
    first_seen = occurrences.groupBy("line_id").agg(
        F.min(position).alias("place"), F.first("line").alias("line")
    )
    first_seen = scratch.store(
        first_seen.join(
            lsh_candidate_ids.withColumn("is_mate", F.lit(True)), "line_id", "left"
        ),
        "first-lines",
    )
    lsh_candidates = first_seen.filter("is_mate")
    singletons = first_seen.filter("is_mate IS NULL")

    roots = _connected_components(
        members, lsh_candidates.select("line_id", "line"), config, scratch
    )
    representatives = (
        with_root(lsh_candidates, "line_id", roots, "component")
        .groupBy("component")
        .agg(F.min("place").alias("place"))
    )
    return _dropped_line_numbers(
        occurrences,
        representatives.select("place.*").union(singletons.select("place.*")),
    )


def _dropped_line_numbers(occurrences: DataFrame, retained: DataFrame) -> DataFrame:
    """Return the line ``numbers`` not retained for each ``key``. Grouping by document avoids skew from frequent lines."""
    combined = occurrences.select("key", "number").unionByName(
        retained.toDF("key", "kept"), allowMissingColumns=True
    )
    dropped_numbers = F.sort_array(
        F.array_except(F.collect_set("number"), F.collect_list("kept"))
    )
    return (
        combined.groupBy("key")
        .agg(dropped_numbers.alias("numbers"))
        .filter(F.size("numbers") > 0)
    )


def _bucket_members(signatures: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Return the members of each multi-line ``bucket``, with its ``size`` and its most frequent line as ``leader``."""
    entries = signatures.select(
        "line_id", "copies", F.explode_outer("buckets").alias("bucket")
    ).dropna()
    with scoped_settings(signatures.sparkSession, _HIGH_CARDINALITY_AGG_CONF):
        shared_buckets = scratch.store(
            entries.groupBy("bucket").count().filter("count > 1").drop("count"),
            "shared-buckets",
        )
    prefiltered = scratch.store(
        _apply_prefilter(entries, shared_buckets, "bucket"), "sieved-entries"
    )
    leader = F.max(F.struct("copies", "line_id"))
    leaders = (
        prefiltered.groupBy("bucket")
        .agg(F.count("*").alias("size"), leader.alias("leader"))
        .filter("size > 1")
    )
    members = prefiltered.drop("copies").join(
        scratch.store(leaders, "bucket-leaders"), "bucket"
    )
    return scratch.store(members, "bucket-members")


def _distinct_lines(lines: DataFrame) -> DataFrame:
    return lines.groupBy("line_id").agg(
        F.first("line").alias("line"), F.count("*").alias("copies")
    )


def _distinct_lines_by_ids(lines: DataFrame, line_ids: DataFrame) -> DataFrame:
    """Return the distinct lines whose ``line_id`` is in ``line_ids``. Deduplicating before the join avoids skew."""
    return _distinct_lines(_apply_prefilter(lines, line_ids, "line_id")).join(
        line_ids, "line_id", "left_semi"
    )


def _apply_prefilter(df: DataFrame, join_keys: DataFrame, hash_col: str) -> DataFrame:
    """Filter out most rows that cannot match ``join_keys``, so a later join does not shuffle them."""
    return df.join(*_build_prefilter(join_keys, hash_col), "left_semi")


def _build_prefilter(join_keys: DataFrame, hash_col: str) -> tuple[DataFrame, Column]:
    """Build a broadcast table and join condition that match each key exactly once, with few false positives.

    The table holds at most 2 ** 22 hash prefixes, each with a ``mask`` of the low six-bit values seen with it.
    """
    prefix = F.shiftrightunsigned(hash_col, 64 - _PREFILTER_BITS)
    bit = F.expr(f"shiftleft(1L, int({hash_col} & 63))")
    masks = join_keys.groupBy(prefix.alias("prefix")).agg(F.bit_or(bit).alias("mask"))
    return F.broadcast(masks), (prefix == F.col("prefix")) & (
        F.col("mask").bitwiseAND(bit) != 0
    )


def with_lsh_buckets(
    lines: DataFrame, config: SimilarityConfig, scratch: ScratchTables
) -> DataFrame:
    """Map each distinct ``line_id, line`` to ``line_id, copies, buckets``, with one LSH bucket or null per band.

    The first pass estimates a line's shingle count from its length. Repetitive lines have fewer distinct
    shingles and leave bands unfilled; only their signatures are recomputed, from exact shingle sets. In
    signatures, a character beyond 16 bits counts as two, which does not reduce shingle similarity.
    """
    shingles = _Shingles(
        F.col("chars"), _BYTES_PER_CHAR["UTF-16BE"], config.shingle_chars
    )
    all_shingles = (
        _explode_hash_rounds(
            _distinct_lines(lines).withColumn("chars", F.encode("line", "UTF-16BE")),
            shingles.count(),
            config,
        )
        .select("*", F.posexplode(shingles.starts()).alias("position", "start"))
        .withColumn("shingle", F.xxhash64(shingles.at(F.col("start"))))
    )
    with scoped_settings(lines.sparkSession, _HIGH_CARDINALITY_AGG_CONF):
        first_pass = scratch.store(
            _compute_signatures(all_shingles, config), "line-signatures"
        )

    is_underfilled = F.col("filled") < config.bands - config.bands // 5
    underfilled_ids = scratch.store(
        first_pass.filter(is_underfilled).select("line_id").hint("rebalance"),
        "unfilled-lines",
    )
    shingle_sets = _distinct_lines_by_ids(lines, underfilled_ids).withColumn(
        "set", F.array_distinct(_shingle_hashes("line", config, "UTF-16BE"))
    )
    exploded_set = F.posexplode_outer("set").alias("position", "shingle")
    distinct_shingles = _explode_hash_rounds(
        shingle_sets, F.size("set"), config
    ).select("*", exploded_set)
    second_pass = scratch.store(
        _compute_signatures(distinct_shingles, config), "repetitive-lines"
    )
    buckets = F.array(*(f"bucket_{band}" for band in range(config.bands)))
    return (
        first_pass.filter(~is_underfilled)
        .union(second_pass)
        .select("line_id", "copies", buckets.alias("buckets"))
    )


def _explode_hash_rounds(
    lines: DataFrame, shingle_count: Column, config: SimilarityConfig
) -> DataFrame:
    """Add the ``ceiling`` below which each bin expects three values, and a row per hash round (``turn``) up to it."""
    ceiling = F.ceil(
        _HASHES_PER_BIN
        * config.bands
        * config.band_rows
        * _VALUES_PER_ROUND
        / shingle_count
    )
    round_offsets = F.sequence(F.lit(0), "ceiling", F.lit(_VALUES_PER_ROUND))
    return lines.withColumn("ceiling", ceiling).withColumn(
        "turn", F.explode(round_offsets)
    )


def _compute_signatures(shingles: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute one bucket column per band, using fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017).

    One hash per shingle and round selects a bin and a value, and each bin keeps its minimum. Later rounds
    yield higher values and fill the bins of short lines. The 5% of bins left empty below the ceiling match
    between similar lines like any other bin. A band with two empty bins would group dissimilar lines, so it is null.
    The first shingle passes the filter even above the ceiling, without a bin, so lines with no low value keep a row.

    Groups cost more than min aggregates, so two bands share a group. Each value stores its bin's tag in its high
    bits. XOR with a tag makes that bin's values the smallest in the group, which avoids a conditional in each min.
    """
    round_offset, hashed, value, band, band_pair = map(
        F.col, ("turn", "hashed", "value", "band", "pair")
    )
    # Spark does not inline partition-dependent expressions into the filter below, so each shingle is extracted once.
    seeded = (
        F.col("shingle")
        .bitwiseXOR(round_offset)
        .bitwiseOR(F.spark_partition_id().bitwiseAND(0))
    )
    is_below_ceiling = value < F.col("ceiling")
    value_bits = (
        _HASHES_PER_BIN * config.bands * config.band_rows * _VALUES_PER_ROUND
    ).bit_length()

    def hash_to_index(count: int, shift: int) -> Column:
        return F.shiftright(
            F.shiftright(hashed, shift).bitwiseAND(2**16 - 1) * count, 16
        )

    tags = range(2 * config.band_rows)
    bin_tag = F.shiftleft(hash_to_index(config.band_rows, 0), 1).bitwiseOR(
        band.bitwiseAND(1)
    )
    tagged = F.when(
        is_below_ceiling, F.shiftleft(bin_tag, value_bits).bitwiseOR(value)
    ).otherwise(_EMPTY_BIN)

    def hash_band(side: int) -> Column:
        min_hashes = [F.col(f"least_{tag}") for tag in tags[side::2]]
        empty_count = sum(
            (min_hash >= 2**value_bits).cast("int") for min_hash in min_hashes
        )
        band_values = (
            F.when(min_hash < 2**value_bits, min_hash) for min_hash in min_hashes
        )
        return F.when(
            empty_count < min(2, config.band_rows),
            F.xxhash64(2 * band_pair + side, *band_values),
        )

    buckets = [
        F.min(F.when(band_pair == i // 2, F.col(f"side_{i % 2}")))
        for i in range(config.bands)
    ]
    filled_count = F.count("side_0") + F.count("side_1")
    return (
        shingles.select(
            "line_id",
            "copies",
            "ceiling",
            "turn",
            "position",
            F.xxhash64(seeded).alias("hashed"),
        )
        .withColumn("value", round_offset.bitwiseOR(F.shiftrightunsigned(hashed, 32)))
        .filter(is_below_ceiling | (F.col("position") == 0))
        .withColumn("band", hash_to_index(config.bands, 16))
        .select(
            "line_id",
            "copies",
            F.shiftright(band, 1).alias("pair"),
            tagged.alias("tagged"),
        )
        .groupBy("line_id", "copies", "pair")
        .agg(
            *(
                F.min(F.col("tagged").bitwiseXOR(tag << value_bits)).alias(
                    f"least_{tag}"
                )
                for tag in tags
            )
        )
        .withColumns({f"side_{side}": hash_band(side) for side in range(2)})
        .groupBy("line_id", "copies")
        .agg(
            *(bucket.alias(f"bucket_{i}") for i, bucket in enumerate(buckets)),
            filled_count.alias("filled"),
        )
    )


def _connected_components(
    members: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
    scratch: ScratchTables,
) -> DataFrame:
    """Find the same components as verifying all pairs in each bucket, with far fewer comparisons.

    The first pass resolves two-line buckets. A line in larger buckets is compared with the most frequent line
    it shares a bucket with, which is usually the original and connects most of the bucket. The second pass
    compares lines still outside the leader's component with the bucket's lines from other components.
    """
    non_leaders = members.filter("line_id != leader.line_id")
    pair_leader_id = F.when(F.col("size") == 2, F.col("leader.line_id"))
    leader_pairs = non_leaders.groupBy("line_id", pair_leader_id).agg(
        F.max("leader")["line_id"].alias("other_id")
    )
    roots = union_find(
        _verify_pairs(
            leader_pairs.select("line_id", "other_id").distinct(), texts, config
        )
    )

    labeled = with_root(members.filter("size > 2"), "line_id", roots, "component")
    labeled = with_root(
        labeled.withColumn("leader", F.col("leader.line_id")),
        "leader",
        roots,
        "leading",
    )
    labeled = labeled.select(
        "bucket",
        "size",
        "line_id",
        "component",
        F.expr("component != leading").alias("outside"),
    )
    labeled = scratch.store(labeled, "placed-members")
    unresolved_buckets = (
        labeled.filter("outside").groupBy("bucket").agg(F.count("*").alias("outsiders"))
    )
    unresolved_members = scratch.store(
        labeled.join(scratch.store(unresolved_buckets, "unsettled-buckets"), "bucket"),
        "unsettled-members",
    )
    unresolved_texts = texts.join(unresolved_members, "line_id", "left_semi")
    with scoped_settings(texts.sparkSession, _HIGH_CARDINALITY_AGG_CONF):
        sketches = scratch.store(
            _parity_sketches(unresolved_texts, config), "line-sketches"
        )
    pairs = _candidate_pairs(unresolved_members.join(sketches, "line_id"), config)
    return union_find(roots.union(_verify_pairs(pairs, texts, config)))


def _parity_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each line's count of distinct ``shingles`` and a parity sketch in which each shingle flips one bit.

    Shared shingles cancel out, so the Hamming distance is a lower bound on the number of differing shingles.
    """
    parity_words = (
        F.expr(f"bit_xor(if(word = {word}, bits, 0))").alias(name)
        for word, name in enumerate(_PARITY_COLUMNS)
    )
    # The sets are never empty. explode_outer only stops Spark from recomputing each set for an emptiness check.
    return (
        texts.select(
            "line_id", F.array_distinct(_shingle_hashes("line", config)).alias("hashes")
        )
        .select("line_id", F.explode_outer("hashes").alias("hashed"))
        .groupBy(
            "line_id",
            F.shiftright("hashed", 6)
            .bitwiseAND(len(_PARITY_COLUMNS) - 1)
            .alias("word"),
        )
        .agg(
            F.count("*").alias("shingles"),
            F.bit_xor(F.expr("shiftleft(1L, int(hashed & 63))")).alias("bits"),
        )
        .groupBy("line_id")
        .agg(F.sum("shingles").alias("shingles"), *parity_words)
    )


def _candidate_pairs(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Pair lines outside the leader's component with same-bucket lines of other components, pruning by sketch.

    XOR-folding gives a shorter sketch that rules out most dissimilar pairs before the full sketch is read.
    """
    # Parity words are never null, but stored tables lose that information and Spark would null-check them for every pair.
    parity_words = [F.coalesce(name, F.lit(0)) for name in _PARITY_COLUMNS]
    folded_sketch = {
        name: reduce(
            lambda acc, x: acc.bitwiseXOR(x), parity_words[i :: len(_FOLDED_COLUMNS)]
        )
        for i, name in enumerate(_FOLDED_COLUMNS)
    }
    full_sketch = F.struct(
        *(
            word.alias(name)
            for word, name in zip(parity_words, _PARITY_COLUMNS, strict=True)
        )
    )
    members = members.withColumns({**folded_sketch, "whole": full_sketch})

    def salt_join_side(
        df: DataFrame, count_col: str, other_count_col: str, alias: str
    ) -> DataFrame:
        num_parts, other_num_parts = (
            F.ceil(F.col(name) / config.part_rows)
            for name in (count_col, other_count_col)
        )
        return df.select(
            "bucket",
            F.pmod("line_id", num_parts).alias(f"{count_col}_part"),
            F.explode(F.sequence(F.lit(0), other_num_parts - 1)).alias(
                f"{other_count_col}_part"
            ),
            *("line_id", "component", "outside", "shingles", "whole", *_FOLDED_COLUMNS),
        ).alias(alias)

    def hamming_distance(names: list[str]) -> Column:
        # Sum as doubles to avoid overflow checks.
        return sum(
            F.bit_count(F.expr(f"a.{name} ^ b.{name}")).cast("double") for name in names
        )

    left = salt_join_side(members.filter("outside"), "outsiders", "size", "a")
    right = salt_join_side(members, "size", "outsiders", "b")
    size_a = F.col("a.shingles").cast("double")
    size_b = F.col("b.shingles").cast("double")
    max_distance = (size_a + size_b) * (
        (1 - config.threshold) / (1 + config.threshold) + _ROUNDING_TOLERANCE
    )
    folded_distance = hamming_distance(_FOLDED_COLUMNS)
    full_distance = hamming_distance([f"whole.{name}" for name in _PARITY_COLUMNS])
    return (
        left.join(right, ["bucket", "outsiders_part", "size_part"])
        .filter(
            "a.component != b.component AND (NOT b.outside OR a.line_id < b.line_id)"
        )
        .filter(
            (F.abs(size_a - size_b) <= max_distance)
            & (folded_distance <= max_distance)
            & (full_distance <= max_distance)
        )
        .select(F.least("a.line_id", "b.line_id"), F.greatest("a.line_id", "b.line_id"))
        .toDF("line_id", "other_id")
        .distinct()
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the ``line_id, other_id`` pairs whose exact Jaccard similarity meets the threshold."""
    union_size = F.size(F.array_union("line", "other"))

    def meets_threshold(total_size: Column) -> Column:
        return total_size >= union_size * (1 + config.threshold - _ROUNDING_TOLERANCE)

    # Array lengths are upper bounds on set sizes, which rejects most dissimilar pairs before counting distinct values.
    is_similar = meets_threshold(F.size("line") + F.size("other")) & meets_threshold(
        F.size(F.array_distinct("line")) + F.size(F.array_distinct("other"))
    )
    return (
        pairs.join(texts, "line_id")
        .join(texts.toDF("other_id", "other"), "other_id")
        .withColumns(
            {name: _shingle_hashes(name, config) for name in ("line", "other")}
        )
        .select("line_id", "other_id", is_similar.alias("alike"))
        .withColumn("alike", evaluate_once(F.col("alike")))
        .filter("alike")
        .drop("alike")
    )


class _Shingles(NamedTuple):
    """Column expressions for the shingles of an encoded line. Every line has at least one shingle."""

    chars: Column
    char_bytes: int
    length: int

    def count(self) -> Column:
        return F.greatest(
            F.lit(1),
            (F.length(self.chars) / self.char_bytes).cast("int") - (self.length - 1),
        )

    def starts(self) -> Column:
        return F.sequence(
            F.lit(1), self.char_bytes * self.count(), F.lit(self.char_bytes)
        )

    def at(self, start: Column) -> Column:
        return F.substring(self.chars, start, self.char_bytes * self.length)


def _shingle_hashes(
    line_col: str, config: SimilarityConfig, encoding: str = "UTF-32"
) -> Column:
    def hash_shingles(chars: Column) -> Column:
        shingles = _Shingles(chars, _BYTES_PER_CHAR[encoding], config.shingle_chars)
        return F.transform(
            shingles.starts(), lambda start: F.xxhash64(shingles.at(start))
        )

    return F.transform(F.array(F.encode(line_col, encoding)), hash_shingles)[0]
