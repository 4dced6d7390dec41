"""Test fuzzy line deduplication against all-pairs comparison, and LSH banding against a reference implementation."""

import re
from random import Random

import pytest
from xxhash import xxh64_intdigest

from tests.building import make_df
from tests.llm.building import (
    assert_extra_columns_preserved,
    with_extra_columns,
    brute_force_components,
    make_documents_df,
    random_text,
    get_query_plan,
    records,
)
from tickloom.llm import jobs, line_dedup
from tickloom.llm.line_dedup import SimilarityConfig
from tickloom.workspace import ScratchTables


def shingles(line, length=SimilarityConfig.shingle_chars):
    return {
        line[start : start + length] for start in range(max(1, len(line) - length + 1))
    }


def reference_deduplicate(texts):
    doc_lines = [
        (doc_id, line) for doc_id, text in enumerate(texts) for line in text.split("\n")
    ]
    shingle_sets = [shingles(line) for _, line in doc_lines]
    roots = brute_force_components(
        len(doc_lines),
        lambda i, j: 5 * len(shingle_sets[i] & shingle_sets[j])
        >= 4 * len(shingle_sets[i] | shingle_sets[j]),
    )
    deduped_lines = [
        doc_line
        for i, doc_line in enumerate(doc_lines)
        if roots[i] == i or not doc_line[1].strip()
    ]
    return [
        "\n".join(line for line_doc_id, line in deduped_lines if line_doc_id == doc_id)
        for doc_id in range(len(texts))
    ]


def random_ideographs(rng, length):
    return "".join(chr(rng.randrange(0x20000, 0x2A000)) for _ in range(length))


def test_dedup_matches_brute_force_on_variants_chains_and_threshold_cases(spark):
    rng = Random(7)
    base_words = random_text(rng, 40).split()
    chain_text = random_ideographs(rng, 400)
    lines = [chain_text[start : start + 150] for start in range(0, 200, 12)] + [
        "ok",
        "ok",
        "OK",
        "",
        "",
        " \t",
        " \t",
    ]
    for _ in range(120):
        changed_indices = set(rng.sample(range(40), rng.randint(0, 4)))
        lines.append(
            " ".join(
                word.upper() if i in changed_indices else word
                for i, word in enumerate(base_words)
            )
        )
    for length in (48, 47):
        lines += [boundary_line := random_ideographs(rng, 58), boundary_line[:length]]
    lines += ["=" * 80, "=" * 80, "=" * 5000, "ha " * 40, "ha " * 900]
    lines += [random_text(rng, 12) for _ in range(40)]
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 4]) for start in range(0, len(lines), 4)]
    rows = records(
        line_dedup.drop_duplicate_lines(
            make_documents_df(spark, texts), SimilarityConfig(bands=24, part_rows=16)
        )
    )
    assert [row["text"] for row in rows] == reference_deduplicate(texts)


def test_lines_at_threshold_share_bucket_regardless_of_length_or_repetition(spark):
    rng, lines = Random(8), []
    for num_shingles in [5, 20, 100, 1000] * 150:
        lines += [
            line := random_ideographs(rng, num_shingles + 8),
            line[: num_shingles * 4 // 5 + 8],
        ]
    for repeats in [2, 3, 10, 100] * 25:
        lines += [(line := random_ideographs(rng, 30)) * repeats, line * (repeats + 5)]
    lines_df = make_df(spark, line_id=range(len(lines)), line=lines)
    line_buckets_df = line_dedup.with_lsh_buckets(
        lines_df, SimilarityConfig(), ScratchTables()
    ).selectExpr("line_id", "explode(buckets) AS bucket")
    buckets = (
        line_buckets_df.dropna()
        .toPandas()
        .groupby("bucket")["line_id"]
        .agg(["min", "max"])
    )
    assert (buckets["min"] // 2 == buckets["max"] // 2).all()
    assert buckets.query("min != max")["min"].nunique() >= 0.985 * len(lines) / 2


def reference_buckets(line, bands, band_rows):
    def hash_longs(*numbers):
        seed = 42
        for number in numbers:
            seed = xxh64_intdigest(number.to_bytes(8, "little"), seed)
        return seed

    hashes = [
        xxh64_intdigest(shingle.encode("utf-16-be"), 42) for shingle in shingles(line)
    ]
    cutoff = -(-3 * bands * band_rows * 2**32 // len(hashes))
    min_hashes = [{} for _ in range(bands)]
    for round_offset in range(0, cutoff, 2**32):
        for round_hash in (
            hash_longs(shingle_hash ^ round_offset) for shingle_hash in hashes
        ):
            band, row = (
                round_hash >> 16
            ) % 2**16 * bands >> 16, round_hash % 2**16 * band_rows >> 16
            if (value := round_offset + (round_hash >> 32)) < min_hashes[band].get(
                row, cutoff
            ):
                min_hashes[band][row] = value
    return [
        (
            hash_longs(band, *(minima[row] for row in sorted(minima)))
            if len(minima) >= band_rows - 1
            else None
        )
        for band, minima in enumerate(min_hashes)
    ]


@pytest.mark.parametrize(("bands", "band_rows"), [(10, 4), (5, 3)])
def test_grouped_bands_keep_independent_min_hashes(spark, bands, band_rows):
    rng = Random(10)
    lines = [random_text(rng, num_words) for num_words in [1, 3, 20, 200] * 20]
    lines_df = make_df(spark, line_id=range(len(lines)), line=lines)
    rows = records(
        line_dedup.with_lsh_buckets(
            lines_df,
            SimilarityConfig(bands=bands, band_rows=band_rows),
            ScratchTables(),
        )
    )
    unsigned_buckets = [
        [bucket and bucket % 2**64 for bucket in row["buckets"]] for row in rows
    ]
    assert unsigned_buckets == [
        reference_buckets(line, bands, band_rows) for line in lines
    ]


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(400_000).selectExpr(
        "id < 200000 AS wanted", "xxhash64(id) AS line_id"
    )
    pass_counts = dict(
        line_dedup._apply_prefilter(df, df.where("wanted"), "line_id")
        .groupBy("wanted")
        .count()
        .collect()
    )
    assert pass_counts[True] == 200_000
    assert pass_counts[False] < 400


def test_preserves_all_rows_and_columns_for_edge_cases(spark):
    long_line = random_text(Random(9), 60_000)
    repeated_lines = "\n".join(["again"] * 50_000)
    texts = [
        f"{long_line}\n{repeated_lines}",
        f"{long_line}\n{repeated_lines}",
        f"{long_line}!",
        None,
        "",
        "again\n\nnew",
    ]
    docs = with_extra_columns(
        make_documents_df(spark, texts, [1, 1, 2, 3, 4, None]), "number", "line_id"
    )
    rows = records(line_dedup.drop_duplicate_lines(docs, report="gone"))
    assert [row["text"] for row in rows] == [
        f"{long_line}\nagain",
        f"{long_line}\nagain",
        "",
        None,
        "",
        "\nnew",
    ]
    assert [row["gone"] for row in rows] == [list(range(2, 50_001))] * 2 + [
        [0],
        [],
        [],
        [0],
    ]
    assert list(rows[0]) == [*docs.columns, "gone"]
    assert_extra_columns_preserved(rows)
    assert line_dedup.drop_duplicate_lines(docs.limit(0)).isEmpty()


def test_job_removes_duplicate_lines_without_python_udfs(
    spark, sample_dir, monkeypatch, capsys
):
    plans, original_store = [], ScratchTables.store
    monkeypatch.setattr(
        ScratchTables,
        "store",
        lambda self, df, label: plans.append(get_query_plan(df, capsys))
        or original_store(self, df, label),
    )
    result_df = jobs.unrepeated_lines(spark, sample_dir)
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop",
        "".join([*plans, get_query_plan(result_df, capsys)]),
    )
    assert not re.search(
        r"posexplode\(split\(text[^)]*\)\), \[[^\]]*text#", "".join(plans)
    ), "lines carry their text"
    input_rows = records(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    output_rows = records(result_df)
    lines = [line for row in output_rows for line in row["text"].split("\n") if line]
    assert len(lines) == len(set(lines))
    for input_row, output_row in zip(input_rows, output_rows, strict=True):
        assert output_row["text"] == "\n".join(
            line
            for i, line in enumerate(input_row["text"].split("\n"))
            if i not in output_row["dropped_lines"]
        )
