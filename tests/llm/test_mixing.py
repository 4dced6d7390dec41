"""Test source mixing against hand-computed targets and a sort-based reference sample of each source."""

import math
from collections import Counter
from fractions import Fraction
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.building import make_df
from tests.llm.building import (
    assert_extra_columns_preserved,
    with_extra_columns,
    get_query_plan,
    records,
)
from tickloom.llm import jobs, mixing
from tickloom.llm.mixing import MixConfig


def make_corpus_df(spark, sizes_by_source):
    rows = [
        (source, "w " * size)
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ]
    sources, texts = zip(*rows, strict=True)
    return make_df(spark, doc_id=range(len(rows)), text=texts, source=sources)


def test_excess_from_capped_sources_is_redistributed_iteratively():
    targets = mixing.allocate_targets(
        {"a": 10, "b": 90, "c": 900}, {"a": 6, "b": 2, "c": 2}, Fraction(1000), 3
    )
    assert targets == {"a": 30, "b": 270, "c": 700}
    assert mixing.allocate_targets({"a": 10, "b": 90}, {"a": 1}, Fraction(100), 3) == {
        "a": 30,
        "b": 0,
    }


def test_weights_cycle_over_sources_in_code_point_order_with_nulls_last(spark):
    sources = ["B", "a", "\uff5e", "😀", None]
    rows = records(
        mixing.allocate_copies(
            make_corpus_df(spark, {source: [1] * 30 for source in reversed(sources)}),
            jobs.MIX_CONFIG,
        )
    )
    expected = dict(zip(sources, [50, 20, 10, 50, 20], strict=True))
    assert {row["source"]: row["target"] for row in rows} == expected
    assert (
        Counter(row["source"] for row in rows for _ in range(row["copies"])) == expected
    )


def test_pareto_sampling_selects_prefix_closest_to_target(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_RANK_BINS", 2)
    rng = Random(3)
    docs = make_corpus_df(spark, {"only": [rng.randint(1, 60) for _ in range(400)]})
    docs = docs.withColumn("quality", F.pow(4, F.col("doc_id") % 3))
    allocated_df = mixing.allocate_copies(
        docs, MixConfig({"only": 1}, volume=1.5, priority=F.col("quality"))
    )
    result_pdf = allocated_df.withColumn(
        "hash", F.xxhash64(F.lit(0), "doc_id", "size")
    ).toPandas()
    sizes = result_pdf["size"]
    uniform_draws = result_pdf["hash"].to_numpy().view(np.uint64) / 2**64
    always_included = result_pdf["quality"] == 16
    remainder = sizes.sum() / 2
    scale = (remainder - sizes[always_included].sum()) / (
        result_pdf["quality"] * sizes
    )[~always_included].sum()
    inclusion_probs = np.minimum(1, scale * result_pdf["quality"])
    pareto_order = np.argsort(
        uniform_draws / (1 - uniform_draws) * (1 - inclusion_probs) / inclusion_probs
    ).to_numpy()
    sampled_indices = pareto_order[
        : np.abs(sizes[pareto_order].cumsum() - remainder).argmin() + 1
    ]
    assert result_pdf["copies"].tolist() == [
        1 + (i in sampled_indices) for i in result_pdf.index
    ]
    low, middle, high = result_pdf.groupby("quality")["copies"].mean()
    assert 1 < low < middle < high == 2


def test_mixes_edge_case_rows_without_shuffling_text(spark, capsys):
    texts = ["w\x0bw\xa0w", "w " * 300_000, "w " * 300_000, None, "", " \t\r\n", "w"]
    docs = with_extra_columns(
        make_df(
            spark,
            doc_id=[0, 1, 1, 2, 3, 4, None],
            text=texts,
            source=["a", "b", "b", "b", "c", "c", None],
        ),
        "size",
    )
    allocations = records(mixing.allocate_copies(docs, jobs.MIX_CONFIG))
    assert [(row["size"], row["copies"]) for row in allocations] == [
        (2, 3),
        *[(300_000, 1)] * 2,
        *[(0, 0)] * 3,
        (1, 3),
    ]
    assert_extra_columns_preserved(allocations)
    mixed_df = mixing.mix(docs, jobs.MIX_CONFIG)
    assert records(mixed_df) == [
        row
        for row, allocation in zip(records(docs), allocations)
        for _ in range(allocation["copies"])
    ]
    assert "hashpartitioning" not in get_query_plan(mixed_df, capsys)
    assert mixing.mix(docs.limit(0), jobs.MIX_CONFIG).isEmpty()


def test_rejects_too_many_sources_before_broadcast(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_STRATA", 2)
    with pytest.raises(ValueError, match="group the sources"):
        mixing.allocate_copies(
            make_corpus_df(spark, {"a": [1], "b": [1], "c": [1]}), jobs.MIX_CONFIG
        )


def test_job_meets_targets_within_half_a_document_regardless_of_partitioning(
    spark, sample_dir
):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    repartitioned_pdf = (
        mixing.allocate_copies(docs.repartition(7), jobs.MIX_CONFIG)
        .select("doc_id", "source", "copies")
        .toPandas()
    )
    result_pdf = jobs.source_mix(spark, sample_dir).toPandas().merge(repartitioned_pdf)
    assert len(result_pdf) == docs.count() and result_pdf["copies"].max() <= 3
    for _, source_pdf in result_pdf.groupby("source"):
        assert (
            abs(source_pdf["taken"].sum() - source_pdf["target"].max())
            <= source_pdf["size"].max() / 2
        )
    assert math.isclose(
        result_pdf.groupby("source")["target"].max().sum(), result_pdf["size"].sum()
    )
