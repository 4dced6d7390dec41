"""Test the pipeline on a synthetic corpus with one case per stage. The insults are synthetic test data."""

import hashlib
from collections import Counter
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.building import (
    assert_extra_columns_preserved,
    with_extra_columns,
    random_text,
    records,
)
from tickloom.workspace import materialize

TOXIC, REWRAPPED, COPY, BLANK, MISSING = range(40, 45)
FOOTER = "Licensed to anyone who cares to read this far."


@pytest.fixture
def corpus(tmp_path):
    rng = Random(10)
    texts = [f"{random_text(rng, 400)}\n{FOOTER}" for _ in range(40)]
    texts += [
        "you stupid worthless idiot",
        texts[1].split("\n")[0].replace(" ", "\t"),
        texts[2],
        "",
        None,
    ]
    rows = [
        (doc_id, text, "en", f"source {doc_id % 3}", text and len(text) or None)
        for doc_id, text in enumerate(texts)
    ]
    rows += [rows[3], (None, random_text(rng, 400), None, None, None)]
    columns = "doc_id", "text", "lang", "source", "n_chars"
    pq.write_table(
        pa.table(list(zip(*rows, strict=True)), names=columns),
        tmp_path / "documents.parquet",
    )
    labels = {
        "doc_id": range(45),
        "toxic": [int(doc_id == TOXIC) for doc_id in range(45)],
    }
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
    return tmp_path


def test_each_stage_transforms_previous_stage_output(spark, corpus):
    docs = with_extra_columns(spark.read.parquet(f"{corpus}/documents.parquet"))
    outputs = {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, str(corpus)), name)
        outputs[name] = records(docs)
    id_counts = {
        name: Counter(row["doc_id"] for row in rows) for name, rows in outputs.items()
    }

    assert (
        id_counts["toxicity"]
        == id_counts["line_dedup"]
        == Counter([*range(40), REWRAPPED, COPY, BLANK, MISSING, 3, None])
    )
    assert [
        row["doc_id"] for row in outputs["line_dedup"] if FOOTER in (row["text"] or "")
    ] == [0]
    assert all(
        row["n_chars"] == len(row["text"])
        for row in outputs["line_dedup"]
        if row["doc_id"] != MISSING
    )
    assert id_counts["simhash_near_dedup"] == Counter([*range(40), COPY, None])
    source_counts = Counter(row["source"] for row in outputs["source_mixing"])
    assert source_counts == {"source 0": 24, "source 1": 10, "source 2": 5, None: 3}
    assert_extra_columns_preserved(outputs["source_mixing"])
    expected_digests = [
        hashlib.sha256(row["text"].encode()).hexdigest()
        for row in outputs["source_mixing"]
    ]
    assert [row["decoded_sha256"] for row in outputs["byte_bpe"]] == expected_digests


def test_empty_corpus_produces_no_tokens(spark, corpus):
    for file in corpus.glob("*.parquet"):
        pq.write_table(pq.read_table(file)[:0], file)
    tokens_df = corpus_pipeline.run_pipeline(spark, str(corpus))
    assert tokens_df.isEmpty() and "token_ids" in tokens_df.columns
