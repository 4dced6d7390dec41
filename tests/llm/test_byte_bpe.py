"""Test tree-reduction BPE against tiktoken and whole-string merging, and check lossless round trips."""

import hashlib
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.building import make_df
from tests.llm.building import (
    assert_extra_columns_preserved,
    with_extra_columns,
    make_documents_df,
    get_query_plan,
    records,
)
from tickloom.llm import byte_bpe, jobs
from tickloom.llm.byte_bpe import TreeCodec, Vocabulary

SINGLE_BYTE_TOKENS = [bytes([byte]) for byte in range(256)]


@pytest.fixture(scope="module")
def vocabulary():
    return jobs.load_vocabulary()


@pytest.fixture(scope="module")
def codec(vocabulary):
    return TreeCodec(vocabulary)


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding(
        "own",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


def ab_bytes_strategy(min_size, max_size):
    return st.text("ab", min_size=min_size, max_size=max_size).map(str.encode)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(ab_bytes_strategy(2, 5), unique=True, max_size=25),
    ab_bytes_strategy(1, 30),
    ab_bytes_strategy(1, 30),
    ab_bytes_strategy(1, 30),
)
def test_join_is_associative_and_matches_full_merge_for_any_ranks(
    tokens, left, middle, right
):
    ranks = {token: rank for rank, token in enumerate(SINGLE_BYTE_TOKENS + tokens)}
    codec = TreeCodec(Vocabulary(ranks))
    a, b, c = map(codec.reduce, (left, middle, right))
    assert (
        codec.join(codec.join(a, b), c)
        == codec.join(a, codec.join(b, c))
        == byte_bpe.merge_by_rank(left + middle + right, ranks)
    )


@settings(max_examples=300, deadline=None)
@given(
    st.text(
        st.sampled_from(" \n\t\x1c\x85\xa0'sd1½é<|>")
        | st.characters(exclude_categories=["Cs", "Cn"])
    )
)
def test_encoding_matches_tiktoken_and_round_trips(codec, library, text):
    assert codec.encode(text).tolist() == library.encode_ordinary(text)
    assert codec.decode(codec.encode(text)) == text.encode()


def test_long_pretokens_are_encoded_without_splitting(codec, library):
    for text in (
        "a" * 20_001,
        "=" * 9_999,
        " " * 5_001,
        "ab" * 7_001,
        "".join(Random(4).choices("thein語", k=30_000)),
    ):
        assert codec.encode(text).tolist() == library.encode_ordinary(text)


def test_vocabulary_requires_all_single_byte_tokens():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})


def test_round_trip_handles_edge_cases(spark, vocabulary):
    long_text = "Grüße <|endoftext|> 😀 " * 60_000
    docs = with_extra_columns(
        make_documents_df(spark, [long_text, long_text, "", None], [1, 1, 2, None]),
        "token_ids",
    )
    decoded_col = byte_bpe.decode_tokens(F.col("token_ids"), vocabulary).cast("string")
    rows = records(
        byte_bpe.encode(docs, vocabulary).withColumn("token_ids", decoded_col)
    )
    assert [row["token_ids"] for row in rows] == [long_text, long_text, "", ""]
    assert_extra_columns_preserved(rows)
    assert byte_bpe.encode(docs.limit(0), vocabulary).isEmpty()
    token_ids_df = make_df(
        spark, row=range(4), token_ids=[None, [-1], [64, None], [64]]
    )
    assert [
        row["text"] for row in records(token_ids_df.withColumn("text", decoded_col))
    ] == ["", None, None, "a"]


def test_round_trip_uses_one_python_worker_per_task(spark, vocabulary, capsys):
    tokenized_df = jobs.tokenize_with_checksums(
        make_documents_df(spark, ["Grüße 😀", "", None]), vocabulary
    )
    assert get_query_plan(tokenized_df, capsys).count("ArrowEvalPython") == 1
    for row in records(
        tokenized_df.withColumn(
            "apart", byte_bpe.compute_checksums(F.col("token_ids"), vocabulary)
        )
    ):
        assert row["apart"] == {
            name: row[name] for name in ("ids_sha256", "decoded_sha256")
        }


def test_job_encodes_once_and_checksums_match_tiktoken(
    spark, sample_dir, library, capsys
):
    texts = (
        pq.read_table(f"{sample_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    digests_df = jobs.token_digests(spark, sample_dir)
    for row, text in zip(records(digests_df), texts, strict=True):
        expected_ids = np.array(library.encode_ordinary(text), "<u4")
        assert list(row.values())[1:] == [
            len(expected_ids),
            *(
                hashlib.sha256(data).hexdigest()
                for data in (expected_ids, text.encode())
            ),
        ]
    plan = get_query_plan(digests_df, capsys)
    assert plan.count("coalesce(text") == 1 and "Exchange" not in plan
