"""Test the secret scanner against reference regexes and held-out findings. All credentials are synthetic."""

import hashlib
import re
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.building import (
    assert_extra_columns_preserved,
    with_extra_columns,
    make_documents_df,
    records,
)
from tickloom.llm import jobs, secret_scan
from tickloom.llm.char_network import CharNetwork, Excerpt
from tickloom.llm.starters.findings import generate_labelled_findings

PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def base_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return secret_scan.train(generate_labelled_findings(spark))


def scan_spans(spark, model, texts):
    rows = records(secret_scan.scan_secrets(make_documents_df(spark, texts), model))
    return [
        [(span["kind"], span["start"], span["end"]) for span in row["findings"]]
        for row in rows
    ]


def test_base_spans_match_reference_regexes(spark, model):
    rng = Random(1)
    parts = [
        "token",
        "Api_Key",
        "ſecret",
        "secret=",
        " = ",
        ":",
        '"',
        "AKIA",
        "ABCD1234",
        "0123456789ab",
        "😀",
        "\n",
        "x",
    ]
    texts = ["".join(rng.choices(parts, k=60)) for _ in range(300)] + [
        "secret=token = abcdefg"
    ]
    expected = list(map(base_spans, texts))
    assert {span[0] for spans in expected for span in spans} == set(PATTERNS)
    assert [
        [span for span in spans if span[0] in PATTERNS]
        for spans in scan_spans(spark, model, texts)
    ] == expected


def test_network_detects_secrets_missed_by_regexes(spark, model):
    secrets = {
        "Née: use {} to push.": "ghp_x9Qm2LrT7vBn4KpZs8WdYc3HfJ6gEa1UoN5i",
        'then set db_pass = "{}" and restart': "x7#Kq9$mZ2pL",
        "Authorization: Bearer {}": "Zm9vQmFy3kL9xQ2pV7sT1nB8cR4yH6jD" * 5,
    }
    texts = [template.format(secret) for template, secret in secrets.items()]
    detected = [
        [text[start:end] for _, start, end in spans]
        for text, spans in zip(texts, scan_spans(spark, model, texts))
    ]
    assert detected == [[secret] for secret in secrets.values()]


def test_benign_lookalikes_are_not_flagged(spark, model):
    texts = [
        "The order 123e4567-e89b-12d3-a456-426614174000 has shipped.",
        "Parcel number 5927243074273351 is on its way.",
        "author: Montgomery wrote it, see https://docs.example.com/guide/2024 for more",
        "It lies in /var/reports/summary_12.html since version=10.24.133",
    ]
    assert scan_spans(spark, model, texts) == [[]] * len(texts)


def test_model_meets_target_recall_and_is_calibrated_on_held_out_findings(spark, model):
    rows = generate_labelled_findings(spark, 3000, seed=9).collect()
    probs = model.probabilities([Excerpt(*row[:3]) for row in rows])
    labels = np.array([row.secret for row in rows])
    assert np.mean(probs[labels] >= max(model.thresholds.values())) >= 0.98
    assert np.mean(probs[~labels] >= min(model.thresholds.values())) <= 0.02
    assert abs(probs.mean() - labels.mean()) < 0.01


def test_recall_threshold_limits_false_negative_rate():
    probs = np.arange(1, 100) / 1000
    assert secret_scan.recall_threshold(probs, 0.75) == 0.025
    assert secret_scan.recall_threshold(probs[:3], 0.9) == 0
    assert secret_scan.recall_threshold(probs + 0.9, 0.75) == 0.5


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = [
        array.astype(float)
        for array in vars(
            CharNetwork.fit([Excerpt("", "a", "")], np.ones(1), 0)
        ).values()
    ]
    network = CharNetwork(*weights)
    windows = rng.integers(128, size=(4, 80))
    labels = np.array([0, 1, 1, 0])

    def loss(array, delta):
        array += delta
        logits = network.forward(windows)[0]
        array -= delta
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for array, gradient in zip(
        weights, network.gradients(windows, labels), strict=True
    ):
        delta = 1e-7 * rng.normal(size=array.shape)
        assert loss(array, delta) - loss(array, -delta) == pytest.approx(
            2 * np.sum(gradient * delta), rel=1e-4
        )


def test_scan_handles_edge_case_inputs_without_truncation(spark, model):
    long_text = "plain wörds " * 200_000 + "token=abcdef"
    docs = with_extra_columns(
        make_documents_df(spark, [long_text, long_text, "", None], [1, 1, 2, None]),
        "findings",
    )
    rows = records(secret_scan.scan_secrets(docs, model))
    assert [[span["end"] for span in row["findings"]] for row in rows] == [
        [len(long_text)],
        [len(long_text)],
        [],
        [],
    ]
    assert_extra_columns_preserved(rows)
    assert scan_spans(spark, model, []) == []
    assert scan_spans(spark, model, ["a" * 100_000 + " 1"]) == [[("hex", 0, 100_000)]]


def test_job_counts_and_hashes_base_spans(spark, sample_dir):
    texts = (
        pq.read_table(f"{sample_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    for row, text in zip(
        records(jobs.secret_findings(spark, sample_dir)), texts, strict=True
    ):
        spans = [":".join(map(str, span)) for span in base_spans(text)]
        assert (
            row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        )
        assert row["n_assign"] + row["n_access"] + row["n_hex"] == len(spans)
        assert set(spans) <= set(row["spans"].split(","))
