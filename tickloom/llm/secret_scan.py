"""Detect credentials in text, using regexes for well-known formats and a character-level network for the rest."""

import math
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickloom.llm.char_network import AFTER_CHARS, BEFORE_CHARS, CharNetwork, Excerpt
from tickloom.llm.columns import null_to_empty, sliced_udf
from tickloom.llm.learning import bounded_sample, fit_logistic, sigmoid

FINDINGS_SCHEMA = (
    "array<struct<kind: string, start: bigint, end: bigint, probability: double>>"
)
_FINDINGS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "probability": pa.float64(),
        }
    )
)
_CANDIDATE_BATCH_SIZE = 4096


class _Pattern(NamedTuple):
    """A regex whose ``group`` must capture at least ``min_chars`` characters. ``hint`` is a cheap prefilter regex."""

    kind: str
    expression: str
    min_chars: int
    hint: str
    group: int = 0


# Matches of these patterns are always reported.
_BASE_PATTERNS = (
    _Pattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
        "[:=]",
        2,
    ),
    _Pattern("access", r"AKIA[A-Z0-9]+", 20, "AKIA"),
    _Pattern("hex", r"[0-9a-f]{24,}", 24, "[0-9a-f]{24}"),
)
# Candidates for the network to classify: assigned values, and long tokens that are not plain words.
_CANDIDATE_PATTERNS = (
    _Pattern(
        "value", r"""[:=] *["']?([^\s"',;:=<>()@]*[^\s"',;:=<>()@.])""", 6, "[:=]", 1
    ),
    _Pattern(
        "token",
        r"(?<![\w+/.-])(?=[\w+/.-]*?(?:\d|[a-z][A-Z]))[\w+/.-]*[\w+/-]=*",
        16,
        "[0-9]|[a-z][A-Z]",
    ),
)
BASE_KINDS = tuple(pattern.kind for pattern in _BASE_PATTERNS)
_ASSIGNMENT_PREFIX = re.compile(r"""[:=] *["']?$""")


class _Span(NamedTuple):
    kind: str
    start: int
    end: int
    probability: float = 0.0


@dataclass(frozen=True)
class SecretModel:
    """A trained network, the slope and offset that calibrate its logits, and a threshold per candidate kind."""

    network: CharNetwork
    calibration: np.ndarray
    thresholds: Mapping[str, float]

    def probabilities(self, excerpts: Sequence[Excerpt]) -> np.ndarray:
        """Return each excerpt's calibrated probability of being a secret."""
        slope, offset = self.calibration
        return sigmoid(slope * self.network.logits(excerpts) + offset)


def train(
    findings: DataFrame,
    recall: float = 0.98,
    max_examples: int = 50_000,
    steps: int = 400,
) -> SecretModel:
    """Train on up to ``max_examples`` labeled findings with columns ``before, value, after`` and boolean ``secret``.

    Rows with nulls are ignored. The data is split into 60% for training the network, 20% for calibration
    (Platt, 1999) and 20% for threshold selection. Each threshold is the highest that still detects a new
    secret of its kind with probability ``recall``, capped at 0.5.
    """
    rows = bounded_sample(
        findings.select("before", "value", "after", "secret"), max_examples
    ).collect()
    excerpts = [Excerpt(*row[:3]) for row in rows]
    labels = np.array([row.secret for row in rows], dtype=bool)
    train_end = len(rows) * 3 // 5
    calibration_end = len(rows) * 4 // 5
    if labels[:train_end].all() or not labels[:train_end].any():
        raise ValueError("training needs both secrets and harmless findings")
    network = CharNetwork.fit(excerpts[:train_end], labels[:train_end], steps)

    logits = network.logits(excerpts[train_end:calibration_end])
    calibration_labels = labels[train_end:calibration_end]
    smoothed_labels = np.where(
        calibration_labels,
        1 - 1 / (calibration_labels.sum() + 2),
        1 / ((~calibration_labels).sum() + 2),
    )
    calibration = fit_logistic(
        np.column_stack([logits, np.ones_like(logits)]),
        smoothed_labels,
        0.01,
        np.array([1.0, 0.0]),
    )

    positives = [
        excerpt
        for excerpt, label in zip(
            excerpts[calibration_end:], labels[calibration_end:], strict=True
        )
        if label
    ]
    scores = SecretModel(network, calibration, {}).probabilities(positives)
    is_assignment = np.array(
        [bool(_ASSIGNMENT_PREFIX.search(excerpt.before)) for excerpt in positives],
        dtype=bool,
    )
    scores_by_kind = {"value": scores[is_assignment], "token": scores[~is_assignment]}
    return SecretModel(
        network,
        calibration,
        {
            kind: recall_threshold(kind_scores, recall)
            for kind, kind_scores in scores_by_kind.items()
        },
    )


def recall_threshold(positive_scores: np.ndarray, recall: float) -> float:
    """Return the threshold that achieves ``recall``, capped at 0.5, or zero if there are too few examples.

    A new secret scores below the k-th lowest of n known secrets with probability k / (n + 1).
    """
    rank = math.floor((1 - recall) * (len(positive_scores) + 1))
    return min(0.5, float(np.sort(positive_scores)[rank - 1])) if rank else 0.0


def scan_secrets(docs: DataFrame, model: SecretModel, text: str = "text") -> DataFrame:
    """Add ``findings``: each secret's ``kind``, ``start``, exclusive ``end`` in code points, and ``probability``.

    The base kinds ``assign``, ``access`` and ``hex`` span the full regex match and are reported
    regardless of probability. The network adds ``value`` and ``token`` spans that no other finding
    covers. Findings are ordered by start and then by kind, as listed here.

    Texts are scanned in full, row by row and without a shuffle. Null and empty texts have no findings.
    Other columns are preserved; an existing ``findings`` column is replaced.
    """
    scan_udf = sliced_udf(
        lambda: lambda texts: _find_secrets(texts, model), FINDINGS_SCHEMA
    )
    return docs.withColumn("findings", scan_udf(null_to_empty(text)))


def _find_secrets(texts: pa.Array, model: SecretModel) -> pa.Array:
    findings: list[list[_Span]] = [[] for _ in range(len(texts))]
    for batch in batched(_find_candidates(texts), _CANDIDATE_BATCH_SIZE):
        row_indices, spans, excerpts = zip(*batch, strict=True)
        for row_index, span, probability in zip(
            row_indices, spans, model.probabilities(excerpts), strict=True
        ):
            if span.kind in BASE_KINDS or probability >= model.thresholds[span.kind]:
                findings[row_index].append(span._replace(probability=probability))
    return pa.array(map(_drop_covered_spans, findings), _FINDINGS_ARROW_TYPE)


def _find_candidates(texts: pa.Array) -> Iterator[tuple[int, _Span, Excerpt]]:
    for pattern in (*_BASE_PATTERNS, *_CANDIDATE_PATTERNS):
        for row_index in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern.hint)
        ).to_pylist():
            text = texts[row_index].as_py()
            for match in re.finditer(pattern.expression, text, re.ASCII):
                if len(match[pattern.group]) >= pattern.min_chars:
                    start, end = match.span(
                        0 if pattern in _BASE_PATTERNS else pattern.group
                    )
                    before = text[max(0, start - BEFORE_CHARS) : start]
                    after = text[end : end + AFTER_CHARS]
                    yield row_index, _Span(pattern.kind, start, end), Excerpt(
                        before, text[start:end], after
                    )


def _drop_covered_spans(spans: list[_Span]) -> list[_Span]:
    """Drop non-base spans contained in an earlier span. The input must be grouped by kind, in pattern order."""
    retained, max_end = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.kind in BASE_KINDS or span.end > max_end:
            retained.append(span)
            max_end = max(max_end, span.end)
    return retained
