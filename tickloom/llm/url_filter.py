"""URL allow/block classification using explicit rules, with logistic regression on character n-grams as a fallback."""

import string
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.columns import null_to_empty, sliced_udf
from tickloom.llm.learning import Adam, bounded_sample, sigmoid

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Map every digit to "0" and every word separator to a space.
_NORMALISATION_TABLE = str.maketrans("123456789-_./+", "0" * 9 + " " * 5)
_NGRAM_LENGTHS = range(3, 6)
_FEATURE_BITS = 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = ""


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression weights and intercept over 65,536 hashed n-gram features."""

    weights: np.ndarray
    intercept: np.ndarray

    def scores(self, ngrams: "_Grams") -> np.ndarray:
        """Return the predicted block probability for each address."""
        weighted_sums = np.bincount(
            ngrams.row, self.weights[ngrams.feature] * ngrams.value, ngrams.rows
        )
        return sigmoid(weighted_sums + self.intercept)


def train_url_model(
    labelled_df: DataFrame,
    max_examples: int = 50_000,
    l2_penalty: float = 1e-5,
    num_steps: int = 150,
) -> UrlModel:
    """Fit the model on up to ``max_examples`` rows of ``url`` and boolean ``blocked``. Rows with nulls are ignored."""
    sample_df = bounded_sample(labelled_df.select("url", "blocked"), max_examples)
    examples = sample_df.select(
        F.concat(*_extract_host_and_path("url")).alias("address"), "blocked"
    ).toArrow()
    labels = examples["blocked"].to_numpy()
    if labels.all() or not labels.any():
        raise ValueError("training needs both blocked and allowed URLs")
    ngrams = _hash_ngrams(examples["address"].to_pylist())
    model = UrlModel(np.zeros(2**_FEATURE_BITS), np.zeros(1))
    optimiser = Adam([model.weights, model.intercept], rate=0.2)
    for _ in range(num_steps):
        errors = (model.scores(ngrams) - labels) / len(labels)
        gradients = np.bincount(
            ngrams.feature, errors[ngrams.row] * ngrams.value, len(model.weights)
        )
        optimiser.step([gradients + l2_penalty * model.weights, errors.sum()])
    return model


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
    url: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, the model ``score``, the matched ``rule`` and the ``verdict`` for each URL.

    The host follows the first ``://``, with ASCII letters lowercased; the path ends at ``?`` or ``#``. Both
    are empty for a null URL or one without ``://``. The longest matching rule applies, and block rules win
    ties. If no rule matches, ``rule`` is null and the URL is blocked when ``score >= threshold``.

    Rows are classified independently, with no URL length limit and no shuffle. Input columns are preserved
    unless they share a name with an output column. Rules are embedded in the query plan as literals, so
    limit them to a few thousand.
    """

    def score_batch(addresses: pa.Array) -> pa.Array:
        return pa.array(model.scores(_hash_ngrams(addresses.to_pylist())))

    host, path = _extract_host_and_path(url)
    model_verdict = F.when(F.col("score") >= threshold, BLOCK).otherwise(ALLOW)
    return (
        pages.withColumns({"host": host, "path": path})
        .withColumn(
            "score", sliced_udf(lambda: score_batch, "double")(F.concat("host", "path"))
        )
        .withColumn("rule", _match_longest_rule(F.col("host"), F.col("path"), rules))
        .withColumns(
            {
                "rule": F.col("rule.name"),
                "verdict": F.coalesce("rule.verdict", model_verdict),
            }
        )
    )


def _extract_host_and_path(url: str) -> tuple[Column, Column]:
    host, path = (
        F.regexp_extract(null_to_empty(url), _HOST_AND_PATH, group) for group in (1, 2)
    )
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def _match_longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the longest matching rule as a struct, looking up host suffixes only at depths used by the rules."""
    if not rules:
        return F.lit(None).cast("struct<verdict: string, name: string>")
    rules_by_host = defaultdict(list)
    for rule in rules:
        if rule.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"{rule}: the verdict must be {ALLOW} or {BLOCK}")
        name = rule.host + rule.path
        fields = {
            "length": len(name),
            "verdict": rule.verdict,
            "name": name,
            "path": rule.path,
        }
        rules_by_host[rule.host.lower()].append(
            F.struct(*(F.lit(value).alias(field) for field, value in fields.items()))
        )
    rule_map = F.map_from_arrays(
        F.lit(list(rules_by_host)),
        F.array(*(F.array(*structs) for structs in rules_by_host.values())),
    )
    depths = sorted({name.count(".") + 1 for name in rules_by_host})
    host_rules = F.array_compact(
        F.array(*(rule_map[F.substring_index(host, ".", -depth)] for depth in depths))
    )
    return F.array_max(
        F.filter(F.flatten(host_rules), lambda rule: path.startswith(rule["path"]))
    )


class _Grams(NamedTuple):
    """A sparse address-by-feature matrix in coordinate (COO) format."""

    row: np.ndarray
    feature: np.ndarray
    value: np.ndarray
    rows: int


def _hash_ngrams(addresses: list[str]) -> _Grams:
    """Hash and normalise host and path n-grams separately, so that a long path cannot outweigh its host."""
    parts = [
        f" {part} "
        for address in addresses
        for part in address.lower().partition("/")[::2]
    ]
    code_points = np.frombuffer(
        "".join(parts).translate(_NORMALISATION_TABLE).encode("utf-32-le"), "<u4"
    ).astype(np.uint64)
    char_part_ids = np.repeat(np.arange(len(parts)), [len(part) for part in parts])
    hashes = (char_part_ids % 2).astype(np.uint64) * _HASH_MULTIPLIER
    part_id_chunks = []
    feature_chunks = []
    for length in range(1, _NGRAM_LENGTHS.stop):
        hashes = (
            hashes[: len(code_points) - length + 1] + code_points[length - 1 :]
        ) * _HASH_MULTIPLIER
        if length in _NGRAM_LENGTHS:
            within_part = char_part_ids[: len(hashes)] == char_part_ids[length - 1 :]
            part_id_chunks.append(char_part_ids[: len(hashes)][within_part])
            feature_chunks.append(hashes[within_part] >> np.uint64(64 - _FEATURE_BITS))
    part_ids = np.concatenate(part_id_chunks)
    return _Grams(
        part_ids // 2,
        np.concatenate(feature_chunks).astype(np.intp),
        np.bincount(part_ids)[part_ids] ** -0.5,
        len(addresses),
    )
