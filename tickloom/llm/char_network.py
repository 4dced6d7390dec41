"""Character-level CNN in NumPy that predicts whether a string is a secret, given its surrounding context."""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tickloom.llm.learning import Adam, sigmoid

BEFORE_CHARS, VALUE_CHARS, AFTER_CHARS = 24, 48, 8

_KERNEL, _EMBEDDING, _FILTERS = 5, 12, 24
# Kernel positions grouped by receptive field: left context only, overlapping the value, and right context only.
_POOLING_REGIONS = [
    slice(*bounds)
    for bounds in pairwise(
        (0, BEFORE_CHARS - _KERNEL + 1, BEFORE_CHARS + VALUE_CHARS, None)
    )
]
_BATCH_SIZE = 64

# Id 0 is padding and non-ASCII characters map to 127. Features are a one-hot id plus character class flags.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.punctuation,
    "aeiou",
)
_CHAR_FEATURES = np.hstack(
    [
        np.eye(128),
        [[chr(code) in chars for chars in _CHAR_CLASSES] for code in range(128)],
    ]
).astype("f4")


class Excerpt(NamedTuple):
    """A candidate secret with its left and right context."""

    before: str
    value: str
    after: str


@dataclass(frozen=True)
class CharNetwork:
    """CNN with an embedding, one ReLU convolution, max and mean pooling per region, and a linear output layer."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def fit(
        cls,
        excerpts: Sequence[Excerpt],
        labels: np.ndarray,
        steps: int = 400,
        seed: int = 0,
    ) -> "CharNetwork":
        """Train a network by minimising cross-entropy loss on random mini-batches."""
        rng = np.random.default_rng(seed)
        shapes = (
            (_CHAR_FEATURES.shape[1], _EMBEDDING),
            (_EMBEDDING * _KERNEL, _FILTERS),
            _FILTERS,
            (len(_POOLING_REGIONS), 2, _FILTERS),
            1,
        )
        weights = [rng.normal(0, 0.15, shape).astype("f4") for shape in shapes]
        network = cls(*weights)
        optimizer = Adam(weights, rate=0.01)
        windows, excerpt_indices = _windows(excerpts)
        for batch in rng.integers(len(windows), size=(steps, _BATCH_SIZE)):
            optimizer.step(
                network.gradients(windows[batch], labels[excerpt_indices[batch]])
            )
        return network

    def logits(self, excerpts: Sequence[Excerpt]) -> np.ndarray:
        """Return the log-odds that each candidate is a secret, taking the maximum over windows for long values."""
        windows, excerpt_indices = _windows(excerpts)
        max_logits = np.full(len(excerpts), -np.inf)
        for start in range(0, len(windows), _BATCH_SIZE):
            np.maximum.at(
                max_logits,
                excerpt_indices[start : start + _BATCH_SIZE],
                self.forward(windows[start : start + _BATCH_SIZE])[0],
            )
        return max_logits

    def forward(self, windows: np.ndarray) -> tuple[np.ndarray, ...]:
        """Run the forward pass and return the logits, pooled features, activations and input patches."""
        embedded = (_CHAR_FEATURES @ self.embedding)[windows]
        patches = sliding_window_view(embedded, (_KERNEL, _EMBEDDING), (1, 2)).reshape(
            -1, _KERNEL * _EMBEDDING
        )
        activations = np.maximum(patches @ self.filters + self.filter_bias, 0).reshape(
            len(windows), -1, _FILTERS
        )
        pooled = np.array(
            [
                [
                    activations[:, region].max(axis=1),
                    activations[:, region].mean(axis=1),
                ]
                for region in _POOLING_REGIONS
            ]
        )
        return (
            np.einsum("zpnf,zpf->n", pooled, self.output) + self.output_bias,
            pooled,
            activations,
            patches,
        )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss for the five parameter arrays, in field order."""
        logits, pooled, activations, patches = self.forward(windows)
        grad_logits = ((sigmoid(logits) - labels) / len(labels)).astype(logits.dtype)
        grad_activations = np.empty_like(activations)
        for region, (max_pooled, _), (max_weights, mean_weights) in zip(
            _POOLING_REGIONS, pooled, self.output, strict=True
        ):
            max_mask = (activations[:, region] == max_pooled[:, None]).astype(
                logits.dtype
            )
            grad_activations[:, region] = (
                max_mask * (max_weights / max_mask.sum(axis=1, keepdims=True))
                + mean_weights / max_mask.shape[1]
            )
        grad_conv = (
            grad_activations * grad_logits[:, None, None] * (activations > 0)
        ).reshape(-1, _FILTERS)
        grad_patches = (grad_conv @ self.filters.T).reshape(
            len(windows), -1, _KERNEL, _EMBEDDING
        )
        grad_embedded = np.zeros((*windows.shape, _EMBEDDING), logits.dtype)
        for offset in range(_KERNEL):
            grad_embedded[:, offset : offset + grad_patches.shape[1]] += grad_patches[
                :, :, offset
            ]
        grad_embedding = _CHAR_FEATURES[windows.ravel()].T @ grad_embedded.reshape(
            -1, _EMBEDDING
        )
        return [
            grad_embedding,
            patches.T @ grad_conv,
            grad_conv.sum(axis=0),
            grad_logits @ pooled,
            grad_logits.sum(keepdims=True),
        ]


def _windows(excerpts: Sequence[Excerpt]) -> tuple[np.ndarray, np.ndarray]:
    """Return fixed-width windows of character ids and the excerpt index of each window.

    The windows cover each value in full, so a value's last window may overlap the previous one.
    """
    windows, excerpt_indices = [], []
    for excerpt_index, (before, value, after) in enumerate(excerpts):
        last_start = max(0, len(value) - VALUE_CHARS)
        for start in (*range(0, last_start, VALUE_CHARS), last_start):
            chunk = value[start : start + VALUE_CHARS].ljust(VALUE_CHARS, "\0")
            windows.append(
                f"{before[-BEFORE_CHARS:]:\0>{BEFORE_CHARS}}{chunk}{after[:AFTER_CHARS]:\0<{AFTER_CHARS}}"
            )
            excerpt_indices.append(excerpt_index)
    char_ids = np.minimum(
        np.frombuffer("".join(windows).encode("utf-32-le"), "<u4"), 127
    ).astype(np.uint8)
    return char_ids.reshape(-1, BEFORE_CHARS + VALUE_CHARS + AFTER_CHARS), np.array(
        excerpt_indices, dtype=np.intp
    )
