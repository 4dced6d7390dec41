"""Byte-level BPE tokenization implemented as a tree reduction.

A token sequence is the BPE encoding of its bytes if and only if the same holds for every adjacent pair,
because the first merge across a token boundary would also occur in that pair alone. Encodings therefore
form a monoid whose product only needs to re-encode around the boundary. Each piece of text is split in
half recursively down to single bytes, and the encodings of the halves are joined bottom-up.
"""

import base64
import hashlib
import heapq
from array import array
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.columns import null_to_empty, sliced_udf, with_struct_fields

# Pre-tokenizes text into independently encoded pieces: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MAX_TOKENS = 2**20

_MAX_CACHE_ENTRIES = 340_000
_MAX_CACHE_KEY_LENGTH = 32
_TOKENS_PER_LEAF = 512
_CHECKSUM_SCHEMA = "ids_sha256 string, decoded_sha256 string"

Tokens = tuple[int, ...]


@dataclass(frozen=True)
class Vocabulary:
    """Tokens and their merge ranks, which also serve as token ids. The size is capped because it is broadcast."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if not all(
            0 <= rank < MAX_TOKENS for rank in (len(self.ranks), *self.ranks.values())
        ):
            raise ValueError(
                f"a vocabulary's size and ranks must lie between 0 and {MAX_TOKENS}"
            )
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )


def read_vocabulary(path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
    """Read a ``.tiktoken`` file with one base64 token and rank per line. Only the driver needs access to it."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return Vocabulary(
        {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)},
        pattern,
    )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    with_checksums: bool = False,
) -> DataFrame:
    """Tokenize each document into a ``token_ids`` column, without truncation or special tokens.

    Null or empty text produces no tokens. Rows are encoded independently, with no deduplication or
    shuffle. Existing columns are preserved unless an output column has the same name.

    ``with_checksums`` also decodes the ids and adds the two fields from :func:`compute_checksums`. Doing this
    in a separate step would keep a second Python worker and a second batch of ids in memory for every task.
    """

    def encode_batch(codec: TreeCodec, texts: pa.Array) -> pa.Array:
        return pa.array(map(codec.encode, texts.to_pylist()), pa.list_(pa.int32()))

    def encode_batch_with_checksums(codec: TreeCodec, texts: pa.Array) -> pa.Array:
        digests = _compute_digests(codec, lists := encode_batch(codec, texts))
        return pa.StructArray.from_arrays(
            [lists, *digests.flatten()], ["token_ids", "ids_sha256", "decoded_sha256"]
        )

    if with_checksums:
        encode_udf = _codec_udf(
            vocabulary,
            encode_batch_with_checksums,
            f"token_ids array<int>, {_CHECKSUM_SCHEMA}",
        )
        return with_struct_fields(docs, encode_udf(null_to_empty(text_col)))
    return docs.withColumn(
        "token_ids",
        _codec_udf(vocabulary, encode_batch, "array<int>")(null_to_empty(text_col)),
    )


def decode_tokens(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes. Cast the result to string to get the text.

    Returns empty bytes for a null or empty array, and null if any id is null or unknown.
    """

    def decode_batch(codec: TreeCodec, lists: pa.Array) -> pa.Array:
        return pa.array(map(codec.decode, _to_id_arrays(lists)), pa.binary())

    return _codec_udf(vocabulary, decode_batch, "binary")(
        F.coalesce(token_ids, F.array())
    )


def compute_checksums(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Return a struct of SHA-256 checksums.

    ``ids_sha256`` hashes the ids as 32-bit little-endian integers, and ``decoded_sha256`` hashes the
    output of :func:`decode_tokens`.
    """
    return _codec_udf(vocabulary, _compute_digests, _CHECKSUM_SCHEMA)(
        F.coalesce(token_ids, F.array())
    )


def _compute_digests(codec: "TreeCodec", lists: pa.Array) -> pa.Array:
    hash_inputs = (
        (ids.astype("<u4"), codec.decode(ids)) for ids in _to_id_arrays(lists)
    )
    rows = [
        tuple(
            None if data is None else hashlib.sha256(data).hexdigest() for data in pair
        )
        for pair in hash_inputs
    ]
    return pa.array(
        rows, pa.struct({"ids_sha256": pa.string(), "decoded_sha256": pa.string()})
    )


def _codec_udf(
    vocabulary: Vocabulary,
    batch_fn: Callable[["TreeCodec", pa.Array], pa.Array],
    return_type: str,
) -> Callable[[Column], Column]:
    broadcast_vocab = SparkSession.active().sparkContext.broadcast(
        (dict(vocabulary.ranks), vocabulary.pattern)
    )
    return sliced_udf(
        lambda: partial(batch_fn, TreeCodec(Vocabulary(*broadcast_vocab.value))),
        return_type,
    )


def _to_id_arrays(lists: pa.Array) -> list[np.ndarray]:
    return np.split(
        lists.flatten().fill_null(-1).to_numpy(), np.cumsum(lists.value_lengths())[:-1]
    )


class TreeCodec:
    """Per-task BPE encoder and decoder, with bounded caches for short pieces, halves and boundary windows."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._ranks = vocabulary.ranks
        self._spellings = np.full(max(self._ranks.values()) + 1, None)
        self._spellings[list(self._ranks.values())] = np.array(
            list(self._ranks), object
        )
        self._split = regex.compile(vocabulary.pattern).findall
        self._pieces = _ShortKeyCache(self._encode_piece)
        self._halves = _ShortKeyCache(self.reduce)
        self._windows = _ShortKeyCache(self._encode_anew)

    def encode(self, text: str) -> np.ndarray:
        """Encode text as token ids."""
        return np.frombuffer(
            b"".join(map(self._pieces.__getitem__, self._split(text))), np.intc
        )

    def decode(self, ids: np.ndarray) -> bytes | None:
        """Decode token ids to bytes, returning None if any id is unknown."""
        try:
            return self._concatenate(ids) if ids.min(initial=0) >= 0 else None
        except (IndexError, TypeError):
            return None

    def reduce(self, data: bytes) -> Tokens:
        """Encode bytes by recursively encoding each half and joining the results."""
        if len(data) < 2:
            return (self._ranks[data],) if data else ()
        middle = len(data) // 2
        return self.join(self._halves[data[:middle]], self._halves[data[middle:]])

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Combine two encodings into the encoding of their concatenated bytes.

        Re-encodes a window around the boundary. If the outermost token on one side and its neighbour outside
        the window re-encode to the same pair, no tokens beyond them can change. Otherwise that side doubles.
        """
        left_size = right_size = 1
        while True:
            head = left[:-left_size]
            window = self._windows[left[-left_size:] + right[:right_size]]
            tail = right[right_size:]
            head_stable = (
                not head or self._windows[pair := (head[-1], window[0])] == pair
            )
            tail_stable = (
                not tail or self._windows[pair := (window[-1], tail[0])] == pair
            )
            if head_stable and tail_stable:
                return head + window + tail
            left_size = left_size if head_stable else 2 * left_size
            right_size = right_size if tail_stable else 2 * right_size

    def _encode_piece(self, piece: str) -> bytes:
        """Encode a piece as packed token ids, so all pieces of a text can be concatenated in one call."""
        data = piece.encode()
        return array(
            "i", (self._ranks[data],) if data in self._ranks else self.reduce(data)
        ).tobytes()

    def _encode_anew(self, window: Tokens) -> Tokens:
        return merge_by_rank(
            b"".join(map(self._spellings.__getitem__, window)), self._ranks
        )

    def _concatenate(self, ids: np.ndarray) -> bytes:
        if len(ids) <= _TOKENS_PER_LEAF:
            return b"".join(self._spellings[ids].tolist())
        middle = len(ids) // 2
        return self._concatenate(ids[:middle]) + self._concatenate(ids[middle:])


def merge_by_rank(data: bytes, ranks: Mapping[bytes, int]) -> Tokens:
    """Encode a window by repeatedly merging the adjacent pair with the lowest rank, leftmost first on ties."""
    size = len(data)
    end_of = {i: i + 1 for i in range(size)}
    start_of = {i + 1: i for i in range(size)}
    merges = sorted(
        (ranks[pair], i, i + 1, i + 2)
        for i in range(size - 1)
        if (pair := data[i : i + 2]) in ranks
    )
    while merges:
        _, start, boundary, end = heapq.heappop(merges)
        if end_of.get(start) != boundary or end_of.get(boundary) != end:
            continue
        del end_of[boundary]
        end_of[start], start_of[end] = end, start
        if start > 0 and (pair := data[start_of[start] : end]) in ranks:
            heapq.heappush(merges, (ranks[pair], start_of[start], start, end))
        if end < size and (pair := data[start : end_of[end]]) in ranks:
            heapq.heappush(merges, (ranks[pair], start, end, end_of[end]))
    return tuple(ranks[data[start:end]] for start, end in end_of.items())


class _ShortKeyCache(dict):
    """Memoization cache that stores only short keys and evicts all entries when full."""

    def __init__(self, compute: Callable) -> None:
        self._compute = compute

    def __missing__(self, key: str | bytes | Tokens) -> bytes | Tokens:
        value = self._compute(key)
        if len(key) <= _MAX_CACHE_KEY_LENGTH:
            if len(self) >= _MAX_CACHE_ENTRIES:
                self.clear()
            self[key] = value
        return value
