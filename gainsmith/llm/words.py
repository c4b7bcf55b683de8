"""Vectorized tokenization and hashing of text batches, without a Python object per word.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. A null text has no words.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gainsmith.llm.arrays import (
    to_list_array,
    mix64,
    counts_to_offsets,
    concat_ranges,
    segment_sums,
)

_CHUNK_BYTES = 8
# The bases are odd so that their powers are invertible modulo 2**64.
PRIMARY_HASH_BASE = 0x9E3779B97F4A7C15
SECONDARY_HASH_BASE = 0xD1342543DE82EF95


@dataclass(frozen=True)
class Words:
    """Word ``i`` is ``data[starts[i]:ends[i]]``; the words of text ``t`` begin at ``offsets[t]``.

    ``data`` holds the space-separated UTF-8 texts, with text ``t`` starting at ``text_starts[t]``.
    """

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> Self:
        """Tokenize the texts, first lowercasing ASCII letters if ``lower`` is set."""
        parts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        joined = b" ".join([b"", *parts, b" " * _CHUNK_BYTES])
        data = np.frombuffer(joined.lower() if lower else joined, np.uint8)
        is_space = (data == 32) | (data - np.uint8(9) < 5)
        starts, ends = (
            (np.flatnonzero(is_space[1:] != is_space[:-1]) + 1).reshape(-1, 2).T.copy()
        )
        text_starts = (
            counts_to_offsets(np.array([len(part) + 1 for part in parts], np.int64)) + 1
        )
        return cls(
            data, text_starts, starts, ends, np.searchsorted(starts, text_starts)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def strings(self) -> pa.LargeStringArray:
        """Return the words of all texts, in order."""
        boundaries = np.concatenate(
            ([0], np.column_stack((self.starts, self.ends)).ravel())
        )
        gaps_and_words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(self.data)
        )
        return gaps_and_words.take(np.arange(1, len(gaps_and_words), 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        return _hash_spans(self.data, self.starts, self.ends - self.starts)


def _hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash byte spans in 8-byte chunks. ``data`` must end with 8 bytes of padding."""
    uint64_view = np.ndarray(len(data) - _CHUNK_BYTES + 1, "<u8", data, strides=(1,))

    def read_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return uint64_view[positions] << (
            8 * np.maximum(_CHUNK_BYTES - remaining, 0)
        ).view(np.uint64)

    hashes = mix64(read_chunks(starts, sizes)) + sizes.view(np.uint64)
    long_spans = np.flatnonzero(sizes > _CHUNK_BYTES)
    tail_counts = (sizes[long_spans] - 1) // _CHUNK_BYTES
    span_ids = np.repeat(long_spans, tail_counts)
    offsets = concat_ranges(tail_counts, 1) * _CHUNK_BYTES
    tail_chunks = read_chunks(starts[span_ids] + offsets, sizes[span_ids] - offsets)
    hashes[long_spans] += segment_sums(
        mix64(tail_chunks ^ mix64(offsets)), counts_to_offsets(tail_counts), np.uint64
    )
    return mix64(hashes)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string. The strings must be non-empty."""
    sizes = pc.binary_length(strings).to_numpy().astype(np.int64)
    joined = pc.binary_join(
        to_list_array(strings.cast(pa.binary()), np.array([0, len(strings)])), b""
    )
    data = np.frombuffer(joined[0].as_py() + bytes(_CHUNK_BYTES), np.uint8)
    return _hash_spans(data, counts_to_offsets(sizes)[:-1], sizes)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def rolling_hashes(
    word_hashes: np.ndarray,
    starts: np.ndarray,
    widths: np.ndarray | int,
    base: int = PRIMARY_HASH_BASE,
) -> np.ndarray:
    """Return Rabin-Karp hashes of the windows of ``widths`` words at word indices ``starts``.

    Each hash is a polynomial in ``base`` modulo 2**64, computed as the difference of two prefix
    sums rescaled to power zero, so its cost is independent of the window width.
    """
    count = len(word_hashes)
    prefix_sums = np.zeros(count + 1, np.uint64)
    np.cumsum(word_hashes * _powers(base, count), out=prefix_sums[1:])
    inverse_powers = _powers(pow(base, -1, 2**64), count)[starts]
    return mix64((prefix_sums[starts + widths] - prefix_sums[starts]) * inverse_powers)


def distinct_per_text(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each text's hashes, returning them with their new offsets."""
    sorted_hashes = hashes.copy()
    for start, end in pairwise(offsets.tolist()):
        sorted_hashes[start:end].sort()
    is_first = np.ones(len(sorted_hashes) + 1, bool)
    is_first[1:-1] = sorted_hashes[1:] != sorted_hashes[:-1]
    is_first[offsets] = True
    return sorted_hashes[is_first[:-1]], counts_to_offsets(
        segment_sums(is_first[:-1], offsets)
    )


def shingle_sets(
    word_hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted hashes, with their offsets.

    A text shorter than ``width`` yields one shingle of all its words; an empty text yields none.
    """
    word_counts = np.diff(offsets)
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    widths = np.repeat(np.minimum(word_counts, width), shingle_counts)
    shingles = rolling_hashes(
        word_hashes, concat_ranges(shingle_counts, offsets[:-1]), widths
    )
    return distinct_per_text(shingles, counts_to_offsets(shingle_counts))
