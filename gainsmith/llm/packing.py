"""Pack documents into training sequences by power-of-two decomposition.

Each document is split into maximum-length pieces, and the remainder into power-of-two pieces,
longest first (Pouransari et al., 2024). Each piece is one sequence, and pieces of equal length
form a bucket. Sequences never cross document boundaries, need no padding and drop no tokens.
"""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gainsmith.llm.arrays import counts_to_offsets, concat_ranges, rebatch_by_text_size
from gainsmith.llm.shuffles import stored
from gainsmith.llm.words import Words
from gainsmith.operators.joins import broadcast_if_small, skew_safe_join

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, token_ids binary, "
    "bucket long, task long, place long"
)
# Sample text used to detect whether a tokenizer is whitespace-sensitive.
_WHITESPACE_PROBE = "One  two,\tthree\n\nfour's 5\r\n6 \x0b\x0csix "
_WORDS_PER_CALL = 10_000
_WORDS_REMEMBERED = 1_500_000


class _CachingEncoder:
    """Tokenizer wrapper that caches token ids per word when caching cannot change the output."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        # Each task has one core, and every extra thread would keep its own cache.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.tokenizer = tokenizer
        self.words = pa.array([], pa.large_string())
        self.ids = pa.array([], _TOKEN_IDS_TYPE)
        probe_text = pa.array([_WHITESPACE_PROBE])
        probe_words = pa.array(_WHITESPACE_PROBE.split())
        self.ignores_spacing = (
            self._tokenize(probe_text).flatten()
            == self._tokenize(probe_words).flatten()
        )

    def _tokenize(self, texts: pa.Array) -> pa.ListArray:
        id_chunks = [pa.array([], _TOKEN_IDS_TYPE)]
        for start in range(0, len(texts), _WORDS_PER_CALL):
            batch = texts[start : start + _WORDS_PER_CALL].to_pylist()
            encodings = self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_chunks.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(id_chunks)

    def _remember(self, distinct_words: pa.Array) -> np.ndarray:
        """Tokenize and cache any uncached words, and return the cache index of every word."""
        if len(self.words) > _WORDS_REMEMBERED:
            # Evict the newest entries, since the words seen first tend to be the most frequent.
            retained_size = _WORDS_REMEMBERED // 2
            self.words, self.ids = self.words[:retained_size], self.ids[:retained_size]
        matches = pc.index_in(self.words, distinct_words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(len(new_words))
        self.words, self.ids = (
            pa.concat_arrays([self.words, new_words]),
            pa.concat_arrays([self.ids, self._tokenize(new_words)]),
        )
        pa.default_memory_pool().release_unused()
        return cache_indices

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the per-text offsets."""
        if not self.ignores_spacing:
            ids = self._tokenize(texts.fill_null(""))
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        words = Words.of(texts)
        encoded_words = words.strings().dictionary_encode()
        cache_indices = self._remember(encoded_words.dictionary)
        ids = self.ids.take(cache_indices).take(encoded_words.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[words.offsets]


def decompose_into_powers_of_two(
    token_counts: np.ndarray, max_bucket: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split token counts into pieces and return each piece's row index and bucket (log2 length)."""
    buckets = np.arange(max_bucket, -1, -1)
    piece_counts = token_counts[:, None] >> buckets
    piece_counts[:, 1:] &= 1
    row_indices = np.repeat(np.arange(len(token_counts)), piece_counts.sum(axis=1))
    return row_indices, np.repeat(
        np.tile(buckets, len(token_counts)), piece_counts.ravel()
    )


def _tokenize_into_pieces(
    docs: DataFrame, tokenizer: Tokenizer, eos_id: int, max_bucket: int
) -> DataFrame:
    """Return one row per piece, where ``place`` is its index within its ``bucket`` and ``task``."""
    worker_state = docs.sparkSession.sparkContext.broadcast({"tokenizer": tokenizer})

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Workers keep broadcast values between tasks, so storing the encoder here reuses its cache.
        if "encoder" not in worker_state.value:
            worker_state.value["encoder"] = _CachingEncoder(
                worker_state.value["tokenizer"]
            )
        running_counts = np.zeros(max_bucket + 1, np.int64)
        for batch in rebatch_by_text_size(batches):
            ids, offsets = worker_state.value["encoder"].encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id).astype("<u4", copy=False)
            token_counts = np.diff(offsets).astype(np.int64) + 1
            row_indices, buckets = decompose_into_powers_of_two(
                token_counts, max_bucket
            )
            piece_offsets = counts_to_offsets(1 << buckets)
            bucket_sizes = np.bincount(buckets, minlength=len(running_counts))
            positions = np.empty_like(buckets)
            positions[np.argsort(buckets, kind="stable")] = concat_ranges(
                bucket_sizes, running_counts
            )
            running_counts += bucket_sizes
            buffers = [
                None,
                pa.py_buffer(piece_offsets * ids.itemsize),
                pa.py_buffer(ids),
            ]
            token_ids = pa.Array.from_buffers(
                pa.large_binary(), len(row_indices), buffers
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "start": piece_offsets[:-1]
                    - counts_to_offsets(token_counts)[row_indices],
                    "length": 1 << buckets,
                    "doc_tokens": token_counts[row_indices],
                    "token_ids": token_ids.cast(pa.binary()),
                    "bucket": buckets,
                    "task": np.full(len(row_indices), TaskContext.get().partitionId()),
                    "place": positions,
                }
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_partition, _PIECE_SCHEMA
    )


def pack_by_powers_of_two(
    docs: DataFrame, tokenizer_path: str | Path, eos_id: int, max_length: int = 4096
) -> DataFrame:
    """Tokenize documents, append ``eos_id`` to each, and return one row per piece.

    A piece holds ``length`` of its document's ``doc_tokens`` ids, beginning at offset ``start``.
    ``token_ids`` stores them as little-endian unsigned 32-bit integers. ``bucket_index`` numbers
    the pieces of a ``bucket`` consecutively from 0, so dividing it by a batch size assigns training
    batches. ``sequence_id`` is globally unique. Numbering shuffles only counts and follows the
    table's storage order.

    Null and empty texts produce one piece containing only ``eos_id``. Texts are never truncated.
    Each row is packed independently, even if its id is null or duplicated. Other columns are
    ignored. Empty input produces an empty result.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError(
            f"The longest sequence must be a power of two, not {max_length}"
        )
    num_buckets = max_length.bit_length()
    pieces = stored(
        _tokenize_into_pieces(
            docs, Tokenizer.from_file(str(tokenizer_path)), eos_id, num_buckets - 1
        )
    )

    preceding_count = F.sum("count").over(
        Window.partitionBy("bucket").orderBy("task")
    ) - F.col("count")
    partition_counts = pieces.groupBy("bucket", "task").count()
    partition_offsets = partition_counts.select(
        "bucket", "task", preceding_count.alias("first")
    )
    bucket_index = F.col("first") + F.col("place")
    return (
        skew_safe_join(
            pieces, broadcast_if_small(partition_offsets), ["bucket", "task"], "inner"
        )
        .withColumns(
            {
                "bucket_index": bucket_index,
                "sequence_id": bucket_index * num_buckets + F.col("bucket"),
            }
        )
        .drop("task", "place", "first")
    )
