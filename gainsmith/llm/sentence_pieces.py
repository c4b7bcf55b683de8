"""Encode documents as SentencePiece ids and decode them back to text.

Texts are split into words at boundaries that no vocabulary piece can span. Each distinct word in
the corpus is segmented once, by :mod:`gainsmith.llm.piece_lattice`. The most frequent words are
broadcast, up to a size limit, and the rest are joined to the documents that contain them, so
frequent words never become hot join keys. Within a task, words are looked up by 64-bit hash.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gainsmith.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    concat_ranges,
    rebatch_by_text_size,
)
from gainsmith.llm.piece_lattice import (
    MAX_WORD_LENGTH,
    SPACE_MARK,
    PieceModel,
    segment_words,
)
from gainsmith.llm.shuffles import stored
from gainsmith.llm.words import hash_strings
from gainsmith.operators.joins import skew_safe_join


def _is_utf8_continuation(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 == 0x80


@dataclass(frozen=True)
class _WordSplitter:
    """Splits texts between the byte pairs flagged in ``cuts``, and after ``max_word_bytes``."""

    cuts: np.ndarray
    max_word_bytes: int

    @classmethod
    def of(cls, model: PieceModel, max_word_bytes: int) -> Self:
        can_split = np.tile(~_is_utf8_continuation(np.arange(256)), (256, 1))
        for surface in map(model.surfaces.__getitem__, model.scores):
            for byte_pair in zip(surface, surface[1:]):
                can_split[byte_pair] = False
        return cls(can_split, max_word_bytes)

    def words(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Prefix each non-empty text with a space, and return all words and per-text offsets."""
        space_marker = SPACE_MARK.encode()
        texts = texts.cast(pa.large_binary()).to_pylist()
        prefixed_texts = [
            b" " + text.replace(space_marker, b" ") if text else b"" for text in texts
        ]
        data = np.frombuffer(b"".join(prefixed_texts), np.uint8)
        text_starts = counts_to_offsets(
            np.array([len(text) for text in prefixed_texts], np.int64)
        )
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self.cuts.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)

        long_words = np.flatnonzero(np.diff(boundaries) > self.max_word_bytes)
        if len(long_words):
            split_counts = (
                boundaries[long_words + 1] - boundaries[long_words] - 1
            ) // self.max_word_bytes
            forced_splits = (
                np.repeat(boundaries[long_words], split_counts)
                + concat_ranges(split_counts, 1) * self.max_word_bytes
            )
            while (is_continuation := _is_utf8_continuation(data[forced_splits])).any():
                forced_splits -= is_continuation
            boundaries = np.union1d(boundaries, forced_splits)
        words = pa.StringArray.from_buffers(
            len(boundaries) - 1,
            pa.py_buffer(boundaries.astype(np.int32)),
            pa.py_buffer(data),
        )
        return words.dictionary_encode(), np.searchsorted(boundaries, text_starts)


def _count_words(docs: DataFrame, splitter: _WordSplitter) -> DataFrame:
    def count_partition_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            words, _ = splitter.words(batch["text"])
            yield pa.record_batch(
                {"word": words.dictionary, "n": np.bincount(words.indices)}
            )

    partial_counts = docs.select("text").mapInArrow(
        count_partition_words, "word string, n long"
    )
    return partial_counts.groupBy("word").agg(F.sum("n").alias("n"))


def _index_by_hash(entries: pa.Table) -> pa.RecordBatch:
    """Build a lookup table sorted by word ``hash``, with ``ids`` downcast to the smallest type."""
    words, ids = (column.combine_chunks() for column in entries.columns)
    id_type = pa.from_numpy_dtype(
        np.min_scalar_type(pc.max(ids.flatten()).as_py() or 0)
    )
    entries = pa.record_batch(
        {"hash": hash_strings(words), "ids": ids.cast(pa.list_(id_type))}
    )
    return entries.sort_by("hash")


def _lookup_ids(entries: pa.RecordBatch, hashes: np.ndarray) -> pa.Array:
    """Return the piece ids for each word hash, or null if the hash is not in ``entries``."""
    sorted_hashes = entries["hash"].to_numpy()
    indices = np.searchsorted(sorted_hashes, hashes)
    is_missing = indices == len(sorted_hashes)
    is_missing[~is_missing] = sorted_hashes[indices[~is_missing]] != hashes[~is_missing]
    return (
        entries["ids"]
        .take(pa.array(indices, mask=is_missing))
        .cast(pa.list_(pa.int32()))
    )


def _most_frequent_entries(dictionary: DataFrame, max_bytes: int) -> pa.RecordBatch:
    """Collect the entries of the most frequent words, up to a total size of ``max_bytes``.

    A word that occurs once is needed by only one task, so it is never worth broadcasting.
    """
    dictionary = dictionary.filter("n > 1")
    frequency_level = F.floor(4 * F.log2("n")).alias("level")
    size_bytes = F.sum(F.octet_length("word") + 4 * F.size("ids") + 8)
    min_level, total_bytes = float("inf"), 0
    for level, level_bytes in sorted(
        dictionary.groupBy(frequency_level).agg(size_bytes).collect(), reverse=True
    ):
        if (total_bytes := total_bytes + level_bytes) <= max_bytes:
            min_level = level
    return _index_by_hash(
        dictionary.filter(frequency_level >= min_level).select("word", "ids").toArrow()
    )


def _lookup_rare_entries(
    docs: DataFrame,
    dictionary: DataFrame,
    frequent_entries: Broadcast,
    splitter: _WordSplitter,
) -> DataFrame:
    """For each document ``key``, return the entries of its words that were not broadcast."""

    def find_rare_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            words, offsets = splitter.words(batch["text"])
            is_rare = _lookup_ids(
                frequent_entries.value, hash_strings(words.dictionary)
            ).is_null()
            rare_indices = np.flatnonzero(np.asarray(is_rare)[words.indices])
            keys = batch["key"].take(
                np.searchsorted(offsets, rare_indices, "right") - 1
            )
            yield pa.record_batch(
                {"key": keys, "word": words.take(rare_indices).dictionary_decode()}
            )

    rare_words = docs.mapInArrow(find_rare_words, "key long, word string")
    entries = skew_safe_join(
        rare_words, dictionary.select("word", "ids"), ["word"], "inner"
    )
    return entries.groupBy("key").agg(
        F.collect_set(F.struct("word", "ids")).alias("entries")
    )


def _apply_codec(texts: pa.Array, codec: Callable[[bytes], bytes]) -> pa.Array:
    converted = [text and codec(text) for text in texts.cast(pa.binary()).to_pylist()]
    return pa.array(converted, pa.binary())


def _compress_texts(texts: pa.Array) -> pa.Array:
    return _apply_codec(texts, zstandard.ZstdCompressor(level=1).compress)


def encode_documents(
    docs: DataFrame,
    model: PieceModel,
    max_word_bytes: int = 1024,
    broadcast_bytes: int = 48 << 20,
) -> DataFrame:
    """Encode each document and return its ``doc_id``, ``text`` and piece ``ids``.

    The ids match SentencePiece's output, except for spans longer than ``max_word_bytes`` with no
    safe split point, such as a single repeated letter. These are segmented in chunks of that size,
    which still decode to the same text. As in SentencePiece, U+2581 is treated as a space.

    Null text produces null ids and empty text an empty array. Texts are never truncated. Ties are
    broken in favour of the path whose multi-character pieces start and end earliest. Each row is
    encoded independently, even if its id is null or duplicated. Other columns are ignored. Empty
    input produces an empty result.
    """
    if not 4 <= max_word_bytes <= MAX_WORD_LENGTH - 4:
        raise ValueError(f"Words must be cut after 4 to {MAX_WORD_LENGTH - 4} bytes")
    splitter = _WordSplitter.of(model, max_word_bytes)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    docs = docs.withColumn("key", F.xxhash64("doc_id", "text"))
    dictionary = stored(segment_words(stored(_count_words(docs, splitter)), model))
    frequent_entries = docs.sparkSession.sparkContext.broadcast(
        _most_frequent_entries(dictionary, broadcast_bytes)
    )
    rare_entries = stored(
        _lookup_rare_entries(docs, dictionary, frequent_entries, splitter)
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompress = zstandard.ZstdDecompressor().decompress
        decompressed_batches = (
            b.set_column(1, "text", _apply_codec(b["text"], decompress))
            for b in batches
        )
        for batch in rebatch_by_text_size(decompressed_batches):
            words, offsets = splitter.words(batch["text"])
            hashes = hash_strings(words.dictionary)
            batch_entries = _index_by_hash(
                pa.Table.from_struct_array(batch["entries"].flatten())
            )
            distinct_word_ids = pc.coalesce(
                _lookup_ids(frequent_entries.value, hashes),
                _lookup_ids(batch_entries, hashes),
            )
            ids_per_word = distinct_word_ids.take(words.indices)
            ids = to_list_array(
                ids_per_word.values, ids_per_word.offsets.to_numpy()[offsets]
            )
            text = batch["text"].cast(pa.string())
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": text, "ids": ids})

    # Compress the texts first: they dominate the shuffle, and Spark's codec leaves them a third larger.
    compressed_docs = docs.withColumn(
        "text", F.arrow_udf(_compress_texts, "binary")("text")
    )
    encoded_docs = skew_safe_join(compressed_docs, rare_entries, ["key"]).mapInArrow(
        encode_partition, "doc_id long, text string, ids array<int>"
    )
    return encoded_docs.withColumn(
        "ids", F.when(F.col("text").isNotNull(), F.col("ids"))
    )


def decode_ids(model: PieceModel, ids: Column | str = "ids") -> Column:
    """Decode a column of piece ids to text.

    A null array decodes to null and an empty array to an empty string. Control ids are skipped.
    Null and out-of-vocabulary ids decode as the unknown piece, and invalid UTF-8 as U+FFFD.
    """
    # A byte piece may hold only part of a character, so concatenate before validating UTF-8.
    hex_vocabulary = F.split(
        F.lit(",".join(surface.hex() for surface in model.surfaces)), ","
    )
    hex_surfaces = F.transform(ids, lambda piece_id: F.get(hex_vocabulary, piece_id))
    text_bytes = F.unhex(
        F.array_join(hex_surfaces, "", model.surfaces[model.unknown_id].hex())
    )
    return F.regexp_replace(F.make_valid_utf8(text_bytes.cast("string")), r"\A ", "")
