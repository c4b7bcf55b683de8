"""Substring deduplication: remove passages that already appear in an earlier document.

Every sliding window of a fixed number of words gets a Rabin-Karp hash. Spark groups the windows by
hash, flags those that also occur in a document with a smaller id, and merges each document's
flagged windows into maximal spans. Texts are not shuffled until those spans are known.

A window is identified by its 64-bit hash and a bucket chosen by a second hash. Buckets have a
fixed size, so the false positive rate per window is about 1e-13 regardless of corpus size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gainsmith.llm.arrays import (
    to_list_array,
    mix64,
    concat_ranges,
    run_offsets,
    scale_to_range,
    rebatch_by_text_size,
    slice_by_text_size,
)
from gainsmith.llm.shuffles import (
    PACKET_SCHEMA,
    Packets,
    with_join_hint,
    choose_bucket_count,
    group_by_target,
    stored,
)
from gainsmith.llm.words import SECONDARY_HASH_BASE, Words, rolling_hashes

_LOCATION_FIELDS = (("doc_id", "i8"), ("start", "i4"))
_WINDOW_FIELDS = (*_LOCATION_FIELDS, ("hash", "u8"), ("is_repeat", "?"))
_SPANS_TYPE = "array<struct<start: int, end: int>>"
_BYTES_PER_WORD = 6


def _seen_in_earlier_doc(hashes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the windows whose hash also occurs in a document with a smaller id."""
    order = np.argsort(hashes)
    offsets = run_offsets(hashes[order])
    sorted_ids = doc_ids[order]
    seen = np.empty(len(hashes), bool)
    seen[order] = sorted_ids > np.repeat(
        np.minimum.reduceat(sorted_ids, offsets[:-1]), np.diff(offsets)
    )
    return seen


def _hash_windows(
    docs: DataFrame, window_words: int, window_codec: Packets
) -> DataFrame:
    """Hash every window and return packets of window records, bucketed by hash.

    Repeats within a batch are flagged map-side and bucketed by document instead. This limits skew:
    even a passage found in a third of all documents reaches its hash buckets only once per batch.
    """

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            words = Words.of(batch["text"])
            word_hashes = words.hashes()
            window_counts = np.maximum(words.counts - window_words + 1, 0)
            window_starts = concat_ranges(window_counts, words.offsets[:-1])
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), window_counts)
            hashes = rolling_hashes(word_hashes, window_starts, window_words)
            bucket_hashes = rolling_hashes(
                word_hashes, window_starts, window_words, SECONDARY_HASH_BASE
            )
            is_repeat = _seen_in_earlier_doc(hashes, doc_ids)
            hashes[is_repeat], bucket_hashes[is_repeat] = 0, mix64(doc_ids[is_repeat])
            yield window_codec.pack(
                window_codec.records(
                    scale_to_range(bucket_hashes, window_codec.targets),
                    doc_id=doc_ids,
                    start=concat_ranges(window_counts),
                    hash=hashes,
                    is_repeat=is_repeat,
                )
            )

    # Sort so that a retried task forms the same batches regardless of input row order.
    return docs.sortWithinPartitions("doc_id", "text").mapInArrow(
        hash_batches, PACKET_SCHEMA
    )


def _find_repeated_windows(
    hashed_df: DataFrame, window_codec: Packets, location_codec: Packets
) -> DataFrame:
    """Return packets with the location of every repeated window, bucketed by document.

    Each bucket is streamed, keeping only the windows of each hash's earliest document in memory.
    """

    def find_repeats(bucket: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        earliest = window_codec.joined([])
        for chunk in window_codec.chunks(bucket):
            windows = window_codec.joined([earliest, chunk])
            is_repeat = windows["is_repeat"].copy()
            unflagged = ~windows["is_repeat"]
            is_repeat[unflagged] = _seen_in_earlier_doc(
                windows["hash"][unflagged], windows["doc_id"][unflagged]
            )
            earliest = windows.compress(~is_repeat)
            doc_ids = windows["doc_id"][is_repeat]
            starts = windows["start"][is_repeat]
            targets = scale_to_range(mix64(doc_ids), location_codec.targets)
            yield location_codec.pack(
                location_codec.records(targets, doc_id=doc_ids, start=starts)
            )

    return group_by_target(hashed_df, window_codec).applyInArrow(
        find_repeats, PACKET_SCHEMA
    )


def _merge_spans(
    repeated_df: DataFrame, window_words: int, location_codec: Packets
) -> DataFrame:
    """Merge each document's overlapping or adjacent windows into word spans."""

    def merge(bucket: pa.Table) -> pa.Table:
        locations = location_codec.unpack(bucket)
        order = np.lexsort((locations["start"], locations["doc_id"]))
        doc_ids = locations["doc_id"][order]
        starts = locations["start"][order]
        is_boundary = (doc_ids[1:] != doc_ids[:-1]) | (
            starts[1:] > starts[:-1] + window_words
        )
        is_span_start = np.append(True, is_boundary)
        is_span_end = np.append(is_boundary, True)
        bounds = [starts[is_span_start], starts[is_span_end] + window_words]
        spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
        span_doc_ids = doc_ids[is_span_start]
        offsets = run_offsets(span_doc_ids)
        return pa.table(
            {
                "doc_id": span_doc_ids[offsets[:-1]],
                "spans": to_list_array(spans, offsets),
            }
        )

    return group_by_target(repeated_df, location_codec).applyInArrow(
        merge, f"doc_id long, spans {_SPANS_TYPE}"
    )


def find_repeated_spans(docs: DataFrame, window_words: int = 50) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for each document that repeats a window of an earlier one.

    A span is a zero-based, half-open word range ``[start, end)``. A document's spans are sorted
    and never overlap or touch. See :func:`cut_repeated_passages` for edge cases.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word")
    docs = docs.select(F.col("doc_id").cast("long"), "text").dropna()
    total_bytes = docs.select(F.sum(F.octet_length("text"))).first()[0] or 0
    num_buckets = choose_bucket_count(docs.sparkSession, total_bytes // _BYTES_PER_WORD)
    window_codec = Packets(_WINDOW_FIELDS, num_buckets)
    location_codec = Packets(_LOCATION_FIELDS, num_buckets)
    repeated_df = _find_repeated_windows(
        _hash_windows(docs, window_words, window_codec), window_codec, location_codec
    )
    return stored(_merge_spans(repeated_df, window_words, location_codec))


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.StructArray:
    """Remove each text's spans and the whitespace after them; return the text and word counts."""
    words = Words.of(texts)
    cleaned_bytes = []
    n_removed = np.zeros(len(texts), np.int64)
    for row in pc.indices_nonzero(spans.is_valid()).to_pylist():
        text_end = words.text_starts[row + 1] - 1
        starts = np.append(
            words.starts[words.offsets[row] : words.offsets[row + 1]], text_end
        )
        span_bounds = np.column_stack(spans[row].values.flatten()).clip(
            max=len(starts) - 1
        )
        keep_bounds = np.concatenate(
            ([words.text_starts[row]], starts[span_bounds.ravel()], [text_end])
        )
        cleaned_bytes.append(
            b"".join(words.data[start:end] for start, end in keep_bounds.reshape(-1, 2))
        )
        n_removed[row] = np.diff(span_bounds).sum()
    cleaned_texts = pa.array(cleaned_bytes, pa.binary()).cast(texts.type, safe=False)
    return pa.StructArray.from_arrays(
        [
            pc.replace_with_mask(texts, spans.is_valid(), cleaned_texts),
            words.counts,
            n_removed,
        ],
        ["text", "n_words", "n_removed"],
    )


def _remove_spans_batched(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [_remove_spans(texts[rows], spans[rows]) for rows in slice_by_text_size(texts)]
    )


def _join_spans(docs: DataFrame, window_words: int) -> tuple[DataFrame, Column, Column]:
    """Left-join documents to their spans; return the join, spans column and removal UDF column."""
    spans_df = with_join_hint(
        find_repeated_spans(docs, window_words), 32 * (F.size("spans") + 1)
    )
    remove_spans_udf = F.arrow_udf(
        _remove_spans_batched, "text string, n_words long, n_removed long"
    )
    joined_df = docs.join(spans_df, docs["doc_id"] == spans_df["doc_id"], "left").drop(
        spans_df["doc_id"]
    )
    return (
        joined_df,
        spans_df["spans"],
        remove_spans_udf(docs["text"], spans_df["spans"]),
    )


def cut_repeated_passages(docs: DataFrame, window_words: int = 50) -> DataFrame:
    """Remove every word in a window that also occurs in a document with a smaller ``doc_id``.

    Words are matched exactly, and windows are evaluated on the original input. Every row is
    returned with its ``doc_id``, its ``text`` (unchanged apart from the removals), ``n_words``
    before removal, ``n_removed`` and ``removed_spans``. Other columns are ignored.

    Null and empty texts have no words and are unchanged. Long texts are never truncated. A passage
    repeated only within one document is kept. Rows with a null id are unchanged and do not affect
    other rows. Rows with duplicate ids do not count as earlier than each other, and the spans found
    for any of them are removed from all of them. Empty input gives an empty result.
    """
    joined_df, spans, cleaned = _join_spans(docs.select("doc_id", "text"), window_words)
    removed_spans = F.coalesce(spans, F.array().cast(_SPANS_TYPE)).alias(
        "removed_spans"
    )
    cleaned_df = joined_df.select("doc_id", cleaned.alias("cut"), removed_spans)
    return cleaned_df.select("doc_id", "cut.*", "removed_spans")


def remove_repeated_passages(docs: DataFrame, window_words: int = 50) -> DataFrame:
    """Deduplicate ``text`` as in :func:`cut_repeated_passages`, keeping all rows and columns."""
    joined_df, spans, cleaned = _join_spans(docs, window_words)
    return joined_df.withColumn("text", cleaned["text"]).drop(spans)
