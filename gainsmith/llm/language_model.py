"""An n-gram language model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of the uniform distribution and the maximum-likelihood estimate
of every order. The weights depend on the frequency of the token's contexts. They are fitted by
expectation-maximisation on a held-out ("deleted") fraction of the training texts.

Counts are not pruned, so the model scales with the corpus and always stays distributed. The corpus
is stored as token blocks. Each block shuffles its distinct n-grams to hash buckets, which aggregate
the counts and return the totals. N-grams are identified by a 64-bit hash.
"""

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gainsmith.llm.arrays import (
    SLICE_BYTES,
    matrix_to_list_array,
    mix64,
    counts_to_offsets,
    segment_sums,
    scale_to_range,
    rebatch_by_text_size,
)
from gainsmith.llm.shuffles import (
    PACKET_SCHEMA,
    Packets,
    choose_bucket_count,
    group_by_target,
    compress,
    decompress,
    route_packets,
    stored,
)
from gainsmith.llm.words import PRIMARY_HASH_BASE, Words

_BLOCK_SCHEMA = (
    "is_deleted boolean, n_tokens long, train_tokens long, train_texts long, "
    "doc_ids array<long>, trains array<boolean>, lengths array<long>, words binary, tokens binary"
)
_COUNT_REQUEST_FIELDS = (
    ("gram", "u8"),
    ("block", "i8"),
    ("slot", "i4"),
    ("count", "i4"),
    ("is_deleted", "?"),
)
_COUNT_RESPONSE_FIELDS = (
    ("order", "i1"),
    ("slot", "i4"),
    ("total", "i8"),
    ("kept", "i8"),
)
_TOKEN_DTYPE = np.dtype("i4")
_START, _END = np.uint64(1), np.uint64(2)

# Contexts are bucketed by the base-4 logarithm of their count; level 0 is an unseen context.
_LEVEL_THRESHOLDS = 4 ** np.arange(11)
_NUM_LEVELS = len(_LEVEL_THRESHOLDS) + 1
# Held-out tokens are grouped by their log2 estimates, quantised to this many steps per bit.
_STEPS_PER_BIT = 2
_ZERO_PROBABILITY_CODE = 255
_EM_ITERATIONS = 60


@dataclass(frozen=True)
class _TrainingTotals:
    """Token, text and vocabulary totals of the training data for a set of n-gram counts."""

    tokens: int
    texts: int
    vocabulary: int


def _build_token_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Tokenise texts into dictionary-encoded blocks, with about ``block_bytes`` of text per row."""

    def encode_block(batch: pa.RecordBatch, is_held_out: bool) -> pa.RecordBatch:
        words = Words.of(batch["text"], lower=True)
        encoded = words.strings().dictionary_encode()
        tokens = np.insert(
            encoded.indices.to_numpy(), words.offsets[1:], len(encoded.dictionary)
        )
        lengths = words.counts + 1
        is_train = batch["trains"].to_numpy(zero_copy_only=False)
        return pa.record_batch(
            {
                "is_deleted": [is_held_out],
                "n_tokens": [len(tokens)],
                "train_tokens": [lengths[is_train].sum()],
                "train_texts": [is_train.sum()],
                "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
                "trains": [is_train],
                "lengths": [lengths],
                "words": [
                    zstandard.compress(
                        " ".join(encoded.dictionary.to_numpy(False)).encode()
                    )
                ],
                "tokens": [compress(tokens)],
            }
        )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for is_held_out in (False, True):
                subset = batch.filter(pc.equal(batch["is_deleted"], is_held_out))
                for chunk in rebatch_by_text_size([subset], block_bytes):
                    yield encode_block(chunk, is_held_out)

    return docs.mapInArrow(encode_partition, _BLOCK_SCHEMA).withColumn(
        "block", F.monotonically_increasing_id()
    )


def _get_block_array(block: pa.Table | pa.RecordBatch, column: str) -> np.ndarray:
    return block[column][0].values.to_numpy(zero_copy_only=False)


def _lag_tokens(values: np.ndarray, lengths: np.ndarray, fill_value: int) -> np.ndarray:
    """Lag values by one token, using ``fill_value`` for the first token of each text."""
    shifted = np.roll(values, 1)
    shifted[counts_to_offsets(lengths)[:-1]] = fill_value
    return shifted


def _ngram_hashes(block: pa.Table | pa.RecordBatch, order: int) -> Iterator[np.ndarray]:
    """Yield the hashes of the n-grams ending at each token of a block, for n = 1 to ``order``."""
    words = Words.of(pa.array([zstandard.decompress(block["words"][0].as_py())]))
    tokens = np.append(words.hashes(), _END)[
        decompress(block["tokens"][0].as_py(), _TOKEN_DTYPE)
    ]
    yield (ngrams := mix64(tokens))
    for _ in range(1, order):
        contexts = _lag_tokens(ngrams, _get_block_array(block, "lengths"), _START)
        yield (ngrams := mix64(contexts * np.uint64(PRIMARY_HASH_BASE) + tokens))


def _lookup_ngram_counts(
    blocks: DataFrame, order: int, request_codec: Packets, response_codec: Packets
) -> DataFrame:
    """Return packets for each block with the corpus-wide counts of its n-grams of one order.

    The ``distinct`` column sums to the number of distinct n-grams in the training texts. A block
    sends one request per distinct n-gram, and n-grams with a zero count get no response.
    The most frequent n-grams occur in every block, so each bucket is unpacked in chunks.
    """

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            *_, ngrams = _ngram_hashes(block, order)
            unique_ngrams, counts = np.unique(ngrams, return_counts=True)
            is_train = np.repeat(
                _get_block_array(block, "trains"), _get_block_array(block, "lengths")
            )
            non_train_ngrams, non_train_counts = np.unique(
                ngrams[~is_train], return_counts=True
            )
            counts[np.searchsorted(unique_ngrams, non_train_ngrams)] -= non_train_counts
            yield request_codec.pack(
                request_codec.records(
                    scale_to_range(unique_ngrams, request_codec.targets),
                    gram=unique_ngrams,
                    block=block["block"][0].as_py(),
                    slot=np.arange(len(unique_ngrams)),
                    count=counts,
                    is_deleted=block["is_deleted"][0].as_py(),
                )
            )

    def build_responses(
        bucket_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        request_batches = list(bucket_batches)
        ngrams = np.empty(0, np.uint64)
        total_counts = np.empty(0)
        retained_counts = np.empty(0)
        for requests in request_codec.chunks(request_batches):
            ngrams, indices = np.unique(
                np.append(ngrams, requests["gram"]), return_inverse=True
            )
            total_counts = np.bincount(
                indices, np.append(total_counts, requests["count"])
            )
            retained_counts = np.bincount(
                indices,
                np.append(retained_counts, requests["count"] * ~requests["is_deleted"]),
            )

        pending_distinct_count = np.count_nonzero(total_counts)
        for requests in request_codec.chunks(request_batches):
            indices = np.searchsorted(ngrams, requests["gram"])
            records = response_codec.records(
                requests["block"],
                order=order,
                slot=requests["slot"],
                total=total_counts[indices],
                kept=retained_counts[indices] * requests["is_deleted"],
            )
            packets = response_codec.pack(records.compress(records["total"] > 0))
            distinct_counts = pending_distinct_count * (np.arange(len(packets)) == 0)
            pending_distinct_count -= distinct_counts.sum()
            yield packets.append_column("distinct", pa.array(distinct_counts))

    grouped_requests = group_by_target(
        blocks.mapInArrow(build_requests, PACKET_SCHEMA), request_codec
    )
    return grouped_requests.applyInArrow(
        build_responses, f"{PACKET_SCHEMA}, distinct long"
    )


def _token_ngram_counts(
    block: pa.Table, responses: np.ndarray, count_field: str, order: int
) -> list[np.ndarray]:
    """Return the counts of the n-grams ending at each token of a block, one array per order."""
    counts = []
    for n, ngrams in enumerate(_ngram_hashes(block, order), start=1):
        unique_ngrams, slots = np.unique(ngrams, return_inverse=True)
        slot_counts = np.zeros(len(unique_ngrams), np.int64)
        order_mask = responses["order"] == n
        slot_counts[responses["slot"][order_mask]] = responses[count_field][order_mask]
        counts.append(slot_counts[slots])
    return counts


def _ngram_estimates(
    counts: list[np.ndarray], lengths: np.ndarray, totals: _TrainingTotals
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's bucket and its uniform and maximum-likelihood estimates by order.

    Every word is followed by a token, so a context's count equals that of the (n-1)-gram ending at
    the previous token. A bucket id encodes each context's level as a base-``_NUM_LEVELS`` digit.
    """
    buckets = np.zeros(len(counts[0]), np.int64)
    uniform = np.full(len(buckets), 1 / (totals.vocabulary + 1))
    estimates = [uniform, counts[0] / max(totals.tokens, 1)]
    for lower_order_counts, ngram_counts in zip(counts, counts[1:]):
        context_counts = _lag_tokens(lower_order_counts, lengths, totals.texts)
        estimates.append(ngram_counts / np.maximum(context_counts, 1))
        buckets = buckets * _NUM_LEVELS + np.searchsorted(
            _LEVEL_THRESHOLDS, context_counts, "right"
        )
    return buckets, estimates


def _context_levels(buckets: np.ndarray, order: int) -> np.ndarray:
    return buckets[:, None] // _NUM_LEVELS ** np.arange(order - 2, -1, -1) % _NUM_LEVELS


def _usable_estimate_mask(buckets: np.ndarray, order: int) -> np.ndarray:
    """Flag the estimates in each bucket that are valid distributions: those with a seen context."""
    return np.column_stack(
        (np.ones((len(buckets), 2), bool), _context_levels(buckets, order) > 0)
    )


def fit_mixture_weights(
    estimates: np.ndarray, tokens: np.ndarray, usable_mask: np.ndarray
) -> np.ndarray:
    """Fit mixture weights by EM, weighting each row of ``estimates`` by its count in ``tokens``.

    A pseudocount of one per usable estimate keeps its weight above zero.
    """
    weights = usable_mask / usable_mask.sum()
    for _ in range(_EM_ITERATIONS):
        expected_counts = (
            weights * (tokens / (estimates @ weights) @ estimates) + usable_mask
        )
        weights = expected_counts / expected_counts.sum()
    return weights


def _fit_bucket_weights(
    blocks: DataFrame,
    responses: DataFrame,
    response_codec: Packets,
    order: int,
    kept: _TrainingTotals,
) -> np.ndarray:
    """Fit one row of mixture weights per bucket on all tokens in the held-out blocks.

    A bucket with no held-out tokens falls back to the nearest one with the same usable estimates.
    """

    def build_histogram(block: pa.Table, packets: pa.Table) -> pa.Table:
        counts = _token_ngram_counts(
            block, response_codec.unpack(packets), "kept", order
        )
        buckets, estimates = _ngram_estimates(
            counts, _get_block_array(block, "lengths"), kept
        )
        with np.errstate(divide="ignore"):
            steps = np.rint(-_STEPS_PER_BIT * np.log2(np.column_stack(estimates)))
        steps = steps.clip(max=_ZERO_PROBABILITY_CODE).astype(np.int64)
        bin_keys = mix64(steps @ 256 ** np.arange(order + 1)) + buckets.view(np.uint64)
        _, first_indices, token_counts = np.unique(
            bin_keys, return_index=True, return_counts=True
        )
        return pa.table(
            {
                "bucket": buckets[first_indices],
                "steps": matrix_to_list_array(steps[first_indices]),
                "n": token_counts,
            }
        )

    def fit_bucket(histogram: pa.Table) -> pa.Table:
        steps = (
            pc.list_flatten(histogram["steps"]).to_numpy().reshape(len(histogram), -1)
        )
        estimates = np.where(
            steps == _ZERO_PROBABILITY_CODE, 0, 2.0 ** (-steps / _STEPS_PER_BIT)
        )
        bucket = histogram["bucket"].to_numpy()[:1]
        weights = fit_mixture_weights(
            estimates,
            histogram["n"].to_numpy(),
            _usable_estimate_mask(bucket, order)[0],
        )
        return pa.table({"bucket": bucket, "weights": [weights]})

    held_out_blocks = blocks.filter("is_deleted")
    held_out_responses = responses.join(
        held_out_blocks, responses["route"] == held_out_blocks["block"], "left_semi"
    )
    fitted_weights = dict(
        held_out_blocks.groupBy("block")
        .cogroup(held_out_responses.groupBy("route"))
        .applyInArrow(build_histogram, "bucket long, steps array<long>, n long")
        .groupBy("bucket", "steps")
        .agg(F.sum("n").alias("n"))
        .groupBy("bucket")
        .applyInArrow(fit_bucket, "bucket long, weights array<double>")
        .collect()
    )
    buckets = np.arange(_NUM_LEVELS ** (order - 1))
    levels = _context_levels(buckets, order)
    usable_mask = _usable_estimate_mask(buckets, order)
    weights = usable_mask / usable_mask.sum(axis=1, keepdims=True)
    fitted_buckets = np.array(sorted(fitted_weights), np.int64)
    for bucket in buckets:
        if len(
            candidates := fitted_buckets[
                (usable_mask[fitted_buckets] == usable_mask[bucket]).all(axis=1)
            ]
        ):
            weights[bucket] = fitted_weights[
                candidates[np.abs(levels[candidates] - levels[bucket]).sum(1).argmin()]
            ]
    return weights


def score_with_interpolated_model(
    docs: DataFrame,
    trains: Column,
    order: int = 3,
    deleted_share: float = 0.1,
    block_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Score every text with an n-gram model trained on the rows where ``trains`` is true.

    Tokens are the words with A-Z lowercased, plus an end token. The output columns are ``doc_id``,
    ``trains``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``score``
    (log10 probability) and ``base_score`` (log10 probability under an add-one unigram model).
    Weights are fitted on a held-out ``deleted_share`` of the training texts; scoring uses counts
    from all of them. Each task processes ``block_bytes`` of text at a time; larger blocks send
    fewer count requests.

    Null and empty texts contain only the end token. Texts are never truncated. Each row is counted
    and scored separately, even if its id is null or duplicated; a null ``trains`` counts as false.
    With no training texts, all scores are 0. Other columns are ignored. Empty input gives an
    empty result.
    """
    if not 1 <= order <= 5:
        raise ValueError("The order must lie between 1 and 5")
    trains = F.coalesce(trains, F.lit(False))
    is_held_out = trains & (
        F.pmod(F.xxhash64("doc_id"), F.lit(1000)) < 1000 * deleted_share
    )
    split_cols = [trains.alias("trains"), is_held_out.alias("is_deleted")]
    docs = docs.select(F.col("doc_id").cast("long"), "text", *split_cols)
    blocks = stored(_build_token_blocks(docs, block_bytes))

    corpus_stats = blocks.selectExpr(
        "count(*) AS blocks",
        "ifnull(sum(n_tokens), 0) AS all_tokens",
        *(f"ifnull(sum(train_{unit}), 0) AS {unit}" for unit in ("tokens", "texts")),
        *(
            f"ifnull(sum(train_{unit}) FILTER (WHERE NOT is_deleted), 0) AS kept_{unit}"
            for unit in ("tokens", "texts")
        ),
    ).first()
    request_codec = Packets(
        _COUNT_REQUEST_FIELDS,
        choose_bucket_count(docs.sparkSession, corpus_stats.all_tokens),
    )
    response_codec = Packets(_COUNT_RESPONSE_FIELDS, corpus_stats.blocks)
    responses_by_order = [
        stored(_lookup_ngram_counts(blocks, n, request_codec, response_codec))
        for n in range(1, order + 1)
    ]
    vocab_size = responses_by_order[0].select(F.sum("distinct")).first()[0] or 0
    responses = route_packets(
        functools.reduce(DataFrame.union, responses_by_order).drop("distinct"),
        response_codec,
    )

    retained_totals = _TrainingTotals(
        corpus_stats.kept_tokens, corpus_stats.kept_texts, vocab_size
    )
    train_totals = _TrainingTotals(corpus_stats.tokens, corpus_stats.texts, vocab_size)
    weights = _fit_bucket_weights(
        blocks, responses, response_codec, order, retained_totals
    )
    if not train_totals.tokens:
        weights[:] = np.eye(order + 1)[0]

    def score_block(block: pa.Table, packets: pa.Table) -> pa.Table:
        counts = _token_ngram_counts(
            block, response_codec.unpack(packets), "total", order
        )
        lengths = _get_block_array(block, "lengths")
        buckets, estimates = _ngram_estimates(counts, lengths, train_totals)
        interpolated_probs = sum(
            weight[buckets] * estimate for weight, estimate in zip(weights.T, estimates)
        )
        add_one_probs = (counts[0] + 1) / (
            train_totals.tokens + train_totals.vocabulary + 1
        )
        offsets = counts_to_offsets(lengths)
        return pa.table(
            {
                "doc_id": block["doc_ids"][0].values,
                "trains": block["trains"][0].values,
                "n_tokens": lengths,
                "n_known": segment_sums(counts[0] > 0, offsets),
                "train_tokens": np.full(len(lengths), train_totals.tokens),
                "base_score": segment_sums(
                    np.log10(add_one_probs), offsets, np.float64
                ),
                "score": segment_sums(
                    np.log10(interpolated_probs), offsets, np.float64
                ),
            }
        )

    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("route"))
        .applyInArrow(
            score_block,
            "doc_id long, trains boolean, n_tokens long, n_known long, train_tokens long, "
            "base_score double, score double",
        )
    )
