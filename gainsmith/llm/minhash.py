"""Near-duplicate detection with one-permutation MinHash, verified against full shingle sets.

1. A single pass hashes each shingle into a bin, keeps each bin's minimum and fills empty bins by
   optimal densification (Shrivastava, 2017). Each band of bins is hashed to an LSH bucket key.
2. Documents with identical sets are deduplicated to the smallest id, so a duplicate costs one row.
3. Each bucket forms a star graph: members are compared only with the hub, its smallest id.
4. If a bucket's other members still span several connected components, more hubs are chosen and
   compared across components only, until no pair in the bucket can merge two components. Bucket
   sizes are not capped, so the result matches an all-pairs comparison within every bucket.
"""

import itertools
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gainsmith.llm.arrays import (
    to_list_array,
    matrix_to_list_array,
    mix64,
    segment_sums,
    scale_to_range,
    rebatch_by_text_size,
)
from gainsmith.llm.components import connected_components, with_component_id
from gainsmith.llm.shuffles import stored
from gainsmith.llm.words import Words, shingle_sets
from gainsmith.operators.joins import get_distinct_keys, skew_safe_join
from gainsmith.workspace import get_task_count

_EMPTY_BIN = np.uint64(2**64 - 1)
_SHINGLES_PER_CELL = 4_000_000
_HUB_GROWTH = 64
_PARITY_WORDS = 32

Size = int | Column


@dataclass(frozen=True)
class MinHash:
    """Matches documents whose sets of lowercased word shingles reach a Jaccard ``similarity``.

    Uses the largest band size for which a pair exactly at the threshold shares no bucket with
    probability at most ``miss_rate``. More similar pairs have a much lower false negative rate.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    bins: int = 256
    miss_rate: float = 1e-4

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.similarity <= 1:
            raise ValueError(
                "Shingles need a word, and the similarity must lie in (0, 1]"
            )
        if not self.band_bins:
            raise ValueError(
                f"{self.bins} bins are too few for a miss rate of {self.miss_rate}"
            )

    @property
    def band_bins(self) -> int:
        """The number of bins per LSH band."""
        miss_prob = lambda band_size: (1 - self.similarity**band_size) ** (
            self.bins // band_size
        )
        return max(
            (n for n in range(1, self.bins + 1) if miss_prob(n) <= self.miss_rate),
            default=0,
        )

    def links(self, overlap: Size, size_a: Size, size_b: Size) -> bool | Column:
        """Check set sizes and overlap against the Jaccard threshold, using integer arithmetic."""
        threshold = Fraction(self.similarity).limit_denominator(1_000_000)
        return (
            overlap * threshold.denominator
            >= (size_a + size_b - overlap) * threshold.numerator
        )

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted shingle hashes of each text, and their offsets."""
        words = Words.of(texts, lower=True)
        return shingle_sets(words.hashes(), words.offsets, self.shingle_words)

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of each set, as one row of per-bin minima.

        An empty bin copies the first non-empty bin in its own random probe order, which is the same
        for all sets. Two sets thus agree in a bin with probability equal to their Jaccard similarity.
        """
        set_sizes, num_bins = np.diff(offsets), self.bins
        minima = np.full((len(set_sizes), num_bins), _EMPTY_BIN)
        flat_indices = (shingles % np.uint64(num_bins)).view(np.int64)
        flat_indices += np.repeat(np.arange(len(set_sizes)) * num_bins, set_sizes)
        np.minimum.at(minima.ravel(), flat_indices, shingles)

        densified = minima.copy()
        rows, empty_bins = np.nonzero((minima == _EMPTY_BIN) & (set_sizes > 0)[:, None])
        for probe_bins in np.argsort(
            mix64(np.arange(num_bins * num_bins)).reshape(num_bins, num_bins), axis=0
        ):
            densified[rows, empty_bins] = fill_values = minima[
                rows, probe_bins[empty_bins]
            ]
            rows = rows[fill_values == _EMPTY_BIN]
            empty_bins = empty_bins[fill_values == _EMPTY_BIN]
        return densified

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per band for each signature."""
        band_size = self.band_bins
        used_bins = self.bins // band_size * band_size
        salted = mix64(signatures[:, :used_bins] + mix64(np.arange(used_bins)))
        return salted.reshape(len(signatures), -1, band_size).sum(axis=2).view(np.int64)


def _compute_sketches(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Compute each document's shingle count, 128-bit shingle set digest and LSH bucket keys."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            shingles, offsets = minhash.shingles(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": np.diff(offsets),
                    "digest_low": segment_sums(shingles.view(np.int64), offsets),
                    "digest_high": segment_sums(
                        mix64(shingles).view(np.int64), offsets
                    ),
                    "buckets": matrix_to_list_array(
                        minhash.buckets(minhash.signatures(shingles, offsets))
                    ),
                }
            )

    schema = "doc_id long, n_shingles long, digest_low long, digest_high long, buckets array<long>"
    return docs.mapInArrow(sketch_batches, schema)


def _candidate_buckets(distinct_sketches: DataFrame) -> DataFrame:
    """Return the members of non-singleton buckets, with each bucket's smallest id as ``hub``."""
    members = distinct_sketches.select(
        F.explode("buckets").alias("bucket"), "doc_id", "n_shingles"
    )
    hubs = members.groupBy("bucket").agg(
        F.min("doc_id").alias("hub"),
        F.min_by("n_shingles", "doc_id").alias("hub_shingles"),
        F.count("*").alias("size"),
    )
    return skew_safe_join(
        members, hubs.filter("size > 1").drop("size"), ["bucket"], "inner"
    )


def _verify_edges(edges: DataFrame, texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the ``doc_id``-``hub`` edges whose exact Jaccard similarity meets the threshold.

    Edges are hash-partitioned into cells by their leaf (``doc_id``). Each text is shuffled once per
    cell that needs it, so a leaf is sent once regardless of its edge count, and the leaves of one
    hub are distributed across all cells.
    """

    def verify_cell(cell_edges: pa.Table, cell_texts: pa.Table) -> pa.Table:
        sets_by_doc = defaultdict(list)
        for batch in rebatch_by_text_size(cell_texts.to_batches()):
            shingles, offsets = minhash.shingles(batch["text"])
            for doc_id, shingle_set in zip(
                batch["doc_id"].to_pylist(), np.split(shingles, offsets[1:])
            ):
                sets_by_doc[doc_id].append(shingle_set)
        pairs = cell_edges.select(["doc_id", "hub"])
        is_match = [
            any(
                minhash.links(
                    len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b)
                )
                for a, b in itertools.product(sets_by_doc[leaf], sets_by_doc[hub])
            )
            for leaf, hub in zip(*pairs.to_pydict().values())
        ]
        return pairs.filter(pa.array(is_match, pa.bool_()))

    edge_load = (F.col("n_shingles") + F.col("hub_shingles")).alias("load")
    edges = stored(edges.select("doc_id", "hub", edge_load).distinct())
    total_load = edges.select(F.sum("load")).first()[0]
    if not total_load:
        return edges.drop("load")
    num_cells = max(
        get_task_count(edges.sparkSession), math.ceil(total_load / _SHINGLES_PER_CELL)
    )
    assign_cells = lambda: edges.select(
        F.pmod(F.xxhash64("doc_id"), F.lit(num_cells)).alias("cell"), "*"
    )
    cell_doc_ids = assign_cells().select(
        "cell", F.explode(F.array("doc_id", "hub")).alias("doc_id")
    )
    cell_texts = skew_safe_join(cell_doc_ids.distinct(), texts, ["doc_id"], "inner")
    cogrouped = assign_cells().groupBy("cell").cogroup(cell_texts.groupBy("cell"))
    return stored(cogrouped.applyInArrow(verify_cell, "doc_id long, hub long"))


def _parity_bitmaps(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one bitmap per set, in which each shingle toggles one bit.

    Shared shingles cancel out, so the Hamming distance between two bitmaps is a lower bound on the
    size of the sets' symmetric difference (Sandes et al., 2020).
    """
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    bits = scale_to_range(shingles, 64 * _PARITY_WORDS)
    bitmaps = np.zeros((len(offsets) - 1, _PARITY_WORDS), np.int64)
    np.bitwise_xor.at(
        bitmaps.ravel(), rows * _PARITY_WORDS + bits // 64, 1 << bits % 64
    )
    return bitmaps


def _with_overlap_bounds(
    members: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Add each member's ``parity`` bitmap and an upper bound on its ``shareable`` shingles.

    A shingle is not shareable if it occurs in no other component. Members whose bound rules out a
    match with even the smallest set in their bucket are pruned. This eliminates the large buckets
    caused by a common passage, in linear time and without losing any matches.
    """

    def add_shingle_columns(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            shingles, offsets = minhash.shingles(batch["text"])
            yield (
                batch.drop_columns("text")
                .append_column(
                    "shingles", to_list_array(shingles.view(np.int64), offsets)
                )
                .append_column(
                    "parity", matrix_to_list_array(_parity_bitmaps(shingles, offsets))
                )
            )

    member_texts = skew_safe_join(
        members.select("doc_id", "component_id").distinct(), texts, ["doc_id"], "inner"
    )
    schema = "doc_id long, component_id long, shingles array<long>, parity array<long>"
    member_shingles = stored(member_texts.mapInArrow(add_shingle_columns, schema))
    private_counts = (
        member_shingles.select(
            "doc_id", "component_id", F.explode("shingles").alias("shingle")
        )
        .groupBy("shingle")
        .agg(
            (F.min("component_id") == F.max("component_id")).alias("is_private"),
            F.array_distinct(F.array(F.min("doc_id"), F.max("doc_id"))).alias(
                "holders"
            ),
        )
        .filter("is_private")
        .select(F.explode("holders").alias("doc_id"))
        .groupBy("doc_id")
        .agg(F.count("*").alias("private"))
    )
    bounds = member_shingles.select("doc_id", "parity").join(
        private_counts, "doc_id", "left"
    )
    best_match_size = F.greatest("smallest_set", "shareable")
    return (
        skew_safe_join(members, bounds, ["doc_id"], "inner")
        .withColumn("shareable", F.col("n_shingles") - F.coalesce("private", F.lit(0)))
        .filter(minhash.links(F.col("shareable"), F.col("n_shingles"), best_match_size))
    )


def _candidate_hub_edges(
    members: DataFrame, hubs: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return edges from hubs to members of other components that pass both exact overlap bounds."""
    column_mapping = {"doc_id": "hub", "n_shingles": "hub_shingles"} | {
        name: f"hub_{name}" for name in ("shareable", "parity", "component_id")
    }
    hamming_distance = F.expr(
        " + ".join(
            f"bit_count(parity[{i}] ^ hub_parity[{i}])" for i in range(_PARITY_WORDS)
        )
    )
    set_sizes = F.col("n_shingles"), F.col("hub_shingles")
    hubs = hubs.select("bucket", *column_mapping).withColumnsRenamed(column_mapping)
    return (
        skew_safe_join(members, hubs, ["bucket"], "inner")
        .filter("component_id != hub_component_id")
        .filter(minhash.links(F.least("shareable", "hub_shareable"), *set_sizes))
        .filter(
            minhash.links(
                F.shiftright(sum(set_sizes) - hamming_distance, 1), *set_sizes
            )
        )
    )


def _unresolved_bucket_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of buckets spanning several components, with statistics for hub selection.

    ``outsiders`` is the number of members outside the bucket's ``largest`` component.
    """
    members = stored(with_component_id(members, "doc_id", components))
    component_stats = members.groupBy("bucket", "component_id").agg(
        F.count("*").alias("size"),
        F.min("doc_id").alias("first"),
        F.min("n_shingles").alias("n"),
    )
    sort_key = F.struct("size", "first")
    bucket_stats = component_stats.groupBy("bucket").agg(
        (F.sum("size") - F.max("size")).alias("outsiders"),
        F.max_by("component_id", sort_key).alias("largest"),
        F.min_by("first", sort_key).alias("first_outsider"),
        F.min("n").alias("smallest_set"),
    )
    return stored(
        skew_safe_join(
            members, bucket_stats.filter("outsiders > 0"), ["bucket"], "inner"
        )
    )


def _find_components(
    distinct_sketches: DataFrame, docs: DataFrame, minhash: MinHash
) -> DataFrame:
    """Compute the connected components of the similarity graph over distinct shingle sets."""
    members = stored(_candidate_buckets(distinct_sketches))
    texts = stored(
        docs.join(get_distinct_keys(members, ["doc_id"]), "doc_id", "left_semi")
    )
    leaves = members.filter("doc_id != hub")
    components = connected_components(_verify_edges(leaves, texts, minhash))

    unresolved = _unresolved_bucket_members(
        leaves.select("bucket", "doc_id", "n_shingles"), components
    )
    if unresolved.isEmpty():
        return components
    columns = ["bucket", "doc_id", "n_shingles", "shareable", "parity"]
    unresolved = _with_overlap_bounds(unresolved, texts, minhash)
    for iteration in itertools.count(1):
        unresolved = _unresolved_bucket_members(unresolved.select(columns), components)
        if unresolved.isEmpty():
            return components
        # Sample a few hubs first: they perform most merges, so later hubs need fewer edges.
        uniform_hash = (
            F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(iteration)), 11) / 2.0**53
        )
        is_hub = (F.col("doc_id") == F.col("first_outsider")) | (
            (F.col("component_id") != F.col("largest"))
            & (uniform_hash * F.col("outsiders") < _HUB_GROWTH**iteration)
        )
        candidate_edges = _candidate_hub_edges(
            unresolved, unresolved.filter(is_hub), minhash
        )
        verified_edges = _verify_edges(candidate_edges, texts, minhash)
        if not verified_edges.isEmpty():
            components = connected_components(verified_edges.union(components))
        unresolved = unresolved.filter(~is_hub)
        if unresolved.filter("component_id != largest").isEmpty():
            return components


def find_near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    ``component_id`` is the smallest id in the connected component, and that document is kept.

    Null texts and texts without words never match. A text shorter than one shingle is treated as a
    single shingle, and texts are never truncated. The similarity threshold is inclusive. A row with
    a null id never matches, has a null component and is kept. Rows that share an id are matched as
    one document and are all returned. Other columns are ignored. Empty input yields an empty
    result.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = stored(_compute_sketches(docs, minhash))
    dedup_keys = ["n_shingles", "digest_low", "digest_high"]
    distinct_sketches = stored(
        sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy(dedup_keys)
        .agg(F.min("doc_id").alias("doc_id"), F.first("buckets").alias("buckets"))
    )
    components = _find_components(distinct_sketches, docs, minhash)
    set_components = with_component_id(distinct_sketches, "doc_id", components).select(
        *dedup_keys, "component_id"
    )
    component_id = F.coalesce("component_id", "doc_id")
    return skew_safe_join(
        sketches, set_components, dedup_keys, where="doc_id IS NOT NULL"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows that :func:`find_near_duplicate_groups` keeps, with all columns unchanged."""
    duplicate_ids = get_distinct_keys(
        find_near_duplicate_groups(docs, minhash).filter(~F.col("kept")), ["doc_id"]
    )
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )
