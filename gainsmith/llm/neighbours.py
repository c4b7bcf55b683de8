"""Approximate cosine nearest neighbour search with a permutation index (Amato and Savino, 2008).

Each vector is represented by an ordered list of its nearest pivots, and is added to the inverted
files of the first few. A query probes the files of its own nearest pivots, ranks their entries by
Spearman's footrule distance between the two orderings, and reranks the best by exact cosine.

The number of files to probe depends on how clustered the vectors are, so :func:`calibrate`
estimates it from brute-force ground truth.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from gainsmith.llm.arrays import (
    matrix_to_list_array,
    counts_to_offsets,
    concat_ranges,
    run_offsets,
)
from gainsmith.llm.shuffles import stored
from gainsmith.llm.vectors import (
    DIGEST_COLUMNS,
    to_scaled_matrix,
    l2_normalize,
    paired_cosines,
    rebatch_by_rows,
    filter_valid_vectors,
)
from gainsmith.operators.joins import broadcast_if_small, skew_safe_join
from gainsmith.workspace import get_task_count

_NEIGHBOUR_SCHEMA = "query_id long, vec_id long, score double"
_MAX_PIVOTS = 8192
_SAMPLE_PER_PIVOT = 3
_ENTRIES_PER_SHARD = 65_536
_QUERIES_PER_BLOCK = 65_536
_BATCH_ROWS = 512


@dataclass(frozen=True)
class PermutationIndex:
    """Unit-length ``pivots``, and ``entries`` holding each vector's nearest pivots as ``prefix``.

    An entry belongs to the inverted files of the first ``postings`` pivots of its prefix.
    """

    pivots: np.ndarray
    entries: DataFrame
    postings: int


@dataclass(frozen=True)
class SearchParams:
    """The number of inverted files to probe, and the footrule distance cutoff for reranking.

    ``recall`` is the recall that these settings achieved on a sample, if it was measured.
    """

    files: int
    footrule: int
    recall: float | None = None


def _farthest_first_traversal(points: np.ndarray, count: int) -> np.ndarray:
    """Select points farthest first, so that a large group of duplicates gets only one pivot."""
    max_similarity = np.full(len(points), -np.inf)
    selected = []
    for _ in range(min(count, len(points))):
        selected.append(max_similarity.argmin())
        max_similarity = np.maximum(max_similarity, points @ points[selected[-1]])
    return points[sorted(set(selected))]


def _pivot_order(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.argsort(-(vectors @ pivots.T), axis=1).astype(np.int32)


def _pivot_ranks(order: np.ndarray) -> np.ndarray:
    ranks = np.empty_like(order)
    np.put_along_axis(ranks, order, np.arange(order.shape[1]), axis=1)
    return ranks


def _prefix_matrix(rows: pa.Table) -> np.ndarray:
    return pc.list_flatten(rows["prefix"]).to_numpy().reshape(len(rows), -1)


def _sample_vectors(rows: DataFrame, size: int, salt: str) -> pa.Table:
    sort_key = F.xxhash64(F.lit(salt), "vec_id")
    return (
        rows.select("vec_id", "embedding")
        .orderBy(sort_key)
        .limit(size)
        .toArrow()
        .sort_by("vec_id")
    )


def build_index(
    vectors: DataFrame, prefix_length: int = 32, postings: int = 3
) -> PermutationIndex:
    """Build a permutation index over the ``n`` valid vectors, using about ``4 * sqrt(n)`` pivots.

    At most 8192 pivots are selected, from a sample of three vectors per pivot. Duplicate rows
    produce a single entry.
    """
    valid_vectors, dimensions = filter_valid_vectors(vectors)
    num_pivots = min(math.ceil(4 * math.sqrt(valid_vectors.count())), _MAX_PIVOTS)
    sample = to_scaled_matrix(
        _sample_vectors(valid_vectors, _SAMPLE_PER_PIVOT * num_pivots, "pivots")[
            "embedding"
        ],
        dimensions,
    )
    pivots = (
        _farthest_first_traversal(l2_normalize(sample), num_pivots)
        if num_pivots
        else np.eye(1, dimensions)
    )

    def compute_prefixes(embeddings: pa.Array) -> pa.Array:
        matrix = to_scaled_matrix(embeddings, dimensions)
        chunks = np.array_split(matrix, math.ceil(len(matrix) / _BATCH_ROWS))
        prefixes = [
            _pivot_order(chunk, pivots)[:, :prefix_length].copy() for chunk in chunks
        ]
        return matrix_to_list_array(np.vstack(prefixes).astype(np.int16))

    distinct_vectors = valid_vectors.dropDuplicates([*DIGEST_COLUMNS, "vec_id"])
    entries = distinct_vectors.withColumn(
        "prefix", F.arrow_udf(compute_prefixes, "array<short>")("embedding")
    )
    return PermutationIndex(pivots, stored(entries), postings)


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    score_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return candidates.withColumn("rank", F.row_number().over(score_window)).filter(
        F.col("rank") <= k
    )


def _top_k_indices(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the top ``k`` finite scores per row, breaking ties by lowest column."""
    kth_score = np.partition(scores, -min(k, scores.shape[1]), axis=1)[
        :, [-min(k, scores.shape[1])]
    ]
    rows, columns = np.nonzero((scores >= kth_score) & (scores > -np.inf))
    order = np.lexsort((-scores[rows, columns], rows))
    top_k = order[concat_ranges(np.diff(run_offsets(rows))) < k]
    return rows[top_k], columns[top_k]


def find_exact_neighbours(
    index: PermutationIndex, queries: pa.Table, k: int
) -> DataFrame:
    """Find the ``k`` nearest entries and their prefixes by brute force, for a small query set."""
    dimensions = index.pivots.shape[1]
    query_ids = queries["vec_id"].to_numpy()
    query_vectors = l2_normalize(to_scaled_matrix(queries["embedding"], dimensions))

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_rows(
            (batch.sort_by("vec_id") for batch in batches), 4096
        ):
            scores = (
                query_vectors
                @ l2_normalize(to_scaled_matrix(batch["embedding"], dimensions)).T
            )
            scores[query_ids[:, None] == batch["vec_id"].to_numpy()] = -np.inf
            rows, columns = _top_k_indices(scores, k)
            vec_ids = batch["vec_id"].take(columns)
            prefixes = batch["prefix"].take(columns)
            yield pa.record_batch(
                [query_ids[rows], vec_ids, scores[rows, columns], prefixes],
                names=["query_id", "vec_id", "score", "prefix"],
            )

    return _top_k_per_query(
        index.entries.mapInArrow(
            scan_batches, f"{_NEIGHBOUR_SCHEMA}, prefix array<short>"
        ),
        k,
    )


def calibrate(
    index: PermutationIndex, k: int, target_recall: float = 0.98, sample_rows: int = 400
) -> SearchParams:
    """Return search parameters that reach ``target_recall`` on ``sample_rows`` sampled entries.

    The allowed miss rate is split equally between the probe count and the reranking cutoff.
    """
    sample = _sample_vectors(index.entries, sample_rows, "calibration")
    ground_truth = find_exact_neighbours(index, sample, k).toArrow()
    if not len(ground_truth):
        return SearchParams(files=1, footrule=0)
    order = _pivot_order(
        to_scaled_matrix(sample["embedding"], index.pivots.shape[1]), index.pivots
    )
    query_indices = np.searchsorted(
        sample["vec_id"].to_numpy(), ground_truth["query_id"].to_numpy()
    )
    ranks = _pivot_ranks(order)[query_indices[:, None], _prefix_matrix(ground_truth)]
    required_files = ranks[:, : index.postings].min(axis=1) + 1
    footrules = np.abs(ranks - np.arange(ranks.shape[1])).sum(axis=1)
    get_cutoff = lambda values: int(
        np.quantile(values, (1 + target_recall) / 2, method="higher")
    )
    is_retrieved = (required_files <= get_cutoff(required_files)) & (
        footrules <= get_cutoff(footrules)
    )
    return SearchParams(
        get_cutoff(required_files), get_cutoff(footrules), float(is_retrieved.mean())
    )


@dataclass(frozen=True)
class _ShardLayout:
    """Assigns entries to equal-sized shards, ordered by their *home* (nearest) pivot.

    The slots of home pivot ``p`` start at ``edges[p]``. Row ``f`` of ``homes`` is a bitmap of the
    home pivots of the entries in file ``f``. The pivot limit bounds the total size to about 8 MB.
    """

    edges: np.ndarray
    shard_size: int
    file_sizes: np.ndarray
    homes: np.ndarray

    def shards(self, files: np.ndarray) -> np.ndarray:
        """Return the shards that may contain entries from any of the given inverted files."""
        bitmap = np.bitwise_or.reduce(self.homes[files]).view(np.uint8)
        home_pivots = np.flatnonzero(np.unpackbits(bitmap, bitorder="little"))
        first_shard = self.edges[home_pivots] // self.shard_size
        last_shard = (self.edges[home_pivots + 1] - 1) // self.shard_size
        return np.unique(concat_ranges(last_shard - first_shard + 1, first_shard))

    def placed(self, entries: DataFrame) -> DataFrame:
        """Return the entries with their assigned ``shard``."""
        slot_counts = np.diff(self.edges)
        slot_ranges = pa.table(
            {
                "home": np.arange(len(slot_counts)),
                "first": self.edges[:-1],
                "slots": slot_counts,
            }
        )
        slot_ranges = F.broadcast(entries.sparkSession.createDataFrame(slot_ranges))
        slot = F.col("first") + F.pmod(F.xxhash64("vec_id", *DIGEST_COLUMNS), "slots")
        return entries.join(slot_ranges, F.col("prefix")[0] == F.col("home")).select(
            F.floor(slot / self.shard_size).alias("shard"),
            "vec_id",
            "embedding",
            "prefix",
        )


def _build_shard_layout(
    entries: DataFrame, num_pivots: int, postings: int
) -> _ShardLayout:
    home_pivot = F.col("prefix")[0].alias("home")
    bitmap_words = (
        entries.select(
            home_pivot, F.explode(F.slice("prefix", 1, postings)).alias("file")
        )
        .groupBy("file", F.expr("home div 64"))
        .agg(
            F.expr("bit_or(1L << (home % 64))"),
            F.count("*"),
            F.expr("count_if(file = home)"),
        )
    )
    file_ids, word_indices, bits, posting_counts, home_counts = (
        column.to_numpy() for column in bitmap_words.toArrow().columns
    )
    home_bitmaps = np.zeros((num_pivots, math.ceil(num_pivots / 64)), "<i8")
    home_bitmaps[file_ids, word_indices] = bits
    offsets = counts_to_offsets(np.bincount(file_ids, home_counts, num_pivots))
    shard_size = min(
        int(offsets[-1]) // get_task_count(entries.sparkSession) + 1, _ENTRIES_PER_SHARD
    )
    return _ShardLayout(
        offsets,
        shard_size,
        np.bincount(file_ids, posting_counts, num_pivots),
        home_bitmaps,
    )


def _limit_duplicate_vectors(entries: DataFrame, count: int) -> DataFrame:
    """Keep the ``count`` smallest ids among identical vectors, ranking only their digests."""
    duplicate_rank = F.row_number().over(
        Window.partitionBy(*DIGEST_COLUMNS).orderBy("vec_id")
    )
    ranked = entries.select(
        *DIGEST_COLUMNS, F.col("vec_id").alias("last_id"), duplicate_rank.alias("copy")
    )
    cutoff_ids = broadcast_if_small(ranked.filter(F.col("copy") == count).drop("copy"))
    return skew_safe_join(
        entries, cutoff_ids, DIGEST_COLUMNS, "left_anti", where="vec_id > last_id"
    )


def _route_queries_to_shards(
    queries: DataFrame, pivots: np.ndarray, layout: _ShardLayout, files: int, rows: int
) -> DataFrame:
    """Replicate each query to every shard that holds part of an inverted file it probes.

    A query probes at least ``files`` files, and more if those have fewer than ``rows`` postings.
    """

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_rows(batches, _BATCH_ROWS):
            pivot_orders = _pivot_order(
                to_scaled_matrix(batch["embedding"], pivots.shape[1]), pivots
            )
            files_below_min = (
                layout.file_sizes[pivot_orders].cumsum(axis=1) < rows
            ).sum(axis=1)
            probe_counts = np.maximum(files_below_min + 1, files)
            shards = [
                layout.shards(order[:count])
                for order, count in zip(pivot_orders, probe_counts)
            ]
            yield pa.record_batch(
                [batch["vec_id"], batch["embedding"], probe_counts, pa.array(shards)],
                names=["query_id", "query", "files", "shards"],
            )

    vector_type = queries.schema["embedding"].dataType.simpleString()
    routed_queries = queries.mapInArrow(
        route_batches,
        f"query_id long, query {vector_type}, files long, shards array<long>",
    )
    return routed_queries.select(
        "query_id", "query", "files", F.explode("shards").alias("shard")
    )


def _footrule_distances(ranks: np.ndarray, prefixes: np.ndarray) -> np.ndarray:
    """Compute Spearman's footrule distance between each query's pivot ranks and each prefix."""
    ranks_by_pivot = np.ascontiguousarray(ranks.T)
    distances = np.zeros((len(prefixes), len(ranks)), np.int32)
    for position, pivot_ids in enumerate(prefixes.T):
        rank_diffs = ranks_by_pivot[pivot_ids]
        rank_diffs -= position
        distances += np.abs(rank_diffs, out=rank_diffs)
    return distances.T


def _search_shard(
    entry_batches: list[pa.Table],
    query_batch: pa.Table,
    pivots: np.ndarray,
    postings: int,
    k: int,
    footrule_cutoff: int,
) -> pa.Table:
    """Return the top ``k`` entries per query in a batch, from the files it probes in one shard."""
    query_ids = query_batch["query_id"].to_numpy()
    query_vectors = to_scaled_matrix(query_batch["query"], pivots.shape[1])
    ranks = _pivot_ranks(_pivot_order(query_vectors, pivots)).astype(np.int16)
    is_probed = ranks < query_batch["files"].to_numpy()[:, None]

    results = [(query_ids[:0], query_ids[:0], np.empty(0))]
    for batch in entry_batches:
        vec_ids = batch["vec_id"].to_numpy()
        prefixes = _prefix_matrix(batch)
        is_candidate = is_probed[:, prefixes[:, :postings].T].any(axis=1) & (
            query_ids[:, None] != vec_ids
        )
        if not len(active_queries := np.flatnonzero(is_candidate.any(axis=1))):
            continue
        footrules = np.where(
            is_candidate[active_queries],
            _footrule_distances(ranks[active_queries], prefixes),
            np.inf,
        )
        kth_index = min(k, len(batch)) - 1
        cutoffs = np.maximum(
            np.partition(footrules, kth_index, axis=1)[:, [kth_index]], footrule_cutoff
        )
        rerank_indices = np.nonzero(
            (footrules <= cutoffs) & is_candidate[active_queries]
        )
        vectors = to_scaled_matrix(batch["embedding"], pivots.shape[1])
        scores = np.full(footrules.shape, -np.inf)
        scores[rerank_indices] = paired_cosines(
            query_vectors[active_queries], vectors, *rerank_indices
        )
        rows, columns = _top_k_indices(scores, k)
        results.append(
            (query_ids[active_queries[rows]], vec_ids[columns], scores[rows, columns])
        )

    table = pa.table(
        list(map(np.concatenate, zip(*results))), names=["query_id", "vec_id", "score"]
    )
    max_scores = table.group_by(["query_id", "vec_id"], use_threads=False).aggregate(
        [("score", "max")]
    )
    sort_keys = [
        ("query_id", "ascending"),
        ("score", "descending"),
        ("vec_id", "ascending"),
    ]
    table = max_scores.rename_columns({"score_max": "score"}).sort_by(sort_keys)
    return table.filter(
        concat_ranges(np.diff(run_offsets(table["query_id"].to_numpy()))) < k
    )


def _split_into_batches(rows: pa.Table) -> list[pa.Table]:
    return [
        rows.slice(start, _BATCH_ROWS) for start in range(0, len(rows), _BATCH_ROWS)
    ]


def search(
    index: PermutationIndex, queries: DataFrame, k: int, effort: SearchParams
) -> DataFrame:
    """Return the top ``k`` per query: ``query_id``, ``rank``, ``vec_id`` and exact cosine ``score``.

    An entry is stored in one shard with all its postings, so it is shuffled and ranked once
    regardless of how many files list it. Shards are equal-sized and their queries are split into
    blocks, so a pivot with many entries or many queries does not cause task skew.

    A query never matches an entry with its own id, and matches all others if there are at most
    ``k``. Ties go to the smaller id. Rows rejected by :func:`filter_valid_vectors` are excluded on
    both sides. Rows that share an id are deduplicated, keeping the best score. Other columns are
    ignored. Empty input on either side yields an empty result.
    """
    pivots, postings = index.pivots, index.postings
    # Keep k + 1 duplicates of a vector, as one may be the query. The rest cannot be in any top k.
    eligible_entries = _limit_duplicate_vectors(index.entries, k + 1)
    layout = _build_shard_layout(eligible_entries, len(pivots), postings)

    valid_queries, _ = filter_valid_vectors(queries, pivots.shape[1])
    routed_queries = _route_queries_to_shards(
        valid_queries, pivots, layout, effort.files, (k + 1) * postings
    )
    block_counts = routed_queries.groupBy("shard").agg(
        F.ceil(F.count("*") / _QUERIES_PER_BLOCK).alias("blocks")
    )
    block_counts = broadcast_if_small(block_counts)

    def group_by_block(rows: DataFrame, block: Column) -> GroupedData:
        rows = skew_safe_join(rows, block_counts, ["shard"], "inner").withColumn(
            "block", block
        )
        return rows.drop("blocks").groupBy("shard", "block")

    def search_block(entries: pa.Table, block_queries: pa.Table) -> pa.Table:
        sorted_entries = entries.take(
            pc.sort_indices(pc.list_element(entries["prefix"], 0))
        )
        entry_batches = [
            batch.sort_by("vec_id") for batch in _split_into_batches(sorted_entries)
        ]
        return pa.concat_tables(
            _search_shard(
                entry_batches, query_batch, pivots, postings, k, effort.footrule
            )
            for query_batch in _split_into_batches(block_queries) or [block_queries]
        )

    all_blocks = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    query_block = F.pmod(F.xxhash64("query_id"), "blocks")
    cogrouped = group_by_block(layout.placed(eligible_entries), all_blocks).cogroup(
        group_by_block(routed_queries, query_block)
    )
    candidates = cogrouped.applyInArrow(search_block, _NEIGHBOUR_SCHEMA)
    distinct_candidates = candidates.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    return _top_k_per_query(distinct_candidates, k).select(
        "query_id", "rank", "vec_id", "score"
    )
