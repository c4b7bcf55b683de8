"""Near-duplicate embedding detection using binary quantization (RaBitQ; Gao and Long, 2024).

Each vector is randomly rotated, and its sign bits form its code. With the cosine between vector
and code stored as a correction factor, the code gives an unbiased estimate of any inner product
and a confidence bound. A pair's exact similarity is computed only if that bound reaches the
threshold.

Candidate pairs are generated within cells. Each cell is a random direction, and a vector is
assigned to its few nearest cells. The cell count scales with the table, so cell size stays
constant. Only the quantized form is shuffled to all of a vector's cells; the full vector is
shuffled only to cells where it is part of a candidate pair.

A large cluster of near duplicates still skews its cells. Vectors within half the threshold angle
of the cluster's centroid are guaranteed to match, so they are counted as a clique without
pairwise comparison.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from gainsmith.llm.arrays import matrix_to_list_array
from gainsmith.llm.components import (
    connected_components,
    build_star_forest,
    with_component_id,
)
from gainsmith.llm.shuffles import stored
from gainsmith.llm.vectors import (
    DIGEST_COLUMNS,
    to_scaled_matrix,
    l2_normalize,
    lengths,
    rebatch_by_rows,
    filter_valid_vectors,
    with_digest,
)
from gainsmith.operators.joins import broadcast_if_small, skew_safe_join

_NUM_TRIAL_PAIRS = 20_000
_BATCH_ROWS = 256
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Quantizer:
    """Binary quantizer based on a random rotation with one output dimension per code bit."""

    rotation: np.ndarray

    @classmethod
    def random(cls, dimensions: int, rng: np.random.Generator) -> Self:
        """Sample a uniformly random rotation, padding the dimensions to a multiple of 64."""
        bits = 64 * math.ceil(dimensions / 64)
        q, r = np.linalg.qr(rng.standard_normal((bits, dimensions)))
        return cls((q * np.sign(np.diag(r))).T.astype(np.float32))

    @property
    def bits(self) -> int:
        """The code length in bits."""
        return self.rotation.shape[1]

    def rotated(self, vectors: np.ndarray) -> np.ndarray:
        """L2-normalize the vectors and apply the rotation."""
        return l2_normalize(vectors).astype(np.float32) @ self.rotation

    def encode(self, rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return codes as 64-bit words and their correction factors (code-to-vector cosines)."""
        codes = np.packbits(rotated > 0, axis=1).view(np.int64)
        return codes, np.abs(rotated).sum(axis=1) / math.sqrt(self.bits)

    def sketch(self, rotated: np.ndarray) -> dict[str, np.ndarray | pa.Array]:
        """Quantize to 4 bits, returning the ``levels``, ``step`` size and ``error`` norm."""
        steps = np.abs(rotated).max(axis=1) / 7.5
        levels = np.rint(rotated / steps[:, None] + 7.5).astype(np.uint8)
        packed = np.ascontiguousarray(levels[:, 0::2] << 4 | levels[:, 1::2]).view(
            np.int64
        )
        errors = lengths(rotated - self.restored(packed, steps))
        return {"levels": matrix_to_list_array(packed), "step": steps, "error": errors}

    def restored(self, packed: np.ndarray, steps: np.ndarray) -> np.ndarray:
        """Dequantize 4-bit sketches into approximations of the rotated vectors."""
        levels = np.stack(np.divmod(packed.view(np.uint8), 16), axis=2).reshape(
            len(packed), -1
        )
        return (levels - np.float32(7.5)) * steps[:, None]

    def estimates(
        self, codes: np.ndarray, factors: np.ndarray, rotated: np.ndarray
    ) -> np.ndarray:
        """Return unbiased cosine estimates between every encoded vector and every rotated one."""
        signs = np.unpackbits(codes.view(np.uint8), axis=1).astype(np.float32) * 2 - 1
        return signs / (factors[:, None] * math.sqrt(self.bits)) @ rotated.T

    def margins(
        self, factors: np.ndarray, cosine: float, confidence: float
    ) -> np.ndarray:
        """Return margins of ``confidence`` standard deviations for pairs at or above ``cosine``."""
        variances = np.maximum(factors**-2 - 1, 0) * (1 - cosine**2) / (self.bits - 1)
        return confidence * np.sqrt(variances) + 1e-5


@dataclass(frozen=True)
class CellPartitioner:
    """Assigns vectors to cells: random directions formed by concatenating two rows of ``halves``.

    There are ``len(halves) ** 2`` cells, but the ``per_vector`` nearest are found by searching
    each half of the coordinates separately.
    """

    halves: np.ndarray
    per_vector: int

    @classmethod
    def random(
        cls,
        num_cells: int,
        bits: int,
        cosine: float,
        miss_rate: float,
        rng: np.random.Generator,
    ) -> Self:
        """Sample about ``num_cells`` cells and calibrate ``per_vector`` to ``miss_rate``.

        The miss rate is the fraction of pairs at ``cosine`` that share no cell. After a random
        rotation, any pair is distributed like a random pair at the same angle, so the rate can be
        measured on synthetic pairs and holds for all data.
        """
        randn = lambda *shape: rng.standard_normal(shape, np.float32)
        partitioner = cls(
            l2_normalize(randn(max(math.ceil(math.sqrt(num_cells)), 1), bits // 2)), 1
        )
        left = l2_normalize(randn(_NUM_TRIAL_PAIRS, bits))
        orthogonal = randn(_NUM_TRIAL_PAIRS, bits)
        orthogonal = l2_normalize(
            orthogonal - left * (orthogonal * left).sum(axis=1, keepdims=True)
        )
        right = cosine * left + math.sqrt(1 - cosine**2) * orthogonal
        while True:
            missed = (
                partitioner.nearest(left)[:, :, None]
                != partitioner.nearest(right)[:, None]
            ).all((1, 2))
            if missed.sum() <= miss_rate * _NUM_TRIAL_PAIRS:
                return partitioner
            partitioner = replace(partitioner, per_vector=partitioner.per_vector + 1)
            left, right = left[missed], right[missed]

    def nearest(self, rotated: np.ndarray) -> np.ndarray:
        """Return the ids of the nearest cells for each rotated vector."""

        def top_k(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            k = min(self.per_vector, scores.shape[1])
            indices = np.argpartition(-scores, k - 1, axis=1)[:, :k]
            return indices, np.take_along_axis(scores, indices, axis=1)

        assignments = []
        for batch in np.array_split(rotated, math.ceil(len(rotated) / _BATCH_ROWS)):
            (ids_a, scores_a), (ids_b, scores_b) = (
                top_k(half @ self.halves.T) for half in np.hsplit(batch, 2)
            )
            cells = (ids_a[:, :, None] * len(self.halves) + ids_b[:, None]).reshape(
                len(batch), -1
            )
            indices, _ = top_k(
                (scores_a[:, :, None] + scores_b[:, None]).reshape(len(batch), -1)
            )
            assignments.append(np.take_along_axis(cells, indices, axis=1))
        return np.vstack(assignments)


def _quantize_vectors(
    distinct_df: DataFrame, quantizer: Quantizer, partitioner: CellPartitioner
) -> DataFrame:
    """Add each vector's ``code``, correction ``factor``, ``cells`` and 4-bit sketch."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_rows(batches):
            rotated = quantizer.rotated(
                to_scaled_matrix(batch["embedding"], len(quantizer.rotation))
            )
            codes, factors = quantizer.encode(rotated)
            yield pa.record_batch(
                dict(zip(batch.column_names, batch.columns))
                | {"code": matrix_to_list_array(codes), "factor": factors}
                | {
                    "cells": matrix_to_list_array(partitioner.nearest(rotated)),
                    **quantizer.sketch(rotated),
                }
            )

    added_schema = (
        "code array<long>, factor float, cells array<long>, "
        "levels array<long>, step float, error float"
    )
    return distinct_df.mapInArrow(
        encode, f"{distinct_df.schema.toDDL()}, {added_schema}"
    )


def _dot(left: Column, right: Column) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )


def _with_cliques(encoded_df: DataFrame, cosine: float, block_rows: int) -> DataFrame:
    """Add ``clique``: the largest hot cell with a centroid within half the threshold angle.

    A cell is hot if it has more than ``block_rows`` members. The column is null if none qualifies.
    """
    vector = F.col("embedding").cast("array<double>")
    centroid = F.col("centre")
    members = encoded_df.withColumns(
        {"norm": F.sqrt(_dot(vector, vector)), "cell": F.explode("cells")}
    )
    hot_cells = members.groupBy("cell").count().filter(F.col("count") > block_rows)
    if hot_cells.isEmpty():
        return encoded_df.withColumn("clique", F.lit(None).cast("long"))

    hot_members = skew_safe_join(members, hot_cells, ["cell"], "inner")
    centroids = (
        hot_members.select("cell", "norm", F.posexplode(vector))
        .groupBy("cell", "pos")
        .agg(F.sum(F.try_divide("col", "norm")).alias("sum"))
        .groupBy("cell")
        .agg(
            F.sort_array(F.collect_list(F.struct("pos", "sum")))["sum"].alias("centre")
        )
    )
    similarity = F.try_divide(
        _dot(vector, centroid), F.col("norm") * F.sqrt(_dot(centroid, centroid))
    )
    cliques = (
        skew_safe_join(hot_members, centroids, ["cell"], "inner")
        .filter(
            ~F.isnan(similarity)
            & (similarity > math.sqrt((1 + cosine) / 2) + _ROUNDING_TOLERANCE)
        )
        .groupBy(*DIGEST_COLUMNS)
        .agg(F.max_by("cell", F.struct("count", "cell")).alias("clique"))
    )
    return stored(skew_safe_join(encoded_df, cliques, DIGEST_COLUMNS))


def _group_into_tiles(members: DataFrame, block_rows: int) -> GroupedData:
    """Split each cell into blocks and group by block pair (tile), replicating rows as needed.

    A cell's largest clique, its core, occupies the last blocks exclusively. Core blocks are never
    paired with each other.
    """
    clique_size = F.when(F.isnotnull("clique"), F.col("count"))
    core_size = F.coalesce(F.max(clique_size), F.lit(0))
    layout = (
        members.groupBy("cell", "clique")
        .count()
        .groupBy("cell")
        .agg(
            F.max_by("clique", F.struct(clique_size, "clique")).alias("core"),
            F.ceil(core_size / block_rows).alias("core_blocks"),
            F.ceil((F.sum("count") - core_size) / block_rows).alias("other_blocks"),
        )
    )
    in_core = F.expr("clique = core")
    core_blocks = F.col("core_blocks")
    other_blocks = F.col("other_blocks")
    hash_to_block = lambda num_blocks: F.pmod(F.xxhash64("vec_id"), num_blocks)
    block = F.when(in_core, other_blocks + hash_to_block(core_blocks)).otherwise(
        hash_to_block(other_blocks)
    )
    num_partners = F.when(in_core, other_blocks).otherwise(other_blocks + core_blocks)
    return (
        skew_safe_join(members, broadcast_if_small(layout), ["cell"], "inner")
        .filter(num_partners > 0)
        .withColumns(
            {
                "block": block,
                "partner": F.explode(F.sequence(F.lit(0), num_partners - 1)),
            }
        )
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .select(*members.columns, "block", "low", "high")
        .groupBy("cell", "low", "high")
    )


def _column_to_matrix(tile: pa.Table, name: str) -> np.ndarray:
    return pc.list_flatten(tile[name]).to_numpy().reshape(len(tile), -1)


def _candidate_pairs(
    tile: pa.Table, quantizer: Quantizer, cosine: float, confidence: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield row indices, column indices and a mask of pairs whose upper bound reaches ``cosine``.

    Pairs within the same clique are skipped. One vector's code is compared with the other's
    sketch, whose quantization error widens the bound.
    """
    factors, steps, errors = (
        tile[name].to_numpy() for name in ("factor", "step", "error")
    )
    codes = _column_to_matrix(tile, "code")
    sketches = quantizer.restored(_column_to_matrix(tile, "levels"), steps)
    thresholds = cosine - quantizer.margins(factors, cosine, confidence)
    cliques = pc.coalesce(tile["clique"], ~np.arange(len(tile))).to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left, right = (
        np.flatnonzero(tile["block"].to_numpy() == block) for block in (low, high)
    )

    for start in range(0, len(left), _BATCH_ROWS):
        rows = left[start : start + _BATCH_ROWS]
        columns = right[start if low == high else 0 :]
        estimates = quantizer.estimates(codes[rows], factors[rows], sketches[columns])
        is_candidate = (
            estimates + errors[columns] / factors[rows, None] >= thresholds[rows, None]
        )
        is_candidate &= cliques[rows, None] != cliques[columns]
        if low == high:
            is_candidate &= rows[:, None] < columns
        row_mask = is_candidate.any(axis=1)
        column_mask = is_candidate.any(axis=0)
        yield rows[row_mask], columns[column_mask], is_candidate[row_mask][
            :, column_mask
        ]


def _links_in_tile(
    tile: pa.Table, quantizer: Quantizer, cosine: float, confidence: float
) -> pa.Table:
    """Return the link count and smallest reachable id for each linked vector in a tile.

    Each link is counted once: in the clique both vectors belong to, or else in the
    lowest-numbered cell they share.
    """
    ids = tile["vec_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    cell = tile["cell"][0].as_py()
    cells = _column_to_matrix(tile, "cells")
    vectors = to_scaled_matrix(tile["embedding"], len(quantizer.rotation))
    norms = lengths(vectors)

    n_links, forest = np.zeros(len(tile), np.int64), (ids[:0], ids[:0])
    for rows, columns, is_candidate in _candidate_pairs(
        tile, quantizer, cosine, confidence
    ):
        for earlier_cell in np.intersect1d(
            cells[rows][cells[rows] < cell], cells[columns]
        ):
            in_earlier_cell = (
                (cells[side] == earlier_cell).any(axis=1) for side in (rows, columns)
            )
            is_candidate &= ~np.outer(*in_earlier_cell)

        similarities = (
            vectors[rows] @ vectors[columns].T / np.outer(norms[rows], norms[columns])
        )
        is_linked = is_candidate & (similarities >= cosine)
        n_links[rows] += is_linked @ copies[columns]
        n_links[columns] += copies[rows] @ is_linked
        endpoints = (
            ids[side[indices]]
            for side, indices in zip((rows, columns), np.nonzero(is_linked))
        )
        forest = build_star_forest(*map(np.append, forest, endpoints))

    roots = dict(zip(*(endpoints.tolist() for endpoints in forest)))
    linked_ids = ids[n_links > 0]
    root_ids = np.array(
        [roots.get(vec_id, vec_id) for vec_id in linked_ids.tolist()], np.int64
    )
    return pa.table(
        {"vec_id": linked_ids, "n_links": n_links[n_links > 0], "root": root_ids}
    )


def _links_in_cliques(encoded_df: DataFrame) -> DataFrame:
    """Return link counts and roots within each clique, in the format of :func:`_links_in_tile`."""
    cliques = encoded_df.groupBy("clique").agg(
        F.sum("copies").alias("n"), F.min("vec_id").alias("root")
    )
    return skew_safe_join(encoded_df, cliques, ["clique"], "inner").selectExpr(
        "vec_id", "n - copies", "root"
    )


def find_similar_vector_groups(
    vectors: DataFrame,
    cosine: float = 0.95,
    miss_rate: float = 5e-4,
    confidence: float = 5.0,
    rows_per_cell: int = 64,
    block_rows: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Cluster near duplicates, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors are linked only if their exact cosine similarity is at least ``cosine``. Up to
    ``miss_rate`` of the pairs exactly at the threshold may share no cell; more similar pairs are
    missed far less often. A pair is pruned if its estimate is ``confidence`` standard deviations
    below the threshold. There is one cell per ``rows_per_cell`` vectors, and a task compares two
    blocks of at most about ``block_rows`` rows. ``component_id`` is the smallest id in the
    connected component, and that vector is the one kept.

    The result has one row per input row. Identical vectors are deduplicated before comparison and
    always link with each other. Rows dropped by :func:`filter_valid_vectors` have no links and are
    kept; a null id has a null component. Rows with duplicate ids are all returned, and link with
    each other if their vectors do. Other columns are ignored. Empty input gives an empty result.
    """
    if not 0 < cosine <= 1:
        raise ValueError("The cosine must lie in (0, 1]")
    valid_df, dimensions = filter_valid_vectors(vectors)
    rng = np.random.default_rng(seed)
    quantizer = Quantizer.random(dimensions, rng)
    num_cells = valid_df.count() // rows_per_cell
    partitioner = CellPartitioner.random(
        num_cells, quantizer.bits, cosine, miss_rate, rng
    )
    distinct_df = valid_df.groupBy(*DIGEST_COLUMNS).agg(
        F.min("vec_id").alias("vec_id"),
        F.count("*").alias("copies"),
        F.first("embedding").alias("embedding"),
    )
    encoded_df = _with_cliques(
        stored(_quantize_vectors(distinct_df, quantizer, partitioner)),
        cosine,
        block_rows,
    )

    def filter_candidates(tile: pa.Table) -> pa.Table:
        is_candidate = np.zeros(len(tile), bool)
        for left, right, _ in _candidate_pairs(tile, quantizer, cosine, confidence):
            is_candidate[left] = is_candidate[right] = True
        return tile.select(["vec_id", "cell"]).filter(is_candidate)

    def verify_candidates(tile: pa.Table) -> pa.Table:
        return _links_in_tile(tile, quantizer, cosine, confidence)

    members = encoded_df.withColumn("cell", F.explode("cells"))
    codes = members.drop(*DIGEST_COLUMNS, "copies", "embedding", "cells")
    candidates = (
        _group_into_tiles(codes, block_rows)
        .applyInArrow(filter_candidates, "vec_id long, cell long")
        .distinct()
    )
    tiles = _group_into_tiles(
        stored(
            skew_safe_join(
                candidates, encoded_df.drop(*DIGEST_COLUMNS), ["vec_id"], "inner"
            )
        ),
        block_rows,
    )
    tile_links = tiles.applyInArrow(
        verify_candidates, "vec_id long, n_links long, root long"
    )
    links = stored(tile_links.union(_links_in_cliques(encoded_df)))
    components = connected_components(links.select("vec_id", "root"))
    degrees = links.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    n_links = F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1
    results_by_digest = with_component_id(
        skew_safe_join(encoded_df, degrees, ["vec_id"]), "vec_id", components
    ).select(*DIGEST_COLUMNS, n_links.alias("n_links"), "component_id")
    component_id = F.coalesce("component_id", "vec_id")
    return skew_safe_join(
        with_digest(vectors),
        results_by_digest,
        DIGEST_COLUMNS,
        where="vec_id IS NOT NULL",
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )
