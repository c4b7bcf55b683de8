"""Connected components of an edge list, each labelled with its minimum node id."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gainsmith.llm.shuffles import stored
from gainsmith.operators.joins import skew_safe_join


def build_star_forest(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce in-memory edges to one edge from each non-root node to its component's minimum id."""
    nodes, node_indices = np.unique(np.concatenate((src, dst)), return_inverse=True)
    roots = np.arange(len(nodes))
    endpoints = node_indices.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = roots != np.arange(len(nodes))
    return nodes[is_child], nodes[roots[is_child]]


def _contract_edges(edges: DataFrame, edges_per_task: int) -> DataFrame:
    """Contract each chunk of about ``edges_per_task`` edges into stars, preserving connectivity."""

    def contract_chunk(buffered: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = (
            column.to_numpy() for column in pa.Table.from_batches(buffered).columns
        )
        return pa.record_batch(
            list(build_star_forest(*endpoints)), names=["child", "parent"]
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in batches:
            buffered.append(batch)
            if sum(map(len, buffered)) >= edges_per_task:
                yield contract_chunk(buffered)
                buffered = []
        if buffered:
            yield contract_chunk(buffered)

    num_partitions = max(math.ceil(edges.count() / edges_per_task), 1)
    return edges.repartition(num_partitions, "child", "parent").mapInArrow(
        contract_partition, edges.schema
    )


def _min_parents(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(F.col("child").alias(join_key)).agg(
        F.min("parent").alias("least")
    )


def _large_small_star_step(edges: DataFrame) -> DataFrame:
    """Run a large-star and a small-star step (Kiveris et al., 2014) using aggregates and joins."""
    large_star_edges = skew_safe_join(
        edges, _min_parents(edges, "parent"), ["parent"]
    ).select("child", F.coalesce("least", "parent").alias("parent"))
    return (
        skew_safe_join(
            large_star_edges,
            _min_parents(large_star_edges, "child"),
            ["child"],
            "inner",
        )
        .select(F.explode(F.array("child", "parent")).alias("node"), "least")
        .filter("node != least")
        .distinct()
        .toDF("child", "parent")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, child, 1, parent, 0) AS (node, is_child)")
    node_degrees = endpoints.groupBy("node").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("n")
    )
    return node_degrees.filter("is_child = 1 AND n > 1").count() == 0


def connected_components(
    edge_list: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Return ``node`` and ``component_id`` for every node except each component's minimum id.

    ``edge_list`` has two columns of long ids. Ordering, duplicates, self-loops and null endpoints
    do not affect the result. Each task first contracts its edges locally; path-halving iterations
    then merge components across partitions. No task collects a node's full adjacency list.
    """
    src_col, dst_col = edge_list.columns
    edges = edge_list.select(
        F.greatest(src_col, dst_col).alias("child"),
        F.least(src_col, dst_col).alias("parent"),
    )
    edges = stored(
        _contract_edges(stored(edges.filter("child != parent")), edges_per_task)
    )
    while not _is_star_forest(edges):
        edges = stored(_large_small_star_step(edges))
    return edges.toDF("node", "component_id")


def with_component_id(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Add the ``component_id`` of each id in ``node_col``, defaulting to the id itself."""
    joined_df = skew_safe_join(
        df, components.withColumnRenamed("node", node_col), [node_col]
    )
    return joined_df.withColumn("component_id", F.coalesce("component_id", node_col))
