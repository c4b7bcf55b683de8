"""Group accounts that belong to the same taxpayer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gainsmith.functions.text import normalize_identifier
from gainsmith.operators.joins import skew_safe_join
from gainsmith.workspace import checkpoint


def _get_min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(join_key)).agg(F.min("low").alias("least"))


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Run one large-star and one small-star step, shortening paths while preserving components."""
    edges = skew_safe_join(edges, _get_min_neighbours(edges, "low"), ["low"]).select(
        "high", F.coalesce("least", "low").alias("low")
    )
    other_endpoint = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        skew_safe_join(edges, _get_min_neighbours(edges, "high"), ["high"])
        .select(other_endpoint.alias("high"), F.col("least").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a lower neighbour has no other edge."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    node_degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("edges"), F.max("is_high").alias("is_high")
    )
    return node_degrees.filter((F.col("is_high") == 1) & (F.col("edges") > 1)).isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its component's smallest node, as ``root``.

    Roots themselves are omitted. This is the alternating star algorithm of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014): the iteration count is logarithmic in
    the longest path, the edge count never grows, and adjacency lists are never collected.
    """
    endpoint_cols = links.columns
    edges = links.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    )
    edges = checkpoint(edges.filter(F.col("high") != F.col("low")))
    while not _is_star_forest(edges):
        edges = checkpoint(_contract_edges(edges))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def link_taxpayers(accounts: DataFrame) -> DataFrame:
    """Assign each account a taxpayer ID (its group's smallest account ID) and the group's size.

    Accounts that share a tax reference are merged into one node first, so the iterative step
    only handles account replacements that span different tax references.
    """
    accounts = accounts.withColumn(
        "tax_ref", F.nullif(normalize_identifier(F.col("tax_ref")), F.lit(""))
    )
    canonical_accounts = accounts.groupBy("tax_ref").agg(
        F.min("account_id").alias("first_account")
    )
    nodes = checkpoint(
        skew_safe_join(accounts, canonical_accounts, ["tax_ref"]).select(
            "account_id",
            "previous_account_id",
            F.coalesce("first_account", "account_id").alias("node"),
        )
    )
    previous_nodes = nodes.select(
        F.col("account_id").alias("previous_account_id"),
        F.col("node").alias("previous_node"),
    )
    links = skew_safe_join(
        nodes, previous_nodes, ["previous_account_id"], "inner"
    ).select("node", "previous_node")
    taxpayer_accounts = skew_safe_join(
        nodes, connected_components(links), ["node"]
    ).select("account_id", F.coalesce("root", "node").alias("taxpayer_id"))
    account_counts = taxpayer_accounts.groupBy("taxpayer_id").agg(
        F.count("*").alias("account_count")
    )
    return skew_safe_join(taxpayer_accounts, account_counts, ["taxpayer_id"])
