"""Union the broker's gains statements, apply revisions and build their version history."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gainsmith.operators.bags import latest_per_key
from gainsmith.operators.joins import skew_safe_join
from gainsmith.operators.running import (
    GroupingStrategy,
    WindowFrame,
    window_min,
    apply_per_group,
)
from gainsmith.policy import LONG_TERM, SHORT_TERM, TERMS
from gainsmith.sources.schemas import STATEMENT_SCHEMA, STATEMENT_AMOUNTS

ENTRY_KEYS = ("account_id", "type", "symbol")
REVISION_ORDER = ("revised_at", "revision_id")


def union_statements(short_term: DataFrame, long_term: DataFrame) -> DataFrame:
    """Union the short-term and long-term statements, tagging each row with its term in ``type``."""
    return short_term.withColumn("type", F.lit(SHORT_TERM)).unionByName(
        long_term.withColumn("type", F.lit(LONG_TERM))
    )


def _revision_rejection_reason() -> Column:
    return (
        F.when(F.col("symbol").isNull(), "no_symbol")
        .when(~F.col("term").isin(*TERMS), "unknown_term")
        .when(~F.col("change_kind").isin("upsert", "delete"), "unknown_change_kind")
    )


def get_invalid_revisions(revisions: DataFrame) -> DataFrame:
    """Return the distinct revisions that cannot be applied, with the rejection ``reason``."""
    invalid_df = revisions.withColumn("reason", _revision_rejection_reason()).filter(
        F.col("reason").isNotNull()
    )
    return invalid_df.distinct()


def _get_valid_revisions(revisions: DataFrame) -> DataFrame:
    return revisions.filter(_revision_rejection_reason().isNull()).select(
        "account_id",
        "symbol",
        *STATEMENT_AMOUNTS,
        F.col("term").alias("type"),
        *REVISION_ORDER,
        (F.col("change_kind") == "delete").alias("deleted"),
    )


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest valid revision of each entry, by ``revised_at`` and then ``revision_id``."""
    return latest_per_key(_get_valid_revisions(revisions), ENTRY_KEYS, REVISION_ORDER)


def to_revision_schema(statements: DataFrame) -> DataFrame:
    """Convert tagged statement rows to the output schema of :func:`get_latest_revisions`."""
    return statements.select(
        *STATEMENT_SCHEMA,
        "type",
        F.lit(None).cast("timestamp_ntz").alias("revised_at"),
        F.lit(None).cast("bigint").alias("revision_id"),
        F.lit(False).alias("deleted"),
    )


def get_active_rows(entries: DataFrame) -> DataFrame:
    """Return the statement rows from original and revised entries, excluding deleted ones."""
    return entries.filter(~F.col("deleted")).select(
        *STATEMENT_SCHEMA, "type", "revision_id"
    )


def apply_revisions(statements: DataFrame, revisions: DataFrame) -> DataFrame:
    """Apply upserts and deletes to tagged statements; an entry's latest revision replaces all its rows."""
    latest_revisions_df = get_latest_revisions(revisions)
    unchanged_df = skew_safe_join(
        to_revision_schema(statements),
        latest_revisions_df.select(*ENTRY_KEYS),
        ENTRY_KEYS,
        "left_anti",
    )
    return get_active_rows(unchanged_df.unionByName(latest_revisions_df))


def build_version_history(statements: DataFrame, revisions: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of the statement rows, with ``valid_from`` and ``valid_to``.

    ``valid_from`` is inclusive and ``valid_to`` exclusive; null is unbounded. A row is valid until
    the next revision of its entry. Versions superseded at the same timestamp are dropped.
    """

    def add_valid_to(df: DataFrame, strategy: GroupingStrategy) -> DataFrame:
        next_revised_at = window_min(F.col("revised_at"), WindowFrame.LATER)
        return (
            strategy.ordered(df, *REVISION_ORDER)
            .with_totals(valid_to=next_revised_at)
            .rows
        )

    valid_revisions_df = _get_valid_revisions(revisions)
    first_revision_df = valid_revisions_df.groupBy(*ENTRY_KEYS).agg(
        F.min("revised_at").alias("valid_to")
    )
    original_versions_df = skew_safe_join(
        to_revision_schema(statements), first_revision_df, ENTRY_KEYS
    )
    revised_versions_df = apply_per_group(
        valid_revisions_df.distinct(),
        ENTRY_KEYS,
        add_valid_to,
        sized_by=valid_revisions_df,
    )
    return (
        original_versions_df.unionByName(revised_versions_df)
        .filter("NOT deleted AND (revised_at < valid_to) IS NOT FALSE")
        .selectExpr(
            *STATEMENT_SCHEMA,
            "type",
            "revision_id",
            "revised_at AS valid_from",
            "valid_to",
        )
    )


def get_snapshot_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the rows of :func:`build_version_history` that were valid at local time ``as_of``."""
    as_of_ts = F.lit(as_of.isoformat()).cast("timestamp_ntz")
    has_started = F.isnull("valid_from") | (F.col("valid_from") <= as_of_ts)
    not_expired = F.isnull("valid_to") | (as_of_ts < F.col("valid_to"))
    return history.filter(has_started & not_expired).drop("valid_from", "valid_to")
