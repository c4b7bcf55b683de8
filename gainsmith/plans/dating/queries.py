"""Queries for sale date attribution and its intermediate stages."""

from pyspark.sql import DataFrame, SparkSession

from gainsmith.operators import conservation, positions, summaries
from gainsmith.plans.inputs import (
    load_gains,
    load_matching,
    load_sells,
    load_statements,
)


def attribute_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every statement row with the sale date, period and term assigned by matching."""
    return load_matching(spark, data_dir).gains()


def period_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sells by account, symbol and period (before or after the rate change)."""
    return positions.period_buckets(
        positions.aggregate_sold_positions(load_sells(spark, data_dir))
    )


def symbol_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annual sell totals per position, with the two candidate dates for matching."""
    return positions.symbol_totals(
        positions.aggregate_sold_positions(load_sells(spark, data_dir))
    )


def short_term_exact_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return short-term rows whose sell value equals a bucket total, with that bucket's date."""
    return load_matching(spark, data_dir).exact_matches()


def short_term_leftovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return short-term rows whose sell value does not match any bucket total."""
    return load_matching(spark, data_dir).leftovers()


def short_term_fallback_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmatched short-term rows with their fallback dates."""
    return load_matching(spark, data_dir).fallback_dates()


def residual_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each position's sell total after subtracting one unmatched short-term row."""
    return load_matching(spark, data_dir).checkpointed().residuals()


def long_term_residual_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return long-term rows, with a sale date where the sell value matches a residual."""
    return load_matching(spark, data_dir).long_term_matches()


def tagged_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the short-term and long-term statements, tagged by term."""
    return load_statements(spark, data_dir)


def conservation_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check per account that date attribution kept each statement row exactly once, unchanged."""
    matching = load_matching(spark, data_dir)
    return conservation.conservation_check(matching.statements, matching.counted_gains)


def conservation_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statement rows that were dropped or duplicated during date attribution."""
    matching = load_matching(spark, data_dir)
    return conservation.conservation_differences(
        matching.statements, matching.counted_gains
    )


def preview_sorted_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 dated gains in a deterministic sort order."""
    return summaries.preview(load_gains(spark, data_dir), summaries.GAINS_ORDER)


def rounding_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find buckets whose total depends on when and how trade values are rounded."""
    return positions.find_rounding_drift(load_sells(spark, data_dir))


def match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the share of gains with an exact match, a fallback date or no date."""
    return summaries.match_coverage(load_gains(spark, data_dir))
