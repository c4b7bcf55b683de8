"""Queries that diagnose failed matches or apply alternative matching strategies."""

from pyspark.sql import DataFrame, SparkSession

from gainsmith.operators import lots, rematching, spelling, subsets
from gainsmith.plans.inputs import (
    load_gains,
    load_history,
    load_matching,
    load_sells,
    load_statements,
)
from gainsmith.sources.tables import load


def explain_unmatched_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each undated gain failed to match and so defaulted to the higher rate."""
    return rematching.explain_unmatched(load_matching(spark, data_dir))


def match_within_tolerance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return short-term rows that differ from a bucket total by at most 0.05, with its date."""
    return rematching.match_within_tolerance(load_matching(spark, data_dir))


def match_by_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose dates for fallback-dated gains whose quantity matches one period's sold quantity."""
    return rematching.match_by_quantity(load_matching(spark, data_dir))


def long_term_full_residual_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match long-term rows after subtracting all short-term sales, including exact matches."""
    return rematching.match_full_residuals(load_matching(spark, data_dir))


def split_gains_pro_rata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split gains whose sales span the rate change across periods, pro rata by sell value."""
    return rematching.split_pro_rata(load_matching(spark, data_dir))


def split_sales_by_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate dated sales to terms, assuming the reported long-term units were sold first."""
    return lots.split_sales_by_term(
        load_history(spark, data_dir), load(spark, data_dir, "long_term_statement")
    )


def suggest_symbol_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely traded symbol for each misspelt statement symbol."""
    return spelling.suggest_symbols(
        load_statements(spark, data_dir), load_sells(spark, data_dir)
    )


def match_sale_subsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the consecutive sells, if any, that sum to each fallback-dated or undated gain."""
    return subsets.match_sale_subsets(
        load_gains(spark, data_dir), load_history(spark, data_dir)
    )
