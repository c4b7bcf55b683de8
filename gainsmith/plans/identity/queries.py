"""Queries that resolve symbol renames, stock splits and linked accounts."""

from pyspark.sql import DataFrame, SparkSession

from gainsmith.operators import tax, taxpayers
from gainsmith.operators.matching import Matching
from gainsmith.operators.positions import aggregate_sold_positions, normalize_symbols
from gainsmith.plans.inputs import load_gains, load_history, load_sells, load_statements
from gainsmith.sources.tables import load


def link_taxpayer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each account to a taxpayer using shared tax references and previous account IDs."""
    return taxpayers.link_taxpayers(load(spark, data_dir, "accounts"))


def tax_by_taxpayer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tax per taxpayer, netting gains and losses across their accounts."""
    report = tax.tax_by_period(load_gains(spark, data_dir))
    return tax.tax_by_taxpayer(report, link_taxpayer_accounts(spark, data_dir))
