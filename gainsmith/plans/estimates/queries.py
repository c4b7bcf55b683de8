"""Queries that return approximate aggregates or model predictions."""

from pyspark.sql import DataFrame, SparkSession

from gainsmith.jobs import learning
from gainsmith.models import anomalies, investor_types
from gainsmith.operators import sketches
from gainsmith.plans.inputs import load_history, load_sells, load_statements
from gainsmith.sources.tables import InputTables, load
from gainsmith.workspace import generate_unique_path


def approx_distinct_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct accounts that sold each symbol, per period and for the full year."""
    return sketches.estimate_distinct_sellers(load_sells(spark, data_dir))


def approx_sale_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sale value quantiles per symbol and period."""
    return sketches.estimate_sale_value_quantiles(load_sells(spark, data_dir))


def approx_heavy_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find positions with at least 0.2% of all sells, where one date is least representative."""
    return sketches.find_heavy_hitter_positions(load_sells(spark, data_dir))


def learn_sale_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each statement entry's period and persist the results with holdout accuracy."""
    tables = InputTables.load(spark, data_dir)
    reviews = load(spark, data_dir, "period_reviews")
    published = learning.publish_sale_period_predictions(
        tables, reviews, generate_unique_path(spark, "sale-periods")
    )
    return published.table(learning.PREDICTIONS_TABLE)


def estimate_missing_buy_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each statement row's buy value and persist the results with holdout error."""
    published = learning.publish_buy_value_estimates(
        load_statements(spark, data_dir), generate_unique_path(spark, "costs")
    )
    return published.table(learning.PREDICTIONS_TABLE)


def cluster_investors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into five trading styles, from long-term holders to active traders."""
    profiles = investor_types.trading_profiles(load_history(spark, data_dir).trades)
    return investor_types.cluster_investors(profiles)


def score_statement_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all statement rows for audit by their deviation from their trades and peers."""
    return anomalies.score_anomalies(
        load_statements(spark, data_dir),
        load_history(spark, data_dir).trades,
        load(spark, data_dir, "instruments"),
    )
