"""Queries that clean the inputs or report data quality issues."""

from pyspark.sql import DataFrame, SparkSession

from gainsmith.jobs.cleaning import store_clean_trades
from gainsmith.operators import (
    audits,
    bags,
    statements,
    summaries,
    trades,
    trading_days,
)
from gainsmith.plans.inputs import load_gains, load_history, load_sells, load_statements
from gainsmith.sources.tables import load
from gainsmith.workspace import generate_unique_path


def clean_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist and return the latest version of each valid trade, quarantining invalid trades."""
    valid_trades, _ = store_clean_trades(
        load(spark, data_dir, "tradebook"), generate_unique_path(spark, "trades")
    )
    return valid_trades


def audit_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find statement entries with missing or inconsistent values, duplicates or unknown symbols."""
    return audits.audit_statements(
        load_statements(spark, data_dir), load(spark, data_dir, "instruments")
    )


def tradebook_quality_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tradebook duplicates, missing data, late rows and anomalous sells per arrival day."""
    return trades.compute_daily_quality(load(spark, data_dir, "tradebook"))


def reconcile_statements_to_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each position's sold quantity and value between statements and tradebook."""
    return audits.reconcile(
        load_statements(spark, data_dir), load_sells(spark, data_dir)
    )


def audit_symbol_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how removing the series marker affects each traded symbol."""
    return audits.audit_symbol_cleanup(
        load(spark, data_dir, "tradebook"), load(spark, data_dir, "instruments")
    )


def statement_revision_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statement rows added or removed by revisions."""
    original = load_statements(spark, data_dir)
    revised = statements.apply_revisions(
        original, load(spark, data_dir, "statement_revisions")
    )
    return bags.diff_rows(original, revised.drop("revision_id"))


def intraday_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find same-day buys and sells, which break matching because statements omit them."""
    return trading_days.find_intraday_round_trips(load_history(spark, data_dir).trades)


def off_market_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades whose price deviates by more than 20% from the symbol's daily median."""
    return trading_days.off_market_trades(load_history(spark, data_dir))


def sample_gains_for_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible stratified sample of 200 positions per term and match method."""
    return summaries.sample_for_review(load_gains(spark, data_dir))


def dating_accuracy_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often reviews confirm the period assigned by each match method."""
    reviews = load(spark, data_dir, "period_reviews")
    return summaries.compute_dating_accuracy(load_gains(spark, data_dir), reviews)
