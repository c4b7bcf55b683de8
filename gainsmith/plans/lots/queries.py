"""Queries based on the purchase history rather than the statements."""

from pyspark.sql import DataFrame, SparkSession

from gainsmith.operators import holdings, lot_reports, lots, returns
from gainsmith.operators.tax import tax_by_period
from gainsmith.plans.inputs import load_gains, load_history, load_statements
from gainsmith.sources.tables import load


def fifo_lot_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dated gains by matching each sale to the oldest open lots (FIFO)."""
    return lots.match_fifo_lots(load_history(spark, data_dir))


def fifo_tax_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare statement-based tax with FIFO lot-based tax per account, period and term."""
    fifo_tax = lot_reports.lot_tax(
        lot_reports.aggregate_lots(fifo_lot_gains(spark, data_dir))
    )
    return lot_reports.compare_tax(tax_by_period(load_gains(spark, data_dir)), fifo_tax)


def fifo_statement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find statement entries whose term, quantity or cost conflicts with the FIFO lots."""
    return lot_reports.audit_against_lots(
        load_statements(spark, data_dir), fifo_lot_gains(spark, data_dir)
    )


def open_lots_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value the lots still open at year end using the latest closing price."""
    return holdings.value_open_lots(
        load_history(spark, data_dir), load(spark, data_dir, "closing_prices")
    )


def loss_harvest_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find holdings with unrealised losses that could offset each account's realised gains."""
    return holdings.loss_harvest_candidates(
        open_lots_valuation(spark, data_dir), load_statements(spark, data_dir)
    )


def oversold_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find positions with more units sold than bought, which suggests missing purchases."""
    return holdings.find_oversold_positions(load_history(spark, data_dir).trades)


def month_end_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each account's holdings at every month end of the year."""
    return holdings.month_end_holdings(
        load_history(spark, data_dir).trades, load(spark, data_dir, "closing_prices")
    )


def loss_sales_rebought(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales at a loss followed by a repurchase of the same symbol within 30 days."""
    return lot_reports.loss_sales_rebought(load_history(spark, data_dir))


def average_cost_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute proceeds and cost of sales per position and period using moving average cost."""
    return lots.average_cost_gains(load_history(spark, data_dir))


def money_weighted_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's annual money-weighted return from trades and year-end holdings."""
    corporate_actions = load(spark, data_dir, "corporate_actions")
    closing_prices = load(spark, data_dir, "closing_prices")
    return returns.money_weighted_returns(
        load_history(spark, data_dir), corporate_actions, closing_prices
    )
