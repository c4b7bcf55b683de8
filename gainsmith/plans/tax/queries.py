"""Queries that report tax on the dated gains."""

from pyspark.sql import DataFrame, SparkSession

from gainsmith.operators import scenarios, summaries, tax
from gainsmith.operators.conservation import conservation_check
from gainsmith.plans.inputs import load_gains, load_matching, load_statements
from gainsmith.sources.tables import InputTables, load
from gainsmith.workspace import checkpoint


def tax_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute profit, loss and tax per account and term, before and after the rate change."""
    return tax.tax_by_period(load_gains(spark, data_dir))


def tax_whole_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute full-year profit, loss and tax per account and term at the old rates."""
    return tax.tax_whole_year(load_gains(spark, data_dir))


def tax_by_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gains and tax across all accounts for each cutoff and rate scenario."""
    return scenarios.tax_by_scenario(
        InputTables.load(spark, data_dir), load(spark, data_dir, "tax_scenarios")
    )


def cutoff_day_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare tax under inclusive and exclusive cutoffs for accounts with cutoff-day sales."""
    return scenarios.cutoff_day_impact(InputTables.load(spark, data_dir))


def tax_with_exemption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute long-term tax after applying each period's tax-free allowance."""
    return tax.tax_with_exemption(load_gains(spark, data_dir))


def tax_with_loss_setoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tax and carry-forward losses after offsetting losses across periods and terms."""
    return tax.tax_with_loss_setoff(load_gains(spark, data_dir))


def tax_on_guessed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each account's tax depends on fallback or missing dates."""
    return tax.tax_on_guessed_dates(load_gains(spark, data_dir))


def monthly_tax_accrual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's monthly tax accrual for advance payments."""
    return tax.monthly_tax_accrual(load_gains(spark, data_dir))


def filing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each account's four net gains, tax from both reports and validation status."""
    matching = load_matching(spark, data_dir)
    gains = checkpoint(matching.counted_gains)
    return tax.filing_summary(gains, conservation_check(matching.statements, gains))


def corrections_tax_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose tax changes after cleaning trades and applying statement revisions."""
    return scenarios.corrections_tax_impact(
        InputTables.load(spark, data_dir), load(spark, data_dir, "statement_revisions")
    )


def tax_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up gains and tax by branch and segment, with subtotals and a grand total."""
    return tax.tax_rollup(
        tax_by_period(spark, data_dir), load(spark, data_dir, "accounts")
    )


def top_gains_and_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's top three symbols by gain and top three by loss."""
    return summaries.top_gains_and_losses(load_statements(spark, data_dir))


def gains_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate dated gains by asset class and sector, before and after the rate change."""
    return summaries.gains_by_sector(
        load_gains(spark, data_dir), load(spark, data_dir, "instruments")
    )
