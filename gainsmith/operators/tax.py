"""Tax reports on dated gains.

Every function accepts gains with or without a ``copies`` column and first aggregates them to a
few rows per account, so a skewed account adds no cost beyond its partial aggregation.
"""

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gainsmith.functions.money import (
    TAX_TYPE,
    TOTAL_TYPE,
    coalesce_zero,
    format_percent,
    total,
)
from gainsmith.operators.bags import row_multiplicity
from gainsmith.operators.matching import is_guessed
from gainsmith.operators.positions import SIDES
from gainsmith.policy import ENACTED, LONG_TERM, TaxPolicy

NET_PNL_COLUMN = "total_realized_profit_and_loss"
REPORT_KEYS = ("account_id", "date_group", "type")


class _TaxCategory(NamedTuple):
    """One of the four categories an account is taxed on: a term and a side of the cutoff date."""

    term: str
    side: str

    def named(self, measure: str) -> str:
        return f"{self.term}_{measure}_{self.side}"

    def rate(self, policy: TaxPolicy) -> Decimal:
        return getattr(policy, self.named("rate"))

    def holds(self, period: Column, policy: TaxPolicy) -> Column:
        return (F.col("type") == f"{self.term}_term") & (
            period == getattr(policy, self.side)
        )


_TAX_CATEGORIES = tuple(
    _TaxCategory(term, side) for term in ("short", "long") for side in SIDES
)


def weight_by_copies(gains: DataFrame, amount_col: str) -> Column:
    """Multiply an amount column by the number of copies of its row."""
    return F.col(amount_col) * row_multiplicity(gains)


def build_pnl_aggregates(gains: DataFrame) -> list[Column]:
    """Build the total profit and total loss aggregates, each defaulting to 0."""
    pnl = weight_by_copies(gains, "realized_pnl")
    return [
        total(F.when(pnl > 0, pnl)).alias("total_profit"),
        total(F.when(pnl < 0, pnl)).alias("total_loss"),
    ]


def _report(
    gains: DataFrame, group_keys: Sequence[str], is_before: Column, policy: TaxPolicy
) -> DataFrame:
    is_counted = F.lit(policy.count_null_symbols) | F.col("symbol").isNotNull()
    rate = policy.rate(is_before)
    return (
        gains.groupBy(*group_keys)
        .agg(
            total(F.when(is_counted, row_multiplicity(gains)), "bigint").alias(
                "trade_count"
            ),
            F.sum(weight_by_copies(gains, "sell_value"))
            .cast(TOTAL_TYPE)
            .alias("total_sell_value"),
            F.sum(weight_by_copies(gains, "realized_pnl"))
            .cast(TOTAL_TYPE)
            .alias(NET_PNL_COLUMN),
            *build_pnl_aggregates(gains),
        )
        .withColumns(
            {
                "rate_percent": format_percent(rate),
                "tax_calculated": policy.tax_at(F.col(NET_PNL_COLUMN), rate),
            }
        )
    )


def tax_by_period(gains: DataFrame, policy: TaxPolicy = ENACTED) -> DataFrame:
    """Compute profit, loss and tax per account, period and term, with no offset between groups."""
    return _report(gains, REPORT_KEYS, F.col("date_group") == policy.before, policy)


def tax_whole_year(gains: DataFrame, policy: TaxPolicy = ENACTED) -> DataFrame:
    """Compute annual profit, loss and tax per account and term, as if the rates had not changed.

    No dates are needed, so this accepts tagged statement rows as well as dated gains.
    """
    return _report(gains, ["account_id", "type"], F.lit(True), policy)


def _build_category_nets(
    pnl: Column, period: Column, policy: TaxPolicy
) -> dict[_TaxCategory, Column]:
    """Build a net P&L aggregate for each of the four tax categories."""
    return {
        category: total(F.when(category.holds(period, policy), pnl))
        for category in _TAX_CATEGORIES
    }


def _build_net_columns(gains: DataFrame, policy: TaxPolicy) -> list[Column]:
    nets = _build_category_nets(
        weight_by_copies(gains, "realized_pnl"), F.col("date_group"), policy
    )
    return [net.alias(category.named("net")) for category, net in nets.items()]


def _compute_total_tax(nets: dict[_TaxCategory, Column], policy: TaxPolicy) -> Column:
    taxes = (
        policy.tax_at(
            net.cast(TOTAL_TYPE), F.lit(category.rate(policy)).cast("decimal(5,4)")
        )
        for category, net in nets.items()
    )
    return reduce(add, taxes).cast(TAX_TYPE)


def tax_with_exemption(gains: DataFrame, policy: TaxPolicy = ENACTED) -> DataFrame:
    """Compute long-term tax after each period's own tax-free allowance, and the tax saved."""
    is_before = F.col("date_group") == policy.before
    allowance = F.when(is_before, policy.allowance_before).otherwise(
        policy.allowance_after
    )
    net = coalesce_zero(NET_PNL_COLUMN).cast(TOTAL_TYPE)
    taxable = F.greatest(net - allowance.cast(TOTAL_TYPE), F.lit(0)).cast(TOTAL_TYPE)
    tax_due = policy.tax_on(taxable)
    return tax_by_period(gains.filter(F.col("type") == LONG_TERM), policy).select(
        "account_id",
        "date_group",
        net.alias("net"),
        taxable.alias("taxable"),
        tax_due.alias("tax_due"),
        (F.col("tax_calculated") - tax_due).cast(TAX_TYPE).alias("tax_saved"),
    )


def tax_with_loss_setoff(gains: DataFrame, policy: TaxPolicy = ENACTED) -> DataFrame:
    """Compute each account's tax after offsetting losses against gains, and its unused losses.

    Long-term losses offset long-term gains only. Short-term losses then offset any remaining
    gains. Each loss is applied to the gains with the highest tax rate first.
    """
    zero = F.lit(0)
    taxable_cols = {
        category: f"taxable_{category.term}_{category.side}"
        for category in _TAX_CATEGORIES
    }
    opening_balances = {
        name: F.greatest(category.named("net"), zero)
        for category, name in taxable_cols.items()
    }
    for term in ("short", "long"):
        loss_before, loss_after = (
            F.least(f"{term}_net_{side}", zero) for side in SIDES
        )
        opening_balances[f"{term}_loss_left"] = -(loss_before + loss_after)
    accounts = (
        gains.groupBy("account_id")
        .agg(*_build_net_columns(gains, policy))
        .withColumns(opening_balances)
    )

    by_rate_desc = sorted(
        _TAX_CATEGORIES, key=lambda category: category.rate(policy), reverse=True
    )
    setoff_steps = [
        ("long_loss_left", category)
        for category in by_rate_desc
        if category.term == "long"
    ]
    setoff_steps += [("short_loss_left", category) for category in by_rate_desc]
    for loss_col, category in setoff_steps:
        setoff_amount = F.least(loss_col, taxable_cols[category])
        accounts = accounts.withColumns(
            {
                name: (F.col(name) - setoff_amount).cast(TOTAL_TYPE)
                for name in (loss_col, taxable_cols[category])
            }
        )
    tax_due = _compute_total_tax(
        {category: F.col(name) for category, name in taxable_cols.items()}, policy
    )
    return accounts.select(
        "account_id",
        *taxable_cols.values(),
        tax_due.alias("tax_due"),
        "short_loss_left",
        "long_loss_left",
    )


def tax_on_guessed_dates(gains: DataFrame, policy: TaxPolicy = ENACTED) -> DataFrame:
    """Compute each account's tax as reported, and with all guessed rows moved to either period."""
    pnl = weight_by_copies(gains, "realized_pnl")
    guessed = is_guessed()
    reported_period = F.col("date_group")
    scenarios = {
        "tax_reported": reported_period,
        "tax_if_before": F.when(guessed, policy.before).otherwise(reported_period),
        "tax_if_after": F.when(guessed, policy.after).otherwise(reported_period),
    }
    return (
        gains.groupBy("account_id")
        .agg(
            F.sum(F.when(guessed, row_multiplicity(gains))).alias("guessed_rows"),
            total(F.when(guessed, pnl)).alias("guessed_pnl"),
            *(
                _compute_total_tax(
                    _build_category_nets(pnl, period, policy), policy
                ).alias(name)
                for name, period in scenarios.items()
            ),
        )
        .filter(F.col("guessed_rows") > 0)
    )


def monthly_tax_accrual(gains: DataFrame, policy: TaxPolicy = ENACTED) -> DataFrame:
    """Compute each account's cumulative tax by month. Undated gains fall in the last month."""
    month = F.trunc(F.coalesce("trade_date", F.lit(policy.year_end)), "month").alias(
        "month_start"
    )
    monthly_totals = gains.groupBy("account_id", month).agg(
        total(weight_by_copies(gains, "realized_pnl")).alias("month_pnl"),
        *_build_net_columns(gains, policy),
    )
    # Window partitions stay small because each account has one row per month.
    month_window = Window.partitionBy("account_id").orderBy("month_start")
    nets_to_date = {
        category: F.sum(category.named("net")).over(month_window)
        for category in _TAX_CATEGORIES
    }
    tax_change = F.col("tax_to_date") - coalesce_zero(
        F.lag("tax_to_date").over(month_window)
    )
    return monthly_totals.select(
        "account_id",
        "month_start",
        "month_pnl",
        _compute_total_tax(nets_to_date, policy).alias("tax_to_date"),
    ).withColumn("tax_change", tax_change.cast(TAX_TYPE))


def filing_summary(
    gains: DataFrame, check_results: DataFrame, policy: TaxPolicy = ENACTED
) -> DataFrame:
    """Return one row per account with its net P&L, period and whole-year tax, and check result."""
    nets = {category: F.col(category.named("net")) for category in _TAX_CATEGORIES}
    year_nets = {
        _TaxCategory(term, "before"): F.col(f"{term}_net_before")
        + F.col(f"{term}_net_after")
        for term in ("short", "long")
    }
    period_tax = _compute_total_tax(nets, policy)
    whole_year_tax = _compute_total_tax(year_nets, policy)
    return (
        gains.groupBy("account_id")
        .agg(
            *_build_net_columns(gains, policy),
            total(weight_by_copies(gains, "sell_value")).alias("total_sell_value"),
        )
        .withColumns(
            {
                "period_tax": period_tax,
                "whole_year_tax": whole_year_tax,
                "tax_gap": (period_tax - whole_year_tax).cast(TAX_TYPE),
            }
        )
        .join(
            check_results.select("account_id", F.col("passed").alias("check_passed")),
            "account_id",
        )
    )


def compare_tax_totals(**reports: DataFrame) -> DataFrame:
    """Return each account's total tax in each named report, or 0 where it has no rows."""
    tax_dfs = [
        report.select("account_id", F.col("tax_calculated").alias(name))
        for name, report in reports.items()
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tax_dfs
    )
    return combined.groupBy("account_id").agg(
        *(total(name, TAX_TYPE).alias(name) for name in reports)
    )


def tax_by_taxpayer(
    report: DataFrame, taxpayers: DataFrame, policy: TaxPolicy = ENACTED
) -> DataFrame:
    """Net a period report across each taxpayer's accounts, showing tax with and without netting."""
    taxpayer_id = F.coalesce("taxpayer_id", "account_id").alias("taxpayer_id")
    return (
        report.join(taxpayers.select("account_id", "taxpayer_id"), "account_id", "left")
        .groupBy(taxpayer_id, "date_group", "type")
        .agg(
            F.count("*").alias("account_count"),
            total(NET_PNL_COLUMN).alias("net"),
            policy.tax_on(total(NET_PNL_COLUMN)).alias("tax_calculated"),
            total("tax_calculated", TAX_TYPE).alias("tax_separate"),
        )
    )


def tax_rollup(report: DataFrame, accounts: DataFrame) -> DataFrame:
    """Roll up account gains and tax by branch and segment, by branch, and overall."""
    per_account = report.groupBy("account_id").agg(
        total(NET_PNL_COLUMN).alias("net"),
        total("tax_calculated", TAX_TYPE).alias("tax"),
    )
    grain = F.get(
        F.lit(["segment", "branch", "total"]),
        F.grouping("branch") + F.grouping("segment"),
    )
    measures = {
        "account_count": F.count("*"),
        "taxed_accounts": F.count_if(F.col("tax") > 0),
        "total_net": total("net"),
        "total_tax": total("tax", TAX_TYPE),
    }
    return (
        per_account.join(
            accounts.select("account_id", "branch", "segment"), "account_id", "left"
        )
        .fillna("unknown", ["branch", "segment"])
        .rollup("branch", "segment")
        .agg(
            grain.alias("grain"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .select("grain", "branch", "segment", *measures)
    )
