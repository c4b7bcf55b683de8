"""What-if analysis of the tax under alternative rules or corrected inputs."""

from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gainsmith.functions.money import TAX_TYPE, total
from gainsmith.operators.bags import COPIES_COLUMN
from gainsmith.operators.joins import get_distinct_keys, skew_safe_join
from gainsmith.operators.matching import Matching, assign_dates, compare_to_buckets
from gainsmith.operators.positions import (
    build_bucket_aggregates,
    is_sell,
    extract_sells,
    aggregate_sold_positions,
    trade_value,
)
from gainsmith.operators.statements import apply_revisions, union_statements
from gainsmith.operators.tax import tax_by_period, compare_tax_totals, weight_by_copies
from gainsmith.operators.trades import clean_trades
from gainsmith.policy import ENACTED, RATE_NAMES, TaxPolicy, select_tax_rate
from gainsmith.sources.schemas import POSITION_KEYS
from gainsmith.sources.tables import InputTables
from gainsmith.workspace import checkpoint

_CUTOFF_COLUMN = "new_rates_from"
_CUTOFFS_PER_SCAN = 8
_MATCH_COLUMNS = ("before_date", "before_value", "after_date", "after_value")


def _build_bucket_variants(
    sells: DataFrame, cutoffs: list[date], policy: TaxPolicy
) -> DataFrame:
    """Build each position's ``variants``: its sets of buckets and the cutoffs that produce each.

    Most cutoffs leave all of a position's sells in one period. Matching is the same for either
    period, so those cutoffs share one single-bucket variant.
    """

    def build_variant_sql(variant_id: int, cutoffs_sql: str, cutoff: date) -> str:
        aggregates = build_bucket_aggregates(cutoff, policy)
        bucket_fields = ", ".join(
            f"{aggregates[name]} AS {name}" for name in _MATCH_COLUMNS
        )
        return f"struct({variant_id} AS variant, {cutoffs_sql} AS cutoffs, {bucket_fields})"

    split_variants, unsplit_cutoffs = [], []
    for variant_id, cutoff in enumerate(cutoffs, start=1):
        aggregates = build_bucket_aggregates(cutoff, policy)
        spans_cutoff = (
            f"{aggregates['before_count']} > 0 AND {aggregates['after_count']} > 0"
        )
        date_literal = f"DATE '{cutoff}'"
        split_variants.append(
            f"if({spans_cutoff}, {build_variant_sql(variant_id, f'array({date_literal})', cutoff)}, NULL)"
        )
        unsplit_cutoffs.append(f"if({spans_cutoff}, NULL, {date_literal})")
    single_bucket_variant = build_variant_sql(
        0, f"array({', '.join(unsplit_cutoffs)})", date.min
    )
    variants = F.expr(
        f"array_compact(array({single_bucket_variant}, {', '.join(split_variants)})) AS variants"
    )
    return (
        sells.withColumn("trade_value", trade_value(policy))
        .groupBy(*POSITION_KEYS)
        .agg(variants)
    )


def _aggregate_nets_by_cutoff(
    inputs: InputTables, cutoffs: list[date], policy: TaxPolicy
) -> DataFrame:
    """Aggregate net gains by account, period and term for a small batch of cutoffs in one scan."""
    variants_df = _build_bucket_variants(
        extract_sells(inputs.trades, policy), cutoffs, policy
    )
    statements_df = union_statements(inputs.short_term, inputs.long_term)
    exploded_df = skew_safe_join(statements_df, variants_df, POSITION_KEYS).select(
        *statements_df.columns, F.inline_outer("variants")
    )
    gains_df = (
        assign_dates(
            compare_to_buckets(exploded_df), policy, (*POSITION_KEYS, "variant")
        )
        .withColumn(_CUTOFF_COLUMN, F.explode(F.coalesce("cutoffs", F.lit(cutoffs))))
        .filter(F.isnotnull(_CUTOFF_COLUMN))
    )
    period = F.when(F.col("trade_date") < F.col(_CUTOFF_COLUMN), "before").otherwise(
        "after"
    )
    return gains_df.groupBy(
        _CUTOFF_COLUMN, "account_id", period.alias("tax_period"), "type"
    ).agg(
        F.sum(COPIES_COLUMN).alias("row_count"),
        total(weight_by_copies(gains_df, "realized_pnl")).alias("net"),
    )


def tax_by_scenario(
    inputs: InputTables, scenarios: DataFrame, policy: TaxPolicy = ENACTED
) -> DataFrame:
    """Rerun matching and total all accounts' gains and tax under each scenario's cutoff and rates.

    Scenarios that differ only in their rates share one matching. Only the distinct cutoff dates
    are collected to the driver, so the result is bounded by the number of calendar days.
    """
    scenarios = scenarios.withColumn(
        _CUTOFF_COLUMN, F.date_add("cutoff_date", F.col("cutoff_inclusive").cast("int"))
    )
    cutoff_rows = scenarios.select(_CUTOFF_COLUMN).distinct().collect()
    cutoffs = sorted(cutoff for (cutoff,) in cutoff_rows) or [policy.cutoff]
    batch_dfs = (
        _aggregate_nets_by_cutoff(
            inputs, cutoffs[start : start + _CUTOFFS_PER_SCAN], policy
        )
        for start in range(0, len(cutoffs), _CUTOFFS_PER_SCAN)
    )
    rate = select_tax_rate(F.col("tax_period") == "before", *map(F.col, RATE_NAMES))
    return (
        skew_safe_join(
            reduce(DataFrame.unionByName, batch_dfs),
            scenarios,
            [_CUTOFF_COLUMN],
            "inner",
        )
        .groupBy("scenario_id", "tax_period", "type")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count("*").alias("account_count"),
            total("net").alias("total_net"),
            total(policy.tax_at(F.col("net"), rate), TAX_TYPE).alias("total_tax"),
        )
    )


def cutoff_day_impact(inputs: InputTables, policy: TaxPolicy = ENACTED) -> DataFrame:
    """Compare tax under a strict and an inclusive cutoff for accounts that sold on the cutoff date."""
    sellers_df = checkpoint(
        inputs.trades.filter(is_sell() & (F.col("trade_date") == F.lit(policy.cutoff)))
        .groupBy("account_id")
        .agg(F.count("*").alias("cutoff_day_sells"))
    )
    account_ids_df = get_distinct_keys(sellers_df, ["account_id"])
    tables = (inputs.trades, inputs.short_term, inputs.long_term)
    affected_inputs = InputTables(
        *(
            skew_safe_join(df, account_ids_df, ["account_id"], "left_semi")
            for df in tables
        )
    )
    effective_dates = {
        name: replace(policy, cutoff_inclusive=inclusive).new_rates_from
        for name, inclusive in (("tax_strict", False), ("tax_inclusive", True))
    }
    tax = policy.tax_at(F.col("net"), policy.rate(F.col("tax_period") == "before"))
    taxes_df = (
        _aggregate_nets_by_cutoff(
            affected_inputs, list(effective_dates.values()), policy
        )
        .groupBy("account_id")
        .agg(
            *(
                total(
                    F.when(F.col(_CUTOFF_COLUMN) == F.lit(effective_date), tax),
                    TAX_TYPE,
                ).alias(name)
                for name, effective_date in effective_dates.items()
            )
        )
    )
    return (
        sellers_df.join(taxes_df, "account_id", "left")
        .fillna(0, list(effective_dates))
        .withColumn(
            "tax_difference",
            (F.col("tax_inclusive") - F.col("tax_strict")).cast(TAX_TYPE),
        )
    )


def corrections_tax_impact(
    inputs: InputTables, revisions: DataFrame, policy: TaxPolicy = ENACTED
) -> DataFrame:
    """Return the accounts whose tax changes after cleaning trades and applying statement revisions."""
    original = Matching.of(inputs, policy)
    corrected = Matching(
        aggregate_sold_positions(
            clean_trades(inputs.trades, policy).filter(is_sell()), policy
        ),
        apply_revisions(original.statements, revisions),
        policy,
    )
    return (
        compare_tax_totals(
            tax_original=tax_by_period(original.counted_gains, policy),
            tax_corrected=tax_by_period(corrected.counted_gains, policy),
        )
        .withColumn(
            "tax_change",
            (F.col("tax_corrected") - F.col("tax_original")).cast(TAX_TYPE),
        )
        .filter(F.col("tax_change") != 0)
    )
