"""Diagnostics and fallback matching for gains that value matching left guessed or undated."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gainsmith.functions.money import (
    AMOUNT_TYPE,
    REMAINDER_TYPE,
    coalesce_zero,
    prorate,
    total,
)
from gainsmith.operators.bags import COPIES_COLUMN, explode_copies
from gainsmith.operators.joins import skew_safe_join
from gainsmith.operators.matching import Matching, is_guessed
from gainsmith.operators.positions import SIDES
from gainsmith.operators.running import (
    GroupingStrategy,
    WindowFrame,
    window_max,
    window_min,
    apply_per_group,
)
from gainsmith.policy import LONG_TERM, SHORT_TERM
from gainsmith.sources.schemas import POSITION_KEYS, STATEMENT_SCHEMA, STATEMENT_AMOUNTS


def _compute_residual_gaps(matching: Matching) -> DataFrame:
    """Compute ``nearest_gap`` and ``has_exact`` for each long-term sell value of a position.

    Sorting sell values and residuals together finds the nearest residual without a pairwise
    comparison. A position with no leftover rows has no residuals, so its gap is measured
    against its total trade value.
    """
    value = F.col("value")
    is_leftover = F.col("is_leftover")
    is_long_term = F.col("type") == LONG_TERM
    total_trade_value = F.col("total_trade_value")

    def compute_nearest_gaps(
        values_df: DataFrame, strategy: GroupingStrategy
    ) -> DataFrame:
        residual = F.when(is_leftover, value)
        windowed = strategy.ordered(values_df, "value").with_totals(
            below=window_max(residual),
            above=window_min(residual, WindowFrame.LATER),
            has_exact=window_max(F.col("is_exact"), WindowFrame.ALL),
        )
        gap = F.coalesce(
            F.least(value - F.col("below"), F.col("above") - value),
            F.abs(value - total_trade_value),
        )
        return windowed.rows.filter("is_long").select(
            *POSITION_KEYS,
            value.cast(AMOUNT_TYPE).alias("sell_value"),
            gap.cast(REMAINDER_TYPE).alias("nearest_gap"),
            "has_exact",
        )

    is_exact = ~is_long_term & F.expr(
        "equals_before OR (equals_after AND after_date IS NOT NULL)"
    )
    sort_value = F.when(is_long_term, F.col("sell_value")).when(
        is_leftover, total_trade_value - coalesce_zero("sell_value")
    )
    values_df = (
        matching.compared.filter(total_trade_value.isNotNull())
        .groupBy(*POSITION_KEYS, total_trade_value, sort_value.alias("value"))
        .agg(
            F.bool_or(is_leftover).alias("is_leftover"),
            F.bool_or(is_long_term).alias("is_long"),
            F.bool_or(is_exact).alias("is_exact"),
        )
    )
    return apply_per_group(
        values_df, POSITION_KEYS, compute_nearest_gaps, sized_by=matching.statements
    )


def explain_unmatched(matching: Matching) -> DataFrame:
    """Return undated gains with a reason code and, if long-term, the gap to the nearest residual."""
    matching = matching.checkpointed()
    unmatched_df = matching.dated.filter(F.isnull("trade_date"))
    reason = (
        F.when(F.isnull("symbol"), "no_symbol")
        .when(F.isnull("has_sells"), "no_sells")
        .when(F.isnull("last_trade_date"), "undated_sells")
        .when(F.isnull("sell_value") | F.isnull("total_trade_value"), "no_value")
        .when(F.col("has_exact"), "exact_not_subtracted")
        .otherwise("value_differs")
    )
    return explode_copies(
        skew_safe_join(
            unmatched_df,
            _compute_residual_gaps(matching),
            [*POSITION_KEYS, "sell_value"],
        ).select(
            *POSITION_KEYS,
            "type",
            "sell_value",
            "realized_pnl",
            reason.alias("reason"),
            F.when(F.col("type") == LONG_TERM, F.col("nearest_gap")).alias(
                "nearest_gap"
            ),
            COPIES_COLUMN,
        )
    )


def match_within_tolerance(
    matching: Matching, tolerance: Decimal = Decimal("0.05")
) -> DataFrame:
    """Match leftover rows to the dated bucket nearest in value, if it is within ``tolerance``."""

    def build_candidate(side: str) -> Column:
        bucket_date = F.col(f"{side}_date")
        gap = F.col("sell_value") - F.col(f"{side}_value")
        return F.when(
            bucket_date.isNotNull() & (F.abs(gap) <= F.lit(tolerance)),
            F.struct(
                F.abs(gap).alias("distance"), bucket_date.alias("day"), gap.alias("gap")
            ),
        )

    trade_date = F.col("nearest.day")
    return (
        matching.compared.filter("is_leftover")
        .withColumn("nearest", F.least(*map(build_candidate, SIDES)))
        .filter(trade_date.isNotNull())
        .select(
            *STATEMENT_SCHEMA,
            trade_date.alias("trade_date"),
            matching.policy.period_of(trade_date).alias("date_group"),
            F.col("nearest.gap").cast(AMOUNT_TYPE).alias("gap"),
        )
    )


def match_by_quantity(matching: Matching) -> DataFrame:
    """Propose a date for each guessed gain whose quantity matches exactly one dated bucket."""
    before_date, after_date = (
        F.when(F.col("quantity") == F.col(f"{side}_quantity"), F.col(f"{side}_date"))
        for side in SIDES
    )
    proposed_date = F.coalesce(before_date, after_date)
    proposed_group = matching.policy.period_of(proposed_date)
    return explode_copies(
        matching.checkpointed()
        .dated.filter(is_guessed() & (before_date.isNull() != after_date.isNull()))
        .select(
            *POSITION_KEYS,
            "type",
            "quantity",
            "sell_value",
            "date_group",
            proposed_date.alias("proposed_date"),
            proposed_group.alias("proposed_group"),
            (proposed_group != F.col("date_group")).alias("period_changes"),
            COPIES_COLUMN,
        )
    )


def match_full_residuals(matching: Matching) -> DataFrame:
    """Match long-term rows against the residual after subtracting *all* short-term rows.

    The primary matching does not subtract exact matches, so a position sold short-term in one
    period and long-term in the other stays undated. This assigns it the date of the latest
    bucket not matched by a short-term row.
    """
    short_term_totals_df = (
        matching.compared.filter(F.col("type") == SHORT_TERM)
        .groupBy(*POSITION_KEYS)
        .agg(
            total("sell_value").alias("short_value"),
            *(F.bool_or(f"equals_{side}").alias(f"{side}_claimed") for side in SIDES),
        )
    )
    to_cents = matching.policy.to_cents
    residual = F.col("total_trade_value") - coalesce_zero("short_value")
    is_matched = (to_cents(F.col("sell_value")) == to_cents(residual)).eqNullSafe(True)
    unclaimed_dates = (
        F.when(~F.col(f"{side}_claimed").eqNullSafe(True), F.col(f"{side}_date"))
        for side in SIDES
    )
    trade_date = F.when(is_matched, F.greatest(*unclaimed_dates))
    return skew_safe_join(
        matching.compared.filter(F.col("type") == LONG_TERM),
        short_term_totals_df,
        POSITION_KEYS,
    ).select(
        *STATEMENT_SCHEMA,
        trade_date.alias("trade_date"),
        matching.policy.period_of(trade_date).alias("date_group"),
        is_matched.alias("matched"),
    )


def split_pro_rata(matching: Matching) -> DataFrame:
    """Split statement rows between the periods in proportion to the value sold in each.

    The later period receives the remainder, so the two parts sum exactly to the original row.
    """
    policy = matching.policy
    before_value, after_value = (coalesce_zero(f"{side}_value") for side in SIDES)
    was_split = F.col("was_split")
    period = F.col("date_group")
    before_amounts = {
        f"{name}_before": F.when(
            was_split,
            prorate(
                F.col(name), before_value, before_value + after_value, scale=5, places=4
            ),
        )
        for name in STATEMENT_AMOUNTS
    }
    periods = F.when(was_split, F.lit([policy.before, policy.after])).otherwise(
        F.array(F.when(before_value > 0, policy.before).otherwise(policy.after))
    )
    allocated_amounts = (
        F.when(~was_split, F.col(name))
        .when(period == policy.before, F.col(f"{name}_before"))
        .otherwise(F.col(name) - F.col(f"{name}_before"))
        .cast(AMOUNT_TYPE)
        .alias(name)
        for name in STATEMENT_AMOUNTS
    )
    return (
        matching.compared.withColumn(
            "was_split", (before_value > 0) & (after_value > 0)
        )
        .withColumns(before_amounts)
        .withColumn("date_group", F.explode(periods))
        .select(*POSITION_KEYS, *allocated_amounts, "type", "date_group", "was_split")
    )
