"""Assign dates to undated statement gains by matching their sell values to dated trades.

1. A short-term row whose sell value equals a bucket total gets that bucket's last date
   (``exact``).
2. Other short-term rows, the *leftovers*, get the earlier bucket's last date (``fallback``).
3. Each leftover produces a *residual*: the position total minus that leftover. For a position
   without leftovers, the total is the only residual.
4. A long-term row whose sell value equals a residual gets the position's last sale date
   (``residual``).

A row with no assigned date is ``unmatched`` and is taxed at the new rates. A row can be duplicated
by matching twice, or dropped by matching undated sells; the conservation check detects both.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gainsmith.functions.money import (
    AMOUNT_TYPE,
    EXACT_VALUE_TYPE,
    REMAINDER_TYPE,
    TOTAL_TYPE,
)
from gainsmith.operators.bags import COPIES_COLUMN, explode_copies
from gainsmith.operators.joins import null_safe_anti_join, skew_safe_join
from gainsmith.operators.positions import (
    LAST_DATE,
    PAST_DATE,
    YEAR_QUANTITY,
    YEAR_VALUE,
    period_buckets,
    extract_sells,
    aggregate_sold_positions,
    symbol_totals,
)
from gainsmith.operators.statements import union_statements
from gainsmith.policy import ENACTED, LONG_TERM, SHORT_TERM, TaxPolicy
from gainsmith.sources.schemas import POSITION_KEYS, STATEMENT_AMOUNTS
from gainsmith.sources.tables import InputTables
from gainsmith.workspace import checkpoint

_DATED_COLUMNS = (*POSITION_KEYS, *STATEMENT_AMOUNTS, "trade_date", "date_group")
_IS_SHORT = f"type = '{SHORT_TERM}'"
_IS_LONG = f"type = '{LONG_TERM}'"
_RESIDUAL = "total_trade_value - coalesce(sell_value, 0)"
_SHORT_TERM_DATES = """
    CASE
        WHEN is_leftover THEN array(past_trade_date)
        WHEN equals_before AND equals_after THEN array(before_date, after_date)
        WHEN equals_before THEN array(before_date)
        ELSE array(after_date)
    END
"""


def is_guessed() -> Column:
    """Return whether a gain has a fallback date or is unmatched."""
    return F.expr("match_method IN ('fallback', 'unmatched')")


def compare_to_buckets(df: DataFrame) -> DataFrame:
    """Add year totals and match flags to statement rows already joined to their buckets."""
    return df.selectExpr(
        "*",
        f"{LAST_DATE} AS last_trade_date",
        f"{PAST_DATE} AS past_trade_date",
        f"{YEAR_VALUE} AS total_trade_value",
        "(sell_value = before_value) IS TRUE AS equals_before",
        "(sell_value = after_value) IS TRUE AS equals_after",
    ).selectExpr(
        "*", f"{_IS_SHORT} AND NOT (equals_before OR equals_after) AS is_leftover"
    )


def _assign_short_term_dates(compared: DataFrame) -> DataFrame:
    return (
        compared.filter(_IS_SHORT)
        .selectExpr(
            "*",
            f"explode({_SHORT_TERM_DATES}) AS trade_date",
            "if(is_leftover, 'fallback', 'exact') AS match_method",
            f"1L AS {COPIES_COLUMN}",
        )
        .filter("is_leftover OR trade_date IS NOT NULL")
    )


def _assign_long_term_dates(
    compared: DataFrame, policy: TaxPolicy, keys: Sequence[str]
) -> DataFrame:
    """Match long-term rows to residuals, or to the position total if there are no leftovers.

    Each leftover contributes a count of 1 for its residual and 0 for its position total. Any
    non-null count for the total, even 0, therefore means that the position has leftovers and
    the total must not be used as the default residual.
    """
    round_fn = "bround" if policy.half_even else "round"

    def round_to_cents(amount_expr: str) -> str:
        # An amount that overflows this type is too large to match any sell value.
        return f"try_cast({round_fn}({amount_expr}, 2) AS decimal(18,2))"

    total = round_to_cents("total_trade_value")
    residual = round_to_cents(_RESIDUAL)
    residual_counts = (
        compared.filter("is_leftover")
        .selectExpr(
            *keys, f"stack(2, {residual}, 1, {total}, 0) AS (match_value, count)"
        )
        .groupBy(*keys, "match_value")
        .agg(F.expr("sum(count) AS residuals"))
    )
    long_term = compared.filter(_IS_LONG).selectExpr(
        "*", f"{round_to_cents('sell_value')} AS match_value"
    )
    if policy.round_long_term_values:
        long_term = long_term.withColumn(
            "sell_value", F.col("match_value").cast(AMOUNT_TYPE)
        )
    return skew_safe_join(
        long_term, residual_counts, [*keys, "match_value"]
    ).selectExpr(
        *compared.columns,
        f"if(coalesce(residuals > 0, match_value = {total}), last_trade_date, NULL) AS trade_date",
        "'residual' AS match_method",
        f"greatest(residuals, 1) AS {COPIES_COLUMN}",
    )


def assign_dates(
    compared: DataFrame, policy: TaxPolicy, keys: Sequence[str] = POSITION_KEYS
) -> DataFrame:
    """Add ``trade_date``, ``match_method`` and ``copies`` to compared rows of both terms."""
    dated = _assign_short_term_dates(compared).unionByName(
        _assign_long_term_dates(compared, policy, keys)
    )
    return dated.withColumn(
        "match_method", F.expr("if(trade_date IS NULL, 'unmatched', match_method)")
    )


@dataclass(frozen=True)
class Matching:
    """Pipeline that matches tagged statement rows to sold positions, one lazy DataFrame per stage.

    All joins from statement rows are many-to-one. Duplicate residuals are counted instead of
    joined individually, so the cost is linear in the number of statement rows per position.
    """

    positions: DataFrame
    statements: DataFrame
    policy: TaxPolicy = ENACTED
    stored_comparison: DataFrame | None = None

    @classmethod
    def of(cls, tables: InputTables, policy: TaxPolicy = ENACTED) -> Self:
        """Build the matching pipeline from a raw tradebook and its statements."""
        positions = aggregate_sold_positions(
            extract_sells(tables.trades, policy), policy
        )
        return cls(
            positions, union_statements(tables.short_term, tables.long_term), policy
        )

    def checkpointed(self) -> Self:
        """Return a copy with the positions and the join checkpointed for reuse across actions."""
        matching = replace(self, positions=checkpoint(self.positions))
        return replace(matching, stored_comparison=checkpoint(matching.compared))

    @cached_property
    def compared(self) -> DataFrame:
        """Statement rows left-joined to their position's buckets and totals (null if no sells)."""
        if self.stored_comparison is not None:
            return self.stored_comparison
        positions = self.positions.selectExpr("*", "true AS has_sells")
        joined = skew_safe_join(self.statements, positions, POSITION_KEYS)
        # This predicate is always true. It stops Spark from pruning the date columns in only some
        # stages, so all stages share one positions plan and the tradebook is aggregated once.
        return compare_to_buckets(
            joined.filter(f"{_IS_LONG} OR (before_date < after_date) IS NOT FALSE")
        )

    @cached_property
    def dated(self) -> DataFrame:
        """The dated gains with ``copies`` and all columns of :attr:`compared`."""
        period = self.policy.period_of(F.col("trade_date"))
        return assign_dates(self.compared, self.policy).withColumn("date_group", period)

    @cached_property
    def counted_gains(self) -> DataFrame:
        """The dated gains with a ``copies`` count instead of duplicate rows from matching."""
        return self.dated.selectExpr(
            *_DATED_COLUMNS, "type", "match_method", COPIES_COLUMN
        )

    def gains(self) -> DataFrame:
        """Return every statement row with its date, period, term and ``match_method``."""
        return explode_copies(self.counted_gains)

    def exact_matches(self) -> DataFrame:
        """Return short-term rows, once for each dated bucket that they match."""
        return self.dated.filter(f"{_IS_SHORT} AND NOT is_leftover").selectExpr(
            *_DATED_COLUMNS
        )

    def leftovers(self) -> DataFrame:
        """Return short-term rows that match no bucket, whether dated or undated."""
        return self.compared.filter("is_leftover").select(
            *POSITION_KEYS, *STATEMENT_AMOUNTS
        )

    def fallback_dates(self) -> DataFrame:
        """Return the leftovers with their fallback dates."""
        return self.dated.filter(f"{_IS_SHORT} AND is_leftover").selectExpr(
            *_DATED_COLUMNS
        )

    def residuals(self) -> DataFrame:
        """Return each position's totals minus each leftover, or unchanged if it has none."""
        value_type = (
            REMAINDER_TYPE if self.policy.round_each_trade else EXACT_VALUE_TYPE
        )
        leftovers = self.compared.filter("is_leftover AND has_sells").withColumn(
            "total_quantity", F.expr(YEAR_QUANTITY)
        )
        without_leftovers = null_safe_anti_join(
            symbol_totals(self.positions), leftovers, POSITION_KEYS
        )
        return leftovers.unionByName(
            without_leftovers, allowMissingColumns=True
        ).selectExpr(
            *POSITION_KEYS,
            "last_trade_date",
            "past_trade_date",
            f"cast(total_quantity - coalesce(quantity, 0) AS {TOTAL_TYPE}) AS total_quantity",
            f"cast({_RESIDUAL} AS {value_type}) AS total_trade_value",
        )

    def long_term_matches(self) -> DataFrame:
        """Return long-term rows, once per matching residual or once with a null date."""
        return explode_copies(
            self.dated.filter(_IS_LONG).selectExpr(*_DATED_COLUMNS, COPIES_COLUMN)
        )

    def stages(self) -> dict[str, DataFrame]:
        """Return all intermediate DataFrames by name, in pipeline order."""
        return {
            "buckets": period_buckets(self.positions, self.policy),
            "symbol_totals": symbol_totals(self.positions),
            "exact_matches": self.exact_matches(),
            "leftovers": self.leftovers(),
            "fallback_dates": self.fallback_dates(),
            "residuals": self.residuals(),
            "long_term_matches": self.long_term_matches(),
            "dated_gains": self.gains(),
        }
