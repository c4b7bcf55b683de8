"""Compute gains directly from trades by matching sells to earlier buys.

FIFO matching uses interval overlap instead of a queue of open lots. With a position's units
numbered in purchase order, each buy covers an interval of cumulative quantity and each sell
consumes the next unsold interval. Both are derived from running totals, and a lot is the overlap
of a buy interval and a sell interval.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property, reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gainsmith.functions.money import (
    AMOUNT_TYPE,
    VALUE_TYPE,
    coalesce_zero,
    total,
    value_of,
)
from gainsmith.operators.joins import skew_safe_join
from gainsmith.operators.positions import SIDES, is_sell, normalize_symbols
from gainsmith.operators.running import (
    Ordered,
    WindowFrame,
    split_by_group_size,
    window_max,
    window_sum,
)
from gainsmith.operators.trades import clean_trades
from gainsmith.policy import ENACTED, LONG_TERM, SHORT_TERM, TaxPolicy
from gainsmith.sources.schemas import POSITION_KEYS

UNCOVERED = "uncovered"

_TRADE_ORDER = ("trade_date", "is_untimed", "executed_at", "trade_id")

# Bounds of a trade's cumulative quantity interval. Oversold units do not advance the offset, so
# later buys never cover them.
_UNIT_OFFSET = "if(is_sell, sold - greatest(oversold, 0), bought)"
_INTERVAL_START = f"({_UNIT_OFFSET} - length)"
_INTERVAL_END = f"least({_UNIT_OFFSET}, bought)"


def trade_sort_key() -> Column:
    """Return a sort key that orders a position's trades as :meth:`TradeHistory.walk` does."""
    return F.expr(
        "struct(trade_date, executed_at IS NULL AS is_untimed, executed_at, trade_id)"
    )


@dataclass(frozen=True)
class TradeHistory:
    """Cleaned trades, processed per position in execution order.

    ``raw`` optionally holds the uncleaned rows, which are cheaper to scan for oversized positions.
    Set ``stored`` when several actions use the history, so that it is shuffled only once.
    """

    trades: DataFrame
    policy: TaxPolicy = ENACTED
    raw: DataFrame | None = None
    stored: bool = False

    @classmethod
    def of(cls, tradebook: DataFrame, policy: TaxPolicy = ENACTED) -> Self:
        """Build a trade history from a raw tradebook."""
        return cls(
            clean_trades(tradebook, policy),
            policy,
            normalize_symbols(tradebook, policy),
        )

    def until(self, end_date: date) -> Self:
        """Return the history up to and including ``end_date``."""
        return replace(
            self, trades=self.trades.filter(F.col("trade_date") <= F.lit(end_date))
        )

    def sells(self) -> Self:
        """Return the history filtered to sells."""
        raw_sells = None if self.raw is None else self.raw.filter(is_sell())
        return replace(self, trades=self.trades.filter(is_sell()), raw=raw_sells)

    def walk(self, transform: Callable[[Ordered], DataFrame]) -> DataFrame:
        """Apply ``transform`` to the trades ordered by date, execution time (nulls last) and id.

        Each trade includes an ``is_sell`` flag and the ``length`` of its quantity interval.
        """
        return reduce(DataFrame.unionByName, map(transform, self._in_order))

    @cached_property
    def _in_order(self) -> list[Ordered]:
        """Ordered trades of regular and oversized positions, shared by all :meth:`walk` calls."""
        order_cols = ("trade_date", "executed_at", "trade_id")
        trades = self.trades.select(
            *POSITION_KEYS, is_sell().alias("is_sell"), *order_cols, "quantity", "price"
        )
        derived_cols = {
            "is_untimed": F.isnull("executed_at"),
            "length": F.col("quantity"),
        }
        return [
            strategy.ordered(df.withColumns(derived_cols), *_TRADE_ORDER)
            for df, strategy in split_by_group_size(
                trades, POSITION_KEYS, order_cols, self.raw, self.stored
            )
        ]


def _add_cumulative_quantities(
    trades: Ordered, oversold_in: WindowFrame = WindowFrame.EARLIER
) -> Ordered:
    """Add running ``bought`` and ``sold`` totals and the maximum ``oversold`` in a window frame."""
    return trades.with_totals(
        bought=window_sum(F.expr("if(is_sell, 0, length)")),
        sold=window_sum(F.expr("if(is_sell, length, 0)")),
    ).with_totals(oversold=window_max(F.expr("sold - bought"), oversold_in))


def _to_quantity(length_expr: str) -> Column:
    return F.expr(length_expr).cast(AMOUNT_TYPE)


def match_fifo_lots(
    history: TradeHistory,
    value_fn: Callable[[Column, Column], Column] = value_of,
    summary: Callable[[DataFrame], DataFrame] = lambda lots: lots,
) -> DataFrame:
    """Return one row per FIFO-matched sell and buy, plus one for any uncovered part of a sell.

    ``value_fn`` computes the value of a quantity at a trade's ``price``. ``summary`` can aggregate
    the lots within each position. Unlike a downstream aggregation, it does not shuffle the lots
    of regular-sized positions.
    """
    policy = history.policy

    def find_overlaps(trades: Ordered) -> DataFrame:
        # Populate only the buy or the sell struct, so the sort below carries each trade once.
        trade_fields = f"{_INTERVAL_END} AS stop, trade_id, trade_date, price"
        interval_exprs = (
            f"{_INTERVAL_START} AS start",
            f"if(is_sell, NULL, struct({trade_fields})) AS own_buy",
            f"if(is_sell, struct({trade_fields}, length), NULL) AS own_sell",
        )
        # In offset order, each start begins a segment shared by the latest buy and latest sell.
        segments = (
            _add_cumulative_quantities(trades)
            .reordered(
                [F.expr(expr) for expr in interval_exprs],
                "start",
                "own_sell",
                "own_buy",
            )
            .with_totals(
                buy=window_max(F.col("own_buy")), sell=window_max(F.col("own_sell"))
            )
        )
        current_stop = "coalesce(own_buy.stop, own_sell.stop)"
        overlap_units = f"least(coalesce(buy.stop, 0), coalesce(sell.stop, 0), {current_stop}) - start"
        oversold_units = "start + own_sell.length - own_sell.stop"
        covered, uncovered = (
            f"cast(greatest({units}, 0) AS {AMOUNT_TYPE})"
            for units in (overlap_units, oversold_units)
        )
        return segments.rows.selectExpr(
            *POSITION_KEYS,
            f"stack(2, sell, buy, {covered}, own_sell, NULL, {uncovered}) AS (sell, buy, quantity)",
        ).filter("quantity > 0")

    buy_date = F.col("buy.trade_date")
    sell_date = F.col("sell.trade_date")
    cost, proceeds = (
        value_fn(F.col("quantity"), F.col(f"{side}.price")) for side in ("buy", "sell")
    )
    output_cols = (
        F.col("sell.trade_id").alias("sell_trade_id"),
        F.col("buy.trade_id").alias("buy_trade_id"),
        *POSITION_KEYS,
        buy_date.alias("buy_date"),
        sell_date.alias("sell_date"),
        "quantity",
        cost.alias("buy_value"),
        proceeds.alias("sell_value"),
        (proceeds - cost).cast(VALUE_TYPE).alias("realized_pnl"),
        F.when(buy_date.isNull(), UNCOVERED)
        .otherwise(policy.term_of(buy_date, sell_date))
        .alias("type"),
        policy.period_of(sell_date).alias("date_group"),
    )
    return history.walk(
        lambda trades: summary(find_overlaps(trades).select(*output_cols))
    )


def get_open_lots(history: TradeHistory) -> DataFrame:
    """Return the buys still open after all sells are matched, with their remaining quantity."""

    def select_open_buys(trades: Ordered) -> DataFrame:
        total_sold = window_sum(F.expr("if(is_sell, length, 0)"), WindowFrame.ALL)
        cumulative = _add_cumulative_quantities(
            trades.with_totals(all_sold=total_sold), oversold_in=WindowFrame.ALL
        )
        remaining_units = "bought - all_sold + greatest(oversold, 0)"
        return cumulative.rows.filter(f"NOT is_sell AND {remaining_units} > 0").select(
            F.col("trade_id").alias("buy_trade_id"),
            *POSITION_KEYS,
            F.col("trade_date").alias("buy_date"),
            "executed_at",
            _to_quantity(f"least(length, {remaining_units})").alias("quantity"),
            "price",
        )

    return history.walk(select_open_buys)


def signed_quantity() -> Column:
    """Return the trade quantity, negated for sells."""
    return F.when(is_sell(), -F.col("quantity")).otherwise(F.col("quantity"))


def average_cost_gains(history: TradeHistory) -> DataFrame:
    """Compute quantity sold, proceeds and moving average cost per position and period.

    A sell consumes the same fraction of the cost of every earlier buy. The cost that a period
    consumes from one buy therefore depends only on the product of the fractions remaining after
    later sells, which can be computed as a running sum of logarithms instead of a recurrence.
    """
    policy = history.policy
    is_before = F.col("trade_date") < F.lit(policy.new_rates_from)
    period_filters = dict(zip(SIDES, (is_before, ~is_before)))

    def compute_period_costs(trades: Ordered) -> DataFrame:
        consumed = f"if(is_sell, {_INTERVAL_END} - {_INTERVAL_START}, NULL)"
        remaining = f"(bought - {_INTERVAL_END})"
        covered = _to_quantity(consumed)
        log_if_closed = f"if({consumed} > 0, double('-inf'), NULL)"
        log_remaining_fraction = F.expr(
            f"if({remaining} > 0, -log1p(double({consumed}) / double({remaining})), {log_if_closed})"
        )
        with_decay = _add_cumulative_quantities(trades).with_totals(
            **{
                f"{side}_decay": window_sum(
                    F.when(in_period, log_remaining_fraction), WindowFrame.LATER
                )
                for side, in_period in period_filters.items()
            }
        )
        cost = F.expr("if(is_sell, NULL, double(price * quantity))")
        opening_cost = {
            "before": cost,
            "after": cost * F.exp(coalesce_zero("before_decay")),
        }
        period_totals = [
            F.struct(
                F.lit(getattr(policy, side)).alias("date_group"),
                total(F.when(in_period, covered)).alias("quantity"),
                total(
                    F.when(in_period, value_of(covered, F.col("price"))), VALUE_TYPE
                ).alias("sell_value"),
                F.sum(opening_cost[side] * -F.expm1(f"{side}_decay")).alias(
                    "buy_value"
                ),
            )
            for side, in_period in period_filters.items()
        ]
        return with_decay.rows.groupBy(*POSITION_KEYS).agg(
            F.array(*period_totals).alias("periods")
        )

    return (
        history.walk(compute_period_costs)
        .select(*POSITION_KEYS, F.inline("periods"))
        .filter(F.col("quantity") > 0)
    )


def split_sales_by_term(history: TradeHistory, long_term: DataFrame) -> DataFrame:
    """Split sells by term, assuming the statement's long-term units were sold first."""
    quantity = F.col("quantity")
    long_term_totals = (
        long_term.filter(quantity > 0)
        .groupBy(*POSITION_KEYS)
        .agg(total(quantity).alias("stated"))
    )
    sells = history.sells().walk(
        lambda trades: trades.with_totals(sold=window_sum(quantity)).rows
    )
    long_term_units = F.least(
        quantity,
        F.greatest(coalesce_zero("stated") - F.col("sold") + quantity, F.lit(0)),
    )
    term_splits = (
        F.struct(F.lit(term).alias("type"), units.cast(AMOUNT_TYPE).alias("quantity"))
        for term, units in (
            (LONG_TERM, long_term_units),
            (SHORT_TERM, quantity - long_term_units),
        )
    )
    return (
        skew_safe_join(sells, long_term_totals, POSITION_KEYS)
        .select(
            "trade_id",
            *POSITION_KEYS,
            "trade_date",
            "price",
            F.inline(F.array(*term_splits)),
        )
        .filter(quantity > 0)
        .select(
            "trade_id",
            "type",
            *POSITION_KEYS,
            "trade_date",
            history.policy.period_of(F.col("trade_date")).alias("date_group"),
            "quantity",
            value_of(quantity, F.col("price")).alias("sell_value"),
        )
    )
