"""Detect intraday patterns that cause mismatches between statements and trades."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gainsmith.functions.money import VALUE_TYPE, prorate, ratio
from gainsmith.operators.joins import skew_safe_join
from gainsmith.operators.lots import TradeHistory
from gainsmith.operators.positions import is_sell
from gainsmith.operators.running import lower_median
from gainsmith.sources.schemas import POSITION_KEYS


def find_intraday_round_trips(trades: DataFrame) -> DataFrame:
    """Find units bought and sold on the same day, valued at that day's weighted average prices."""
    side_conditions = {"buy": ~is_sell(), "sell": is_sell()}
    quantity = F.col("quantity")
    aggregates, value_columns = [], {}
    for side, condition in side_conditions.items():
        aggregates += [
            F.sum(F.when(condition, quantity)).alias(f"{side}_units"),
            F.sum(F.when(condition, quantity * F.col("price"))).alias(f"{side}_amount"),
        ]
        prorated_value = prorate(
            F.col(f"{side}_amount"), quantity, F.col(f"{side}_units"), scale=8, places=2
        )
        value_columns[f"{side}_value"] = prorated_value.cast(VALUE_TYPE)
    pnl = (F.col("sell_value") - F.col("buy_value")).cast(VALUE_TYPE)
    return (
        trades.groupBy(*POSITION_KEYS, "trade_date")
        .agg(*aggregates)
        .dropna(subset=["buy_units", "sell_units"])
        .withColumn("quantity", F.least("buy_units", "sell_units"))
        .withColumns(value_columns)
        .select(
            *POSITION_KEYS,
            "trade_date",
            "quantity",
            *value_columns,
            pnl.alias("realized_pnl"),
        )
    )


def off_market_trades(
    history: TradeHistory, max_deviation: Decimal = Decimal("0.2"), min_trades: int = 3
) -> DataFrame:
    """Find trades priced over ``max_deviation`` (a fraction) from their symbol's daily median."""
    group_keys = ["symbol", "trade_date"]
    price = F.col("price")
    median = F.col("median")
    medians = lower_median(
        history.trades, group_keys, "price", F.lit(1), sized_by=history.raw
    )
    return (
        skew_safe_join(
            history.trades,
            medians.filter(F.col("size") >= min_trades),
            group_keys,
            "inner",
        )
        .filter(F.abs(price - median) > median * F.lit(max_deviation))
        .select(
            "trade_id",
            *POSITION_KEYS,
            "trade_date",
            price,
            median.alias("median_price"),
            F.col("size").alias("day_trades"),
            ratio(price, median).alias("price_ratio"),
        )
    )
