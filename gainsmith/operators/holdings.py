"""Compute account holdings and their market value at closing prices.

Window functions here run over days, months or quoted symbols after trades are aggregated, so
partition sizes are bounded by the calendar and the exchange's listings, not by trade volume.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gainsmith.functions.money import (
    REMAINDER_TYPE,
    TOTAL_TYPE,
    VALUE_TYPE,
    total,
    value_of,
)
from gainsmith.operators.joins import skew_safe_join
from gainsmith.operators.lots import TradeHistory, get_open_lots, signed_quantity
from gainsmith.policy import ENACTED, TaxPolicy
from gainsmith.sources.schemas import POSITION_KEYS

# The widest quantity type that Spark can multiply by a price and keep all eight decimal places.
_HOLDING_TYPE = "decimal(19,4)"


def _filter_prices_through(closing_prices: DataFrame, end_date: date) -> DataFrame:
    return closing_prices.filter(
        F.col("close_price").isNotNull() & (F.col("price_date") <= F.lit(end_date))
    )


def _latest_close_price() -> Column:
    """Return the latest closing price in a group, breaking date ties by highest price."""
    return F.max(F.struct("price_date", "close_price"))["close_price"].alias(
        "close_price"
    )


def value_open_lots(history: TradeHistory, closing_prices: DataFrame) -> DataFrame:
    """Value the lots open at year end, adding their unrealised gain and term if sold that day."""
    policy = history.policy
    quantity = F.col("quantity")
    latest_prices = (
        _filter_prices_through(closing_prices, policy.year_end)
        .groupBy("symbol")
        .agg(_latest_close_price())
    )
    cost = value_of(quantity, F.col("price"))
    market_value = value_of(quantity, F.col("close_price"))
    return skew_safe_join(
        get_open_lots(history.until(policy.year_end)), latest_prices, ["symbol"]
    ).select(
        "buy_trade_id",
        *POSITION_KEYS,
        "buy_date",
        "quantity",
        cost.alias("buy_value"),
        "close_price",
        market_value.alias("market_value"),
        (market_value - cost).cast(VALUE_TYPE).alias("unrealized_pnl"),
        policy.term_of(F.col("buy_date"), F.lit(policy.year_end)).alias("type"),
    )


def loss_harvest_candidates(valued_lots: DataFrame, statements: DataFrame) -> DataFrame:
    """Rank positions whose sale would offset an account's realised gain, largest loss first."""
    open_loss = F.col("open_loss")
    realized_gains = (
        statements.groupBy("account_id")
        .agg(total("realized_pnl").alias("realized"))
        .filter(F.col("realized") > 0)
    )
    unrealized_losses = (
        valued_lots.groupBy(*POSITION_KEYS)
        .agg(total(-F.col("unrealized_pnl"), VALUE_TYPE).alias("open_loss"))
        .filter(open_loss > 0)
    )
    loss_window = Window.partitionBy("account_id").orderBy(open_loss.desc(), "symbol")
    already_harvested = F.sum(open_loss).over(loss_window).cast(VALUE_TYPE) - open_loss
    return (
        unrealized_losses.join(realized_gains, "account_id")
        .select(
            *POSITION_KEYS,
            F.row_number().over(loss_window).alias("place"),
            open_loss,
            F.least(open_loss, F.col("realized") - already_harvested)
            .cast(REMAINDER_TYPE)
            .alias("usable_loss"),
        )
        .filter(F.col("usable_loss") > 0)
    )


def find_oversold_positions(trades: DataFrame) -> DataFrame:
    """Return positions that had a negative end-of-day balance on at least one day."""
    balance = F.col("balance")
    running_window = Window.partitionBy(*POSITION_KEYS).orderBy("trade_date")
    return (
        trades.groupBy(*POSITION_KEYS, "trade_date")
        .agg(F.sum(signed_quantity()).alias("change"))
        .withColumn("balance", F.sum("change").over(running_window).cast(TOTAL_TYPE))
        .groupBy(*POSITION_KEYS)
        .agg(
            F.min(F.when(balance < 0, F.col("trade_date"))).alias(
                "first_negative_date"
            ),
            F.count_if(balance < 0).alias("negative_days"),
            (-F.min(balance)).alias("missing_quantity"),
            total("change").alias("closing_balance"),
        )
        .filter(F.col("negative_days") > 0)
    )


def _next_month_end(date_col: str, policy: TaxPolicy) -> Column:
    """Return the tax year's first month end on or after the date in ``date_col``."""
    return F.last_day(F.greatest(date_col, F.lit(policy.year_start))).alias("month_end")


def _forward_fill_month_ends(
    df: DataFrame, keys: Sequence[str], policy: TaxPolicy
) -> DataFrame:
    """Forward-fill each row across month ends until its key's next row or the end of the year."""
    next_month_end = F.lead("month_end").over(
        Window.partitionBy(*keys).orderBy("month_end")
    )
    exclusive_end = F.coalesce(
        next_month_end, F.last_day(F.add_months(F.lit(policy.year_end), 1))
    )
    return (
        df.withColumn(
            "months", F.months_between(exclusive_end, "month_end").cast("int")
        )
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.col("months") - 1)))
        .withColumn("month_end", F.last_day(F.add_months("month_end", "offset")))
        .drop("months", "offset")
    )


def month_end_holdings(
    trades: DataFrame, closing_prices: DataFrame, policy: TaxPolicy = ENACTED
) -> DataFrame:
    """Return each account's position count and market value at every month end of the year."""
    running_units = F.sum("change").over(
        Window.partitionBy(*POSITION_KEYS).orderBy("month_end")
    )
    balances = (
        trades.filter(F.col("trade_date") <= F.lit(policy.year_end))
        .groupBy(*POSITION_KEYS, _next_month_end("trade_date", policy))
        .agg(F.sum(signed_quantity()).alias("change"))
        .withColumn("units", running_units.cast(_HOLDING_TYPE))
    )
    monthly_prices = (
        _filter_prices_through(closing_prices, policy.year_end)
        .groupBy("symbol", _next_month_end("price_date", policy))
        .agg(_latest_close_price())
    )
    holdings = _forward_fill_month_ends(balances, POSITION_KEYS, policy).filter(
        F.col("units") > 0
    )
    return (
        skew_safe_join(
            holdings,
            _forward_fill_month_ends(monthly_prices, ["symbol"], policy),
            ["symbol", "month_end"],
        )
        .groupBy("account_id", "month_end")
        .agg(
            F.count("*").alias("position_count"),
            F.count_if(F.isnull("close_price")).alias("unpriced_count"),
            total(value_of(F.col("units"), F.col("close_price")), VALUE_TYPE).alias(
                "market_value"
            ),
        )
    )
