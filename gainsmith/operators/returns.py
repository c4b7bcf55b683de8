"""Money-weighted rate of return (XIRR) per account.

Cash flows are netted per day before being collected into arrays, so array size is bounded by the
number of days regardless of trade volume. The rate is then solved by bisection on each account's row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gainsmith.functions.money import (
    TOTAL_TYPE,
    VALUE_TYPE,
    coalesce_zero,
    total,
    value_of,
)
from gainsmith.operators.corporate_actions import with_split_factors
from gainsmith.operators.joins import skew_safe_join
from gainsmith.operators.lots import TradeHistory, signed_quantity
from gainsmith.operators.positions import is_sell
from gainsmith.sources.schemas import POSITION_KEYS

LOWEST_RATE, HIGHEST_RATE = -0.99, 100.0

_BISECTION_ITERATIONS = 34
# A sum this small relative to its terms is floating-point error and is treated as zero.
_FLOAT_TOLERANCE = 1e-14


def _market_value_of(units: Column, price: Column) -> Column:
    """Like :func:`value_of`, but for wider decimal units, where Spark would round the product early."""
    integer_part = F.floor(units)
    fractional_part = (units - integer_part).cast("decimal(4,4)")
    exact_value = (integer_part * price).cast("decimal(32,4)") + (
        fractional_part * price
    ).cast("decimal(22,8)")
    return F.round(exact_value, 2).cast(VALUE_TYPE)


def _aggregate_position_flows(
    history: TradeHistory, corporate_actions: DataFrame, closing_prices: DataFrame
) -> DataFrame:
    """Return each position's daily ``flows`` and ``market_value`` (null if it cannot be valued)."""
    year_end = history.policy.year_end
    trade_value = value_of(F.col("quantity"), F.col("price"))
    positions_df = (
        with_split_factors(history.until(year_end).trades, corporate_actions)
        .groupBy("account_id", F.col("current_symbol").alias("symbol"), "trade_date")
        .agg(
            F.sum((signed_quantity() * F.col("split_factor")).cast(TOTAL_TYPE)).alias(
                "units"
            ),
            total(F.when(~is_sell(), trade_value), VALUE_TYPE).alias("bought"),
            total(F.when(is_sell(), trade_value), VALUE_TYPE).alias("sold"),
        )
        .withColumn("days", F.datediff(F.lit(year_end), "trade_date"))
        .groupBy(*POSITION_KEYS)
        .agg(
            total("units").alias("units"),
            F.collect_list(F.struct("days", "bought", "sold")).alias("flows"),
        )
    )
    prices_by_symbol = closing_prices.filter(
        F.col("price_date") == F.lit(year_end)
    ).groupBy("symbol")
    units = F.col("units")
    market_value = F.when(units == 0, 0).when(
        units > 0, _market_value_of(units, F.col("close"))
    )
    priced_df = skew_safe_join(
        positions_df,
        prices_by_symbol.agg(F.max("close_price").alias("close")),
        ["symbol"],
    )
    return priced_df.select("account_id", "flows", market_value.alias("market_value"))


def _future_value_sign(flows: Column, rate: Column, tolerance: float = 0.0) -> Column:
    """Return the sign of the future value of ``flows`` compounded at ``rate``.

    Flows must be non-zero and sorted by age in days. Growth factors are normalized by the
    largest one to avoid overflow.
    """
    reference_days = F.try_element_at(flows, F.when(rate > 0, -1).otherwise(1))["days"]
    compounded_flows = F.transform(
        flows,
        lambda flow: flow["net"]
        * F.pow(1 + rate, (flow["days"] - reference_days) / 365),
    )
    future_value = F.aggregate(compounded_flows, F.lit(0.0), lambda acc, x: acc + x)
    if not tolerance:
        return F.signum(future_value)
    magnitude = F.aggregate(compounded_flows, F.lit(0.0), lambda acc, x: acc + F.abs(x))
    return F.when(
        F.abs(future_value) > tolerance * magnitude, F.signum(future_value)
    ).otherwise(0.0)


def money_weighted_returns(
    history: TradeHistory, corporate_actions: DataFrame, closing_prices: DataFrame
) -> DataFrame:
    """Compute each account's annualized return from its buys, sells and year-end holdings.

    Positions are adjusted for symbol changes and splits. Those with negative units, or with units
    but no year-end closing price, are excluded and counted in ``skipped_positions``.
    ``annual_return`` is null unless the future value changes sign between -99% and +10,000%.
    """
    has_market_value = F.col("market_value").isNotNull()
    closing_flow = F.array(
        F.struct(F.lit(0).alias("days"), *map(F.lit(None).alias, ("bought", "sold")))
    )
    is_closing_flow = F.isnull("bought")
    daily_flows_df = (
        _aggregate_position_flows(history, corporate_actions, closing_prices)
        .select(
            "*",
            F.inline(
                F.when(has_market_value, F.concat("flows", closing_flow)).otherwise(
                    closing_flow
                )
            ),
        )
        .groupBy("account_id", "days")
        .agg(
            F.count_if(~has_market_value).alias("skipped"),
            *(total(name, VALUE_TYPE).alias(name) for name in ("bought", "sold")),
            total(
                F.when(is_closing_flow, coalesce_zero("market_value")), VALUE_TYPE
            ).alias("held"),
        )
    )
    net_amount = F.col("held") + F.col("sold") - F.col("bought")
    flow = F.when(
        net_amount != 0, F.struct("days", net_amount.cast("double").alias("net"))
    )
    accounts_df = daily_flows_df.groupBy("account_id").agg(
        F.sum("skipped").alias("skipped_positions"),
        total("bought", VALUE_TYPE).alias("total_bought"),
        total("sold", VALUE_TYPE).alias("total_sold"),
        total("held", VALUE_TYPE).alias("market_value"),
        F.sort_array(F.collect_list(flow)).alias("flows"),
    )

    flows = F.col("flows")
    sign_at_lowest = F.col("sign_at_lowest")

    def bisect_step(low: Column, width: Column) -> Column:
        return F.when(
            _future_value_sign(flows, low + width) == sign_at_lowest, low + width
        ).otherwise(low)

    widths = [
        (HIGHEST_RATE - LOWEST_RATE) / 2**step
        for step in range(1, _BISECTION_ITERATIONS + 1)
    ]
    rate = F.aggregate(F.lit(widths), F.lit(LOWEST_RATE), bisect_step) + widths[-1] / 2
    has_root = (
        sign_at_lowest
        * _future_value_sign(flows, F.lit(HIGHEST_RATE), _FLOAT_TOLERANCE)
        < 0
    )
    return (
        accounts_df.withColumn(
            "sign_at_lowest",
            _future_value_sign(flows, F.lit(LOWEST_RATE), _FLOAT_TOLERANCE),
        )
        .withColumn("annual_return", F.when(has_root, rate))
        .drop("flows", "sign_at_lowest")
    )
