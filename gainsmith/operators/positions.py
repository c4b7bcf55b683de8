"""Aggregate the tradebook's sells by account, symbol and period.

A *position* is an (account, symbol) pair; a *bucket* is a position's sells in one period. Both
buckets are pivoted into one row, so the tradebook is scanned and shuffled once, partial
aggregation absorbs skew, and downstream joins see one row per position.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gainsmith.functions.money import (
    EXACT_VALUE_TYPE,
    TOTAL_TYPE,
    VALUE_TYPE,
    coalesce_zero,
)
from gainsmith.policy import ENACTED, TaxPolicy
from gainsmith.sources.schemas import POSITION_KEYS

SIDES = ("before", "after")

# SQL expressions that combine a position's two buckets. PAST_DATE is the last sale date of the
# earlier bucket, not the first sale date of the year.
LAST_DATE = "greatest(before_date, after_date)"
PAST_DATE = "least(before_date, after_date)"
YEAR_QUANTITY = (
    "coalesce(before_quantity + after_quantity, before_quantity, after_quantity)"
)
YEAR_VALUE = "coalesce(before_value + after_value, before_value, after_value)"


def normalize_symbols(trades: DataFrame, policy: TaxPolicy = ENACTED) -> DataFrame:
    """Strip series markers from trade symbols so that they match the statements."""
    return trades.withColumn("symbol", policy.base_symbol(F.col("symbol")))


def is_sell() -> Column:
    """Return whether ``trade_type`` is exactly ``sell``; other spellings do not match."""
    return F.col("trade_type") == "sell"


def extract_sells(trades: DataFrame, policy: TaxPolicy = ENACTED) -> DataFrame:
    """Filter a raw tradebook to sells and normalize their symbols."""
    return normalize_symbols(trades.filter(is_sell()), policy)


def trade_value(policy: TaxPolicy = ENACTED) -> Column:
    """Return price times quantity, rounded to the cent if the policy rounds each trade."""
    exact_value = F.col("price") * F.col("quantity")
    return (
        policy.to_cents(exact_value).cast(VALUE_TYPE)
        if policy.round_each_trade
        else coalesce_zero(exact_value)
    )


def position_schema(policy: TaxPolicy = ENACTED) -> dict[str, str]:
    """Return the output column names and types of :func:`aggregate_sold_positions`."""
    value_type = VALUE_TYPE if policy.round_each_trade else EXACT_VALUE_TYPE
    measure_types = {
        "count": "bigint",
        "date": "date",
        "quantity": TOTAL_TYPE,
        "value": value_type,
    }
    bucket_types = {
        f"{side}_{name}": data_type
        for side in SIDES
        for name, data_type in measure_types.items()
    }
    return {"account_id": "bigint", "symbol": "string", **bucket_types}


def build_bucket_aggregates(
    new_rates_from: date, policy: TaxPolicy = ENACTED
) -> dict[str, str]:
    """Build SQL aggregates that bucket sells with a ``trade_value`` around ``new_rates_from``."""
    is_before = f"(trade_date < DATE '{new_rates_from}') IS TRUE"
    agg_exprs = {}
    for side, in_period in zip(SIDES, (is_before, f"NOT {is_before}")):
        agg_exprs |= {
            f"{side}_count": f"count(*) FILTER (WHERE {in_period})",
            f"{side}_date": f"max(trade_date) FILTER (WHERE {in_period})",
            f"{side}_quantity": f"sum(quantity) FILTER (WHERE {in_period})",
            f"{side}_value": f"sum(trade_value) FILTER (WHERE {in_period})",
        }
    schema = position_schema(policy)
    return {name: f"cast({expr} AS {schema[name]})" for name, expr in agg_exprs.items()}


def aggregate_sold_positions(
    sells: DataFrame, policy: TaxPolicy = ENACTED
) -> DataFrame:
    """Return one row per position with the count, last date, quantity and value of both buckets."""
    agg_exprs = build_bucket_aggregates(policy.new_rates_from, policy)
    return (
        sells.withColumn("trade_value", trade_value(policy))
        .groupBy(*POSITION_KEYS)
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()))
    )


def merge_positions(
    existing_positions: DataFrame, new_positions: DataFrame
) -> DataFrame:
    """Merge two sets of position aggregates without rescanning the trades."""
    agg_exprs = [
        (F.max if data_type == "date" else F.sum)(name).cast(data_type).alias(name)
        for name, data_type in existing_positions.dtypes
        if name not in POSITION_KEYS
    ]
    return (
        existing_positions.unionByName(new_positions)
        .groupBy(*POSITION_KEYS)
        .agg(*agg_exprs)
    )


def period_buckets(positions: DataFrame, policy: TaxPolicy = ENACTED) -> DataFrame:
    """Unpivot positions to one row per non-empty bucket. ``count`` is 0 for null symbols."""
    buckets = [
        F.struct(
            F.lit(label).alias("date_group"),
            F.col(f"{side}_count").alias("count"),
            F.col(f"{side}_date").alias("last_trade_date"),
            F.col(f"{side}_quantity").alias("total_quantity"),
            F.col(f"{side}_value").alias("total_trade_value"),
        )
        for side, label in zip(SIDES, (policy.before, policy.after))
    ]
    return (
        positions.select(*POSITION_KEYS, F.inline(F.array(*buckets)))
        .filter(F.col("count") > 0)
        .withColumn(
            "count", F.when(F.col("symbol").isNull(), 0).otherwise(F.col("count"))
        )
    )


def symbol_totals(positions: DataFrame) -> DataFrame:
    """Return each position's year totals and the two dates that matching can assign."""
    value_type = dict(positions.dtypes)["before_value"]
    return positions.selectExpr(
        *POSITION_KEYS,
        f"{LAST_DATE} AS last_trade_date",
        f"{PAST_DATE} AS past_trade_date",
        f"cast({YEAR_QUANTITY} AS {TOTAL_TYPE}) AS total_quantity",
        f"cast({YEAR_VALUE} AS {value_type}) AS total_trade_value",
    )


def find_rounding_drift(sells: DataFrame, policy: TaxPolicy = ENACTED) -> DataFrame:
    """Return buckets whose value, and therefore match result, depends on the rounding method."""
    exact_value = F.col("price") * F.col("quantity")
    rounded_totals = {
        "each_half_up": F.sum(F.round(exact_value, 2)),
        "once_half_up": F.round(F.sum(exact_value), 2),
        "once_half_even": F.bround(F.sum(exact_value), 2),
    }
    return (
        sells.groupBy(
            *POSITION_KEYS, policy.period_of(F.col("trade_date")).alias("date_group")
        )
        .agg(
            *(
                value.cast(VALUE_TYPE).alias(name)
                for name, value in rounded_totals.items()
            )
        )
        .withColumn(
            "drift",
            (F.greatest(*rounded_totals) - F.least(*rounded_totals)).cast(VALUE_TYPE),
        )
        .filter(F.col("drift") > 0)
    )
