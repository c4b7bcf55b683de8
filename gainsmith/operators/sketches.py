"""Approximate statistics over sells, computed with fixed-size mergeable sketches."""

from decimal import Decimal
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gainsmith.operators.joins import broadcast_if_small, skew_safe_join
from gainsmith.operators.positions import trade_value
from gainsmith.policy import ENACTED, TaxPolicy

WHOLE_YEAR = "Whole year"

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_MERGE_GROUPS = 256


def _label_sell_periods(sells: DataFrame, policy: TaxPolicy) -> DataFrame:
    period = policy.period_of(F.col("trade_date"))
    return sells.filter(F.col("symbol").isNotNull()).withColumn("date_group", period)


def estimate_distinct_sellers(
    sells: DataFrame, policy: TaxPolicy = ENACTED, rsd: float = 0.02
) -> DataFrame:
    """Estimate the number of distinct accounts that sold each symbol, per period and for the year.

    ``rsd`` is the maximum relative standard deviation of the HyperLogLog++ estimate, which depends
    only on the set of accounts, not on row order or duplicates.
    """
    return (
        _label_sell_periods(sells, policy)
        .withColumn("date_group", F.explode(F.array("date_group", F.lit(WHOLE_YEAR))))
        .groupBy("symbol", "date_group")
        .agg(
            F.count("*").alias("sell_rows"),
            F.approx_count_distinct("account_id", rsd).alias("approx_sellers"),
        )
    )


def estimate_sale_value_quantiles(
    sells: DataFrame, policy: TaxPolicy = ENACTED, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentile sale values per symbol and period.

    The sketch uses floating point, which loses cent precision for very large values. A second pass
    therefore replaces each estimate with the nearest actual value in its group.
    """
    group_keys = ["symbol", "date_group"]
    value = F.col("value")
    priced_df = _label_sell_periods(sells, policy).dropna(subset=["price", "quantity"])
    values_df = priced_df.select(*group_keys, trade_value(policy).alias("value"))
    accuracy = ceil(1 / rank_error)
    approx_quantiles = F.percentile_approx(
        value.cast("double"), list(_QUANTILES.values()), accuracy
    )
    nearest_values = (
        F.min_by(value, F.abs(value.cast("double") - F.col("estimates")[index])).alias(
            name
        )
        for index, name in enumerate(_QUANTILES)
    )
    estimates_df = broadcast_if_small(
        values_df.groupBy(group_keys).agg(approx_quantiles.alias("estimates"))
    )
    grouped = skew_safe_join(values_df, estimates_df, group_keys).groupBy(group_keys)
    return grouped.agg(F.count("*").alias("sell_rows"), *nearest_values)


def find_heavy_hitter_positions(
    sells: DataFrame, min_share: Decimal = Decimal("0.002")
) -> DataFrame:
    """Return every position with at least ``min_share`` of all sells, and none below half of that.

    Each task builds a frequent-items sketch whose count error is under a quarter of ``min_share``,
    and the reporting threshold is three quarters of it. Only sketches are shuffled, and they
    are merged in two stages so that no single task receives them all.
    """
    max_items_tracked = ceil(16 / min_share)
    top_k = ceil(2 / min_share)
    item, count = F.col("item"), F.col("count")
    return (
        sells.filter(F.col("symbol").isNotNull())
        .select(
            F.concat_ws(" ", "account_id", "symbol").alias("item"),
            F.spark_partition_id().alias("task"),
        )
        .groupBy(F.col("task") % _MERGE_GROUPS)
        .agg(
            F.expr(f"approx_top_k_accumulate(item, {max_items_tracked})").alias(
                "sketch"
            ),
            F.count("*").alias("rows"),
        )
        # Group by a constant so that empty input yields no rows; a global aggregation would fail.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias(
                "sketch"
            ),
            F.sum("rows").alias("all_sell_rows"),
        )
        .select(
            "all_sell_rows", F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
        )
        .filter(count >= F.col("all_sell_rows") * F.lit(min_share * Decimal("0.75")))
        .select(
            F.substring_index(item, " ", 1).cast("bigint").alias("account_id"),
            F.substr(item, F.instr(item, " ") + 1).alias("symbol"),
            count.alias("approx_sell_rows"),
            "all_sell_rows",
        )
    )
