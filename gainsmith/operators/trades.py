"""Clean the trade feed and compute its data quality metrics."""

from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gainsmith.operators.bags import latest_per_key
from gainsmith.operators.positions import is_sell, normalize_symbols
from gainsmith.policy import ENACTED, TaxPolicy

CLEAN_COLUMNS = (
    "trade_id",
    "account_id",
    "symbol",
    "trade_type",
    "trade_date",
    "quantity",
    "price",
    "order_id",
    "executed_at",
)
ALLOWED_DELAY = timedelta(hours=24)


def _trade_rejection_reason() -> Column:
    validation_rules = {
        "no_symbol": F.col("symbol") != "",
        "bad_trade_type": F.col("trade_type").isin("buy", "sell"),
        "no_trade_date": F.col("trade_date").isNotNull(),
        "bad_quantity": F.col("quantity") > 0,
        "bad_price": F.col("price") > 0,
    }
    return F.coalesce(
        *(
            F.when(~is_valid.eqNullSafe(True), reason)
            for reason, is_valid in validation_rules.items()
        )
    )


def validate_trades(tradebook: DataFrame, policy: TaxPolicy = ENACTED) -> DataFrame:
    """Normalize symbols and add a rejection ``reason``, which is null for valid rows."""
    return normalize_symbols(tradebook, policy).withColumn(
        "reason", _trade_rejection_reason()
    )


def validate_latest_versions(
    tradebook: DataFrame, policy: TaxPolicy = ENACTED
) -> DataFrame:
    """Return the last received version of each trade, with a rejection ``reason`` if invalid.

    An invalid version never falls back to an older one, because the correction superseded it.
    """
    return validate_trades(
        latest_per_key(tradebook, ["trade_id"], ["received_at"], prunable=["order_id"]),
        policy,
    )


def filter_valid_trades(validated_trades: DataFrame) -> DataFrame:
    """Keep the trades that passed validation."""
    return validated_trades.filter(F.col("reason").isNull()).select(*CLEAN_COLUMNS)


def clean_trades(tradebook: DataFrame, policy: TaxPolicy = ENACTED) -> DataFrame:
    """Deduplicate trades to their latest version, normalize symbols and drop invalid rows."""
    return filter_valid_trades(validate_latest_versions(tradebook, policy))


def compute_daily_quality(
    tradebook: DataFrame, policy: TaxPolicy = ENACTED
) -> DataFrame:
    """Count the rows that would distort matching, per arrival day.

    A day's duplicate count is its row count minus the trades first received that day. This needs
    only a narrow aggregation by trade and avoids ranking the deliveries.
    """
    required_cols = ("symbol", "trade_type", "trade_date", "quantity", "price")
    in_tax_year = F.col("trade_date").between(policy.year_start, policy.year_end)
    issue_conditions = {
        "incomplete_rows": reduce(
            or_, (F.col(name).isNull() for name in required_cols)
        ),
        "odd_type_rows": ~F.col("trade_type").isin("buy", "sell"),
        "not_positive_rows": (F.col("quantity") <= 0) | (F.col("price") <= 0),
        "late_rows": F.col("received_at") - F.col("executed_at")
        > to_interval(ALLOWED_DELAY),
        "stray_sells": is_sell() & ~in_tax_year,
    }
    deliveries = tradebook.withColumn("received_on", F.to_date("received_at"))
    daily_counts = deliveries.groupBy("received_on").agg(
        F.count("*").alias("row_count"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in issue_conditions.items()
        ),
    )
    first_deliveries = (
        deliveries.groupBy("trade_id")
        .agg(F.min("received_on").alias("received_on"))
        .groupBy("received_on")
        .agg(F.count("*").alias("first_rows"))
    )
    duplicate_count = F.col("row_count") - F.coalesce("first_rows", F.lit(0))
    return daily_counts.join(first_deliveries, "received_on", "left").select(
        "received_on",
        "row_count",
        duplicate_count.alias("repeat_rows"),
        *issue_conditions,
    )


def to_interval(duration: timedelta) -> Column:
    """Convert a duration to a day-time interval for use in timestamp comparisons."""
    return F.make_dt_interval(secs=F.lit(int(duration.total_seconds())))
