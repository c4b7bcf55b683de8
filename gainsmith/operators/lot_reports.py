"""Compute tax on FIFO lots and reconcile the lots with the statements."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gainsmith.functions.money import (
    TAX_TYPE,
    TOTAL_TYPE,
    VALUE_TYPE,
    coalesce_zero,
    total,
)
from gainsmith.operators.joins import skew_safe_join
from gainsmith.operators.lots import UNCOVERED, TradeHistory, match_fifo_lots
from gainsmith.operators.running import Ordered
from gainsmith.operators.tax import NET_PNL_COLUMN, REPORT_KEYS
from gainsmith.policy import ENACTED, TaxPolicy
from gainsmith.sources.schemas import POSITION_KEYS


def aggregate_lots(lots: DataFrame) -> DataFrame:
    """Count and sum covered lots by position, period and term."""
    return (
        lots.filter(F.col("type") != UNCOVERED)
        .groupBy(*POSITION_KEYS, "date_group", "type")
        .agg(
            F.count("*").alias("lot_count"),
            total("sell_value", VALUE_TYPE).alias("total_sell_value"),
            total("realized_pnl", VALUE_TYPE).alias("net"),
        )
    )


def lot_tax(lot_totals: DataFrame, policy: TaxPolicy = ENACTED) -> DataFrame:
    """Compute tax per account, period and term from the output of :func:`aggregate_lots`."""
    return (
        lot_totals.groupBy(*REPORT_KEYS)
        .agg(
            F.sum("lot_count").alias("lot_count"),
            total("total_sell_value", VALUE_TYPE).alias("total_sell_value"),
            total("net", VALUE_TYPE).alias("net"),
        )
        .withColumn("tax_calculated", policy.tax_on(F.col("net")))
    )


def compare_tax(matched_report: DataFrame, lot_report: DataFrame) -> DataFrame:
    """Compare the statement-based and lot-based period reports, treating missing values as 0."""
    matched_amounts = matched_report.select(
        *REPORT_KEYS,
        F.col(NET_PNL_COLUMN).alias("matched_net"),
        F.col("tax_calculated").alias("matched_tax"),
    )
    lot_amounts = lot_report.select(
        *REPORT_KEYS,
        F.col("net").alias("lot_net"),
        F.col("tax_calculated").alias("lot_tax"),
    )
    return (
        matched_amounts.join(lot_amounts, list(REPORT_KEYS), "full")
        .fillna(0)
        .withColumn(
            "tax_difference", (F.col("lot_tax") - F.col("matched_tax")).cast(TAX_TYPE)
        )
    )


def audit_against_lots(
    statements: DataFrame,
    lots: DataFrame,
    policy: TaxPolicy = ENACTED,
    cost_tolerance: Decimal = Decimal(1),
) -> DataFrame:
    """Return term, quantity and cost mismatches between the statements and the year's lots."""
    group_keys = [*POSITION_KEYS, "type"]
    measure_types = {
        "stated_quantity": TOTAL_TYPE,
        "stated_cost": TOTAL_TYPE,
        "lot_quantity": TOTAL_TYPE,
        "lot_cost": VALUE_TYPE,
    }
    statement_amounts = statements.filter(F.col("symbol").isNotNull()).select(
        *group_keys,
        coalesce_zero("quantity").alias("stated_quantity"),
        coalesce_zero("buy_value").alias("stated_cost"),
    )
    in_tax_year = F.col("sell_date").between(policy.year_start, policy.year_end)
    lot_amounts = lots.filter(in_tax_year & (F.col("type") != UNCOVERED)).select(
        *group_keys,
        F.col("quantity").alias("lot_quantity"),
        F.col("buy_value").alias("lot_cost"),
    )
    finding = (
        F.when(F.isnull("lot_quantity"), "statement_only")
        .when(F.isnull("stated_quantity"), "lots_only")
        .when(F.col("stated_quantity") != F.col("lot_quantity"), "quantity_differs")
        .when(
            F.abs(F.col("stated_cost") - F.col("lot_cost")) > F.lit(cost_tolerance),
            "cost_differs",
        )
    )
    return (
        statement_amounts.unionByName(lot_amounts, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            *(
                F.sum(name).cast(data_type).alias(name)
                for name, data_type in measure_types.items()
            )
        )
        .withColumn("finding", finding)
        .filter(F.col("finding").isNotNull())
    )


def loss_sales_rebought(history: TradeHistory, within_days: int = 30) -> DataFrame:
    """Find potential wash sales: loss sales followed by a buy of the same symbol on a later day.

    Buys are aggregated per day first, so the look-ahead window is bounded by the calendar and
    each sale joins to a single row. Daily totals and lots are computed in two passes over the
    same history, so the trades are cleaned only once.
    """

    def aggregate_by_day(trades: Ordered) -> DataFrame:
        is_buy = ~F.col("is_sell")
        return trades.rows.groupBy(
            *POSITION_KEYS, F.col("trade_date").alias("sell_date")
        ).agg(
            F.bool_or("is_sell").alias("has_sells"),
            F.count_if(is_buy).alias("buys"),
            total(F.when(is_buy, F.col("quantity"))).alias("bought"),
        )

    lookahead_window = (
        Window.partitionBy(*POSITION_KEYS)
        .orderBy(F.unix_date("sell_date"))
        .rangeBetween(1, within_days)
    )

    def find_rebuys(daily_totals: DataFrame) -> DataFrame:
        buy_date = F.when(F.col("buys") > 0, F.col("sell_date"))
        return daily_totals.withColumns(
            {
                "first_rebuy_date": F.min(buy_date).over(lookahead_window),
                "rebuy_count": F.sum("buys").over(lookahead_window),
                "rebuy_quantity": F.sum("bought")
                .over(lookahead_window)
                .cast(TOTAL_TYPE),
            }
        ).filter(F.col("has_sells") & (F.col("rebuy_count") > 0))

    def find_loss_sales(lots: DataFrame) -> DataFrame:
        return (
            lots.groupBy(*POSITION_KEYS, "sell_date", "sell_trade_id")
            .agg(total("realized_pnl", VALUE_TYPE).alias("realized_pnl"))
            .filter(F.col("realized_pnl") < 0)
        )

    # Filter both sides inside walk(), as its output may no longer be partitioned by position.
    rebuys = history.walk(lambda trades: find_rebuys(aggregate_by_day(trades)))
    loss_sales = match_fifo_lots(history, summary=find_loss_sales)
    return skew_safe_join(
        loss_sales, rebuys, [*POSITION_KEYS, "sell_date"], "inner"
    ).select(
        "sell_trade_id",
        *POSITION_KEYS,
        "sell_date",
        "realized_pnl",
        "first_rebuy_date",
        "rebuy_count",
        "rebuy_quantity",
    )
