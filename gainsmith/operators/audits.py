"""Data quality audits for statements and for the symbols used to join them to trades."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gainsmith.functions.money import TOTAL_TYPE, VALUE_TYPE, coalesce_zero
from gainsmith.operators.joins import skew_safe_join
from gainsmith.operators.positions import trade_value
from gainsmith.operators.statements import ENTRY_KEYS
from gainsmith.policy import ENACTED, TaxPolicy
from gainsmith.sources.schemas import POSITION_KEYS, STATEMENT_AMOUNTS


def _with_listed_flag(
    df: DataFrame, instruments_df: DataFrame, symbol_col: str, flag_col: str
) -> DataFrame:
    listed_df = instruments_df.select(
        F.col("symbol").alias(symbol_col), F.lit(True).alias(flag_col)
    )
    return skew_safe_join(df, listed_df, [symbol_col]).fillna({flag_col: False})


def audit_statements(statements_df: DataFrame, instruments_df: DataFrame) -> DataFrame:
    """Count incomplete, invalid, duplicate and unknown-symbol rows per statement entry and issue."""
    row_count = F.col("rows")
    has_symbol = F.col("symbol").isNotNull()
    row_issues = {
        "missing_value": F.greatest(
            *(F.isnull(name) for name in ("symbol", *STATEMENT_AMOUNTS))
        ),
        "pnl_mismatch": F.col("sell_value") - F.col("buy_value")
        != F.col("realized_pnl"),
        "not_positive": F.least("quantity", "buy_value", "sell_value") <= 0,
    }
    entry_issues = {
        "repeated_symbol": F.when(has_symbol & (row_count > 1), row_count),
        "unknown_symbol": F.when(has_symbol & ~F.col("is_listed"), row_count),
    }
    entries_df = statements_df.groupBy(*ENTRY_KEYS).agg(
        F.count("*").alias("rows"),
        *(
            F.count_if(condition).alias(issue)
            for issue, condition in row_issues.items()
        ),
    )
    return (
        _with_listed_flag(entries_df, instruments_df, "symbol", "is_listed")
        .withColumns(entry_issues)
        .unpivot(list(ENTRY_KEYS), [*row_issues, *entry_issues], "issue", "row_count")
        .filter(F.col("row_count") > 0)
    )


def reconcile(statements_df: DataFrame, sells_df: DataFrame) -> DataFrame:
    """Compare stated and traded sell quantities and values per position, and assign a status."""
    column_types = {
        "stated_quantity": TOTAL_TYPE,
        "stated_value": TOTAL_TYPE,
        "traded_quantity": TOTAL_TYPE,
        "traded_value": VALUE_TYPE,
    }
    stated_df = statements_df.select(
        *POSITION_KEYS,
        coalesce_zero("quantity").alias("stated_quantity"),
        coalesce_zero("sell_value").alias("stated_value"),
    )
    traded_df = sells_df.select(
        *POSITION_KEYS,
        coalesce_zero("quantity").alias("traded_quantity"),
        coalesce_zero(trade_value()).alias("traded_value"),
    )
    status = (
        F.when(F.col("traded_quantity").isNull(), "statement_only")
        .when(F.col("stated_quantity").isNull(), "tradebook_only")
        .when(F.col("stated_quantity") != F.col("traded_quantity"), "quantity_differs")
        .when(F.round("stated_value", 2) != F.col("traded_value"), "value_differs")
        .otherwise("agrees")
    )
    return (
        stated_df.unionByName(traded_df, allowMissingColumns=True)
        .filter(F.col("symbol").isNotNull())
        .groupBy(*POSITION_KEYS)
        .agg(
            *(
                F.sum(name).cast(data_type).alias(name)
                for name, data_type in column_types.items()
            )
        )
        .withColumn("status", status)
    )


def audit_symbol_cleanup(
    tradebook_df: DataFrame, instruments_df: DataFrame, policy: TaxPolicy = ENACTED
) -> DataFrame:
    """Report how stripping the series marker affects each symbol, flagging valid ones it corrupts."""
    symbols_df = (
        tradebook_df.filter(F.col("symbol").isNotNull())
        .groupBy(F.col("symbol").alias("raw_symbol"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("account_id").alias("account_count"),
        )
        .withColumn("symbol", policy.base_symbol(F.col("raw_symbol")))
    )
    symbols_df = _with_listed_flag(
        symbols_df, instruments_df, "raw_symbol", "was_listed"
    )
    symbols_df = _with_listed_flag(symbols_df, instruments_df, "symbol", "is_listed")
    is_changed = F.col("symbol") != F.col("raw_symbol")
    status = (
        F.when(is_changed & F.col("was_listed"), "damaged")
        .when(~F.col("is_listed"), "unknown")
        .when(is_changed, "cleaned")
        .otherwise("unchanged")
    )
    return symbols_df.select(
        "raw_symbol", "symbol", "row_count", "account_count", status.alias("status")
    )
