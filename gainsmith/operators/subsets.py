"""Find the individual sell trades that make up a guessed or undated gain.

Brokers match sales to purchases in FIFO order, so the sells of one term are consecutive. The
candidate subsets are therefore all *runs* of consecutive sells, however many sells a position has.
A run's units and proceeds are differences of prefix sums, so the runs that match a gain's quantity
are found with an equi-join, one lookup per sell.
"""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gainsmith.functions.money import EXACT_VALUE_TYPE, TOTAL_TYPE, coalesce_zero
from gainsmith.operators.bags import row_multiplicity
from gainsmith.operators.joins import skew_safe_join
from gainsmith.operators.lots import TradeHistory
from gainsmith.operators.matching import is_guessed
from gainsmith.operators.running import Ordered, window_sum
from gainsmith.sources.schemas import POSITION_KEYS
from gainsmith.workspace import checkpoint, materialize

_AMOUNT_KEYS = (*POSITION_KEYS, "quantity", "sell_value")
_SELLS_PER_BLOCK = 1024


def _add_sell_prefix_sums(history: TradeHistory) -> DataFrame:
    """Number each position's sells and add cumulative units and proceeds before and after each."""

    def add_prefix_sums(sells: Ordered) -> DataFrame:
        quantity = F.col("quantity")
        value = (F.col("price") * F.col("quantity")).cast(EXACT_VALUE_TYPE)
        numbered = sells.with_totals(
            sell_no=window_sum(F.lit(1)),
            units=window_sum(quantity),
            proceeds=window_sum(value),
        )
        units = F.col("units").cast(TOTAL_TYPE)
        proceeds = F.col("proceeds").cast(EXACT_VALUE_TYPE)
        return numbered.rows.select(
            *POSITION_KEYS,
            "sell_no",
            "trade_id",
            "trade_date",
            units.alias("units"),
            proceeds.alias("proceeds"),
            (units - quantity).cast(TOTAL_TYPE).alias("units_before"),
            (proceeds - value).cast(EXACT_VALUE_TYPE).alias("proceeds_before"),
        )

    return history.sells().walk(add_prefix_sums)


def _find_matching_runs(
    amounts: DataFrame, sells: DataFrame, tolerance: Decimal
) -> DataFrame:
    """Return the number of matching runs and the earliest one for each matched quantity and value.

    Amounts are joined to their position's sells by block, which spreads a high-volume position
    across many tasks.
    """
    sells = sells.withColumn("block", F.expr(f"sell_no DIV {_SELLS_PER_BLOCK}"))
    run_starts = sells.selectExpr(
        *POSITION_KEYS,
        "block",
        "units_before",
        "proceeds_before",
        "sell_no AS first_no",
        "trade_id AS first_trade_id",
        "trade_date AS first_trade_date",
    )
    amounts_by_block = skew_safe_join(
        amounts,
        sells.select(*POSITION_KEYS, "block").distinct(),
        POSITION_KEYS,
        "inner",
    )
    candidates = skew_safe_join(
        run_starts, amounts_by_block, [*POSITION_KEYS, "block"], "inner"
    ).withColumn("units", (F.col("units_before") + F.col("quantity")).cast(TOTAL_TYPE))
    value_diff = F.col("proceeds") - F.col("proceeds_before") - F.col("sell_value")
    first_run_columns = {
        "sell_count": F.col("sell_no") - F.col("first_no") + 1,
        "first_trade_id": "first_trade_id",
        "last_trade_id": "trade_id",
        "first_trade_date": "first_trade_date",
        "last_trade_date": "trade_date",
    }
    return (
        skew_safe_join(
            candidates,
            sells.drop("block", "units_before", "proceeds_before"),
            [*POSITION_KEYS, "units"],
        )
        .filter(F.abs(value_diff) <= F.lit(tolerance))
        .groupBy(*_AMOUNT_KEYS)
        .agg(
            F.count("*").alias("sets_found"),
            *(
                F.min_by(value, "first_no").alias(name)
                for name, value in first_run_columns.items()
            ),
        )
    )


def match_sale_subsets(
    gains: DataFrame, history: TradeHistory, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Match each guessed gain to runs of sells with equal quantity and value within ``tolerance``.

    Identical gains are grouped into one row and counted in ``gain_rows``. The ``status`` is
    ``found``, ``no_amounts``, ``no_sells`` or ``no_run_fits``. The earliest matching run consists
    of the ``sell_count`` cleaned sells from ``first_trade_id`` to ``last_trade_id``, in execution
    order. ``sets_found`` counts all matching runs; more than 1 indicates an ambiguous match.
    """
    sells = materialize(_add_sell_prefix_sums(history))
    guessed_gains = checkpoint(
        gains.filter(is_guessed())
        .groupBy(*POSITION_KEYS, "type", "quantity", "sell_value")
        .agg(F.sum(row_multiplicity(gains)).alias("gain_rows"))
    )
    amounts = (
        guessed_gains.filter("quantity > 0").select(*_AMOUNT_KEYS).dropna().distinct()
    )
    positions_with_sells = sells.filter("sell_no = 1").select(
        *POSITION_KEYS, F.lit(True).alias("has_sells")
    )
    runs = _find_matching_runs(amounts, sells, tolerance)
    status = (
        F.when(F.isnull("quantity") | F.isnull("sell_value"), "no_amounts")
        .when(F.isnull("has_sells"), "no_sells")
        .when(F.isnull("sets_found"), "no_run_fits")
        .otherwise("found")
    )
    return (
        skew_safe_join(
            skew_safe_join(guessed_gains, positions_with_sells, POSITION_KEYS),
            runs,
            _AMOUNT_KEYS,
        )
        .withColumns({"status": status, "sets_found": coalesce_zero("sets_found")})
        .drop("has_sells")
    )
