"""Aggregate daily sell totals per symbol from the trade stream."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gainsmith.functions.money import TOTAL_TYPE, VALUE_TYPE, total
from gainsmith.operators.bags import earliest_per_key
from gainsmith.operators.positions import extract_sells, trade_value
from gainsmith.operators.trades import ALLOWED_DELAY, to_interval
from gainsmith.policy import ENACTED, TaxPolicy
from gainsmith.sources.folders import Folder
from gainsmith.sources.keyed_table import KeyedTable
from gainsmith.sources.schemas import TABLE_SCHEMAS
from gainsmith.streaming.feeds import StreamJob
from gainsmith.workspace import checkpoint, run_concurrently

_DELIVERY_KEYS = ("trade_id", "received_at")
_DAY_KEY_SCHEMA = {"symbol": "string", "sell_day": "date"}
_MEASURE_SCHEMA = {
    "sell_count": "bigint",
    "total_quantity": TOTAL_TYPE,
    "total_trade_value": VALUE_TYPE,
}
_COUNTED_TRADES_SCHEMA = {
    "trade_id": "bigint",
    "received_at": "timestamp_ntz",
    **_DAY_KEY_SCHEMA,
    **_MEASURE_SCHEMA,
}


class DailySellsJob(StreamJob):
    """Maintain daily totals using each trade's first record received within a day of execution.

    Lateness is computed from each row's own timestamps. A watermark would make it depend on the
    other rows in the micro-batch, and would drop late rows instead of quarantining them.
    """

    def __init__(self, folder: Folder, policy: TaxPolicy = ENACTED) -> None:
        sells_table = KeyedTable(
            folder / "sells", TABLE_SCHEMAS["tradebook"], _DELIVERY_KEYS
        )
        super().__init__(folder, sells_table, policy)
        self._counted = KeyedTable(
            folder / "counted", _COUNTED_TRADES_SCHEMA, ["trade_id"]
        )
        self._totals = KeyedTable(
            folder / "daily_totals",
            {**_DAY_KEY_SCHEMA, **_MEASURE_SCHEMA},
            list(_DAY_KEY_SCHEMA),
        )
        self._set_aside = KeyedTable(
            folder / "set_aside", TABLE_SCHEMAS["tradebook"], _DELIVERY_KEYS
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return extract_sells(stream_df, self.policy)

    def derive(self, change_id: str, batch_df: DataFrame) -> None:
        lag = F.col("received_at") - F.col("executed_at")
        is_on_time = lag.between(
            to_interval(timedelta()), to_interval(ALLOWED_DELAY)
        ).eqNullSafe(True)
        run_concurrently(
            self.folder.spark,
            partial(
                self._set_aside.replace,
                change_id,
                batch_df.filter(~is_on_time).distinct(),
            ),
            partial(self._count, change_id, batch_df.filter(is_on_time)),
        )

    def _count(self, change_id: str, sells_df: DataFrame) -> None:
        """Add each trade's earliest record to the totals and retract its previous contribution."""
        incoming_df = sells_df.select(
            "trade_id",
            "received_at",
            "symbol",
            F.to_date("executed_at").alias("sell_day"),
            F.lit(1).alias("sell_count"),
            F.col("quantity").alias("total_quantity"),
            trade_value(self.policy).alias("total_trade_value"),
        )
        existing_df = checkpoint(
            self._counted.read(among=incoming_df.select("trade_id"), before=change_id)
        )
        self._counted.replace(
            change_id,
            earliest_per_key(
                existing_df.unionByName(incoming_df), ["trade_id"], ["received_at"]
            ),
        )

        retractions_df = existing_df.select(
            *_DAY_KEY_SCHEMA, *((-F.col(name)).alias(name) for name in _MEASURE_SCHEMA)
        )
        deltas_df = (
            self._counted.written_by(change_id)
            .select(*_DAY_KEY_SCHEMA, *_MEASURE_SCHEMA)
            .unionByName(retractions_df)
        )
        totals_df = (
            self._totals.read(
                among=deltas_df.select(*_DAY_KEY_SCHEMA), before=change_id
            )
            .unionByName(deltas_df)
            .groupBy(*_DAY_KEY_SCHEMA)
            .agg(
                *(
                    total(name, data_type).alias(name)
                    for name, data_type in _MEASURE_SCHEMA.items()
                )
            )
        )
        self._totals.replace(change_id, totals_df)

    def result(self) -> DataFrame:
        return self._totals.read().filter(F.col("sell_count") > 0)

    def set_aside(self) -> DataFrame:
        """Return the deduplicated sell records that failed the on-time check."""
        return self._set_aside.read()
