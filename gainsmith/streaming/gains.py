"""Incrementally update sell totals and dated gains as trades arrive.

Neither job sets a watermark: late trades must always be counted, and the state is only one small
row per position for a single financial year.
"""

from pyspark.sql import DataFrame

from gainsmith.functions.money import TOTAL_TYPE
from gainsmith.jobs.gains_store import GainsStore
from gainsmith.operators.positions import (
    period_buckets,
    position_schema,
    extract_sells,
    aggregate_sold_positions,
)
from gainsmith.policy import ENACTED, TaxPolicy
from gainsmith.sources.folders import Folder
from gainsmith.sources.keyed_table import KeyedTable
from gainsmith.sources.schemas import POSITION_KEYS
from gainsmith.streaming.feeds import StreamJob


class PeriodBucketsJob(StreamJob):
    """Maintain sell totals per position and period."""

    def __init__(self, folder: Folder, policy: TaxPolicy = ENACTED) -> None:
        schema = {
            "account_id": "bigint",
            "symbol": "string",
            "date_group": "string",
            "count": "bigint",
            "last_trade_date": "date",
            "total_quantity": TOTAL_TYPE,
            "total_trade_value": position_schema(policy)["before_value"],
        }
        buckets_table = KeyedTable(
            folder / "buckets", schema, [*POSITION_KEYS, "date_group"]
        )
        super().__init__(folder, buckets_table, policy)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return period_buckets(
            aggregate_sold_positions(
                extract_sells(stream_df, self.policy), self.policy
            ),
            self.policy,
        )

    def result(self) -> DataFrame:
        return self.landing.read()


class DatedGainsJob(StreamJob):
    """Maintain dated gains for static, tagged statement rows, recomputing dates as sells change."""

    def __init__(
        self, folder: Folder, statements_df: DataFrame, policy: TaxPolicy = ENACTED
    ) -> None:
        self._store = GainsStore(folder, statements_df, policy)
        super().__init__(folder, self._store.positions, policy)

    def prepare(self) -> None:
        self._store.open()

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return aggregate_sold_positions(
            extract_sells(stream_df, self.policy), self.policy
        )

    def derive(self, change_id: str, batch_df: DataFrame) -> None:
        self._store.redate(change_id)

    def result(self) -> DataFrame:
        return self._store.gains().drop("refreshed")
