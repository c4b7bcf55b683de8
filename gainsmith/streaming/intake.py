"""Run the main job for each investor as their files are uploaded."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gainsmith.functions.money import TAX_TYPE, coalesce_zero, total
from gainsmith.operators.bags import COPIES_COLUMN, explode_copies, latest_per_key
from gainsmith.operators.tax import tax_by_period
from gainsmith.operators.uploads import (
    FILE_KEYS,
    PUBLISHED,
    UPLOAD_ORDER,
    IngestionResult,
    select_latest_files,
    ingest_files,
)
from gainsmith.policy import ENACTED, TaxPolicy
from gainsmith.sources.folders import Folder
from gainsmith.sources.keyed_table import KeyedTable
from gainsmith.sources.schemas import DATED_GAINS_SCHEMA, TABLE_SCHEMAS
from gainsmith.streaming.feeds import StreamJob
from gainsmith.workspace import run_concurrently

_ACCOUNT_KEYS = ["account_id"]
_FILE_METADATA_COLUMNS = (*FILE_KEYS, *UPLOAD_ORDER)
_STATUS_SCHEMA = {
    "account_id": "bigint",
    "file_count": "bigint",
    "last_upload": "timestamp_ntz",
    "status": "string",
    "gain_rows": "bigint",
    "total_tax": TAX_TYPE,
}


class FileIngestionJob(StreamJob):
    """Track each account's ingestion status, and publish its gains while its files are valid."""

    table = "broker_files"
    arrival = "uploaded_at"

    def __init__(self, folder: Folder, policy: TaxPolicy = ENACTED) -> None:
        schema = TABLE_SCHEMAS[self.table]
        super().__init__(
            folder, KeyedTable(folder / "uploads", schema, ["file_id"]), policy
        )
        # File contents stay in the landing table; the account-keyed table holds only metadata.
        metadata_schema = {name: schema[name] for name in _FILE_METADATA_COLUMNS} | {
            "file_count": "bigint"
        }
        self._files = KeyedTable(
            folder / "current_files", metadata_schema, _ACCOUNT_KEYS
        )
        self._gains = KeyedTable(
            folder / "gains",
            {**DATED_GAINS_SCHEMA, COPIES_COLUMN: "bigint"},
            _ACCOUNT_KEYS,
        )
        self._statuses = KeyedTable(folder / "statuses", _STATUS_SCHEMA, _ACCOUNT_KEYS)

    def derive(self, change_id: str, batch_df: DataFrame) -> None:
        existing_df = self._files.read(
            among=batch_df.select("account_id"), before=change_id
        )
        combined_df = existing_df.unionByName(
            batch_df.select(*_FILE_METADATA_COLUMNS, F.lit(1).alias("file_count"))
        )
        self._files.replace(
            change_id,
            latest_per_key(combined_df, FILE_KEYS, UPLOAD_ORDER, summed=["file_count"]),
        )

        files_df = self._files.written_by(change_id)
        ingestion = ingest_files(
            files_df,
            self.landing.read(among=select_latest_files(files_df)),
            self.policy,
        )
        run_concurrently(
            self.folder.spark,
            partial(
                self._gains.replace, change_id, ingestion.gains, ingestion.statuses
            ),
            partial(
                self._statuses.replace,
                change_id,
                self._status_rows(files_df, ingestion),
            ),
        )

    def _status_rows(
        self, files_df: DataFrame, ingestion: IngestionResult
    ) -> DataFrame:
        upload_stats_df = files_df.groupBy("account_id").agg(
            F.sum("file_count").alias("file_count"),
            F.max("uploaded_at").alias("last_upload"),
        )
        tax_totals_df = (
            tax_by_period(ingestion.gains, self.policy)
            .groupBy("account_id")
            .agg(
                F.sum("trade_count").alias("gain_rows"),
                total("tax_calculated", TAX_TYPE).alias("total_tax"),
            )
        )
        is_published = F.col("status") == PUBLISHED
        return (
            upload_stats_df.join(ingestion.statuses, "account_id")
            .join(tax_totals_df, "account_id", "left")
            .withColumns(
                {
                    name: F.when(is_published, coalesce_zero(name))
                    for name in ("gain_rows", "total_tax")
                }
            )
        )

    def result(self) -> DataFrame:
        return self._statuses.read()

    def gains(self) -> DataFrame:
        """Return the dated gains of the currently published accounts."""
        return explode_copies(self._gains.read())
