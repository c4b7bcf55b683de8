"""Incrementally update the full-year tax report as statement revisions arrive."""

from pyspark.sql import DataFrame

from gainsmith.functions.money import TAX_TYPE, TOTAL_TYPE
from gainsmith.jobs.statement_store import StatementStore
from gainsmith.operators.tax import NET_PNL_COLUMN, tax_whole_year
from gainsmith.policy import ENACTED, TaxPolicy
from gainsmith.sources.folders import Folder
from gainsmith.sources.keyed_table import OPENING, KeyedTable
from gainsmith.sources.schemas import TABLE_SCHEMAS
from gainsmith.streaming.feeds import StreamJob

_REPORT_KEYS = ("account_id", "type")
_REPORT_SCHEMA = {
    "account_id": "bigint",
    "type": "string",
    "trade_count": "bigint",
    **dict.fromkeys(
        ("total_sell_value", NET_PNL_COLUMN, "total_profit", "total_loss"), TOTAL_TYPE
    ),
    "rate_percent": "string",
    "tax_calculated": TAX_TYPE,
}


class RevisedYearTaxJob(StreamJob):
    """Maintain the full-year report on revised statements. Revisions may arrive out of order."""

    table = "statement_revisions"

    def __init__(
        self, folder: Folder, statements_df: DataFrame, policy: TaxPolicy = ENACTED
    ) -> None:
        revisions_table = KeyedTable(
            folder / "revisions", TABLE_SCHEMAS[self.table], ["revision_id"]
        )
        super().__init__(folder, revisions_table, policy)
        self._issued = statements_df
        self._store = StatementStore(folder)
        self._report = KeyedTable(folder / "report", _REPORT_SCHEMA, _REPORT_KEYS)

    def prepare(self) -> None:
        if not self._report.has(OPENING):
            self._store.open(self._issued)
            self._report.replace(OPENING, tax_whole_year(self._issued, self.policy))

    def derive(self, change_id: str, batch_df: DataFrame) -> None:
        affected_keys_df = self._store.merge(change_id, batch_df).select(*_REPORT_KEYS)
        statements_df = self._store.statements(among=affected_keys_df)
        self._report.replace(
            change_id, tax_whole_year(statements_df, self.policy), affected_keys_df
        )

    def result(self) -> DataFrame:
        return self._report.read()

    def quarantine(self) -> DataFrame:
        """Return the revisions that could not be applied, each with its rejection reason."""
        return self._store.quarantine()
