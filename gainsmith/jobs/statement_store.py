"""Incrementally upsert broker revisions into the stored statements."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from gainsmith.operators import statements
from gainsmith.operators.bags import latest_per_key
from gainsmith.operators.statements import ENTRY_KEYS, REVISION_ORDER
from gainsmith.sources.folders import Folder
from gainsmith.sources.keyed_table import OPENING, KeyedTable
from gainsmith.sources.schemas import STATEMENT_SCHEMA, TABLE_SCHEMAS
from gainsmith.workspace import run_concurrently

_ENTRIES_SCHEMA = {
    **STATEMENT_SCHEMA,
    "type": "string",
    "revised_at": "timestamp_ntz",
    "revision_id": "bigint",
    "deleted": "boolean",
}
_QUARANTINE_SCHEMA = {**TABLE_SCHEMAS["statement_revisions"], "reason": "string"}


@dataclass(frozen=True)
class StatementStore:
    """A keyed table that holds both statements and has revisions merged into it.

    Updated entries and delete tombstones both record their latest revision, so batches may
    overlap, be replayed or arrive out of order.
    """

    folder: Folder

    def open(self, tagged_statements: DataFrame) -> None:
        """Initialise the store with the original statements, unless it already exists."""
        self._entries.replace(OPENING, statements.to_revision_schema(tagged_statements))

    def merge(self, batch_id: str, revisions: DataFrame) -> DataFrame:
        """Upsert a batch of revisions, quarantine invalid ones and return the affected keys."""
        if not self._entries.has(OPENING):
            raise RuntimeError(f"The store in {self.folder.path} has not been opened")
        incoming_df = statements.get_latest_revisions(revisions)
        existing_df = self._entries.read(
            among=incoming_df.select(*ENTRY_KEYS), before=batch_id
        )
        # An unrevised row has a null revision timestamp, so any revision supersedes it.
        latest_df = latest_per_key(
            existing_df.unionByName(incoming_df), ENTRY_KEYS, REVISION_ORDER
        )
        run_concurrently(
            self.folder.spark,
            partial(self._entries.replace, batch_id, latest_df),
            partial(
                self._quarantine.replace,
                batch_id,
                statements.get_invalid_revisions(revisions),
            ),
        )
        return self._entries.written_by(batch_id).select(*ENTRY_KEYS)

    def statements(self, among: DataFrame | None = None) -> DataFrame:
        """Return the active statement rows, each with its latest ``revision_id``, if any."""
        return statements.get_active_rows(self._entries.read(among))

    def quarantine(self) -> DataFrame:
        """Return the quarantined revisions with their rejection reason."""
        return self._quarantine.read()

    @property
    def _entries(self) -> KeyedTable:
        return KeyedTable(self.folder / "statements", _ENTRIES_SCHEMA, ENTRY_KEYS)

    @property
    def _quarantine(self) -> KeyedTable:
        return KeyedTable(
            self.folder / "quarantine", _QUARANTINE_SCHEMA, ["revision_id"]
        )
