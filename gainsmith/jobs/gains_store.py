"""Incremental updates to dated gains without a full recompute."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gainsmith.operators.bags import COPIES_COLUMN, explode_copies
from gainsmith.operators.matching import Matching
from gainsmith.operators.positions import (
    merge_positions,
    position_schema,
    extract_sells,
    aggregate_sold_positions,
)
from gainsmith.policy import ENACTED, TaxPolicy
from gainsmith.sources.folders import Folder
from gainsmith.sources.keyed_table import OPENING, KeyedTable
from gainsmith.sources.schemas import (
    DATED_GAINS_SCHEMA,
    POSITION_KEYS,
    STATEMENT_SCHEMA,
)

_GAINS_SCHEMA = {
    **DATED_GAINS_SCHEMA,
    "match_method": "string",
    COPIES_COLUMN: "bigint",
    "refreshed": "boolean",
}


@dataclass(frozen=True)
class GainsStore:
    """Stores the dated gains of tagged statement rows and the bucket totals they are derived from.

    Bucket totals are additive, so new trades are merged without rereading earlier ones, and only
    the affected positions are rematched and rewritten. Statements are written once, sorted by
    position key, so reading a few positions does not require a full scan.
    """

    folder: Folder
    statements: DataFrame
    policy: TaxPolicy = ENACTED

    def open(self, trades_df: DataFrame | None = None) -> None:
        """Initialize the store by matching statements to the initial trades; no-op if it exists."""
        if self._gains.has(OPENING):
            return
        if trades_df is not None:
            self.positions.replace(OPENING, self._sold(trades_df))
        self._statements.replace(OPENING, self.statements)
        matching = Matching(
            self.positions.written_by(OPENING), self.statements, self.policy
        )
        self._gains.replace(
            OPENING, matching.counted_gains.withColumn("refreshed", F.lit(False))
        )

    def add_trades(self, batch_id: str, trades_df: DataFrame) -> None:
        """Merge a batch of new trades. Idempotent for a given ``batch_id``."""
        if not self._gains.has(OPENING):
            raise RuntimeError(f"The store in {self.folder.path} has not been opened")
        delta_df = self._sold(trades_df)
        existing_df = self.positions.read(
            among=delta_df.select(*POSITION_KEYS), before=batch_id
        )
        self.positions.replace(batch_id, merge_positions(existing_df, delta_df))
        self.redate(batch_id)

    def redate(self, batch_id: str) -> None:
        """Recompute and replace the gains for positions whose totals the given batch updated."""
        affected_df = self.positions.touched_by(batch_id).dropna(
            subset=list(POSITION_KEYS)
        )
        statements_df = self._statements.read(among=affected_df.select(*POSITION_KEYS))
        gains_df = Matching(affected_df, statements_df, self.policy).counted_gains
        self._gains.replace(
            batch_id, gains_df.withColumn("refreshed", F.lit(True)), affected_df
        )

    def gains(self) -> DataFrame:
        """Return the stored gains; ``refreshed`` flags positions recomputed since the initial load."""
        return explode_copies(self._gains.read())

    def _sold(self, trades_df: DataFrame) -> DataFrame:
        return aggregate_sold_positions(
            extract_sells(trades_df, self.policy), self.policy
        )

    @property
    def positions(self) -> KeyedTable:
        """The table of bucket totals for every position with sell trades."""
        return KeyedTable(
            self.folder / "positions", position_schema(self.policy), POSITION_KEYS
        )

    @property
    def _statements(self) -> KeyedTable:
        return KeyedTable(
            self.folder / "statements",
            {**STATEMENT_SCHEMA, "type": "string"},
            POSITION_KEYS,
        )

    @property
    def _gains(self) -> KeyedTable:
        return KeyedTable(self.folder / "gains", _GAINS_SCHEMA, POSITION_KEYS)
