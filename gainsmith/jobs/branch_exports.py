"""Resumable export of validated gains to one CSV directory per branch."""

from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gainsmith.functions.money import total
from gainsmith.functions.text import safe_folder_name
from gainsmith.jobs.publishing import validate_gains
from gainsmith.operators.bags import COPIES_COLUMN, explode_copies
from gainsmith.operators.joins import skew_safe_join
from gainsmith.policy import ENACTED, TaxPolicy
from gainsmith.sources.csv_files import read_csv, write_csv
from gainsmith.sources.folders import Folder
from gainsmith.sources.release import get_current_release, new_release, generate_run_id
from gainsmith.sources.schemas import DATED_GAINS_SCHEMA, STATEMENT_HEADERS, to_ddl
from gainsmith.sources.tables import InputTables

_EXPORT_SCHEMA = {**DATED_GAINS_SCHEMA, "folder": "string"}
_PLAN_SCHEMAS = {
    "rows": {**_EXPORT_SCHEMA, "branch": "string", COPIES_COLUMN: "bigint"},
    "branches": {"folder": "string", "branch": "string"},
}


@dataclass(frozen=True)
class BranchExport:
    """A resumable export that writes to a dedicated directory and may span several runs.

    The first run snapshots the rows to export, so all branches are consistent even if the
    inputs change before a restart. A branch's directory is committed once it is marked
    complete, and later runs never modify it.
    """

    folder: Folder
    branches_per_write: int = 16

    def run(
        self,
        input_tables: InputTables,
        accounts_df: DataFrame,
        policy: TaxPolicy = ENACTED,
        max_branches: int | None = None,
    ) -> int:
        """Export pending branches, up to ``max_branches`` if set, and return the number written."""
        if not self._plan.is_complete():
            self._write_plan(input_tables, accounts_df, policy)
        completed = set(self.complete_folders())
        planned_branches = self._planned(self._plan, "branches").toLocalIterator()
        pending = islice(
            (row.folder for row in planned_branches if row.folder not in completed),
            max_branches,
        )
        num_written = 0
        while folder_names := list(islice(pending, self.branches_per_write)):
            self._export(folder_names)
            num_written += len(folder_names)
        return num_written

    def complete_folders(self) -> list[str]:
        """Return the names of the completed branch directories."""
        return [
            name.removeprefix("folder=") for name in self._exports.complete_children()
        ]

    def exported_rows(self) -> DataFrame:
        """Read the rows from completed directories and add their ``branch`` column."""
        exported_df = read_csv(self.folder.spark, self._exports.path, _EXPORT_SCHEMA)
        completed_df = exported_df.filter(F.col("folder").isin(self.complete_folders()))
        return skew_safe_join(
            completed_df, self._planned(self._plan, "branches"), ["folder"]
        ).drop("folder")

    def summary(self) -> DataFrame:
        """Compute control totals per branch from the exported files."""
        return (
            self.exported_rows()
            .groupBy("branch")
            .agg(
                F.count_distinct("account_id").alias("account_count"),
                F.count("*").alias("row_count"),
                total("sell_value").alias("total_sell_value"),
                total("realized_pnl").alias("total_realized_pnl"),
            )
        )

    @property
    def _plan(self) -> Folder:
        return get_current_release(self.folder.spark, (self.folder / "plan").path)

    @property
    def _exports(self) -> Folder:
        return self.folder / "branches"

    def _planned(self, plan_dir: Folder, table_name: str) -> DataFrame:
        return self.folder.spark.read.schema(to_ddl(_PLAN_SCHEMAS[table_name])).parquet(
            (plan_dir / table_name).path
        )

    def _write_plan(
        self, input_tables: InputTables, accounts_df: DataFrame, policy: TaxPolicy
    ) -> None:
        gains_df, _ = validate_gains(input_tables, policy)
        export_df = (
            skew_safe_join(
                gains_df, accounts_df.select("account_id", "branch"), ["account_id"]
            )
            .withColumn("folder", safe_folder_name(F.col("branch")))
            .select(*_PLAN_SCHEMAS["rows"])
        )
        self._exports.create()
        with new_release(self.folder.spark, (self.folder / "plan").path) as staging_dir:
            export_df.sortWithinPartitions("folder").write.parquet(
                (staging_dir / "rows").path
            )
            branches_df = (
                self._planned(staging_dir, "rows")
                .select(*_PLAN_SCHEMAS["branches"])
                .distinct()
            )
            branches_df.write.parquet((staging_dir / "branches").path)

    def _export(self, folder_names: list[str]) -> None:
        """Stage a batch of branches in one pass without a shuffle, then move each to its final path."""
        run_id = generate_run_id()
        staging_dir = self.folder / "_drafts" / run_id
        export_df = explode_copies(
            self._planned(self._plan, "rows").filter(F.col("folder").isin(folder_names))
        )
        write_csv(
            export_df.select(*_EXPORT_SCHEMA),
            staging_dir.path,
            STATEMENT_HEADERS,
            partition_by=["folder"],
        )
        for partition in (f"folder={name}" for name in folder_names):
            target_dir = self._exports / partition
            if target_dir.exists():
                target_dir.move_to(self.folder / "_partial" / run_id / partition)
            (staging_dir / partition).move_to(target_dir)
            target_dir.mark_complete()
