"""Queries that run a publishing job and return its persisted output."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gainsmith.jobs import investor_files, publishing
from gainsmith.jobs.branch_exports import BranchExport
from gainsmith.jobs.gains_store import GainsStore
from gainsmith.jobs.statement_store import StatementStore
from gainsmith.plans.inputs import create_storage_folder, load_statements
from gainsmith.policy import ENACTED
from gainsmith.sources.tables import InputPaths, InputTables, load, table_path
from gainsmith.workspace import generate_unique_path


def publish_validated_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job and return the gains of accounts that pass the conservation check."""
    input_paths = InputPaths.in_folder(data_dir)
    output_path = generate_unique_path(spark, "validated-gains")
    return publishing.publish_gains(spark, input_paths, output_path).gains()


def publish_gains_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job on uploaded exports and return the published accounts' period report."""
    files_path = table_path(data_dir, "broker_files")
    output_path = generate_unique_path(spark, "uploaded-gains")
    return publishing.publish_uploads(spark, files_path, output_path).table(
        publishing.PERIOD_REPORT_TABLE
    )


def publish_gains_half_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish gains without validation, matching on exact sums with half-even rounding."""
    input_paths = InputPaths.in_folder(data_dir)
    output_path = generate_unique_path(spark, "half-even-gains")
    return publishing.publish_unchecked(spark, input_paths, output_path).gains()


def staged_gains_inclusive_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dated gains with the cutoff day under the old rates, persisting every stage."""
    input_paths = InputPaths.in_folder(data_dir)
    output_path = generate_unique_path(spark, "stages")
    return publishing.publish_stages(spark, input_paths, output_path).table(
        "dated_gains"
    )


def resume_branch_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a branch export after one branch, resume it and return its control totals."""
    folder = create_storage_folder(spark, "branch-export")
    tables = InputTables.load(spark, data_dir)
    accounts = load(spark, data_dir, "accounts")
    BranchExport(folder).run(tables, accounts, max_branches=1)
    resumed_export = BranchExport(folder)
    resumed_export.run(tables, accounts)
    return resumed_export.summary()


def refresh_gains_late_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist the year-end gains, merge in late-arriving trades and return the updated gains."""
    trades = load(spark, data_dir, "tradebook")
    next_year_start = F.lit(ENACTED.year_end + timedelta(days=1)).cast("timestamp_ntz")
    is_late = F.col("received_at") >= next_year_start
    store = GainsStore(
        create_storage_folder(spark, "gains-store"), load_statements(spark, data_dir)
    )
    store.open(trades.filter(~is_late))
    store.add_trades("after-year-end", trades.filter(is_late))
    return store.gains()


def merge_statement_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge broker revisions into the stored statements, keeping each row's latest version."""
    store = StatementStore(create_storage_folder(spark, "statement-store"))
    store.open(load_statements(spark, data_dir))
    store.merge("revisions", load(spark, data_dir, "statement_revisions"))
    return store.statements()


def render_account_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each validated account's dated gains as one downloadable CSV document."""
    return publishing.publish_documents(
        InputTables.load(spark, data_dir), generate_unique_path(spark, "documents")
    )


def publish_investor_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one CSV file per investor from their uploaded exports and return the lines."""
    broker_files = load(spark, data_dir, "broker_files")
    output_path = generate_unique_path(spark, "investor-files")
    return investor_files.read_investor_files(
        investor_files.publish_all(broker_files, output_path)
    )


def statement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every version of each statement row with its validity interval (SCD Type 2)."""
    return publishing.publish_statement_history(
        load_statements(spark, data_dir),
        load(spark, data_dir, "statement_revisions"),
        generate_unique_path(spark, "statement-history"),
    )
