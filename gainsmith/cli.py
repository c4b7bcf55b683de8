"""Command-line interface for running publishing jobs, streaming jobs and queries."""

import argparse
import inspect
import sys
from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from gainsmith.jobs import investor_files, publishing
from gainsmith.jobs.branch_exports import BranchExport
from gainsmith.jobs.gains_store import GainsStore
from gainsmith.jobs.statement_store import StatementStore
from gainsmith.operators.statements import get_snapshot_as_of
from gainsmith.operators.summaries import preview
from gainsmith.plans.catalog import discover_queries
from gainsmith.plans.inputs import load_statements
from gainsmith.policy import (
    CUTOFF_DAY_BEFORE,
    ENACTED,
    HALF_EVEN,
    RATE_NAMES,
    TaxPolicy,
)
from gainsmith.session import build_session
from gainsmith.sources.folders import Folder
from gainsmith.sources.schemas import TABLE_SCHEMAS, TRADES_SCHEMA, Columns
from gainsmith.sources.tables import (
    InputPaths,
    InputTables,
    SchemaError,
    conform_to_schema,
    load,
    validate_table_schemas,
)
from gainsmith.streaming.daily_sells import DailySellsJob
from gainsmith.streaming.feeds import read_input_stream
from gainsmith.streaming.gains import DatedGainsJob, PeriodBucketsJob
from gainsmith.streaming.intake import FileIngestionJob
from gainsmith.streaming.revisions import RevisedYearTaxJob
from gainsmith.streaming.trades import CleanTrades, FifoTax
from gainsmith.workspace import scratch_folder

EXIT_FAILURE = 1
EXIT_ACCOUNTS_WITHHELD = 3

_TAX_POLICIES = {
    "enacted": ENACTED,
    "cutoff-day-before": CUTOFF_DAY_BEFORE,
    "half-even": HALF_EVEN,
}
_FEED_JOBS = {
    "period-buckets": PeriodBucketsJob,
    "clean-trades": CleanTrades,
    "daily-sells": DailySellsJob,
    "fifo-tax": FifoTax,
    "file-intake": FileIngestionJob,
}
_STATEMENT_JOBS = {"dated-gains": DatedGainsJob, "revised-year-tax": RevisedYearTaxJob}


def _build_tax_policy(options: argparse.Namespace) -> TaxPolicy:
    overrides = {name: getattr(options, name) for name in ("cutoff", *RATE_NAMES)}
    return replace(
        _TAX_POLICIES[options.policy],
        **{name: value for name, value in overrides.items() if value is not None},
    )


def _build_book_locations(options: argparse.Namespace) -> InputPaths:
    paths = (options.tradebook, options.short_term, options.long_term)
    return InputPaths(
        *paths, delimited=options.format == "text", multi_line=options.multi_line
    )


def _show_preview(title: str, df: DataFrame, size: int = 100) -> None:
    print(title)
    preview(df, size=size).drop("row_no").show(size, truncate=False)


def _show_inputs(input_tables: InputTables) -> None:
    for name, df in input_tables.inputs().items():
        _show_preview(name, df, size=20)


def _report(publication: publishing.Publication) -> int:
    _show_preview("Tax by period", publication.table(publishing.PERIOD_REPORT_TABLE))
    _show_preview(
        "Tax on the whole year at the old rates",
        publication.table(publishing.YEAR_REPORT_TABLE),
    )
    return _report_withheld(publication)


def _report_withheld(publication: publishing.Publication) -> int:
    if (
        publishing.WITHHELD_TABLE not in publication.schemas
        or publication.table(publishing.WITHHELD_TABLE).isEmpty()
    ):
        return 0
    _show_preview("Withheld", publication.table(publishing.WITHHELD_TABLE))
    return EXIT_ACCOUNTS_WITHHELD


def _run_publish(spark: SparkSession, options: argparse.Namespace) -> int:
    """Assign sale dates, validate and publish the gains, and report tax."""
    publish_fn = (
        publishing.publish_unchecked if options.unchecked else publishing.publish_gains
    )
    return _report(
        publish_fn(
            spark,
            _build_book_locations(options),
            options.output,
            _build_tax_policy(options),
            options.single_file,
        )
    )


def _run_publish_uploads(spark: SparkSession, options: argparse.Namespace) -> int:
    """Publish gains from a table of uploaded exports."""
    return _report(
        publishing.publish_uploads(
            spark,
            options.files,
            options.output,
            _build_tax_policy(options),
            options.single_file,
        )
    )


def _run_investor(spark: SparkSession, options: argparse.Namespace) -> int:
    """Convert one investor's three exports into a single CSV file at --output."""
    input_tables = _build_book_locations(options).read(spark)
    if options.preview:
        _show_inputs(input_tables)
    mismatches_df = investor_files.publish_investor_file(
        input_tables, options.output, _build_tax_policy(options)
    )
    if mismatches_df.isEmpty():
        return 0
    _show_preview("Not written; dating would lose or double these rows", mismatches_df)
    return EXIT_ACCOUNTS_WITHHELD


def _run_investor_files(spark: SparkSession, options: argparse.Namespace) -> int:
    """Write one CSV file per investor from a table of uploaded exports."""
    files_df = conform_to_schema(
        spark.read.parquet(options.files), TABLE_SCHEMAS["broker_files"], "broker files"
    )
    publication = investor_files.publish_all(
        files_df, options.output, _build_tax_policy(options)
    )
    return _report_withheld(publication)


def _run_history(spark: SparkSession, options: argparse.Namespace) -> int:
    """Write the version history of all statement rows and preview it, optionally as of a timestamp."""
    revisions_df = load(spark, options.data, "statement_revisions")
    history_df = publishing.publish_statement_history(
        load_statements(spark, options.data), revisions_df, options.output
    )
    _show_preview(
        "Statements",
        get_snapshot_as_of(history_df, options.at) if options.at else history_df,
    )
    return 0


def _run_stages(spark: SparkSession, options: argparse.Namespace) -> int:
    """Preview the inputs, then write and preview each matching stage."""
    _show_inputs(_build_book_locations(options).read(spark))
    publication = publishing.publish_stages(
        spark,
        _build_book_locations(options),
        options.output,
        _build_tax_policy(options),
    )
    for stage in publication.schemas:
        _show_preview(stage, publication.table(stage))
    return 0


def _run_export_branches(spark: SparkSession, options: argparse.Namespace) -> int:
    """Export validated gains per branch; rerun to resume an interrupted export."""
    export = BranchExport(Folder(spark, options.output))
    input_tables = InputTables.load(spark, options.data)
    accounts_df = load(spark, options.data, "accounts")
    export.run(
        input_tables, accounts_df, _build_tax_policy(options), options.max_branches
    )
    _show_preview("Exported", export.summary())
    return 0


def _read_incremental_batch(
    spark: SparkSession, path: str, schema: Columns
) -> DataFrame:
    return conform_to_schema(spark.read.parquet(path), schema, "delivery")


def _run_merge_trades(spark: SparkSession, options: argparse.Namespace) -> int:
    """Merge a batch of late-arriving trades into a data directory's stored gains."""
    statements_df = load_statements(spark, options.data)
    store = GainsStore(
        Folder(spark, options.output), statements_df, _build_tax_policy(options)
    )
    store.open(load(spark, options.data, "tradebook"))
    store.add_trades(
        options.name, _read_incremental_batch(spark, options.delivery, TRADES_SCHEMA)
    )
    _show_preview("Redated", store.gains().filter("refreshed"))
    return 0


def _run_merge_revisions(spark: SparkSession, options: argparse.Namespace) -> int:
    """Merge a batch of revisions into a data directory's stored statements."""
    store = StatementStore(Folder(spark, options.output))
    store.open(load_statements(spark, options.data))
    revisions_df = _read_incremental_batch(
        spark, options.delivery, TABLE_SCHEMAS["statement_revisions"]
    )
    _show_preview(
        "Revised", store.statements(among=store.merge(options.name, revisions_df))
    )
    return 0


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> int:
    """Start or resume a streaming job that reads Parquet files from an input directory."""
    output_dir = Folder(spark, options.output)
    if options.job in _FEED_JOBS:
        job = _FEED_JOBS[options.job](output_dir, _build_tax_policy(options))
    elif options.data:
        job = _STATEMENT_JOBS[options.job](
            output_dir, load_statements(spark, options.data), _build_tax_policy(options)
        )
    else:
        raise SystemExit(f"{options.job} needs --data, the folder with the statements")
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    job.start(
        read_input_stream(spark, options.inbox, job.table, options.files_per_batch),
        **trigger,
    ).awaitTermination()
    return 0


def _run_query(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run a built-in query on a data directory, and preview or write the result."""
    result_df = discover_queries()[options.name](spark, options.data)
    if options.output:
        publishing.Publication.write(options.output, {options.name: result_df})
    else:
        _show_preview(options.name, result_df.drop("row_no"))
    return 0


def _build_parser() -> argparse.ArgumentParser:
    job_parser = argparse.ArgumentParser(add_help=False)
    job_parser.add_argument("--output", required=True, help="where the job writes to")
    job_parser.add_argument("--policy", choices=_TAX_POLICIES, default="enacted")
    job_parser.add_argument(
        "--cutoff", type=date.fromisoformat, help="the day the rates changed"
    )
    for rate_name in RATE_NAMES:
        job_parser.add_argument(
            f"--{rate_name.replace('_', '-')}", type=Decimal, metavar="FRACTION"
        )

    input_parser = argparse.ArgumentParser(add_help=False)
    for flag in ("--tradebook", "--short-term", "--long-term"):
        input_parser.add_argument(flag, required=True, metavar="PATH")
    input_parser.add_argument(
        "--format", choices=("parquet", "text"), default="parquet"
    )
    input_parser.add_argument(
        "--multi-line", action="store_true", help="allow line ends in quoted text"
    )

    parser = argparse.ArgumentParser(prog="gainsmith", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        subparser.set_defaults(run=handler, data=None)
        return subparser

    publish_parser = add_command("publish", _run_publish, input_parser, job_parser)
    publish_parser.add_argument(
        "--single-file", action="store_true", help="write the gains as one file"
    )
    publish_parser.add_argument(
        "--unchecked", action="store_true", help="withhold no account"
    )

    uploads_parser = add_command("publish-uploads", _run_publish_uploads, job_parser)
    uploads_parser.add_argument("--files", required=True, metavar="PATH")
    uploads_parser.add_argument(
        "--single-file", action="store_true", help="write the gains as one file"
    )

    investor_parser = add_command("investor", _run_investor, input_parser, job_parser)
    investor_parser.add_argument(
        "--preview", action="store_true", help="show 20 rows of each input"
    )
    add_command("investor-files", _run_investor_files, job_parser).add_argument(
        "--files", required=True
    )

    history_parser = add_command("history", _run_history, job_parser)
    history_parser.add_argument("--data", required=True, metavar="FOLDER")
    history_parser.add_argument("--at", type=datetime.fromisoformat, metavar="TIME")

    add_command("stages", _run_stages, input_parser, job_parser)

    export_parser = add_command("export-branches", _run_export_branches, job_parser)
    export_parser.add_argument("--data", required=True, metavar="FOLDER")
    export_parser.add_argument(
        "--max-branches", type=int, help="stop after this many branches"
    )

    for name, merge_handler in (
        ("merge-trades", _run_merge_trades),
        ("merge-revisions", _run_merge_revisions),
    ):
        merge_parser = add_command(name, merge_handler, job_parser)
        merge_parser.add_argument(
            "--data", required=True, help="the folder that the store starts from"
        )
        merge_parser.add_argument("--delivery", required=True, metavar="PATH")
        merge_parser.add_argument(
            "--name", required=True, help="under one name a delivery counts once"
        )

    stream_parser = add_command("stream", _run_stream, job_parser)
    stream_parser.add_argument("job", choices=[*_FEED_JOBS, *_STATEMENT_JOBS])
    stream_parser.add_argument("--inbox", required=True, metavar="FOLDER")
    stream_parser.add_argument(
        "--data", metavar="FOLDER", help="the data folder with the statements"
    )
    stream_parser.add_argument(
        "--every", metavar="INTERVAL", help="keep running, such as '5 minutes'"
    )
    stream_parser.add_argument("--files-per-batch", type=int)

    query_parser = add_command("query", _run_query)
    query_parser.add_argument("name", choices=discover_queries(), metavar="NAME")
    query_parser.add_argument("--data", required=True, metavar="FOLDER")
    query_parser.add_argument(
        "--output", help="store the result here instead of previewing it"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 3 if a publishing job withheld any account."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in sorted(discover_queries().items()):
            print(f"{name}: {inspect.getdoc(query)}")
        return 0
    spark = SparkSession.getActiveSession() or build_session()
    try:
        if options.data:
            validate_table_schemas(spark, options.data)
        # Streaming jobs clean up their own temporary tables after each micro-batch.
        with nullcontext() if options.command == "stream" else scratch_folder(spark):
            return options.run(spark, options)
    except (SchemaError, IsADirectoryError, PySparkException) as exc:
        error_message = str(exc)
    except Py4JJavaError as exc:
        error_message = exc.java_exception.getMessage()
    print(f"gainsmith {options.command} failed: {error_message}", file=sys.stderr)
    return EXIT_FAILURE
