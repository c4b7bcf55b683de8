"""The main job and its variants: date, validate and publish gains, along with tax reports.

Each run writes one release, which replaces the previous one only if every write succeeds.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gainsmith.operators import statements, summaries, tax, uploads
from gainsmith.operators.bags import explode_copies
from gainsmith.operators.conservation import conservation_differences
from gainsmith.operators.documents import build_document_parts, concat_document_parts
from gainsmith.operators.joins import null_safe_anti_join
from gainsmith.operators.matching import Matching
from gainsmith.policy import CUTOFF_DAY_BEFORE, ENACTED, HALF_EVEN, TaxPolicy
from gainsmith.sources.csv_files import read_csv, write_csv
from gainsmith.sources.folders import Folder
from gainsmith.sources.release import get_current_release, new_release
from gainsmith.sources.schemas import (
    DATED_GAINS_SCHEMA,
    POSITION_KEYS,
    STATEMENT_HEADERS,
    TABLE_SCHEMAS,
    Columns,
)
from gainsmith.sources.tables import InputPaths, InputTables, conform_to_schema
from gainsmith.workspace import checkpoint, run_concurrently

GAINS_TABLE = "gains"
WITHHELD_TABLE = "withheld"
PERIOD_REPORT_TABLE = "tax_by_period"
YEAR_REPORT_TABLE = "tax_whole_year"
DOCUMENTS_TABLE = "documents"
HISTORY_TABLE = "statement_history"

_STAGE_SORT_KEYS = {
    "buckets": (*POSITION_KEYS, "date_group"),
    "symbol_totals": POSITION_KEYS,
}


@dataclass(frozen=True)
class Publication:
    """Read access to the tables of a published release.

    Spark does not guarantee file read order, so ``orders`` maps tables to the sort keys to apply
    on read.
    """

    folder: Folder
    schemas: Mapping[str, StructType] = field(default_factory=dict)
    orders: Mapping[str, Sequence[str]] = field(default_factory=dict)
    gains_columns: Columns = field(default_factory=DATED_GAINS_SCHEMA.copy)

    @classmethod
    def write(
        cls,
        output: str,
        tables: Mapping[str, DataFrame],
        *extra_writers: Callable[[Folder], None],
    ) -> Self:
        """Write the Parquet tables and run ``extra_writers`` concurrently as one new release."""
        spark = next(iter(tables.values())).sparkSession
        with new_release(spark, output) as staging_dir:
            write_tasks = [
                partial(df.write.parquet, (staging_dir / name).path)
                for name, df in tables.items()
            ]
            run_concurrently(
                spark,
                *write_tasks,
                *(partial(writer, staging_dir) for writer in extra_writers),
            )
        return cls(
            get_current_release(spark, output),
            {name: df.schema for name, df in tables.items()},
        )

    def gains(self) -> DataFrame:
        """Read the dated gains from the release's CSV folder."""
        return read_csv(
            self.folder.spark, (self.folder / GAINS_TABLE).path, self.gains_columns
        )

    def table(self, name: str) -> DataFrame:
        """Read one of the release's Parquet tables, such as a report or the withheld accounts."""
        df = self.folder.spark.read.load(
            (self.folder / name).path, "parquet", self.schemas.get(name)
        )
        return df.orderBy(*self.orders[name]) if name in self.orders else df

    def preview(self, name: str, size: int = 100) -> DataFrame:
        """Return the first ``size`` rows of a Parquet table, sorted by its columns."""
        return summaries.preview(self.table(name), size=size)


def validate_gains(
    input_tables: InputTables, policy: TaxPolicy = ENACTED
) -> tuple[DataFrame, DataFrame]:
    """Run the conservation check and return passing accounts' gains and failing ones' differences.

    The gains are checkpointed first, so the validated rows are exactly the ones published.
    """
    matching = Matching.of(input_tables, policy)
    gains = checkpoint(matching.counted_gains)
    differences = checkpoint(conservation_differences(matching.statements, gains))
    return null_safe_anti_join(gains, differences, ["account_id"]), differences


def _write_publication(
    gains: DataFrame,
    output: str,
    policy: TaxPolicy,
    single_file: bool,
    headers: Mapping[str, str] = STATEMENT_HEADERS,
    without: Sequence[str] = (),
    **tables: DataFrame,
) -> Publication:
    columns = {
        name: dtype for name, dtype in DATED_GAINS_SCHEMA.items() if name not in without
    }

    def write_gains(staging_dir: Folder) -> None:
        write_csv(
            explode_copies(gains).select(*columns),
            (staging_dir / GAINS_TABLE).path,
            headers,
            single_file,
        )

    tables[PERIOD_REPORT_TABLE] = tax.tax_by_period(gains, policy)
    tables[YEAR_REPORT_TABLE] = tax.tax_whole_year(gains, policy)
    tables = {name: df.drop(*without) for name, df in tables.items()}
    return replace(
        Publication.write(output, tables, write_gains), gains_columns=columns
    )


def publish_gains(
    spark: SparkSession,
    inputs: InputPaths,
    output: str,
    policy: TaxPolicy = ENACTED,
    single_file: bool = False,
) -> Publication:
    """Publish the dated gains and both tax reports for every account that passes validation.

    A failing account does not block the others. It is written to the ``withheld`` table with
    the rows that were dropped or duplicated during date assignment.
    """
    input_tables = inputs.read(spark)
    gains, differences = validate_gains(input_tables, policy)
    return _write_publication(
        gains,
        output,
        policy,
        single_file,
        without=input_tables.added_columns,
        withheld=differences,
    )


def publish_unchecked(
    spark: SparkSession,
    inputs: InputPaths,
    output: str,
    policy: TaxPolicy = HALF_EVEN,
    single_file: bool = False,
) -> Publication:
    """Publish gains and reports for all accounts without validation, using lowercase headers."""
    input_tables = inputs.read(spark)
    gains = checkpoint(Matching.of(input_tables, policy).counted_gains)
    headers = {name: header.lower() for name, header in STATEMENT_HEADERS.items()}
    return _write_publication(
        gains, output, policy, single_file, headers, input_tables.added_columns
    )


def publish_uploads(
    spark: SparkSession,
    files: str,
    output: str,
    policy: TaxPolicy = ENACTED,
    single_file: bool = False,
) -> Publication:
    """Run the main job on a table of uploaded exports, using each investor's latest three files.

    The ``withheld`` table gives the reason for each account that could not be published.
    """
    uploads_df = conform_to_schema(
        spark.read.parquet(files), TABLE_SCHEMAS["broker_files"], "broker files"
    )
    ingestion = uploads.ingest_all_files(uploads_df, policy)
    withheld = ingestion.statuses.filter(F.col("status") != uploads.PUBLISHED)
    return _write_publication(
        ingestion.gains,
        output,
        policy,
        single_file,
        withheld=withheld.withColumnRenamed("status", "reason"),
    )


def publish_stages(
    spark: SparkSession,
    inputs: InputPaths,
    output: str,
    policy: TaxPolicy = CUTOFF_DAY_BEFORE,
) -> Publication:
    """Write each matching stage to its own table for inspection, without validation."""
    input_tables = inputs.read(spark)
    stages = Matching.of(input_tables, policy).checkpointed().stages()
    stages = {name: df.drop(*input_tables.added_columns) for name, df in stages.items()}
    sort_keys = {
        name: [key for key in keys if key not in input_tables.added_columns]
        for name, keys in _STAGE_SORT_KEYS.items()
    }
    stages |= {name: stages[name].orderBy(*keys) for name, keys in sort_keys.items()}
    return replace(Publication.write(output, stages), orders=sort_keys)


def publish_documents(
    input_tables: InputTables, output: str, policy: TaxPolicy = ENACTED
) -> DataFrame:
    """Write and return a CSV document for each account that passes validation."""
    gains, differences = validate_gains(input_tables, policy)
    publication = Publication.write(
        output,
        {DOCUMENTS_TABLE: build_document_parts(gains), WITHHELD_TABLE: differences},
    )
    return concat_document_parts(publication.table(DOCUMENTS_TABLE))


def publish_statement_history(
    original_statements: DataFrame, revisions: DataFrame, output: str
) -> DataFrame:
    """Write the version history of every tagged statement row so that filings are reproducible."""
    history = statements.build_version_history(original_statements, revisions)
    return Publication.write(output, {HISTORY_TABLE: history}).table(HISTORY_TABLE)
