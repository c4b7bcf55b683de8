"""Load input tables from a data directory or from an investor's broker exports."""

from collections import defaultdict
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    IntegralType,
    NullType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from gainsmith.functions.money import AMOUNT_TYPE
from gainsmith.sources.csv_files import read_delimited
from gainsmith.sources.folders import Folder
from gainsmith.sources.schemas import (
    STATEMENT_SCHEMA,
    STATEMENT_HEADERS,
    TABLE_SCHEMAS,
    TRADES_SCHEMA,
    Columns,
    to_ddl,
)

DEFAULT_ACCOUNT_ID = 0

_COLUMN_FOR_HEADER = {
    header.lower(): name for name, header in STATEMENT_HEADERS.items()
}
# Spark's casts would accept partial dates, ignore text after a date, and round extra decimals.
_FULL_MATCH_PATTERNS = {
    "date": r"\A\s*[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}(?::[0-9.]+)?)?\s*\z",
    AMOUNT_TYPE: r"\A\s*[-+]?[0-9]*(?:[.][0-9]{0,4}0*)?\s*\z",
}


class SchemaError(ValueError):
    """Raised when a required column is missing, duplicated or of an incompatible type."""


def table_path(data_dir: str, table: str) -> str:
    """Return the Parquet path of a table in a data directory."""
    return f"{data_dir}/{table}.parquet"


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from a data directory using its declared schema."""
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[table])).parquet(
        table_path(data_dir, table)
    )


def validate_table_schemas(spark: SparkSession, data_dir: str) -> None:
    """Validate each existing table against its declared schema, which :func:`load` does not do."""
    for table, schema in TABLE_SCHEMAS.items():
        path = table_path(data_dir, table)
        if Folder(spark, path).exists():
            actual_types = dict(spark.read.parquet(path).dtypes)
            if mismatched := {
                name: dtype
                for name, dtype in schema.items()
                if actual_types.get(name) != dtype
            }:
                raise SchemaError(f"{table} lacks {to_ddl(mismatched)}")


def _is_castable(source_type: DataType, target_type: str) -> bool:
    if (
        isinstance(source_type, StringType | NullType)
        or source_type.simpleString() == target_type
    ):
        return True
    if target_type.startswith("decimal"):
        return isinstance(source_type, NumericType)
    if target_type == "date":
        return isinstance(source_type, TimestampType | TimestampNTZType)
    return target_type in ("int", "bigint", "string") and isinstance(
        source_type, IntegralType
    )


def conform_to_schema(df: DataFrame, schema: Columns, table: str) -> DataFrame:
    """Validate a DataFrame and select the schema's columns with their declared names and types.

    Columns are matched case-insensitively and in any order, by name or by statement header.
    When a string column is cast, empty strings become null. Any other value that cannot be cast
    exactly fails the job, since a null or truncated value could silently change a gain's tax rate.
    """
    fields_by_name = defaultdict(list)
    for field in df.schema:
        fields_by_name[
            _COLUMN_FOR_HEADER.get(field.name.lower(), field.name.lower())
        ].append(field)

    errors, select_exprs = [], []
    for name, target_type in schema.items():
        if len(fields_by_name[name]) != 1:
            errors.append(
                f"{name} is {'repeated' if fields_by_name[name] else 'missing'}"
            )
            continue
        field = fields_by_name[name][0]
        value = F.col(f"`{field.name}`")
        if not _is_castable(field.dataType, target_type):
            errors.append(
                f"{name} is {field.dataType.simpleString()}, not {target_type}"
            )
        elif field.dataType.simpleString() != target_type:
            error_message = F.concat(
                F.lit(f"{table}.{name} is not {target_type}: "), value.cast("string")
            )
            raise_if_nonempty = F.when(
                value.cast("string") != "", F.raise_error(error_message)
            )
            if (
                isinstance(field.dataType, StringType)
                and target_type in _FULL_MATCH_PATTERNS
            ):
                value = F.when(value.rlike(_FULL_MATCH_PATTERNS[target_type]), value)
            value = F.coalesce(value.try_cast(target_type), raise_if_nonempty)
        select_exprs.append(value.alias(name))
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
    return df.select(*select_exprs)


@dataclass(frozen=True)
class InputTables:
    """Inputs to the date assignment job: dated trades and two undated gains statements.

    ``added_columns`` lists columns absent from the source data, which are dropped on publishing.
    """

    trades: DataFrame
    short_term: DataFrame
    long_term: DataFrame
    added_columns: tuple[str, ...] = ()

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> Self:
        """Load the input tables from a data directory."""
        return cls(
            load(spark, data_dir, "tradebook"),
            load(spark, data_dir, "short_term_statement"),
            load(spark, data_dir, "long_term_statement"),
        )

    @classmethod
    def verified(
        cls, trades: DataFrame, short_term: DataFrame, long_term: DataFrame
    ) -> Self:
        """Validate and cast DataFrames with unknown schemas; see :func:`conform_to_schema`.

        If none has an ``account_id`` column, all rows are assigned to the default account.
        """
        input_dfs = [trades, short_term, long_term]
        added_columns = ()
        if not any(
            name.lower() == "account_id" for df in input_dfs for name in df.columns
        ):
            account_id = F.lit(DEFAULT_ACCOUNT_ID).cast("bigint")
            added_columns = ("account_id",)
            trades, short_term, long_term = (
                df.withColumn("account_id", account_id) for df in input_dfs
            )
        return cls(
            conform_to_schema(trades, TRADES_SCHEMA, "tradebook"),
            conform_to_schema(short_term, STATEMENT_SCHEMA, "short-term statement"),
            conform_to_schema(long_term, STATEMENT_SCHEMA, "long-term statement"),
            added_columns,
        )

    def inputs(self) -> dict[str, DataFrame]:
        """Return the input DataFrames keyed by table name, without ``added_columns``."""
        tables = {
            "tradebook": self.trades,
            "short_term_statement": self.short_term,
            "long_term_statement": self.long_term,
        }
        return {name: df.drop(*self.added_columns) for name, df in tables.items()}


@dataclass(frozen=True)
class InputPaths:
    """Paths to the three inputs, stored as Parquet tables or delimited broker exports."""

    tradebook: str
    short_term: str
    long_term: str
    delimited: bool = False
    multi_line: bool = False

    @classmethod
    def in_folder(cls, data_dir: str) -> Self:
        """Return the paths of the three input tables in a data directory."""
        return cls(
            table_path(data_dir, "tradebook"),
            table_path(data_dir, "short_term_statement"),
            table_path(data_dir, "long_term_statement"),
        )

    def read(self, spark: SparkSession) -> InputTables:
        """Read and validate the inputs. Exported tradebooks are CSV and statements are TSV."""
        paths = (self.tradebook, self.short_term, self.long_term)
        if self.delimited:
            tables = (
                read_delimited(spark, path, separator, multi_line=self.multi_line)
                for path, separator in zip(paths, (",", "\t", "\t"))
            )
        else:
            tables = (spark.read.parquet(path) for path in paths)
        return InputTables.verified(*tables)
