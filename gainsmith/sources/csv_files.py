"""Utilities for reading delimited broker exports and for lossless CSV round trips."""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from gainsmith.sources.schemas import Columns, to_ddl

# Multiline CSV files are not splittable, so cap the number of rows per file.
_ROWS_PER_FILE = 2_000_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_delimited(
    spark: SparkSession,
    path: str,
    separator: str = ",",
    infer_types: bool = False,
    multi_line: bool = False,
) -> DataFrame:
    """Read delimited files with a header row. Columns are strings unless ``infer_types`` is set.

    Schema inference needs a second pass and parses amounts as floating point, so jobs read strings
    and cast by column name. Mismatched headers raise an error instead of misaligning columns.
    ``multi_line`` allows newlines in quoted fields but limits parallelism to one task per file.
    """
    return spark.read.csv(
        path,
        sep=separator,
        header=True,
        inferSchema=infer_types,
        multiLine=multi_line,
        enforceSchema=False,
        escape='"',
        mode="FAILFAST",
    )


def write_csv(
    df: DataFrame,
    path: str,
    headers: Mapping[str, str] | None = None,
    single_file: bool = False,
    partition_by: Sequence[str] = (),
) -> None:
    """Write CSV to a new folder, keeping nulls, empty strings and whitespace distinct.

    ``single_file`` writes all rows in one task, so use it only for small, per-investor outputs.
    """
    df = df.withColumnsRenamed(dict(headers or {}))
    if single_file:
        writer = df.repartition(1).write
    else:
        writer = df.write.option("maxRecordsPerFile", _ROWS_PER_FILE)
    writer.options(**_CSV_OPTIONS).partitionBy(*partition_by).csv(path)


def read_csv(spark: SparkSession, path: str, schema: Columns) -> DataFrame:
    """Read the output of :func:`write_csv`, applying the schema by column position."""
    # With the default nullValue, quoted empty strings would also be read as null.
    null_sentinel = uuid.uuid4().hex
    return (
        spark.read.schema(to_ddl(schema))
        .options(
            **_CSV_OPTIONS, multiLine=True, nullValue=null_sentinel, mode="FAILFAST"
        )
        .csv(path)
    )
