"""Export dated gains as one named CSV file per investor, using the statement column layout.

Spark's writer does not support custom file names, so tasks write the files directly. An investor's
rows come from three uploaded files and are streamed rather than collected in memory.
"""

import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gainsmith.jobs.publishing import WITHHELD_TABLE, Publication, validate_gains
from gainsmith.operators import uploads
from gainsmith.operators.bags import explode_copies
from gainsmith.operators.documents import CSV_HEADER, format_csv_line
from gainsmith.operators.joins import repartition_across_cores
from gainsmith.policy import ENACTED, TaxPolicy
from gainsmith.sources.csv_files import read_csv
from gainsmith.sources.folders import Folder
from gainsmith.sources.release import generate_run_id
from gainsmith.sources.schemas import DATED_GAINS_SCHEMA
from gainsmith.sources.tables import InputTables, SchemaError

FILES_DIR = "files"

_FILE_SCHEMA = {
    name: data_type
    for name, data_type in DATED_GAINS_SCHEMA.items()
    if name != "account_id"
}


def _write_csv_files(
    file_names_df: DataFrame, gains_df: DataFrame, output_dir: Folder
) -> None:
    """Write one CSV file per ``file_name`` in ``file_names_df``, containing the matching gains.

    Each file is written to a temporary path and renamed once complete, so task retries are safe.
    """
    output_dir.create()
    output_uri = output_dir.uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = FileSystem.from_uri(output_uri)
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for file_name, file_rows in groupby(rows, itemgetter(0)):
            temp_path = f"{path}/.{uuid.uuid4().hex}"
            with file_system.open_output_stream(
                temp_path, buffer_size=1 << 16
            ) as stream:
                stream.write(CSV_HEADER.encode())
                for _, line in file_rows:
                    stream.write(line.encode())
            file_system.move(temp_path, f"{path}/{file_name}")
            yield pa.record_batch({"file_name": [file_name]})

    lines_df = explode_copies(gains_df).select(
        "file_name", F.concat(format_csv_line(), F.lit("\n")).alias("line")
    )
    lines_df = lines_df.union(file_names_df.select("file_name", F.lit("")))
    partitioned_df = repartition_across_cores(
        lines_df, "file_name"
    ).sortWithinPartitions("file_name", "line")
    partitioned_df.mapInArrow(write_partition, "file_name string").write.format(
        "noop"
    ).mode("append").save()


def publish_all(
    files_df: DataFrame, output_path: str, policy: TaxPolicy = ENACTED
) -> Publication:
    """Publish ``files/<account_id>.csv`` for each investor whose latest uploads pass validation.

    All other accounts are listed in the ``withheld`` table with a reason.
    """
    ingestion_result = uploads.ingest_all_files(files_df, policy)
    is_published = F.col("status") == uploads.PUBLISHED
    file_name_column = {
        "file_name": F.concat(F.col("account_id").cast("string"), F.lit(".csv"))
    }
    file_names_df = ingestion_result.statuses.filter(is_published).withColumns(
        file_name_column
    )
    gains_df = ingestion_result.gains.withColumns(file_name_column)
    withheld_df = ingestion_result.statuses.filter(~is_published).withColumnRenamed(
        "status", "reason"
    )
    return Publication.write(
        output_path,
        {WITHHELD_TABLE: withheld_df},
        lambda staging_dir: _write_csv_files(
            file_names_df, gains_df, staging_dir / FILES_DIR
        ),
    )


def read_investor_files(publication: Publication) -> DataFrame:
    """Read the rows of all investor files in a release, with their source ``file_name``."""
    gains_df = read_csv(
        publication.folder.spark, (publication.folder / FILES_DIR).path, _FILE_SCHEMA
    )
    return gains_df.select("_metadata.file_name", *_FILE_SCHEMA)


def publish_investor_file(
    input_tables: InputTables, path: str, policy: TaxPolicy = ENACTED
) -> DataFrame:
    """Write one investor's dated gains to the file at ``path`` if they pass validation.

    Returns the rows dropped or duplicated by date matching; if there are any, nothing is written.
    An existing file is kept as a hidden backup in the same directory.
    """
    if "account_id" not in input_tables.added_columns:
        raise SchemaError("One investor's files must not have an account_id column")
    gains_df, mismatches_df = validate_gains(input_tables, policy)
    if mismatches_df.isEmpty():
        spark = gains_df.sparkSession
        file_system, hadoop_path = (target := Folder(spark, path)).located()
        if file_system.isDirectory(hadoop_path):
            raise IsADirectoryError(path)
        parent_dir = Folder(
            spark, file_system.makeQualified(hadoop_path).getParent().toString()
        )
        hidden_name = f".{hadoop_path.getName()}.{generate_run_id()}"
        file_name_column = {"file_name": F.lit(f"{hidden_name}.new")}
        _write_csv_files(
            spark.range(1).withColumns(file_name_column),
            gains_df.withColumns(file_name_column),
            parent_dir,
        )
        if target.exists():
            target.move_to(parent_dir / hidden_name)
        (parent_dir / f"{hidden_name}.new").move_to(target)
    return mismatches_df.drop("account_id")
