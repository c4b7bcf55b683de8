"""Queries over the raw broker exports uploaded by investors."""

from pyspark.sql import DataFrame, SparkSession

from gainsmith.jobs.cleaning import quarantine_uploads
from gainsmith.operators import uploads
from gainsmith.sources.tables import load
from gainsmith.workspace import generate_unique_path


def read_tradebook_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all uploaded tradebooks into typed trade rows, regardless of file layout."""
    return uploads.get_trade_lines(
        uploads.parse_lines(load(spark, data_dir, "broker_files"))
    )


def read_statement_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all uploaded statements into typed rows, tagged by term."""
    return uploads.get_statement_lines(
        uploads.parse_lines(load(spark, data_dir, "broker_files"))
    )


def quarantine_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine unparseable files and lines, and return each one's location and reason."""
    return quarantine_uploads(
        load(spark, data_dir, "broker_files"), generate_unique_path(spark, "quarantine")
    )


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each uploaded file's column names and types to detect schema drift."""
    return uploads.infer_schemas(load(spark, data_dir, "broker_files"))


def compare_file_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each upload's columns, row count and values with the previous version."""
    return uploads.compare_versions(load(spark, data_dir, "broker_files"))
