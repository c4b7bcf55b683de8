"""Loaders for the derived tables shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from gainsmith.operators.lots import TradeHistory
from gainsmith.operators.matching import Matching
from gainsmith.operators.positions import extract_sells
from gainsmith.operators.statements import union_statements
from gainsmith.sources.folders import Folder
from gainsmith.sources.tables import InputTables, load
from gainsmith.workspace import generate_unique_path


def load_sells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tradebook's sell rows with normalised symbols, keeping duplicates."""
    return extract_sells(load(spark, data_dir, "tradebook"))


def load_history(spark: SparkSession, data_dir: str) -> TradeHistory:
    """Load the cleaned trade history."""
    return TradeHistory.of(load(spark, data_dir, "tradebook"))


def load_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and union the short-term and long-term statements, tagged by term."""
    return union_statements(
        load(spark, data_dir, "short_term_statement"),
        load(spark, data_dir, "long_term_statement"),
    )


def load_matching(spark: SparkSession, data_dir: str) -> Matching:
    """Match the statements to the tradebook under the enacted tax policy."""
    return Matching.of(InputTables.load(spark, data_dir))


def load_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dated gains, including the ``copies`` count column."""
    return load_matching(spark, data_dir).counted_gains


def create_storage_folder(spark: SparkSession, purpose: str) -> Folder:
    """Return a folder at a unique path for a job's persisted tables."""
    return Folder(spark, generate_unique_path(spark, purpose))
