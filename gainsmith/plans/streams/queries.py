"""Queries that replay a table through a streaming job, with restarts, and return its output."""

from pyspark.sql import DataFrame, SparkSession

from gainsmith.plans.inputs import create_storage_folder, load_statements
from gainsmith.sources.tables import load
from gainsmith.streaming.daily_sells import DailySellsJob
from gainsmith.streaming.feeds import backfill
from gainsmith.streaming.gains import DatedGainsJob, PeriodBucketsJob
from gainsmith.streaming.intake import FileIngestionJob
from gainsmith.streaming.revisions import RevisedYearTaxJob


def stream_period_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update sell totals per position and period as trades arrive."""
    return backfill(
        PeriodBucketsJob(create_storage_folder(spark, "buckets")),
        load(spark, data_dir, "tradebook"),
    )


def stream_dated_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the dated gains, rematching a position whenever its sells change."""
    job = DatedGainsJob(
        create_storage_folder(spark, "dated-gains"), load_statements(spark, data_dir)
    )
    return backfill(job, load(spark, data_dir, "tradebook"))


def stream_daily_sells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily sells per symbol, deduplicating resent trades and quarantining late rows."""
    return backfill(
        DailySellsJob(create_storage_folder(spark, "daily-sells")),
        load(spark, data_dir, "tradebook"),
    )


def stream_revised_year_tax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the full-year tax report as revisions arrive out of order."""
    job = RevisedYearTaxJob(
        create_storage_folder(spark, "year-tax"), load_statements(spark, data_dir)
    )
    return backfill(job, load(spark, data_dir, "statement_revisions"))


def stream_file_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun the main job whenever an account's uploads change and return per-account status."""
    return backfill(
        FileIngestionJob(create_storage_folder(spark, "intake")),
        load(spark, data_dir, "broker_files"),
    )
