"""Jobs that validate input and quarantine invalid records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gainsmith.jobs.publishing import Publication
from gainsmith.operators import trades, uploads
from gainsmith.policy import ENACTED, TaxPolicy
from gainsmith.sources.release import get_current_release, new_release


def store_clean_trades(
    tradebook_df: DataFrame, output_path: str, policy: TaxPolicy = ENACTED
) -> tuple[DataFrame, DataFrame]:
    """Write each trade's latest version as clean or quarantined, and return both DataFrames.

    They are the two partitions of ``trades``, written in one pass, so every trade is in exactly
    one of them. For a quarantined trade, ``reason`` is the first validation rule it failed.
    """
    spark = tradebook_df.sparkSession
    status = F.when(F.isnull("reason"), "clean").otherwise("quarantined")
    validated_df = trades.validate_latest_versions(tradebook_df, policy).withColumn(
        "status", status
    )
    with new_release(spark, output_path) as staging_dir:
        validated_df.write.partitionBy("status").parquet((staging_dir / "trades").path)
    stored_df = spark.read.schema(validated_df.schema).parquet(
        (get_current_release(spark, output_path) / "trades").path
    )
    return (
        stored_df.filter(F.col("status") == "clean").select(*trades.CLEAN_COLUMNS),
        stored_df.filter(F.col("status") == "quarantined").drop("status"),
    )


def quarantine_uploads(files_df: DataFrame, output_path: str) -> DataFrame:
    """Write and return all unparseable uploaded files and lines, with their location and reason."""
    malformed_df = uploads.get_unreadable_lines(uploads.parse_lines(files_df))
    return Publication.write(output_path, {"quarantine": malformed_df}).table(
        "quarantine"
    )
