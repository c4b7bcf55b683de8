"""Render each investor's dated gains as a CSV document."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gainsmith.functions.delimited import quote_csv_field
from gainsmith.functions.text import format_decimal
from gainsmith.operators.bags import row_multiplicity
from gainsmith.operators.running import GroupingStrategy, window_sum, apply_per_group
from gainsmith.sources.schemas import STATEMENT_AMOUNTS, STATEMENT_HEADERS

CSV_HEADER = (
    ",".join([*STATEMENT_HEADERS.values(), "trade_date", "date_group", "type"]) + "\n"
)


def format_csv_line() -> Column:
    """Format a dated gain as a CSV line matching :data:`CSV_HEADER`, with no trailing newline."""
    fields = [
        quote_csv_field(F.col("symbol")),
        *(format_decimal(F.col(name)) for name in STATEMENT_AMOUNTS),
        F.col("trade_date").cast("string"),
        F.col("date_group"),
        F.col("type"),
    ]
    return F.array_join(F.array(*fields), ",", "")


def build_document_parts(gains: DataFrame, lines_per_part: int = 50_000) -> DataFrame:
    """Build each account's CSV as numbered parts of fewer than ``2 * lines_per_part`` lines.

    Lines are sorted, so the output is deterministic. Most documents fit in a single part. Large
    ones, such as a dealer's, are built by many tasks and can be streamed part by part.
    """
    line_counts = (
        gains.groupBy("account_id", format_csv_line().alias("line"))
        .agg(F.sum(row_multiplicity(gains)).alias("count"))
        .withColumn(
            "remaining",
            F.explode(F.sequence("count", F.lit(1), F.lit(-lines_per_part))),
        )
        .withColumn("count", F.least("remaining", F.lit(lines_per_part)).cast("int"))
    )

    def split_into_parts(df: DataFrame, strategy: GroupingStrategy) -> DataFrame:
        numbered = strategy.ordered(df, "line", "remaining").with_totals(
            reached=window_sum(F.col("count"))
        )
        part_no = F.floor((F.col("reached") - F.col("count")) / lines_per_part).alias(
            "part_no"
        )
        text_chunk = F.struct(
            "line",
            F.repeat(F.concat("line", F.lit("\n")), F.col("count")).alias("text"),
        )
        header = F.when(F.col("part_no") == 0, CSV_HEADER)
        return (
            numbered.rows.groupBy("account_id", part_no)
            .agg(
                F.sum("count").alias("row_count"),
                F.sort_array(F.collect_list(text_chunk)).alias("runs"),
            )
            .select(
                "account_id",
                "part_no",
                "row_count",
                F.concat_ws("", header, "runs.text").alias("text"),
            )
        )

    return apply_per_group(
        line_counts, ["account_id"], split_into_parts, sized_by=gains
    )


def concat_document_parts(parts: DataFrame) -> DataFrame:
    """Concatenate each account's parts into one ``file_text``, which Spark limits to 2 GB."""
    sorted_parts = F.sort_array(F.collect_list(F.struct("part_no", "text")))
    return parts.groupBy("account_id").agg(
        F.sum("row_count").alias("row_count"),
        F.concat_ws("", sorted_parts["text"]).alias("file_text"),
    )
