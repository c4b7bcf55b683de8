"""Multiset (bag) operations on DataFrames: counting, comparing and deduplicating rows.

A DataFrame may have a ``copies`` column holding each row's multiplicity. Aggregations use it as a
weight, so rows multiplied by a join are only exploded when the individual rows are needed.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gainsmith.functions.money import coalesce_zero
from gainsmith.operators.joins import repartition_across_cores

COPIES_COLUMN = "copies"

_MAX_INLINE_COPIES = 4
_COPIES_PER_CHUNK = 10_000


def row_multiplicity(df: DataFrame) -> Column:
    """Return the ``copies`` column, or a literal 1 if the DataFrame has no such column."""
    return (
        F.col(COPIES_COLUMN) if COPIES_COLUMN in df.columns else F.lit(1).cast("long")
    )


def repeated(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times without a shuffle. Intended for small counts."""
    exploded = F.explode(F.array_repeat(F.lit(True), F.col(COPIES_COLUMN).cast("int")))
    return df.withColumn(COPIES_COLUMN, exploded).drop(COPIES_COLUMN)


def explode_copies(df: DataFrame) -> DataFrame:
    """Repeat each row according to its multiplicity, which must be at least 1.

    Adaptive query execution sizes tasks before rows are exploded, so rows with many copies are
    first split into chunks and repartitioned across all tasks. Other rows are not shuffled.
    """
    if COPIES_COLUMN not in df.columns:
        return df
    has_many_copies = F.col(COPIES_COLUMN) > _MAX_INLINE_COPIES
    remaining = F.explode(
        F.sequence(COPIES_COLUMN, F.lit(1), F.lit(-_COPIES_PER_CHUNK))
    )
    chunks_df = df.filter(has_many_copies).withColumn(COPIES_COLUMN, remaining)
    chunks_df = repartition_across_cores(
        chunks_df.withColumn(
            COPIES_COLUMN, F.least(COPIES_COLUMN, F.lit(_COPIES_PER_CHUNK))
        )
    )
    return repeated(df.filter(~has_many_copies).union(chunks_df))


def count_row_occurrences(expected_df: DataFrame, actual_df: DataFrame) -> DataFrame:
    """Return each distinct row of two DataFrames with its ``expected_count`` and ``actual_count``.

    Both must have the same column names, in any order. The comparison is null-safe.
    """
    expected_cols = [name for name in expected_df.columns if name != COPIES_COLUMN]
    actual_cols = [name for name in actual_df.columns if name != COPIES_COLUMN]
    if sorted(expected_cols) != sorted(actual_cols):
        raise ValueError(
            f"Columns differ: expected {sorted(expected_cols)}, found {sorted(actual_cols)}"
        )
    combined_df = expected_df.select(
        *expected_cols, row_multiplicity(expected_df).alias("expected_count")
    ).unionByName(
        actual_df.select(
            *expected_cols, row_multiplicity(actual_df).alias("actual_count")
        ),
        allowMissingColumns=True,
    )
    return combined_df.groupBy(*expected_cols).agg(
        *(
            coalesce_zero(F.sum(name)).alias(name)
            for name in ("expected_count", "actual_count")
        )
    )


def diff_rows(expected_df: DataFrame, actual_df: DataFrame) -> DataFrame:
    """Return the rows whose counts differ, labelled ``missing`` or ``unexpected``."""
    count_diff = F.col("expected_count") - F.col("actual_count")
    return (
        count_row_occurrences(expected_df, actual_df)
        .filter(count_diff != 0)
        .withColumn("side", F.when(count_diff > 0, "missing").otherwise("unexpected"))
    )


def compare_tables(
    expected_df: DataFrame, actual_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return total, missing and unexpected row counts and a ``passed`` flag, per group or overall."""
    count_diff = F.col("expected_count") - F.col("actual_count")
    metrics = {
        "expected_rows": F.col("expected_count"),
        "actual_rows": F.col("actual_count"),
        "missing_rows": F.greatest(count_diff, F.lit(0)),
        "unexpected_rows": F.greatest(-count_diff, F.lit(0)),
    }
    return (
        count_row_occurrences(expected_df, actual_df)
        .groupBy(*by)
        .agg(
            *(
                coalesce_zero(F.sum(metric)).alias(name)
                for name, metric in metrics.items()
            )
        )
        .withColumn("passed", F.col("missing_rows") + F.col("unexpected_rows") == 0)
    )


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    summed: Sequence[str] = (),
    prunable: Sequence[str] = (),
) -> DataFrame:
    """Return the latest row per key by ``order_by``, for a batch or streaming DataFrame.

    Each task shuffles only one row per key. The ``summed`` columns are summed over all rows of
    the key instead of being taken from the latest row.

    Aggregating packs the whole row into a struct, which prevents column pruning. A batch DataFrame
    with ``prunable`` columns and nothing to sum is ranked with a window instead, so Spark can prune
    those columns when unused. All other columns act as tie-breakers and are never pruned, so
    consumers that select different ones still reuse the same shuffle.
    """
    window_order = []
    if prunable and not (summed or df.isStreaming):
        tie_breakers = [
            name for name in df.columns if name not in (*keys, *order_by, *prunable)
        ]
        window_order = [F.desc(name) for name in (*order_by, *tie_breakers)]
    return _select_row_per_key(F.max_by, df, keys, order_by, summed, window_order)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the earliest row per key by ``order_by``; see :func:`latest_per_key`."""
    return _select_row_per_key(F.min_by, df, keys, order_by, ())


def _select_row_per_key(
    agg_func: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    summed: Sequence[str],
    window_order: Sequence[Column] = (),
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in (*keys, *summed)]
    sort_key = F.col(order_by[0]) if len(order_by) == 1 else F.struct(*order_by)
    if window_order:
        row_number = F.row_number().over(
            Window.partitionBy(*keys).orderBy(*window_order)
        )
        deduped_df = (
            df.withColumn("_place", row_number).filter("_place = 1").drop("_place")
        )
        # Match the aggregate path: a null sort key yields nulls in all non-key columns.
        return deduped_df.withColumns(
            {name: F.when(sort_key.isNotNull(), F.col(name)) for name in value_cols}
        )

    sum_exprs = (F.sum(name).alias(name) for name in summed)
    return (
        df.groupBy(*keys)
        .agg(agg_func(F.struct(*value_cols), sort_key).alias("_row"), *sum_exprs)
        .selectExpr(
            *(f"_row.{name}" if name in value_cols else name for name in df.columns)
        )
    )
