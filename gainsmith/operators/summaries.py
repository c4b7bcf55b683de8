"""Summary reports on gains: previews, breakdowns, rankings and audit samples."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gainsmith.functions.money import ratio, total
from gainsmith.operators.bags import COPIES_COLUMN, row_multiplicity, repeated
from gainsmith.operators.joins import skew_safe_join
from gainsmith.operators.running import lower_median
from gainsmith.operators.statements import ENTRY_KEYS
from gainsmith.operators.tax import build_pnl_aggregates, weight_by_copies
from gainsmith.policy import ENACTED, TaxPolicy
from gainsmith.sources.schemas import POSITION_KEYS, STATEMENT_AMOUNTS
from gainsmith.workspace import checkpoint

GAINS_ORDER = (
    "symbol",
    *STATEMENT_AMOUNTS,
    "type",
    "account_id",
    "trade_date",
    "date_group",
    "match_method",
)


def preview(
    df: DataFrame, order_by: Sequence[str] | None = None, size: int = 100
) -> DataFrame:
    """Return the first ``size`` rows in a deterministic order, numbered in ``row_no``.

    Rows are ordered by all columns by default. Each task keeps only its own top ``size`` rows,
    which avoids a full sort.
    """
    columns = [name for name in df.columns if name != COPIES_COLUMN]
    order_by = list(order_by or columns)
    top_rows = (
        df.orderBy(*order_by)
        .limit(size)
        .withColumn(COPIES_COLUMN, F.least(row_multiplicity(df), F.lit(size)))
    )
    row_struct = F.struct(
        *order_by, *(name for name in columns if name not in order_by)
    )
    return (
        repeated(top_rows)
        .agg(F.slice(F.sort_array(F.collect_list(row_struct)), 1, size).alias("head"))
        .select(F.posexplode("head").alias("place", "row"))
        .select(
            (F.col("place") + 1).alias("row_no"), *(f"row.`{name}`" for name in columns)
        )
    )


def match_coverage(gains: DataFrame) -> DataFrame:
    """Summarize the rows and value dated by each match method, with its share of the term's rows."""
    method_totals = gains.groupBy("type", "match_method", "date_group").agg(
        F.sum(row_multiplicity(gains)).alias("row_count"),
        F.count_distinct("account_id").alias("account_count"),
        total(weight_by_copies(gains, "sell_value")).alias("total_sell_value"),
        total(weight_by_copies(gains, "realized_pnl")).alias("total_realized_pnl"),
    )
    term_row_count = F.sum("row_count").over(Window.partitionBy("type"))
    return method_totals.withColumn(
        "row_share", ratio(F.col("row_count"), term_row_count)
    )


def gains_by_sector(gains: DataFrame, instruments: DataFrame) -> DataFrame:
    """Compute profit, loss and the exact median gain by asset class, sector, term and period."""
    group_keys = ["asset_class", "sector", "type", "date_group"]
    gains = checkpoint(
        skew_safe_join(gains, instruments, ["symbol"])
        .fillna("unknown", ["asset_class", "sector"])
        .select(
            *group_keys,
            "account_id",
            "realized_pnl",
            row_multiplicity(gains).alias(COPIES_COLUMN),
        )
    )
    totals = gains.groupBy(*group_keys).agg(
        F.sum(COPIES_COLUMN).alias("row_count"),
        F.count_distinct("account_id").alias("account_count"),
        *build_pnl_aggregates(gains),
    )
    medians = lower_median(gains, group_keys, "realized_pnl", F.col(COPIES_COLUMN))
    return totals.join(
        medians.select(*group_keys, F.col("median").alias("median_pnl")),
        group_keys,
        "left",
    )


def top_gains_and_losses(statements: DataFrame, top_n: int = 3) -> DataFrame:
    """Rank each account's top symbols by net gain and net loss, with their share of that total."""
    net = F.col("net")
    position_nets = (
        statements.filter(F.col("symbol").isNotNull())
        .groupBy(*POSITION_KEYS)
        .agg(total("realized_pnl").alias("net"))
        .filter(net != 0)
        .withColumn("side", F.when(net > 0, "gain").otherwise("loss"))
    )
    # Spark pushes the rank filter below the shuffle only if the window computes nothing
    # else, so the total for each side is aggregated separately.
    rank_window = Window.partitionBy("account_id", "side").orderBy(
        F.abs(net).desc(), "symbol"
    )
    top_positions = position_nets.withColumn(
        "place", F.row_number().over(rank_window)
    ).filter(F.col("place") <= top_n)
    side_totals = position_nets.groupBy("account_id", "side").agg(
        F.sum(net).alias("side_net")
    )
    return top_positions.join(side_totals, ["account_id", "side"]).select(
        "account_id",
        "side",
        "place",
        "symbol",
        "net",
        ratio(net, F.col("side_net")).alias("side_share"),
    )


def sample_for_review(gains: DataFrame, per_stratum: int = 200) -> DataFrame:
    """Draw a sample of positions stratified by term and match method, with sampling weights.

    Positions are selected in SHA-256 digest order, so an auditor can reproduce the sample with
    any tool. Spark applies the limit per stratum in every task before the shuffle.
    """
    stratum_keys = ["type", "match_method"]
    population = (
        gains.filter(F.col("symbol").isNotNull())
        .select(*stratum_keys, *POSITION_KEYS)
        .distinct()
    )
    digest = F.sha2(F.concat_ws("|", "account_id", "type", "symbol"), 256)
    sampled = population.withColumn(
        "draw_no",
        F.row_number().over(Window.partitionBy(*stratum_keys).orderBy(digest)),
    ).filter(F.col("draw_no") <= per_stratum)
    stratum_sizes = population.groupBy(*stratum_keys).agg(
        F.count("*").alias("stratum_size")
    )
    size = F.col("stratum_size")
    weight = ratio(size, F.least(size, F.lit(per_stratum))).alias("weight")
    return sampled.join(stratum_sizes, stratum_keys).select(
        *stratum_keys, "draw_no", *POSITION_KEYS, size, weight
    )


def compute_dating_accuracy(
    gains: DataFrame, reviews: DataFrame, policy: TaxPolicy = ENACTED
) -> DataFrame:
    """Measure how often reviews confirm the period that each match method assigned to an entry.

    This detects wrong dates, which the conservation check cannot. An entry dated by several
    methods counts under each of them, and every review with a verdict counts once.
    """
    verdict_counts = (
        reviews.filter(F.col("verdict").isin("before", "after"))
        .groupBy(*POSITION_KEYS, F.col("term").alias("type"))
        .agg(
            F.count("*").alias("reviews"),
            F.count_if(F.col("verdict") == "before").alias("before"),
        )
    )
    review_count = F.col("reviews")
    before_count = F.col("before")
    confirmed_count = F.when(
        F.col("date_group") == policy.before, before_count
    ).otherwise(review_count - before_count)
    return (
        gains.select(*ENTRY_KEYS, "match_method", "date_group")
        .distinct()
        .join(verdict_counts, list(ENTRY_KEYS))
        .groupBy("type", "match_method", "date_group")
        .agg(
            F.sum(review_count).alias("review_count"),
            F.sum(confirmed_count).alias("confirmed_count"),
            ratio(F.sum(confirmed_count), F.sum(review_count)).alias("confirmed_share"),
        )
    )
