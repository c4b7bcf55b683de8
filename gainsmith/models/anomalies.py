"""Anomaly ranking of statement rows by their deviation from trades and peer rows.

Each row gets several deviation signals, whose distributions are estimated as histograms per asset
class and term. A deviation's surprisal is the negative log of the fraction of peers that deviate
at least as much, as in tail-probability outlier detection (Li et al., "ECOD", 2022). The score is
the log-sum-exp of the surprisals, since a defect shows in one signal and a plain sum would dilute
it. Training is just a few aggregations, so it uses all rows, and every score is explainable.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gainsmith.functions.money import value_of
from gainsmith.operators.joins import skew_safe_join
from gainsmith.operators.positions import is_sell
from gainsmith.operators.running import GroupingStrategy, window_sum, apply_per_group
from gainsmith.sources.schemas import POSITION_KEYS, STATEMENT_AMOUNTS
from gainsmith.workspace import checkpoint

_ROW_COLUMNS = ("account_id", "type", "symbol", *STATEMENT_AMOUNTS)
_PEER_GROUP_KEYS = ("asset_class", "type")
_SIGNALS = (
    "quantity_vs_trades",
    "price_vs_trades",
    "price_vs_peers",
    "return_vs_peers",
    "arithmetic",
    "proceeds_vs_trades",
    "repeats",
)
# Relative deviations below this are rounding noise. Each subsequent bin doubles in width.
_NOISE_FLOOR = 1e-4
_UNMEASURABLE_BIN = -1


def _log_ratio(numerator: str, denominator: str) -> Column:
    return F.log(numerator) - F.log(denominator)


def _bin_deviations(
    statements_df: DataFrame, trades_df: DataFrame, instruments_df: DataFrame
) -> DataFrame:
    """Deduplicate statement rows and assign a histogram bin to each of their deviations."""
    df = statements_df.groupBy(*_ROW_COLUMNS).agg(F.count("*").alias("row_count"))
    log_unit_price = _log_ratio("sell_value", "quantity")
    log_return = _log_ratio("sell_value", "buy_value")
    sells_df = trades_df.filter(is_sell()).select(
        *POSITION_KEYS,
        F.col("quantity").alias("sold"),
        value_of(F.col("quantity"), F.col("price")).alias("proceeds"),
    )
    positions_df = (
        statements_df.selectExpr(
            *POSITION_KEYS, "quantity AS stated", "sell_value AS claimed"
        )
        .unionByName(sells_df, allowMissingColumns=True)
        .groupBy(*POSITION_KEYS)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("stated", "claimed", "sold", "proceeds")
            )
        )
    )
    peer_means_df = statements_df.groupBy("symbol", "type").agg(
        F.avg(log_unit_price).alias("usual_price"),
        F.avg(log_return).alias("usual_return"),
    )
    pnl_error = F.col("sell_value") - F.col("buy_value") - F.col("realized_pnl")
    deviations = (
        _log_ratio("stated", "sold"),
        log_unit_price - _log_ratio("proceeds", "sold"),
        log_unit_price - F.col("usual_price"),
        log_return - F.col("usual_return"),
        pnl_error.cast("double") / F.greatest(F.abs("sell_value"), F.lit(1)),
        # If the quantities match, the proceeds should match to the cent regardless of magnitude.
        F.expr("if(stated = sold, round(claimed - proceeds, 2), 0)"),
        F.col("row_count") - 1,
    )
    bins = (
        F.floor(F.log2(1 + F.abs(deviation) / _NOISE_FLOOR)) for deviation in deviations
    )
    df = skew_safe_join(
        skew_safe_join(df, positions_df, POSITION_KEYS),
        peer_means_df,
        ["symbol", "type"],
    )
    return skew_safe_join(df, instruments_df, ["symbol"]).select(
        *_ROW_COLUMNS,
        "row_count",
        F.coalesce("asset_class", F.lit("unlisted")).alias("asset_class"),
        F.array(
            *(F.coalesce(bin_no, F.lit(_UNMEASURABLE_BIN)) for bin_no in bins)
        ).alias("bins"),
    )


def _surprisal_by_peer_group(binned_df: DataFrame) -> DataFrame:
    """Map (signal, bin) to surprisal for each peer group. All windows run over aggregated bins.

    The surprisal of an unmeasurable deviation is based on its frequency across the whole term,
    so rows with an unlisted symbol do not look normal by being compared only with each other.
    """
    count = F.sum("rows")
    signal = F.col("signal")
    bin_no = F.col("bin")
    peer_window = Window.partitionBy(*_PEER_GROUP_KEYS, "signal")
    term_window = Window.partitionBy("type", "signal")
    tail_probability = F.when(
        bin_no == _UNMEASURABLE_BIN,
        count.over(term_window.orderBy("bin")) / count.over(term_window),
    ).otherwise(
        count.over(peer_window.orderBy(bin_no.desc())) / count.over(peer_window)
    )
    map_entry = F.struct(F.array(signal, bin_no), "surprise")
    return (
        binned_df.select(
            *_PEER_GROUP_KEYS, "row_count", F.posexplode("bins").alias("signal", "bin")
        )
        .groupBy(*_PEER_GROUP_KEYS, "signal", "bin")
        .agg(F.sum("row_count").alias("rows"))
        .withColumn("surprise", -F.log(tail_probability))
        .groupBy(*_PEER_GROUP_KEYS)
        .agg(F.map_from_entries(F.collect_list(map_entry)).alias("surprises"))
    )


def score_anomalies(
    statements_df: DataFrame, trades_df: DataFrame, instruments_df: DataFrame
) -> DataFrame:
    """Return distinct statement rows with ``anomaly_score``, ``main_signal`` and ``audit_rank``.

    ``trades_df`` must hold cleaned trades. Rank 1 is the most anomalous row within each term.
    """
    binned_df = checkpoint(_bin_deviations(statements_df, trades_df, instruments_df))
    surprisals, missing_surprisals = {}, []
    for signal, name in enumerate(_SIGNALS):
        surprisal = (
            f"coalesce(try_element_at(surprises, array({signal}L, bins[{signal}])), 0)"
        )
        surprisals[name] = F.expr(
            f"if(bins[{signal}] = {_UNMEASURABLE_BIN}, 0, {surprisal})"
        )
        missing_surprisals.append(
            F.expr(f"if(bins[{signal}] = {_UNMEASURABLE_BIN}, {surprisal}, 0)")
        )
    # One missing value makes several deviations unmeasurable, so count it only once.
    surprisals["missing_evidence"] = F.greatest(*missing_surprisals)
    signal_structs = (
        F.struct(surprisal.alias("surprise"), F.lit(name).alias("name"))
        for name, surprisal in surprisals.items()
    )
    scored_df = skew_safe_join(
        binned_df, _surprisal_by_peer_group(binned_df), _PEER_GROUP_KEYS
    ).select(
        *_ROW_COLUMNS,
        "row_count",
        F.round(F.log(sum(map(F.exp, surprisals.values()))), 6).alias("anomaly_score"),
        F.greatest(*signal_structs)["name"].alias("main_signal"),
    )

    def add_audit_rank(df: DataFrame, grouping: GroupingStrategy) -> DataFrame:
        ordered = grouping.ordered(
            df, -F.col("anomaly_score"), *POSITION_KEYS, *STATEMENT_AMOUNTS
        )
        return ordered.with_totals(audit_rank=window_sum(F.lit(1))).rows

    return apply_per_group(scored_df, ["type"], add_audit_rank, sized_by=binned_df)
