"""Imputation of missing buy values in statement rows, using other investors' rows."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gainsmith.functions.money import coalesce_zero
from gainsmith.models.linear import LinearModel, clip
from gainsmith.operators.joins import skew_safe_join
from gainsmith.policy import LONG_TERM, TERMS
from gainsmith.workspace import checkpoint

# Hold out one in five accounts, by account id, for evaluation.
_HOLD_OUT_MODULUS = 5
# Log ratios beyond this limit (about 20:1) are treated as data errors and clipped.
_LOG_LIMIT = 3.0
# Pseudo-count of zero-effect rows, which shrinks peer averages toward zero.
_PRIOR_ROWS = 0.5


def _log_cost_ratio() -> Column:
    return F.log("buy_value") - F.log("sell_value")


def _aggregate_peer_stats(df: DataFrame) -> DataFrame:
    """Count and sum the training rows' log cost ratios and log unit costs per symbol and term."""
    agg_exprs = []
    for term in TERMS:
        for measure in ("label", "unit_cost"):
            value = F.when(F.col("type") == term, F.col(measure))
            agg_exprs += [
                F.count(value).alias(f"{term}_{measure}_rows"),
                F.sum(value).alias(f"{term}_{measure}"),
            ]
    return df.filter(F.col("label").isNotNull()).groupBy("symbol").agg(*agg_exprs)


def _peer_effect(term: str, measure: str, baseline: Column) -> Column:
    """Return the smoothed mean excess over ``baseline`` of the symbol's other rows in ``term``.

    The mean is leave-one-out for training rows; otherwise the model would overfit small groups.
    """
    own_value = F.when(F.col("type") == term, F.col(measure))
    peer_count = F.col(f"{term}_{measure}_rows") - own_value.isNotNull().cast("int")
    excess = (
        F.col(f"{term}_{measure}") - coalesce_zero(own_value) - peer_count * baseline
    )
    return clip(excess / (peer_count + _PRIOR_ROWS), -_LOG_LIMIT, _LOG_LIMIT)


def _build_features() -> dict[str, Column]:
    features = {"is_long": (F.col("type") == LONG_TERM).cast("double")}
    for term, other_term in (TERMS, TERMS[::-1]):
        effects = {
            "ratio": _peer_effect(term, "label", F.lit(0)),
            "other_term_ratio": _peer_effect(other_term, "label", F.lit(0)),
            "cost_over_price": _peer_effect(term, "unit_cost", F.col("unit_price")),
        }
        for name, effect in effects.items():
            features[f"{term}_{name}"] = coalesce_zero(
                F.when(F.col("type") == term, effect)
            )
    return features


def estimate_buy_values(statements_df: DataFrame) -> DataFrame:
    """Compute ``estimated_buy_value`` for each tagged statement row with a positive sell value.

    A ridge regression predicts log(cost / proceeds) from the returns and unit costs of peers in
    the same symbol. ``row_role`` marks each row as ``train``, ``test`` or ``missing``. The model
    only uses the costs of ``train`` rows and never uses realised gains.
    """
    role = (
        F.when(~(F.col("buy_value") > 0).eqNullSafe(True), "missing")
        .when(F.col("account_id") % _HOLD_OUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    label = F.when(role == "train", clip(_log_cost_ratio(), -_LOG_LIMIT, _LOG_LIMIT))
    log_unit_price = F.log("sell_value") - F.log("quantity")
    labelled_df = statements_df.filter(F.col("sell_value") > 0).withColumns(
        {
            "row_role": role,
            "label": label,
            "unit_price": log_unit_price,
            "unit_cost": label + log_unit_price,
        }
    )
    output_cols = [
        "account_id",
        "type",
        "symbol",
        "quantity",
        "buy_value",
        "sell_value",
        "row_role",
    ]
    features = _build_features()
    features_df = checkpoint(
        skew_safe_join(labelled_df, _aggregate_peer_stats(labelled_df), ["symbol"])
        .withColumns(features)
        .select(*output_cols, "label", *features)
    )
    train_df = features_df.filter(F.col("label").isNotNull())
    count, mean, stddev = train_df.agg(
        F.count("*"), F.avg("label"), F.stddev_pop("label")
    ).first()
    if count > len(features) and stddev > 1e-9:
        estimator = LinearRegression(regParam=1 / count, solver="normal")
        model = LinearModel.fit(estimator, train_df, list(features))
    else:
        model = LinearModel(mean or 0.0)
    estimate = F.col("sell_value") * F.exp(
        clip(model.column(), -_LOG_LIMIT, _LOG_LIMIT)
    )
    return features_df.select(*output_cols, estimate.alias("estimated_buy_value"))


def evaluate_held_out_error(estimates_df: DataFrame) -> DataFrame:
    """Compute the test-set mean absolute log error of the model and of a zero-gain baseline."""
    return estimates_df.filter(F.col("row_role") == "test").agg(
        F.count("*").alias("test_rows"),
        F.avg(F.abs(F.log("estimated_buy_value") - F.log("buy_value"))).alias(
            "mean_error"
        ),
        F.avg(F.abs(_log_cost_ratio())).alias("baseline_error"),
    )
