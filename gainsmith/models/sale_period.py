"""Classifier, trained on reviews, for whether an entry sold mostly before or after the rate change."""

from datetime import date
from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gainsmith.functions.money import coalesce_zero
from gainsmith.models.linear import LinearModel, clip
from gainsmith.operators.joins import skew_safe_join
from gainsmith.operators.matching import Matching
from gainsmith.operators.statements import ENTRY_KEYS
from gainsmith.policy import LONG_TERM, TERMS
from gainsmith.sources.schemas import POSITION_KEYS
from gainsmith.workspace import checkpoint

HOLD_OUT_START_DATE = date(2025, 6, 1)


def _to_double(name: str) -> Column:
    return coalesce_zero(name).cast("double")


def _build_features() -> dict[str, Column]:
    """Build indicators and estimates of the share sold before the cutoff, -1 (none) to 1 (all)."""
    units, value, long_units = map(_to_double, ("units", "value", "long_units"))
    before_units, before_value = map(_to_double, ("before_quantity", "before_value"))
    after_units, after_value = map(_to_double, ("after_quantity", "after_value"))
    is_long = F.col("type") == LONG_TERM
    sold_before = F.isnotnull("before_date")
    sold_after = F.isnotnull("after_date")
    before_price = F.try_divide(before_value, before_units)
    after_price = F.try_divide(after_value, after_units)
    share_estimates = {
        "by_value": F.try_divide(before_value, before_value + after_value),
        # Units are sold FIFO, so the earlier sales are allocated to long-term units.
        "by_age": F.try_divide(
            before_units - F.when(is_long, 0).otherwise(long_units), units
        ),
        "by_price": F.try_divide(
            F.try_divide(value, units) - after_price, before_price - after_price
        ),
        "at_most": F.try_divide(before_units, units),
        "at_least": 1 - F.try_divide(after_units, units),
    }
    features = {
        name: F.when(sold_before & sold_after, clip(8 * (share - 0.5), -1, 1))
        for name, share in share_estimates.items()
    }
    features |= {
        "only_before": sold_before & ~sold_after,
        "only_after": sold_after & ~sold_before,
        "both_sides": sold_before & sold_after,
        "is_long": is_long,
    }
    return {
        name: coalesce_zero(feature.cast("double"))
        for name, feature in features.items()
    }


def _featurize_entries(matching: Matching, features: dict[str, Column]) -> DataFrame:
    def sum_for_term(term: str, amount: Column) -> Column:
        return F.sum(F.when(F.col("type") == term, amount))

    term_totals = (
        F.struct(
            F.lit(term).alias("type"),
            sum_for_term(term, coalesce_zero("quantity")).alias("units"),
            sum_for_term(term, F.col("sell_value")).alias("value"),
        )
        for term in TERMS
    )
    entries_df = (
        matching.statements.filter(F.col("symbol").isNotNull())
        .groupBy(*POSITION_KEYS)
        .agg(
            F.array(*term_totals).alias("terms"),
            sum_for_term(LONG_TERM, F.col("quantity")).alias("long_units"),
        )
        .select(*POSITION_KEYS, "long_units", F.inline("terms"))
        .filter(F.col("units").isNotNull())
    )
    return (
        skew_safe_join(entries_df, matching.positions, POSITION_KEYS)
        .withColumns(features)
        .select(*ENTRY_KEYS, *features)
    )


def _build_labels(reviews_df: DataFrame, hold_out_start: date) -> DataFrame:
    return reviews_df.filter(F.col("verdict").isin("before", "after")).select(
        *POSITION_KEYS,
        F.col("term").alias("type"),
        (F.col("verdict") == "before").cast("double").alias("label"),
        (F.col("reviewed_on") >= F.lit(hold_out_start)).alias("held_out"),
    )


def predict_sale_periods(
    matching: Matching,
    reviews_df: DataFrame,
    hold_out_start: date = HOLD_OUT_START_DATE,
) -> DataFrame:
    """Compute ``probability_before`` and ``predicted_period`` for each statement entry.

    Trains a logistic regression on the reviews made before ``hold_out_start``. If either class
    has no training examples, falls back to the smoothed prior odds.
    """
    features = _build_features()
    entries_df = checkpoint(_featurize_entries(matching, features))
    train_labels_df = _build_labels(reviews_df, hold_out_start).filter(
        ~F.col("held_out")
    )
    train_df = checkpoint(
        skew_safe_join(train_labels_df, entries_df, ENTRY_KEYS, "inner")
    )
    num_before, num_after = train_df.agg(
        *(F.count_if(F.col("label") == label) for label in (1, 0))
    ).first()
    if num_before and num_after:
        estimator = LogisticRegression(
            regParam=1 / (num_before + num_after), maxIter=50, tol=1e-4
        )
        model = LinearModel.fit(estimator, train_df, list(features))
    else:
        model = LinearModel(log((num_before + 1) / (num_after + 1)))
    period = F.when(F.col("probability_before") >= 0.5, "before").otherwise("after")
    probability = 1 / (1 + F.exp(-model.column()))
    return entries_df.select(
        *ENTRY_KEYS, probability.alias("probability_before")
    ).withColumn("predicted_period", period)


def evaluate_held_out_accuracy(
    predictions_df: DataFrame,
    reviews_df: DataFrame,
    hold_out_start: date = HOLD_OUT_START_DATE,
) -> DataFrame:
    """Compute accuracy on held-out reviews, excluding entries seen in training."""
    is_held_out = F.col("held_out")
    test_labels_df = (
        _build_labels(reviews_df, hold_out_start)
        .groupBy(*ENTRY_KEYS)
        .agg(
            F.bool_and(is_held_out).alias("held_out"),
            F.count("*").alias("reviews"),
            F.sum("label").alias("before"),
        )
        .filter(is_held_out)
    )
    num_before = F.col("before")
    num_reviews = F.col("reviews")
    num_correct = F.when(F.col("predicted_period") == "before", num_before).otherwise(
        num_reviews - num_before
    )
    return predictions_df.join(test_labels_df, list(ENTRY_KEYS)).agg(
        coalesce_zero(F.sum(num_reviews)).alias("test_labels"),
        (F.sum(num_correct) / F.sum(num_reviews)).alias("accuracy"),
    )
