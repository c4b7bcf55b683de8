"""Jobs that train a model and publish its predictions and held-out evaluation metrics."""

import logging

from pyspark.sql import DataFrame

from gainsmith.jobs.publishing import Publication
from gainsmith.models import buy_values, sale_period
from gainsmith.operators.matching import Matching
from gainsmith.policy import ENACTED, TaxPolicy
from gainsmith.sources.tables import InputTables

PREDICTIONS_TABLE = "predictions"
QUALITY_TABLE = "quality"

_log = logging.getLogger(__name__)


def _store(
    output_path: str, predictions_df: DataFrame, metrics_df: DataFrame
) -> Publication:
    publication = Publication.write(
        output_path, {PREDICTIONS_TABLE: predictions_df, QUALITY_TABLE: metrics_df}
    )
    if _log.isEnabledFor(logging.INFO):
        _log.info(
            "Held-out quality in %s: %s",
            output_path,
            publication.table(QUALITY_TABLE).first().asDict(),
        )
    return publication


def publish_sale_period_predictions(
    input_tables: InputTables,
    reviews_df: DataFrame,
    output_path: str,
    policy: TaxPolicy = ENACTED,
) -> Publication:
    """Predict each statement entry's sale period and report accuracy on later, held-out reviews."""
    predictions_df = sale_period.predict_sale_periods(
        Matching.of(input_tables, policy), reviews_df
    )
    return _store(
        output_path,
        predictions_df,
        sale_period.evaluate_held_out_accuracy(predictions_df, reviews_df),
    )


def publish_buy_value_estimates(
    statements_df: DataFrame, output_path: str
) -> Publication:
    """Estimate each statement row's buy value and report the error on held-out accounts."""
    estimates_df = buy_values.estimate_buy_values(statements_df)
    return _store(
        output_path, estimates_df, buy_values.evaluate_held_out_error(estimates_df)
    )
