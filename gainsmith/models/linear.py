"""Linear models trained with Spark ML and scored with native column expressions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Self

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Floating-point sums across tasks vary slightly between runs; rounding keeps results reproducible.
_DECIMAL_PLACES = 6


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per feature column."""

    intercept: float = 0.0
    weights: Mapping[str, float] = field(default_factory=dict)

    @classmethod
    def fit(
        cls, estimator: Estimator, train_df: DataFrame, feature_cols: Sequence[str]
    ) -> Self:
        """Fit a linear estimator on a DataFrame with the feature columns and a ``label``."""
        vectors_df = train_df.select(
            array_to_vector(F.array(*feature_cols)).alias("features"), "label"
        )
        model = estimator.fit(vectors_df)
        weights = (
            round(float(weight), _DECIMAL_PLACES)
            for weight in model.coefficients.toArray()
        )
        return cls(
            round(model.intercept, _DECIMAL_PLACES), dict(zip(feature_cols, weights))
        )

    def column(self) -> Column:
        """Return the linear predictor as a column expression."""
        return sum(
            (F.col(name) * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )


def clip(value: Column, low: float, high: float) -> Column:
    """Clip a value to the range ``[low, high]``, preserving nulls."""
    return F.when(
        value.isNotNull(), F.least(F.greatest(value, F.lit(low)), F.lit(high))
    )
