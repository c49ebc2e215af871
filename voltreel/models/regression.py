"""Linear regression that is robust to outliers such as sensor spikes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, covar_pop, lit, percentile_approx

from voltreel.functions.numbers import clamp

# A value is an outlier if it lies outside these quantiles by more than the distance between them.
TYPICAL_QUANTILES = (0.05, 0.95)


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model with a weight per feature and outlier bounds per column."""

    intercept: float
    weights: dict[str, float]
    bounds: dict[str, tuple[float, float]]

    def predict(self) -> Column:
        """Return the prediction. Features are clamped to their bounds, so it is always finite."""
        terms = (
            w * clamp(col(name), *self.bounds[name]) for name, w in self.weights.items()
        )
        return sum(terms, lit(self.intercept))


def compute_outlier_bounds(
    samples: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[float, float]]:
    """Return the lower and upper outlier bounds of each column that has non-null values."""
    quantiles = samples.agg(
        *(percentile_approx(name, TYPICAL_QUANTILES, 200) for name in columns)
    ).first()
    ranges = {name: pair for name, pair in zip(columns, quantiles) if pair}
    return {
        name: (2 * low - high, 2 * high - low) for name, (low, high) in ranges.items()
    }


def fit_linear(
    samples: DataFrame, features: Sequence[str], label: str
) -> LinearModel | None:
    """Fit least squares to finite ``samples``, excluding outliers. Return None for empty input.

    One pass computes the outlier bounds, and a second the covariances used to solve for weights.
    """
    columns = [*features, label]
    if not (bounds := compute_outlier_bounds(samples, columns)):
        return None
    for name in columns:
        samples = samples.filter(col(name).between(*bounds[name]))

    means, covariances = samples.agg(
        array(*(avg(name) for name in columns)),
        array(*(covar_pop(feature, name) for feature in features for name in columns)),
    ).first()
    system = np.reshape(covariances, (len(features), len(columns)))
    weights = np.linalg.lstsq(system[:, :-1], system[:, -1], rcond=1e-12)[0]
    intercept = means[-1] - float(weights @ means[:-1])
    return LinearModel(intercept, dict(zip(features, weights.tolist())), bounds)
