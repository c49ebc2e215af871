"""Forecasting with a per-series level and a shared seasonal component, fitted by least squares."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    cos,
    count,
    covar_pop,
    lit,
    pmod,
    sin,
    zeroifnull,
)

from voltreel.functions.numbers import clamp
from voltreel.models.regression import compute_outlier_bounds
from voltreel.operators.joins import lookup_join
from voltreel.storage.scratch import materialize


class SeasonalModel(NamedTuple):
    """A fitted model with sine and cosine ``weights`` and a ``level`` per series in ``levels``."""

    period: int
    weights: list[float]
    levels: DataFrame

    def predict(self, df: DataFrame, time: Column) -> DataFrame:
        """Add the ``forecast`` at ``time``, dropping rows whose series has no fitted level."""
        seasonality = sum(
            weight * term
            for weight, term in zip(self.weights, _fourier_terms(time, self.period))
        )
        with_levels = lookup_join(df, self.levels, self.levels.columns[:1])
        return with_levels.select(
            *df.columns, (F.col("level") + seasonality).alias("forecast")
        )


def fit_seasonal(
    df: DataFrame, series_col: str, time_col: str, value_col: str, period: int
) -> SeasonalModel:
    """Fit a seasonal model to finite values, clamped to their outlier bounds.

    Seasonality is estimated from within-series variation, so a series observed only at night is
    not mistaken for one with a low level. One aggregation per series yields all required moments.
    """
    bounds = compute_outlier_bounds(df, [value_col]).get(value_col, (0.0, 0.0))
    fourier_terms = _fourier_terms(F.col(time_col), period)
    columns = [*fourier_terms, clamp(F.col(value_col), *bounds)]
    scatter = [
        count("*") * covar_pop(term, col) for term in fourier_terms for col in columns
    ]
    moments = materialize(
        df.groupBy(series_col).agg(
            array(*map(avg, columns)).alias("means"), array(*scatter).alias("scatter")
        )
    )
    totals = (zeroifnull(F.sum(F.col("scatter")[i])) for i in range(len(scatter)))
    system = np.reshape(moments.agg(*totals).first(), (2, 3))
    # The ridge term keeps seasonality flat when the times vary too little to estimate it.
    weights = np.linalg.solve(system[:, :2] + np.eye(2), system[:, 2]).tolist()
    means = F.col("means")
    level = means[2] - weights[0] * means[0] - weights[1] * means[1]
    return SeasonalModel(
        period, weights, moments.select(series_col, level.alias("level"))
    )


def _fourier_terms(time: Column, period: int) -> list[Column]:
    angle = pmod(time, lit(period)) * (2 * math.pi / period)
    return [sin(angle), cos(angle)]
