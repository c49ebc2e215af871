"""k-means clustering on standardised columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, stddev_pop, when


def assign_clusters(
    df: DataFrame,
    columns: Sequence[str],
    k: int,
    max_runs: int = 4,
    target_cost_ratio: float = 0.2,
) -> DataFrame:
    """Add ``cluster_id``, from 0 to ``k - 1``, to a materialized DataFrame with finite ``columns``.

    Columns are scaled to unit variance, and constant columns are ignored. Since k-means can
    converge to a poor local optimum, up to ``max_runs`` seeds are tried, stopping once the
    within-cluster fraction of the variance is at most ``target_cost_ratio``. The best run is used.
    """
    count, means, stddevs = df.agg(
        F.count("*"),
        array(*(avg(name) for name in columns)),
        array(*(when(F.min(name) < F.max(name), stddev_pop(name)) for name in columns)),
    ).first()
    scaled_cols = [
        (col(name) - mean) / stddev
        for name, mean, stddev in zip(columns, means, stddevs)
        if stddev
    ]
    if not scaled_cols:
        return df.withColumn("cluster_id", lit(0))

    points = df.withColumn("_point", array_to_vector(array(*scaled_cols)))
    models = []
    for seed in range(max_runs):
        kmeans = KMeans(
            k=k, seed=seed, tol=0.01, featuresCol="_point", predictionCol="cluster_id"
        )
        models.append(kmeans.fit(points))
        if models[-1].summary.trainingCost <= target_cost_ratio * count * len(
            scaled_cols
        ):
            break
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(points).drop("_point")
