"""Matrix factorization: rating = mean + user bias + video bias + dot product of their factors.

Fitted by alternating least squares. Each half-step is a salted join and a sum, so a video with a
third of all ratings is spread across tasks; MLlib's ALS keeps a video's ratings in one block.

Users and videos are keyed by a 64-bit hash of their id, which makes every shuffle several times
smaller. A hash collision only causes the two ids to share their parameters.
"""

from __future__ import annotations

from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, expr, lit, xxhash64, zeroifnull

from voltreel.operators.iteration import materialize_iterations
from voltreel.operators.joins import lookup_join, prepare_lookup_join

# L2 penalties: each parameter is shrunk towards zero with the weight of this many ratings.
BIAS_PENALTY = 1.0
FACTOR_PENALTY = 3.0


class RatingModel(NamedTuple):
    """A fitted model. ``users`` and ``videos`` hold a ``model_key`` and ``terms`` (bias, factors).

    A model fitted to no ratings has no ``mean`` and predicts null.
    """

    mean: float | None
    rank: int
    users: DataFrame
    videos: DataFrame

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``prediction`` to rows with ``user_id`` and ``video_id``, including unseen ids."""
        joined = keyed = pairs.select("*", model_key("user"), model_key("video"))
        for side, terms in [("user", self.users), ("video", self.videos)]:
            side_terms = terms.toDF(side, f"{side}_terms")
            joined = lookup_join(joined, side_terms, [side], "left", origin=keyed)
        prediction = lit(self.mean) + self.lift(col("user_terms"), col("video_terms"))
        return joined.select(*pairs.columns, prediction.alias("prediction"))

    def lift(self, user_terms: Column, video_terms: Column) -> Column:
        """Return the predicted rating minus the mean. Null terms (unseen ids) count as zeros."""
        products = (user_terms[i] * video_terms[i] for i in range(1, self.rank + 1))
        return sum(map(zeroifnull, [user_terms[0], video_terms[0], *products]))


def model_key(side: str) -> Column:
    """Hash ``user_id`` or ``video_id`` into a join key column named ``user`` or ``video``."""
    return xxhash64(f"{side}_id").alias(side)


def fit_ratings(
    ratings: DataFrame, rank: int, sweeps: int, video_penalty: float = BIAS_PENALTY
) -> RatingModel:
    """Fit ``rank`` latent factors to materialized rows of ``user_id``, ``video_id`` and ``rating``.

    A ``rank`` of 0 fits only the biases. ``video_penalty`` is the L2 penalty on the video biases.
    """
    mean = ratings.agg(avg("rating")).first()[0]
    deviation = (col("rating") - (mean or 0.0)).alias("deviation")
    centred = ratings.select(model_key("user"), model_key("video"), deviation)
    join_users = prepare_lookup_join(centred, ["user"])
    join_videos = prepare_lookup_join(centred, ["video"])
    solve_users = _RidgeSolver("user", rank, BIAS_PENALTY).best_terms
    solve_videos = _RidgeSolver("video", rank, video_penalty).best_terms

    initial_factors = [F.hash("user", lit(i)) / 2.0**31 for i in range(rank)]
    videos = solve_videos(
        centred.withColumn("terms", array(lit(0.0), *initial_factors))
    )
    for _ in range(sweeps - 1):
        videos = solve_videos(join_users(solve_users(join_videos(videos))))
    videos = materialize_iterations(videos, centred)
    users = materialize_iterations(
        solve_users(lookup_join(centred, videos, ["video"])), centred
    )
    return RatingModel(mean, rank, users, videos)


class _RidgeSolver:
    """Solves one ridge regression per key using column expressions.

    Column ``a<i>_<j>`` is entry ``j`` of normal equation ``i``; the last entry is the right-hand
    side. The penalties make the system positive definite, so elimination needs no pivoting.
    """

    def __init__(self, key: str, rank: int, bias_penalty: float):
        self._key = key
        size = rank + 1
        inputs = [
            "1D",
            *(f"terms[{i}]" for i in range(1, size)),
            "(deviation - terms[0])",
        ]
        penalties = [bias_penalty] + rank * [FACTOR_PENALTY]
        self._sums = [
            # A fixed operand order lets Spark compute each pair of symmetric entries only once.
            expr(
                f"sum({inputs[min(i, j)]} * {inputs[max(i, j)]}) + {penalties[i] * (i == j)}D"
            ).alias(f"a{i}_{j}")
            for i, j in product(range(size), range(size + 1))
        ]
        self._eliminations = [
            {
                f"a{i}_{j}": expr(
                    f"a{i}_{j} - a{i}_{pivot} * a{pivot}_{j} / a{pivot}_{pivot}"
                )
                for i, j in product(range(size), range(pivot + 1, size + 1))
                if i != pivot
            }
            for pivot in range(size)
        ]
        self._solution = array(*(expr(f"a{i}_{size} / a{i}_{i}") for i in range(size)))

    def best_terms(self, ratings: DataFrame) -> DataFrame:
        """Solve for each key's ``terms``, given ratings joined to the other side's ``terms``."""
        equations = ratings.groupBy(self._key).agg(*self._sums)
        for elimination in self._eliminations:
            equations = equations.withColumns(elimination)
        return equations.select(self._key, self._solution.alias("terms"))
