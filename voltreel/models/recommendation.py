"""Top-k unrated videos per user from latent factors, without scoring every user-video pair.

A user's search depth (``reach``) is their rated count plus ``k``, so their top ``reach`` videos
always include ``k`` unrated ones. A bounding box over user factors gives each video a lower and an
upper score bound. A video whose upper bound is below the ``reach``-th highest lower bound is pruned
for all users in the box. Spark applies this to whole classes of users, then tasks apply it to ever
smaller boxes until few candidates remain. There is no other pruning, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from voltreel.models.factorization import RatingModel, model_key
from voltreel.operators.joins import lookup_join
from voltreel.operators.keyed import top_k_per_key
from voltreel.storage.scratch import materialize
from voltreel.storage.shipping import ship_package

# Approximate per-task limit on both the number of videos and the users' total search depth.
TASK_ROWS = 1_000_000
# A bounding box with at most this many user-video pairs is not split further.
_SCORING_BATCH_SIZE = 4_096
_SCORE_SCHEMA = "user_id string, video_id string, score double, bias double"


def recommend(
    model: RatingModel,
    rated: DataFrame,
    videos: DataFrame,
    k: int,
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Return ``k`` rows per user of ``user_id``, ``place``, ``prediction`` and ``videos`` columns.

    ``rated`` holds the distinct ``(user_id, video_id)`` pairs to exclude, and defines the set of
    users. Ties in prediction are broken by ascending video id.
    """
    ship_package(rated.sparkSession)
    depths = rated.groupBy("user_id").agg((count("*") + k).alias("reach"))
    # Bucket users by search depth so that a few heavy raters do not deepen everyone's search.
    bucketed = depths.withColumn("class", floor(log(16.0, "reach")))
    users = materialize(_join_model_terms(bucketed, model.users, "user", model.rank))
    catalogue = _join_model_terms(
        videos.select("video_id"), model.videos, "video", model.rank
    )
    candidates = materialize(
        _prune_candidates(materialize(catalogue), users, model.rank)
    )

    block_counts = materialize(
        users.select("class", "reach", lit(0).alias("videos"))
        .union(candidates.select("class", lit(0), lit(1)))
        .groupBy("class")
        .agg(
            ceil(F.sum("reach") / task_rows).alias("user_parts"),
            ceil(F.sum("videos") / task_rows).alias("video_parts"),
        )
    )
    scored = (
        _group_by_block_pair(users, block_counts, "user", "video")
        .cogroup(_group_by_block_pair(candidates, block_counts, "video", "user"))
        .applyInArrow(_score_block_pair, _SCORE_SCHEMA)
        .join(rated, ["user_id", "video_id"], "anti")
    )
    top_k = materialize(
        top_k_per_key(scored, ["user_id"], [desc("score"), "video_id"], k)
    )
    prediction = lit(model.mean) + col("bias") + col("score")
    return lookup_join(top_k, videos, ["video_id"]).select(
        "user_id", "place", prediction.alias("prediction"), *videos.columns
    )


def _join_model_terms(
    df: DataFrame, model_terms: DataFrame, side: str, rank: int
) -> DataFrame:
    """Add the model's ``terms``, defaulting to zeros for unseen ids."""
    terms = coalesce("terms", array_repeat(lit(0.0), rank + 1)).alias("terms")
    joined = df.select("*", model_key(side)).join(model_terms, side, "left")
    return joined.select(*df.columns, terms)


def _prune_candidates(catalogue: DataFrame, users: DataFrame, rank: int) -> DataFrame:
    """Return the videos left after pruning for each user ``class`` (at most 16 classes).

    The cutoff comes from a histogram of the lower bounds, which avoids sorting the catalogue.
    """
    terms = [col("terms")[i] for i in range(rank + 1)]
    boxes = users.groupBy("class").agg(
        F.max("reach").alias("reach"),
        array(*map(F.min, terms)).alias("low"),
        array(*map(F.max, terms)).alias("high"),
    )
    lower = upper = terms[0]
    for i in range(1, rank + 1):
        products = col("low")[i] * terms[i], col("high")[i] * terms[i]
        lower = lower + least(*products)
        upper = upper + greatest(*products)
    all_boxes = boxes.agg(collect_list(struct(*boxes.columns))).scalar()
    with_boxes = catalogue.withColumn("boxes", all_boxes).select(
        *catalogue.columns, inline("boxes")
    )

    running_count = F.sum("count").over(
        Window.partitionBy("class").orderBy(desc("band"))
    )
    cutoffs = (
        with_boxes.groupBy("class", "reach", floor(lower * 100).alias("band"))
        .count()
        .withColumn("better", running_count - col("count"))
        .filter(col("better") < col("reach"))
        .groupBy("class")
        .agg(F.min("band").alias("cut"))
    )
    candidates = with_boxes.join(broadcast(cutoffs), "class").filter(
        floor(upper * 100) >= col("cut")
    )
    return candidates.select("class", *catalogue.columns)


def _group_by_block_pair(
    df: DataFrame, block_counts: DataFrame, side: str, other: str
) -> GroupedData:
    """Hash rows into blocks, replicate them for each ``other`` block and group by block pair."""
    block_id = pmod(xxhash64(f"{side}_id"), col(f"{side}_parts")).alias(f"{side}_part")
    other_block_id = explode(sequence(lit(0), col(f"{other}_parts") - 1)).alias(
        f"{other}_part"
    )
    replicated = lookup_join(df, block_counts, ["class"]).select(
        *df.columns, block_id, other_block_id
    )
    return replicated.groupBy("class", "user_part", "video_part")


def _score_block_pair(users: pa.Table, videos: pa.Table) -> pa.Table:
    if not users or not videos:
        return pa.table({})
    videos = videos.sort_by("video_id")
    user_terms, video_terms = (
        table["terms"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
        for table in (users, videos)
    )
    results = _branch_and_bound(user_terms, users["reach"].to_numpy(), video_terms)
    user_idx, video_idx, scores = map(np.concatenate, zip(*results))
    ids = {
        "user_id": users["user_id"].take(user_idx),
        "video_id": videos["video_id"].take(video_idx),
    }
    return pa.table({**ids, "score": scores, "bias": user_terms[user_idx, 0]})


def _branch_and_bound(
    users: np.ndarray, depths: np.ndarray, videos: np.ndarray
) -> Iterator:
    """Yield user index, video index and score arrays for the top ``depths[u]`` videos of user u.

    ``users`` and ``videos`` are matrices of terms. Scores exclude the user bias, and ties are
    broken by ascending video index.
    """
    stack = [(np.arange(len(users)), np.arange(len(videos)))]
    while stack:
        user_idx, video_idx = stack.pop()
        user_terms = users[user_idx]
        depth = depths[user_idx].max()
        # Bounds and scores are summed in the same order, so rounding cannot invalidate the bounds.
        lower = upper = videos[video_idx, 0]
        for factor in range(1, users.shape[1]):
            products = np.outer(
                [user_terms[:, factor].min(), user_terms[:, factor].max()],
                videos[video_idx, factor],
            )
            lower = lower + products.min(axis=0)
            upper = upper + products.max(axis=0)
        if depth < len(video_idx):
            cutoff_idx = np.argsort(-lower, kind="stable")[depth - 1]
            video_idx = video_idx[
                (upper > lower[cutoff_idx])
                | (upper == lower[cutoff_idx]) & (video_idx <= video_idx[cutoff_idx])
            ]

        if len(user_idx) > 1 and len(user_idx) * len(video_idx) > _SCORING_BATCH_SIZE:
            split_dim = np.append(0, np.ptp(user_terms[:, 1:], axis=0)).argmax()
            halves = np.array_split(user_idx[np.argsort(user_terms[:, split_dim])], 2)
            stack += [(half, video_idx) for half in halves]
            continue
        scores = np.tile(videos[video_idx, 0], (len(user_idx), 1))
        for factor in range(1, users.shape[1]):
            scores += np.outer(user_terms[:, factor], videos[video_idx, factor])
        rows, ranks = np.nonzero(np.arange(len(video_idx)) < depths[user_idx, None])
        columns = np.argsort(-scores, axis=1, kind="stable")[rows, ranks]
        yield user_idx[rows], video_idx[columns], scores[rows, columns]
