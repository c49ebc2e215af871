"""Jobs on the co-star graph, where an edge links two actors who appear in the same video."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from voltreel.operators.baskets import build_cooccurrence_graph
from voltreel.operators.centrality import page_rank
from voltreel.operators.components import connected_components
from voltreel.operators.distances import shortest_path_lengths
from voltreel.operators.joins import lookup_join
from voltreel.plans.actors import FEATURED_ACTOR
from voltreel.sources.tables import read_table
from voltreel.storage.scratch import materialize


def costar_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group actors into connected components, each labelled with the name that sorts first."""
    members = materialize(connected_components(_read_cast_baskets(spark, data_dir)))
    components = members.groupBy("component").agg(
        F.min("item").alias("group_actor"), count("*").alias("group_size")
    )
    return lookup_join(members, materialize(components), ["component"]).select(
        col("item").alias("actor"), "group_actor", "group_size"
    )


def actor_separation(
    spark: SparkSession, data_dir: str, *, actor: str = FEATURED_ACTOR
) -> DataFrame:
    """Compute degrees of separation from ``actor`` to every actor; null if unreachable."""
    casts = _read_cast_baskets(spark, data_dir)
    all_actors = casts.select("item", lit(None).cast("int").alias("hops"))
    return (
        all_actors.unionByName(shortest_path_lengths(casts, actor))
        .groupBy(col("item").alias("actor"))
        .agg(F.min("hops").alias("hops"))
    )


def actor_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each actor's PageRank centrality to within 1%."""
    costar_graph = build_cooccurrence_graph(
        _read_cast_baskets(spark, data_dir).distinct()
    )
    return page_rank(costar_graph).toDF("actor", "costar_count", "score")


def _read_cast_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, "videos_by_actor")
    return df.select(col("actor").alias("item"), col("video_id").alias("basket"))
