"""Item co-occurrence within baskets, such as movies on a playlist or actors in a cast.

The input has distinct ``(item, basket)`` rows. A self-join is quadratic in basket size, so a
single huge basket makes it too expensive. This module gets exact results without a full self-join:

* An item's *anchors* are its top few large baskets by size. Two items are never paired through a
  basket that is an anchor of both.
* A *profile* is a prefix of an item's anchor list. Items with the same profile have the same
  neighbors through it, so a huge basket is scanned once per profile instead of once per item.
  Exactly one profile ends with the largest basket, and at most two with the second largest.
* Explicit pairs are generated only for the rest: small baskets, at a bounded cost per row, and
  large baskets beyond an item's anchor limit.

For example, take a million items in basket A, half of which are also in basket B. This gives two
profiles, [A] and [A, B], with a million and half a million members. A self-join has 10**12 rows.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_position,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from voltreel.operators.joins import lookup_join
from voltreel.operators.keyed import max_per_key, top_k_per_key
from voltreel.operators.sizing import shuffle_partitions
from voltreel.storage.scratch import materialize, release_materialized

MAX_SMALL_BASKET_SIZE = 256
MAX_ANCHORS = 8

# Basket IDs count down from here to avoid colliding with item and profile IDs.
_FIRST_BASKET_ID = -(2**62)


class CooccurrenceGraph(NamedTuple):
    """A graph of items that share baskets. Each item counts as its own neighbor.

    Items are encoded as non-negative, order-preserving IDs, which are much cheaper to shuffle
    than strings. Baskets and profiles have negative IDs.
    """

    names: DataFrame
    """``(name, item)``: maps each original item value to its ID."""
    small_contents: DataFrame
    """``(item, basket)`` for the small baskets."""
    pairs: DataFrame
    """``(item, other, anchors_shared, is_small)`` with ``item <= other``, one row per shared
    basket that is not an anchor of both."""
    profiles: DataFrame
    """``(item, profile)``, one row per anchor of the item."""
    profile_members: DataFrame
    """``(profile, other, anchors_shared)`` for the items anchored in a profile's last basket."""

    def named(self, materialized_df: DataFrame, *columns: str) -> DataFrame:
        """Decode the item IDs in ``columns`` of a materialized DataFrame back to names."""
        df = materialized_df
        for column in columns:
            joined = lookup_join(
                df, self.names.toDF("name", column), [column], origin=materialized_df
            )
            df = joined.withColumn(column, col("name")).select(df.columns)
        return df


def build_cooccurrence_graph(
    contents: DataFrame,
    max_small_basket_size: int = MAX_SMALL_BASKET_SIZE,
    max_anchors: int = MAX_ANCHORS,
) -> CooccurrenceGraph:
    """Build the graph from ``(item, basket)`` rows. The two limits affect only performance."""
    names, encoded = _encode_ids(contents, max_small_basket_size)
    memberships = _with_anchors(encoded, max_anchors)
    release_materialized(encoded)
    anchored = memberships.filter(col("depth") > 0)
    unanchored = memberships.filter(col("depth") == 0)
    # Deduplicate pairs: the join emits two unanchored members twice, but a mixed pair only once.
    is_canonical_pair = (col("item") <= col("other")) | (col("other_depth") > 0)
    pairs = (
        _join_basket_members(unanchored, memberships, max_small_basket_size)
        .filter(is_canonical_pair)
        .select(
            least("item", "other").alias("item"),
            greatest("item", "other").alias("other"),
            "anchors_shared",
            col("size").isNull().alias("is_small"),
        )
    )
    small_contents = memberships.filter(col("size").isNull()).select("item", "basket")
    return CooccurrenceGraph(
        names, small_contents, pairs, *_build_profiles(anchored, max_small_basket_size)
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Add the reversed pair for each row where ``item`` and ``other`` differ."""
    swapped = struct(col("other").alias("item"), col("item").alias("other"))
    directions = array(struct("item", "other"), swapped)
    num_directions = when(col("item") == col("other"), 1).otherwise(2)
    return pairs.select(
        inline(F.slice(directions, 1, num_directions)),
        *pairs.drop("item", "other").columns,
    )


def top_k_neighbors(graph: CooccurrenceGraph, k: int) -> DataFrame:
    """Return each item's top ``k`` neighbors by shared baskets: ``(item, other, shared, place)``.

    Ties are broken by ascending ``other``. A neighbor with no explicit pair shares only anchors,
    so it can reach the top ``k`` only if it also ranks at the top of one of the item's profiles.
    """
    order_by = [desc("shared"), "other"]
    is_not_self = col("item") != col("other")
    shared_counts = (
        graph.pairs.filter(is_not_self)
        .groupBy("item", "other")
        .agg((count("*") + F.max("anchors_shared")).alias("shared"))
    )
    top_pairs = top_k_per_key(symmetrize_pairs(shared_counts), ["item"], order_by, k)

    members = graph.profile_members.withColumnRenamed("anchors_shared", "shared")
    # Keep k + 1 members, because the item itself may be one of them.
    top_members = (
        top_k_per_key(members, ["profile"], order_by, k + 1)
        .groupBy("profile")
        .agg(collect_list(struct("other", "shared")).alias("leaders"))
    )
    profile_candidates = lookup_join(
        graph.profiles, materialize(top_members), ["profile"]
    )
    candidates = top_pairs.drop("place").unionByName(
        profile_candidates.select("item", inline("leaders"))
    )
    shared_counts = max_per_key(candidates.filter(is_not_self), ["item", "other"])
    return graph.named(
        materialize(top_k_per_key(shared_counts, ["item"], order_by, k)),
        "item",
        "other",
    )


def _encode_ids(
    contents: DataFrame, max_small_basket_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the name lookup table and ID-encoded ``contents``, with ``size`` for large baskets."""
    source = materialize(contents.selectExpr("item AS name", "basket AS label"))
    row_id = monotonically_increasing_id()
    names = materialize(
        source.select("name").distinct().orderBy("name").withColumn("item", row_id)
    )
    size = when(count("*") > max_small_basket_size, count("*")).alias("size")
    basket_sizes = source.groupBy("label").agg(size)
    baskets = materialize(basket_sizes.withColumn("basket", _FIRST_BASKET_ID - row_id))
    joined = lookup_join(
        lookup_join(source, names, ["name"]), baskets, ["label"], origin=source
    )
    encoded = materialize(joined.select("item", "basket", "size"))
    release_materialized(source, baskets)
    return names, encoded


def _with_anchors(memberships: DataFrame, max_anchors: int) -> DataFrame:
    """Add the item's ``anchors`` and ``depth``, the basket's 1-based index in them (0 if absent)."""
    anchors = (
        top_k_per_key(
            memberships.dropna(subset="size"),
            ["item"],
            [desc("size"), "basket"],
            max_anchors,
        )
        .groupBy("item")
        .agg(
            sort_array(collect_list(struct("place", "basket")))["basket"].alias(
                "anchors"
            )
        )
    )
    depth = coalesce(array_position("anchors", col("basket")), lit(0)).cast("int")
    return materialize(
        lookup_join(memberships, materialize(anchors), ["item"], "left").select(
            "item", "basket", "size", "anchors", depth.alias("depth")
        )
    )


def _build_profiles(anchored: DataFrame, tile_size: int) -> tuple[DataFrame, DataFrame]:
    """Build ``profiles`` and ``profile_members``, joining each profile to its last basket once."""
    prefixes = anchored.withColumn("anchors", F.slice("anchors", 1, col("depth")))
    distinct_profiles = materialize(
        prefixes.select("basket", "size", "anchors")
        .distinct()
        .withColumn("item", -1 - monotonically_increasing_id())
    )
    profile_ids = distinct_profiles.select("anchors", col("item").alias("profile"))
    profiles = lookup_join(
        prefixes.select("item", "anchors"), profile_ids, ["anchors"]
    ).drop("anchors")
    members = _join_basket_members(
        distinct_profiles, anchored, tile_size
    ).withColumnRenamed("item", "profile")
    return materialize(profiles), members.select("profile", "other", "anchors_shared")


def _join_basket_members(
    df: DataFrame, members: DataFrame, tile_size: int
) -> DataFrame:
    """Join each row to its basket's members, salting large baskets into tiles to limit skew."""
    num_tiles = coalesce(ceil(col("size") / tile_size), lit(1))
    tiled_members = members.select(
        "basket",
        pmod(xxhash64("item"), num_tiles).alias("tile"),
        col("item").alias("other"),
        col("anchors").alias("other_anchors"),
        col("depth").alias("other_depth"),
    )
    return (
        df.withColumn("tile", explode(sequence(lit(0), num_tiles - 1)))
        .repartition(shuffle_partitions(df), "basket", "tile")
        .join(tiled_members, ["basket", "tile"])
        .withColumn("anchors_shared", _intersection_size("anchors", "other_anchors"))
    )


def _intersection_size(left_col: str, right_col: str) -> Column:
    both_not_null = col(left_col).isNotNull() & col(right_col).isNotNull()
    return when(both_not_null, F.size(array_intersect(left_col, right_col))).otherwise(
        0
    )
