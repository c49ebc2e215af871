"""PageRank on the item co-occurrence graph."""

from __future__ import annotations

import logging
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, greatest, lit, when

from voltreel.operators.baskets import CooccurrenceGraph, symmetrize_pairs
from voltreel.operators.iteration import materialize_iterations
from voltreel.operators.joins import prepare_lookup_join
from voltreel.storage.scratch import materialize, release_materialized

# Iterations chained in one Spark job before truncating lineage and checking convergence.
ITERATIONS_PER_JOB = 8
MAX_JOBS = 50

_STATE_COLUMNS = ["scale", "score", "previous", "boost"]
_log = logging.getLogger(__name__)


def page_rank(
    graph: CooccurrenceGraph, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Return ``(item, degree, score)``, with scores within relative ``tolerance`` of the solution to

        score = 1 - damping + damping * sum(score / degree over the item's neighbors)

    The graph is undirected, which allows Chebyshev acceleration (Golub and Varga). This takes
    about a third as many iterations as the unaccelerated method.
    """
    aggregator = _NeighborAggregator(graph)
    state = _start(aggregator, damping)
    update_exprs = _next_state(damping)
    num_iterations = ITERATIONS_PER_JOB
    for _ in range(MAX_JOBS):
        previous_state = state
        for _ in range(num_iterations):
            state = aggregator.spread(state).select(update_exprs)
        state = materialize_iterations(state, aggregator.edges)
        release_materialized(previous_state)
        error = _error_bound(state, damping)
        _log.info(
            "after %d more steps the relative error is at most %.2g",
            num_iterations,
            error,
        )
        if error <= tolerance:
            scores = state.select("item", "degree", col("plain").alias("score"))
            return graph.named(scores, "item")
        remaining_iterations = math.log(error / tolerance) / math.acosh(1 / damping)
        num_iterations = min(math.ceil(remaining_iterations) + 1, ITERATIONS_PER_JOB)
    raise ArithmeticError(
        f"a tolerance of {tolerance} is beyond floating-point precision here"
    )


def _start(aggregator: _NeighborAggregator, damping: float) -> DataFrame:
    """Build the initial state, estimating scores from node degrees.

    ``scale`` is the score an item would have if all its neighbors scored 1.
    """
    degrees = materialize(aggregator.degrees())
    mean_degree = degrees.filter(col("degree") > 0).agg(avg("degree")).first()[0] or 1.0
    initial_score = 1 - damping + damping * col("degree") / mean_degree
    unit_state = degrees.withColumns(dict.fromkeys(_STATE_COLUMNS, lit(1.0)))
    columns = {
        "scale": _unaccelerated_score(damping),
        "score": initial_score,
        "previous": initial_score,
    }
    return aggregator.spread(unit_state).withColumns(columns).drop("total")


def _next_state(damping: float) -> list[Column]:
    """Return the state update expressions, which extrapolate ``plain`` by the weight ``boost``."""
    base_score = _unaccelerated_score(damping)
    chebyshev_weight = col("boost")
    return [
        *map(col, ["item", "degree", "scale"]),
        base_score.alias("plain"),
        (
            chebyshev_weight * base_score + (1 - chebyshev_weight) * col("previous")
        ).alias("score"),
        col("score").alias("previous"),
        (
            4
            / (
                4
                - damping**2
                * when(chebyshev_weight == 1, 2).otherwise(chebyshev_weight)
            )
        ).alias("boost"),
    ]


def _error_bound(state: DataFrame, damping: float) -> float:
    """Return a guaranteed upper bound on the relative error of every ``plain`` score.

    The inverse of the system matrix is non-negative and maps ``(1 - damping) * scale`` to less
    than ``2 - damping`` times the solution. So if every residual is at most ``max_residual`` times
    the former, every score's error is at most ``max_residual`` times the latter.
    """
    residual = F.abs(col("plain") - col("previous"))
    max_residual = (
        state.agg(F.max(residual / ((1 - damping) * col("scale")))).first()[0] or 0.0
    )
    return max_residual * (2 - damping)


def _unaccelerated_score(damping: float) -> Column:
    """Compute the standard PageRank update from ``total``, less the item's own contribution."""
    return 1 - damping + damping * (col("total") - _rank_contribution())


def _rank_contribution() -> Column:
    """Return the rank an item contributes to each of its neighbors."""
    return col("score") / greatest("degree", lit(1))


class _NeighborAggregator:
    """Sum values over each item and its neighbors, counting each exactly once.

    Each edge points from an item to an ``address``, an aggregation key whose total is forwarded:
    from a small basket to its members, from a profile to the items that have it, and from an item
    to itself. An iteration is therefore roughly linear in the row count. Item-to-item edges are
    needed only to correct for neighbors that these totals double-count or miss.
    """

    def __init__(self, graph: CooccurrenceGraph):
        unit_weight = lit(1).cast("long")
        # A member that also shares an earlier anchor is already counted by a shorter profile.
        members = graph.profile_members.filter(col("anchors_shared") == 1)
        self.edges = materialize(
            _build_correction_edges(graph)
            .union(graph.small_contents.select("item", "basket", unit_weight))
            .union(members.select("other", "profile", unit_weight))
        )
        self_loops = graph.names.select("item", col("item").alias("address"))
        receivers = self_loops.union(graph.small_contents).union(graph.profiles)
        self._pass_on = prepare_lookup_join(materialize(receivers), ["address"])
        self._send = prepare_lookup_join(self.edges, ["item"])

        is_self_loop = col("item") == col("address")
        passthrough_cols = ["degree", *_STATE_COLUMNS]
        self._by_address = [
            F.sum(col("weight") * _rank_contribution()).alias("total"),
            *(
                F.max(when(is_self_loop, col(name))).alias(name)
                for name in passthrough_cols
            ),
        ]
        self._by_item = [
            F.sum(name).alias(name) for name in ["total", *passthrough_cols]
        ]

    def degrees(self) -> DataFrame:
        """Return ``(item, degree)``, excluding self-loops."""
        weight_aggs = [F.sum("weight").alias("weight")]
        counts = self._gather(self.edges, weight_aggs, weight_aggs)
        return counts.select("item", (col("weight") - 1).alias("degree"))

    def spread(self, state: DataFrame) -> DataFrame:
        """Add ``total``, the sum of the rank contributions of the item and its neighbors.

        An item's state columns are passed through its self-loop. The state is therefore referenced
        once per iteration, and the query plan grows linearly as iterations are chained.
        """
        return self._gather(self._send(state), self._by_address, self._by_item)

    def _gather(
        self, messages: DataFrame, address_aggs: list[Column], item_aggs: list[Column]
    ) -> DataFrame:
        totals = messages.groupBy("address").agg(*address_aggs)
        return self._pass_on(totals).groupBy("item").agg(*item_aggs)


def _build_correction_edges(graph: CooccurrenceGraph) -> DataFrame:
    """Build weighted edges that correct each neighbor's count to one, plus a self-loop per item."""
    # An item shares its anchors with itself, even if it appears in no explicit pair.
    self_pairs = graph.profiles.select("item", "item", lit(1), lit(False))
    multiplicity = count_if("is_small") + (F.max("anchors_shared") > 0).cast("int")
    grouped_pairs = graph.pairs.union(self_pairs).groupBy("item", "other")
    weights = grouped_pairs.agg((1 - multiplicity).alias("weight")).filter(
        "weight != 0 OR item = other"
    )
    return symmetrize_pairs(weights).toDF("item", "address", "weight")
