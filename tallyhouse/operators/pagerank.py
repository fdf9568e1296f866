"""Weighted PageRank with a guaranteed per-node error bound."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    stack,
    struct,
    when,
)

from tallyhouse.functions.nulls import all_not_null
from tallyhouse.operators.skew import HotKeys
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.scratch import cached, materialize_with_metrics

# Number of propagation steps between lineage truncations.
STEPS_PER_ROUND = 6
# Target number of edges per task, to avoid over-partitioning small graphs.
EDGES_PER_TASK = 100_000


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute PageRank from edges with ``source``, ``target`` and non-negative ``weight``.

    With probability ``damping``, a random walk follows an outgoing edge chosen in proportion to its
    weight. Otherwise, and at dangling nodes, it teleports to a random node. Returns ``node``,
    ``out_weight`` and ``score``: the stationary probability, scaled to a mean of 1 and accurate to a
    relative ``tolerance``. A zero-weight edge only adds its endpoints to the graph.

    Up to scale, the scores solve ``x = 1 + damping * P @ x`` for the transition matrix P. If a step
    changes no entry by more than r, then every entry is within a factor of 1 ± r of that solution.
    This convergence criterion holds for any graph, so no iteration limit is needed.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            "The damping must lie in [0, 1) and the tolerance must be positive"
        )
    links, metrics = materialize_with_metrics(
        _with_self_loops(edges.where(all_not_null("source", "target"))),
        "links",
        n_nodes=count_if(col("source") == col("target")),
        n_links=count("*"),
        weight=F.sum("weight"),
    )
    hot_keys = HotKeys.find(links, ["source"], ["source", "target"])
    # Weighted in-degree is a much better initial estimate than uniform scores, especially for hubs.
    score_per_weight = (
        damping / (1 - damping) * metrics["n_nodes"] / float(metrics["weight"] or 1)
    )
    state = _weighted_degrees(links).withColumn(
        "score", 1 + col("in_weight") * score_per_weight
    )

    # Shuffle and sort the edges once. Lost partitions are recomputed from the materialized table.
    n_partitions = min(
        get_shuffle_partitions(edges.sparkSession),
        metrics["n_links"] // EDGES_PER_TASK + 1,
    )
    partitioned = hot_keys.scatter(links).repartition(
        n_partitions, *hot_keys.join_columns
    )
    with cached(partitioned.sortWithinPartitions(*hot_keys.join_columns)) as links:
        if metrics["n_nodes"]:
            state = _iterate_until_converged(
                state, links, hot_keys, metrics["n_nodes"], damping, tolerance
            )
    return state.select(col("source").alias("node"), "out_weight", "score")


def _iterate_until_converged(
    state: DataFrame,
    edges: DataFrame,
    hot_keys: HotKeys,
    n_nodes: int,
    damping: float,
    tolerance: float,
) -> DataFrame:
    while True:
        state, metrics = materialize_with_metrics(
            _propagate_scores(state, edges, hot_keys, damping),
            "scores",
            change=F.max(F.abs(col("score") - col("previous"))),
            total=F.sum("score"),
            passed_on=F.sum(when(col("out_weight") > 0, col("score")).otherwise(0.0)),
        )
        # Use a tighter threshold because normalizing adds the total's error to each score's error.
        if metrics["change"] <= tolerance / (2 + tolerance):
            return state.withColumn(
                "score", col("score") * (n_nodes / metrics["total"])
            )
        # At the fixed point, the score mass leaving the graph per step equals the mass entering it.
        # Rescaling to enforce this removes the slowest-decaying error component.
        outflow = metrics["total"] - damping * metrics["passed_on"]
        state = state.withColumn("score", col("score") * (n_nodes / outflow))


def _with_self_loops(edges: DataFrame) -> DataFrame:
    """Merge parallel edges and add a zero-weight self-loop to each node that has no self-loop.

    The self-loop carries a node's own columns through a propagation step, avoiding a second join.
    """
    self_loops = [
        struct(
            col(endpoint).alias("source"),
            col(endpoint).alias("target"),
            lit(0).alias("weight"),
        )
        for endpoint in ("source", "target")
    ]
    all_edges = edges.select(
        inline(array(struct("source", "target", "weight"), *self_loops))
    )
    return all_edges.groupBy("source", "target").agg(F.sum("weight").alias("weight"))


def _weighted_degrees(edges: DataFrame) -> DataFrame:
    endpoints = stack(
        lit(2), "source", "weight", lit(None), "target", lit(None), "weight"
    )
    return (
        edges.select(endpoints.alias("source", "out_weight", "in_weight"))
        .groupBy("source")
        .agg(
            F.sum("out_weight").alias("out_weight"),
            F.sum("in_weight").alias("in_weight"),
        )
    )


def _propagate_scores(
    state: DataFrame, edges: DataFrame, hot_keys: HotKeys, damping: float
) -> DataFrame:
    """Run ``STEPS_PER_ROUND`` propagation steps, keeping the second-to-last scores in ``previous``."""
    is_self_loop = col("source") == col("target")
    contribution = when(
        col("weight") > 0, col("score") * col("weight") / col("out_weight")
    )
    agg_exprs = [
        F.max(when(is_self_loop, col("out_weight"))).alias("out_weight"),
        F.max(when(is_self_loop, col("score"))).alias("previous"),
        (1 + damping * F.sum(contribution.otherwise(0.0))).alias("score"),
    ]
    for _ in range(STEPS_PER_ROUND):
        joined = edges.join(hot_keys.replicate(state), hot_keys.join_columns)
        state = joined.groupBy(col("target").alias("source")).agg(*agg_exprs)
    return state
