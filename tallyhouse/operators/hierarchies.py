"""Operators for parent-child hierarchies, where each row has at most one parent.

Both operators use pointer doubling: each iteration doubles the distance from a node to the ancestor
it points to. Depth d takes about log2(d) iterations over one row per node, without building a
closure table. A null or unknown parent marks a root, and the input may contain cycles.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    when,
)

from tallyhouse.functions.nulls import all_not_null
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.scratch import materialize_with_metrics


def find_roots(nodes: DataFrame, key_col: str, parent_col: str) -> DataFrame:
    """Return each node's key with its ``root`` and ``depth``, both null if its ancestry has a cycle."""
    state = _with_parent_pointers(nodes, key_col, parent_col).select(
        "_node",
        coalesce("_up", "_node").alias("_up"),
        all_not_null("_up").cast("bigint").alias("_steps"),
        col("_up").isNull().alias("_arrived"),
    )
    prev_resolved_count = 0
    while True:
        state, metrics = materialize_with_metrics(
            state, "ancestors", nodes=count("*"), arrived=count_if("_arrived")
        )
        # Depths are contiguous, so if an iteration resolves no new nodes, the rest lead to cycles.
        if metrics["arrived"] in (prev_resolved_count, metrics["nodes"]):
            break
        prev_resolved_count = metrics["arrived"]
        ancestors = state.toDF("_up", "_further_up", "_further_steps", "_arrived")
        unresolved = state.where(~col("_arrived")).drop("_arrived")
        updated = lookup_join(unresolved, ancestors, ["_up"], row_id=["_node"]).select(
            "_node",
            col("_further_up").alias("_up"),
            (col("_steps") + col("_further_steps")).alias("_steps"),
            "_arrived",
        )
        state = state.where("_arrived").unionByName(updated)

    return state.select(
        col("_node").alias(key_col),
        when(col("_arrived"), col("_up")).alias("root"),
        when(col("_arrived"), col("_steps")).alias("depth"),
    )


def subtree_totals(
    nodes: DataFrame, key_col: str, parent_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Return each node's key and the sum of each value column over the node and its descendants.

    Values must not be null. Each node is counted once per sum, so all nodes in a cycle get the
    same totals, covering the cycle and all of its descendants.
    """
    base = _with_parent_pointers(nodes, key_col, parent_col).select(
        "_node", "_up", *value_cols
    )
    # Invariant: after k iterations, a node's sums cover all nodes fewer than 2**k levels below it,
    # ``_up`` is exactly 2**k levels above it, and ``_deep`` flags nodes the last iteration added to.
    state = base.withColumn("_deep", lit(True))
    prev_deep_count = None
    while True:
        state, metrics = materialize_with_metrics(
            state, "subtrees", pointing=count("_up"), deep=count_if("_deep")
        )
        if metrics["pointing"] == 0:
            return state.select(col("_node").alias(key_col), *value_cols)
        # Only nodes in a cycle have descendants at every distance.
        if metrics["deep"] == prev_deep_count:
            acyclic_totals = state.where(~col("_deep")).select("_node", *value_cols)
            cyclic_totals = _cycle_totals(base, state, value_cols)
            return acyclic_totals.unionByName(cyclic_totals).withColumnRenamed(
                "_node", key_col
            )
        prev_deep_count = metrics["deep"]
        state = _jump_pointers(state, value_cols)


def _with_parent_pointers(nodes: DataFrame, key_col: str, parent_col: str) -> DataFrame:
    """Add ``_node`` and its parent pointer ``_up``, which is null if the parent is not in ``nodes``."""
    children = nodes.withColumns({"_node": col(key_col), "_parent": col(parent_col)})
    parents = nodes.select(col(key_col).alias("_parent"), col(key_col).alias("_up"))
    joined = lookup_join(
        children.where(all_not_null("_parent")), parents, ["_parent"], "left", ["_node"]
    )
    return joined.unionByName(
        children.where(isnull("_parent")), allowMissingColumns=True
    )


def _jump_pointers(state: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    active_nodes = state.where(all_not_null("_up"))
    ancestors = state.select(col("_node").alias("_up"), col("_up").alias("_further_up"))
    pointers = lookup_join(
        active_nodes.select("_node", "_up"), ancestors, ["_up"], row_id=["_node"]
    )
    contributions = active_nodes.select(
        col("_up").alias("_node"), *value_cols, lit(True).alias("_deep")
    )
    return (
        state.select("_node", *value_cols, lit(False).alias("_deep"))
        .unionByName(contributions)
        .unionByName(pointers.drop("_up"), allowMissingColumns=True)
        .groupBy("_node")
        .agg(
            F.max("_further_up").alias("_up"),
            *[F.sum(name).alias(name) for name in value_cols],
            bool_or("_deep").alias("_deep"),
        )
    )


def _cycle_totals(
    base: DataFrame, state: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    """Compute totals for nodes in cycles. All remaining pointers in ``state`` must point into a cycle."""
    cycle_nodes = base.join(state.where("_deep"), "_node", "left_semi")
    components = connected_components(cycle_nodes, "_node", "_up").withColumnRenamed(
        "node", "_node"
    )
    cycles = cycle_nodes.join(components, "_node", "left").select(
        "_node", coalesce("component", "_node").alias("_circle")
    )
    attached_nodes = base.drop("_up").join(
        state.where(all_not_null("_up")).select("_node", "_up"), "_node"
    )
    totals = (
        attached_nodes.groupBy(col("_up").alias("_node"))
        .agg(*[F.sum(name).alias(name) for name in value_cols])
        .join(cycles, "_node")
        .groupBy("_circle")
        .agg(*[F.sum(name).alias(name) for name in value_cols])
    )
    return lookup_join(cycles, totals, ["_circle"], row_id=["_node"]).select(
        "_node", *value_cols
    )
