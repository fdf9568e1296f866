"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (2020). In each
iteration, every node is labelled with the node that has the smallest hash among itself and its
neighbours, and nodes with the same label are merged. This removes a constant fraction of the nodes
regardless of topology, so even a long chain needs only O(log n) iterations, each on a smaller graph.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    stack,
    when,
    xxhash64,
)

from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.scratch import materialize, materialize_with_metrics


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return ``node`` and ``component`` for every node that has an edge to another node.

    Edge direction is ignored. ``component`` is the id of one of the component's nodes; the choice
    is arbitrary but deterministic.
    """
    label_history = []
    remaining = edges.select(col(src_col).alias("a"), col(dst_col).alias("b"))
    for seed in count():
        remaining, metrics = materialize_with_metrics(
            _normalize_edges(remaining), "edges", n=F.count("*")
        )
        if metrics["n"] == 0:
            break
        labels = materialize(_choose_representatives(remaining, seed), "names")
        label_history.append(labels)
        remaining = _relabel_edges(remaining, labels)

    # A label is final if no later iteration changed it. Propagate final labels back to the input nodes.
    components = remaining.select(col("a").alias("node"), col("b").alias("component"))
    for labels in reversed(label_history):
        final_labels = components.withColumnRenamed("node", "name")
        components = lookup_join(
            labels, final_labels, ["name"], "left", ["node"]
        ).select("node", coalesce("component", "name").alias("component"))
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = [least("a", "b").alias("a"), greatest("a", "b").alias("b")]
    return edges.where(col("a") != col("b")).select(*endpoints).distinct()


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the minimum-hash node of a neighbourhood it belongs to.

    Following one extra hop from a node's local minimum merges more nodes per iteration. A leaf always
    uses its only neighbour's local minimum, so a star contracts in one iteration instead of halving.
    """

    def hash_node(node: Column | str) -> Column:
        # A string seed is not inlined by codegen, so all iterations can reuse the generated code.
        return xxhash64(lit(str(seed)), node)

    node = col("node")
    min_neighbour = min_by("neighbour", hash_node("neighbour"))
    local_min = when(
        hash_node(min_neighbour) < hash_node(node), min_neighbour
    ).otherwise(node)
    nodes = (
        edges.select(stack(lit(2), "a", "b", "b", "a").alias("node", "neighbour"))
        .groupBy("node")
        .agg(
            local_min.alias("name"),
            when(F.count("*") == 1, min_neighbour).otherwise(local_min).alias("via"),
        )
    )
    representatives = nodes.select(node.alias("via"), "name")
    return lookup_join(
        nodes.drop("name"), representatives, ["via"], row_id=["node"]
    ).drop("via")


def _relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    relabelled = edges
    for endpoint in ("a", "b"):
        lookup = labels.toDF(endpoint, f"new_{endpoint}")
        relabelled = lookup_join(
            relabelled, lookup, [endpoint], row_id=["a", "b"], like=edges
        )
    return relabelled.select(col("new_a").alias("a"), col("new_b").alias("b"))
