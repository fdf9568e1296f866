"""Community detection by modularity-maximizing label propagation.

Based on Barber and Clark, "Detecting network communities by propagating labels under constraints"
(2009). In each iteration, a node joins the community with the highest modularity gain: its edge
weight to that community minus the weight expected in a random graph. This penalty prevents a hub's
community from absorbing the whole graph. An iteration takes one join and two aggregations over the
edges, and never collects adjacency lists.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, stack, struct, when, xxhash64

from tallyhouse.operators.skew import is_broadcastable, lookup_join
from tallyhouse.sources.scratch import materialize, materialize_with_metrics

# About one in N nodes skips each update, so that neighbours cannot swap labels indefinitely.
SKIP_UPDATE_MODULUS = 5


def build_undirected_edges(pairs: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return edges (``node``, ``other``) in both directions, with the pair's row count as ``weight``."""
    both_directions = stack(lit(2), src_col, dst_col, dst_col, src_col).alias(
        "node", "other"
    )
    edges = (
        pairs.where(col(src_col) != col(dst_col))
        .select(both_directions)
        .groupBy("node", "other")
    )
    return materialize(edges.agg(count("*").alias("weight")), "links")


def find_communities(edges: DataFrame, n_iterations: int) -> DataFrame:
    """Return each ``node`` of an undirected graph with its weighted ``degree`` and ``community``.

    A community's label is a node id, not necessarily one of its members. The result is deterministic.
    """
    degrees = edges.groupBy("node").agg(F.sum("weight").alias("degree"))
    labels, metrics = materialize_with_metrics(
        degrees.withColumn("community", col("node")),
        "communities",
        weight=F.sum("degree"),
    )
    for iteration in range(n_iterations if metrics["weight"] else 0):
        labels = materialize(
            _update_communities(labels, edges, metrics["weight"], iteration),
            "communities",
        )
    return labels


def _update_communities(
    labels: DataFrame, edges: DataFrame, total_weight: int, iteration: int
) -> DataFrame:
    volumes = labels.groupBy("community").sum("degree").toDF("option", "volume")
    neighbour_labels = labels.select(
        col("node").alias("other"), col("community").alias("option")
    )
    # Zero-weight self-loops keep each node's current community among its candidates.
    self_loops = labels.select(
        "node", col("node").alias("other"), lit(0).alias("weight")
    )
    labelled_edges = lookup_join(
        edges.unionByName(self_loops), neighbour_labels, ["other"], like=edges
    )
    label_weights = labelled_edges.groupBy("node", "option").agg(
        F.sum("weight").alias("pull")
    )
    if not is_broadcastable(labels):
        # Materialize because the next two joins scan this for hot keys.
        label_weights = materialize(label_weights, "pulls")
    candidates = lookup_join(
        label_weights, volumes, ["option"], row_id=["node", "option"]
    )
    candidates = lookup_join(
        candidates, labels, ["node"], row_id=["node", "option"], like=label_weights
    )

    degree = col("degree")
    candidate_label = col("option")
    current_label = col("community")
    volume_without_node = col("volume") - when(
        candidate_label == current_label, degree
    ).otherwise(0)
    gain = col("pull") - degree * (volume_without_node / total_weight)
    best = F.max(struct(gain.alias("gain"), candidate_label, "volume"))
    if iteration == 0:
        # Communities start as singletons. Only move towards a higher degree, breaking ties by label.
        should_update = (best.volume > degree) | (best.volume == degree) & (
            best.option > current_label
        )
    else:
        # A string literal is not inlined by codegen, so all iterations can reuse the generated code.
        should_update = xxhash64(lit(str(iteration)), "node") % SKIP_UPDATE_MODULUS != 0
    new_label = (
        when(should_update, best.option).otherwise(current_label).alias("chosen")
    )
    updated = candidates.groupBy("node", degree, current_label).agg(new_label)
    return updated.select("node", degree, col("chosen").alias("community"))
