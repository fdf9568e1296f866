"""Item recommendations based on the topics a user browses.

A *topic* is a community in the item co-view graph. All co-view pairs contribute to the topics, but
the model stores only one topic and one share per item. This allows exact top-k results without
joining each user to the whole catalogue or to all of a popular item's neighbours.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    desc,
    every,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    struct,
    when,
)

from tallyhouse.operators.communities import find_communities, build_undirected_edges
from tallyhouse.operators.ranking import top_k
from tallyhouse.operators.sequences import Lead, Lag, RunningSum, Sequences
from tallyhouse.operators.skew import lookup_join
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.scratch import materialize

TOPIC_ITERATIONS = 3
# Smoothing term added to each topic's viewer count to down-weight rarely viewed topics.
PRIOR_VIEWERS = 5
RANKS_PER_CHUNK = 10_000


def learn_topics(
    views: DataFrame, user_col: str, item_col: str, order: tuple[str, str]
) -> DataFrame:
    """Return the ``topic`` of each ``item`` that was co-viewed with another item.

    Two views form a co-view pair if at most one view separates them in a user's ``order``. Each
    view adds a fixed number of pairs, so the cost is linear even if a user has viewed every item.
    """
    coview_pairs = (
        Sequences.of(
            views.select(user_col, *order, col(item_col).alias("_item")),
            [user_col],
            order,
        )
        .add(_before=Lag(col("_item")), _after=Lead(col("_item")))
        .rows.select("_before", explode(array("_item", "_after")).alias("_later"))
    )
    members = find_communities(
        build_undirected_edges(coview_pairs, "_before", "_later"), TOPIC_ITERATIONS
    )
    return members.select(col("node").alias("item"), col("community").alias("topic"))


def recommend(
    views: DataFrame, topics: DataFrame, user_col: str, item_col: str, k: int
) -> DataFrame:
    """Return each user's top ``k`` unseen items, with their rank (``place``) and ``score``.

    An item's score is the user's view count for its topic times the item's share of that topic's
    viewers. Items from other topics are a fallback, ranked by viewer count with negative scores.
    The result is the exact top ``k`` by that score over all items in ``views``.
    """
    view_counts = views.groupBy(
        col(user_col).alias("user"), col(item_col).alias("item")
    ).count()
    with_topics = lookup_join(view_counts, topics, ["item"], "left", ["user", "item"])
    seen = materialize(
        with_topics.withColumn("chart", _ranking_groups()).drop("topic"), "seen"
    )

    viewer_counts = materialize(
        seen.groupBy("chart", "item").agg((-count("*")).alias("negated_viewers")),
        "viewers",
    )
    ranked = Sequences.of(viewer_counts, ["chart"], ["negated_viewers", "item"])
    ranked = materialize(ranked.add(rank=RunningSum(lit(1))).rows, "charts")
    candidates = lookup_join(
        _candidate_ranks(seen, viewer_counts, k),
        ranked,
        ["chart", "rank"],
        row_id=["user", "chart", "rank"],
    )
    topic_score = (
        col("n_views") * -col("negated_viewers") / (col("n_viewers") + PRIOR_VIEWERS)
    )
    score = when(isnull("chart.topic"), 1 / (col("rank") + 1) - 1).otherwise(
        topic_score
    )
    # Union in seen items with a null score so they can be filtered out without an extra shuffle.
    unseen = (
        candidates.select("user", "item", score.alias("score"))
        .unionByName(seen.select("user", "item"), allowMissingColumns=True)
        .groupBy("user", "item")
        .agg(F.max("score").alias("score"), every(isnotnull("score")).alias("is_new"))
        .where("is_new")
    )
    top_items = top_k(unseen, [desc("score"), "item"], k, ["user"])
    return top_items.select(
        col("user").alias(user_col), "place", col("item").alias(item_col), "score"
    )


def _ranking_groups() -> Column:
    """Explode an item into the global ranking group (null topic) and its topic's group."""
    groups = [struct(topic.alias("topic")) for topic in (lit(None), col("topic"))]
    return explode(array_distinct(array(*groups)))


def _candidate_ranks(seen: DataFrame, viewer_counts: DataFrame, k: int) -> DataFrame:
    """Generate ranks 1 to n_seen + k per user and ranking group, covering its top k unseen items.

    Ranks are generated in chunks across tasks to avoid skew from users who have seen most items.
    """
    group_stats = viewer_counts.groupBy("chart").agg(
        count("*").alias("n_items"), (-F.sum("negated_viewers")).alias("n_viewers")
    )
    user_stats = seen.groupBy("user", "chart").agg(
        count("*").alias("n_seen"), F.sum("count").alias("n_views")
    )
    chunk_start = col("first")
    max_rank = least(col("n_seen") + k, "n_items")
    chunk_end = least(chunk_start + RANKS_PER_CHUNK - 1, max_rank)
    return (
        lookup_join(user_stats, group_stats, ["chart"], row_id=["user", "chart"])
        .withColumn("first", explode(sequence(lit(1), max_rank, lit(RANKS_PER_CHUNK))))
        .repartition(get_shuffle_partitions(seen.sparkSession), "user", "first")
        .withColumn("rank", explode(sequence(chunk_start, chunk_end)))
    )
