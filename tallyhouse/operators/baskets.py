"""Item co-occurrence counts for market basket analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
)

from tallyhouse.functions.nulls import all_not_null
from tallyhouse.functions.numbers import floor_div
from tallyhouse.operators.sequences import RunningSum, Sequences
from tallyhouse.operators.skew import lookup_join
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.scratch import materialize, materialize_with_metrics

BLOCK_SIZE = 256


def count_co_occurrences(
    df: DataFrame, basket_col: str, item_col: str, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return every pair ``item_a < item_b`` that shares a basket, with counts and lift.

    ``n_both`` counts the baskets containing both items, and ``n_a`` and ``n_b`` those containing
    each item. ``lift`` is the ratio of observed co-occurrences to those expected under independence.

    A basket of n items produces all n(n-1)/2 pairs, with no pruning. To spread large baskets across
    tasks, each basket is split into sorted blocks of at most ``block_size`` items, and each pair of
    blocks is exploded independently. Support counts are attached to the items beforehand, so the
    pairs need only one aggregation and no join.
    """
    items = materialize(
        df.where(all_not_null(basket_col, item_col))
        .select(basket_col, item_col)
        .distinct(),
        "items",
    )
    support = items.groupBy(item_col).agg(count("*").alias("_support"))
    items_with_support = lookup_join(
        items, support, [item_col], row_id=[basket_col, item_col]
    )
    blocks, metrics = materialize_with_metrics(
        Sequences.of(items_with_support, [basket_col], [item_col], like=items)
        .add(_place=RunningSum(lit(1)))
        .rows.groupBy(
            basket_col, floor_div(col("_place") - 1, block_size).alias("_block")
        )
        .agg(sort_array(collect_list(struct(item_col, "_support"))).alias("_items")),
        "basket-blocks",
        n_baskets=count_if(col("_block") == 0),
        n_blocks=count("*"),
    )
    pairs = _pairs_within_blocks(blocks)
    if metrics["n_blocks"] > metrics["n_baskets"]:
        pairs = pairs.unionByName(_pairs_across_blocks(blocks, basket_col))
    item_a, item_b = col("item_a"), col("item_b")
    lift = col("n_both") / col("n_a") * metrics["n_baskets"] / col("n_b")
    return (
        pairs.select(
            item_a[item_col], item_b[item_col], item_a["_support"], item_b["_support"]
        )
        .toDF("item_a", "item_b", "n_a", "n_b")
        .groupBy("item_a", "item_b", "n_a", "n_b")
        .agg(count("*").alias("n_both"))
        .select("item_a", "item_b", "n_both", "n_a", "n_b", lift.alias("lift"))
    )


def _pairs_within_blocks(blocks: DataFrame) -> DataFrame:
    exploded = blocks.select("_items", posexplode("_items").alias("_index", "item_a"))
    later_items = F.slice("_items", col("_index") + 2, array_size("_items"))
    return exploded.select("item_a", explode(later_items).alias("item_b"))


def _pairs_across_blocks(blocks: DataFrame, basket_col: str) -> DataFrame:
    later_blocks = blocks.where(col("_block") > 0).select(
        basket_col,
        col("_block").alias("_later_block"),
        col("_items").alias("_later_items"),
        explode(sequence(lit(0), col("_block") - 1)).alias("_block"),
    )
    # The data is small until exploded, so set an explicit partition count to prevent AQE coalescing.
    n_partitions = get_shuffle_partitions(blocks.sparkSession)
    return (
        blocks.join(later_blocks, [basket_col, "_block"])
        .repartition(n_partitions, basket_col, "_block", "_later_block")
        .select(explode("_items").alias("item_a"), "_later_items")
        .select("item_a", explode("_later_items").alias("item_b"))
    )
