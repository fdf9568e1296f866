"""Approximate aggregations using mergeable sketches of bounded size."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
    struct,
)

from tallyhouse.functions.nulls import all_not_null
from tallyhouse.functions.numbers import floor_div
from tallyhouse.functions.times import date_of, month_start, week_start

# HyperLogLog with 2**14 registers: at most 16 KB, with a standard error of about 0.8%.
REGISTER_BITS = 14

# Frequent-item sketches are merged in two levels, so that no task receives one from every task.
SKETCHES_PER_MERGE = 1024


def distinct_sketch(value_col: str) -> Column:
    """Aggregate a column into a HyperLogLog sketch of its distinct values."""
    return hll_sketch_agg(value_col, REGISTER_BITS)


def daily_sketches(events: DataFrame, value_col: str, time: str) -> DataFrame:
    """Return one ``sketch`` of the distinct values per ``day``."""
    by_day = events.where(all_not_null(value_col, time)).groupBy(
        date_of(time).alias("day")
    )
    return by_day.agg(distinct_sketch(value_col).alias("sketch"))


def distinct_by_period(sketches: DataFrame) -> DataFrame:
    """Merge :func:`daily_sketches` into an ``estimate`` per ``grain`` and ``period_start``.

    The grains are 'day', 'week', 'month' and 'all'; the last starts on the first day with data.
    """
    period_starts = {
        "day": col("day"),
        "week": week_start("day"),
        "month": month_start("day"),
        "all": lit(None).cast("date"),
    }
    periods = [
        struct(lit(grain).alias("grain"), start.alias("_start"))
        for grain, start in period_starts.items()
    ]
    return (
        sketches.select("day", "sketch", inline(array(*periods)))
        .groupBy("grain", "_start")
        .agg(
            coalesce("_start", F.min("day")).alias("period_start"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("estimate"),
        )
        .drop("_start")
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float, max_error: float
) -> DataFrame:
    """Find the values that make up at least ``min_share`` of a column's non-null rows, in one scan.

    Returns ``column_name``, ``key_value``, ``approx_rows`` and the column's exact ``n_total``.
    There are no false negatives, no value below ``min_share - max_error`` is reported, and the
    error in ``approx_rows`` is less than ``max_error * n_total``. The columns must share a type.
    """
    if not 0 < max_error < min_share:
        raise ValueError("max_error must be positive and smaller than min_share")
    # A sketch that tracks n items has an error below 3 / n, here half of max_error. The threshold
    # is the midpoint of the tolerance interval, so the error cannot cross either bound.
    max_items = math.ceil(6 / max_error)
    threshold = min_share - max_error / 2
    merged_sketch = call_function(
        "approx_top_k_combine", col("_sketch"), lit(max_items)
    )
    return (
        df.unpivot([], list(columns), "column_name", "_value")
        .where(all_not_null("_value"))
        .withColumn("_merger", floor_div(spark_partition_id(), SKETCHES_PER_MERGE))
        .groupBy("column_name", "_merger")
        .agg(
            call_function("approx_top_k_accumulate", "_value", lit(max_items)).alias(
                "_sketch"
            ),
            count("*").alias("n_total"),
        )
        .groupBy("column_name")
        .agg(merged_sketch.alias("_sketch"), F.sum("n_total").alias("n_total"))
        .select(
            "*",
            inline(call_function("approx_top_k_estimate", "_sketch", lit(max_items))),
        )
        .where(col("count") >= threshold * col("n_total"))
        .select(
            "column_name",
            col("item").alias("key_value"),
            col("count").alias("approx_rows"),
            "n_total",
        )
    )
