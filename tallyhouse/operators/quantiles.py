"""Exact quantiles of groups that are too large for one task.

Spark's ``percentile`` holds all of a group's distinct values in one task's memory. This module uses
two passes instead. The first uses a sketch with bounded error to find a narrow bracket around each
quantile. The second counts the rows between the brackets and sorts only the values inside them.

Null keys form their own group. Null values are ignored, so an all-null group has no quantile.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    greatest,
    isnull,
    percentile_approx,
    struct,
    when,
)

from tallyhouse.functions.nulls import all_not_null
from tallyhouse.operators.sequences import RunningSum, Sequences
from tallyhouse.operators.skew import HotKeys, is_broadcastable
from tallyhouse.sources.scratch import materialize

# The sketch's relative rank error is at most 1 / ACCURACY; the bracket adds a safety margin.
ACCURACY = 1000
BRACKET_MARGIN = 3 / ACCURACY


def exact_quantile(
    df: DataFrame, keys: Sequence[str], value_col: str, q: float
) -> DataFrame:
    """Return the interpolated ``quantile`` of ``value_col`` per key; ``q=0.5`` is the median."""
    ranked = _rank_near_quantiles(df, keys, value_col, [q])
    return _interpolate_quantile(ranked, value_col, q).select("_group.*", "quantile")


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return nearest-rank percentiles per key, with one column for each entry in ``percentiles``."""
    ranked = _rank_near_quantiles(
        df, keys, value_col, [percent / 100 for percent in percentiles.values()]
    )
    agg_exprs = [
        F.min(
            when(col("_up_to") * 100 >= col("_total") * percent, col(value_col))
        ).alias(name)
        for name, percent in percentiles.items()
    ]
    return ranked.groupBy("_group").agg(*agg_exprs).select("_group.*", *percentiles)


def summarize_with_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    distinct: str,
    **aggregates: Column,
) -> DataFrame:
    """Return ``aggregates``, the ``median`` of ``value_col`` and ``n_distinct`` for each key.

    The aggregates are computed in the median's first pass, and the exact distinct count of the
    ``distinct`` column in its second, so neither needs an extra scan. The median is null for groups
    with no non-null values.
    """
    grouped = df.withColumn("_group", struct(*keys))
    summary = _compute_brackets(grouped, value_col, [0.5], **aggregates)
    group_cols = ["_group", "_total"]
    counts = materialize(
        _coarsen_values(
            grouped.select("_group", value_col, distinct), summary, value_col, 1
        )
        .groupingSets(
            [[*group_cols, value_col], [*group_cols, distinct]],
            *group_cols,
            value_col,
            distinct,
        )
        .count()
        .groupBy(*group_cols, value_col)
        .agg(F.sum("count").alias("count"), count(distinct).alias("n_distinct")),
        "bracketed-values",
    )
    medians = _interpolate_quantile(
        _with_cumulative_counts(counts, value_col), value_col, 0.5
    )
    return (
        summary.join(
            counts.where(isnull(value_col)).select("_group", "n_distinct"), "_group"
        )
        .join(medians, "_group", "left")
        .select("_group.*", *aggregates, col("quantile").alias("median"), "n_distinct")
    )


def _rank_near_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Sequence[float]
) -> DataFrame:
    """Return values near the quantiles with their ``count``, cumulative ``_up_to`` and group ``_total``."""
    if not all(0 <= q <= 1 for q in quantiles):
        raise ValueError(f"Quantiles lie between 0 and 1, not at {quantiles}")
    values = df.where(all_not_null(value_col)).select(
        struct(*keys).alias("_group"), value_col
    )
    coarse = _coarsen_values(
        values,
        _compute_brackets(values, value_col, sorted(quantiles)),
        value_col,
        len(quantiles),
    )
    counts = materialize(
        coarse.groupBy("_group", "_total", value_col).count(), "bracketed-values"
    )
    return _with_cumulative_counts(counts, value_col)


def _compute_brackets(
    df: DataFrame, value_col: str, quantiles: Sequence[float], **aggregates: Column
) -> DataFrame:
    """Materialize each group's ``_total`` and the lower and upper ``_bounds`` of each quantile.

    Small groups get null bounds because the margin would cover too few rows.
    """
    margins = (-BRACKET_MARGIN, BRACKET_MARGIN)
    ranks = [min(max(q + margin, 0.0), 1.0) for q in quantiles for margin in margins]
    bounds = when(
        count(value_col) >= 2 * ACCURACY, percentile_approx(value_col, ranks, ACCURACY)
    )
    columns = {
        "_n_rows": count("*"),
        "_total": count(value_col),
        "_bounds": bounds,
        **aggregates,
    }
    agg_exprs = [column.alias(name) for name, column in columns.items()]
    return materialize(df.groupBy("_group").agg(*agg_exprs), "brackets")


def _coarsen_values(
    df: DataFrame, brackets: DataFrame, value_col: str, n_brackets: int
) -> DataFrame:
    """Round values outside the brackets up to the next lower bound, preserving the target quantiles.

    A value above all of its group's brackets becomes null.
    """
    brackets = brackets.select("_group", "_n_rows", "_total", "_bounds")
    hot_keys = HotKeys(["_group"])
    if not is_broadcastable(brackets):
        hot_keys = HotKeys.by_size(brackets, col("_n_rows"), ["_group"])
    value, bounds = col(value_col), col("_bounds")
    coarsened = when(bounds.isNull(), value)
    for lower_index in range(0, 2 * n_brackets, 2):
        coarsened = coarsened.when(
            value <= bounds[lower_index + 1], greatest(value, bounds[lower_index])
        )
    return hot_keys.join(df, brackets).withColumn(value_col, coarsened)


def _with_cumulative_counts(counts: DataFrame, value_col: str) -> DataFrame:
    ordered = Sequences.of(
        counts.where(all_not_null(value_col)), ["_group"], [value_col]
    )
    return ordered.add(_up_to=RunningSum(col("count"))).rows


def _interpolate_quantile(ranked: DataFrame, value_col: str, q: float) -> DataFrame:
    # The quantile's zero-based rank in the sorted group may fall between two rows.
    rank = (col("_total") - 1) * float(q)
    cum_count = col("_up_to")
    neighbours = ranked.where(
        (cum_count > floor(rank)) & (cum_count - col("count") <= ceil(rank))
    )
    lower = F.min(value_col)
    upper = F.max(value_col)
    fraction = F.max(rank % 1)
    interpolated = when(lower == upper, lower).otherwise(
        lower * (1 - fraction) + upper * fraction
    )
    return neighbours.groupBy("_group").agg(
        interpolated.cast("double").alias("quantile")
    )
