"""Range joins and aggregations over time periods.

A period is a half-open interval ``[start, end)``. It is open-ended if its end is null, and empty if
its end is at or before its start.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    sequence,
    stack,
    when,
)

from tallyhouse.functions.nulls import all_not_null
from tallyhouse.functions.times import epoch_micros
from tallyhouse.operators.sequences import RunningSum, Sequences
from tallyhouse.operators.skew import lookup_join, planning_sample_rate, planning_sample


@dataclass(frozen=True)
class _TimeRange:
    """A time range, in epoch microseconds, that covers most points in a dataset."""

    first: int
    last: int

    @classmethod
    def of(cls, points: DataFrame, time_col: str) -> Self:
        """Estimate the range from percentiles to exclude outlier timestamps."""
        bounds = points.agg(
            percentile_approx(epoch_micros(time_col), [0.005, 0.995])
        ).first()[0]
        # With no points to estimate from, fall back to a range that covers years 1 to 9999.
        return cls(*(bounds or (-(2**58), 2**58)))

    def offset(self, time_col: str) -> Column:
        """Return a timestamp's offset from the start, clamped to the range. Null maps to the end."""
        clamped = greatest(
            least(epoch_micros(time_col), lit(self.last)), lit(self.first)
        )
        return clamped - self.first


def join_periods(
    points: DataFrame,
    periods: DataFrame,
    keys: Sequence[str],
    time_col: str,
    bound_cols: tuple[str, str],
    point_id_cols: Sequence[str] = (),
) -> DataFrame:
    """Join each point to every period with the same key that contains its timestamp.

    Joining on the key alone would compare each point with all periods for that key. This checks
    only the candidates from :func:`join_nearby_periods`.
    """
    start, end = bound_cols
    in_period = (col(start) <= col(time_col)) & (
        col(end).isNull() | (col(time_col) < col(end))
    )
    return join_nearby_periods(
        points, periods, keys, time_col, bound_cols, point_id_cols
    ).where(in_period)


def join_nearby_periods(
    points: DataFrame,
    periods: DataFrame,
    keys: Sequence[str],
    time_col: str,
    bound_cols: tuple[str, str],
    point_id_cols: Sequence[str] = (),
) -> DataFrame:
    """Join each point to same-key periods that contain it or are within half their length of it.

    This is a binned range join. Periods are grouped into length classes, each with bins four times
    as wide as the previous class. A period is replicated to the three to nine bins it overlaps, and
    a point probes one bin per class present for its key. Long periods therefore do not reduce the
    join's selectivity for short ones.
    """
    start, end = bound_cols
    points = points.where(all_not_null(*keys, time_col))
    periods = periods.where(all_not_null(*keys) & _is_not_empty(start, end))
    span = _TimeRange.of(
        planning_sample(
            points, planning_sample_rate(points.sparkSession), point_id_cols
        ),
        time_col,
    )

    def get_bin(offset: Column) -> Column:
        return call_function("shiftright", offset, col("_class"))

    start_offset = col("_first")
    end_offset = col("_last")
    width_bits = 2 * floor(
        log(4.0, greatest((end_offset - start_offset) / 2, lit(1)))
    ).cast("int")
    classified = periods.withColumns(
        {"_first": span.offset(start), "_last": span.offset(end)}
    )
    classified = classified.withColumn("_class", width_bits)
    classes_by_key = classified.groupBy(*keys).agg(
        collect_set("_class").alias("_classes")
    )
    probes = lookup_join(points, classes_by_key, keys, row_id=point_id_cols).withColumn(
        "_class", explode("_classes")
    )
    pairs = lookup_join(
        probes.withColumn("_bin", get_bin(span.offset(time_col))),
        classified.withColumn(
            "_bin", explode(sequence(get_bin(start_offset), get_bin(end_offset)))
        ),
        [*keys, "_class", "_bin"],
        row_id=point_id_cols,
    )
    return pairs.drop("_first", "_last", "_classes", "_class", "_bin")


def merge_periods(
    periods: DataFrame, keys: Sequence[str], bound_cols: tuple[str, str]
) -> DataFrame:
    """Merge overlapping or adjacent periods for each key.

    Returns the keys, ``period_no`` (starting at 1), ``bound_cols`` and ``n_merged``. A sweep line
    avoids a self-join: a running sum over starts and ends finds the gaps where no period is open.
    """
    start, end = bound_cols
    timestamp = col("_time")
    delta = col("_change")
    n_open = col("_n_open")
    boundaries = stack(lit(2), start, lit(1), end, lit(-1)).alias("_time", "_change")
    boundary_events = (
        periods.where(_is_not_empty(start, end))
        .select(*keys, boundaries)
        .where(all_not_null("_time"))
        .groupBy(*keys, timestamp)
        .agg(F.sum(delta).alias("_change"), count_if(delta > 0).alias("_n_started"))
    )
    return (
        Sequences.of(boundary_events, keys, ["_time"])
        .add(_n_open=RunningSum(delta))
        .add(period_no=RunningSum((n_open == delta).cast("int")))
        .rows.groupBy(*keys, "period_no")
        .agg(
            F.min(timestamp).alias(start),
            F.max(when(n_open == 0, timestamp)).alias(end),
            F.sum("_n_started").alias("n_merged"),
        )
    )


def period_totals(
    points: DataFrame,
    periods: DataFrame,
    keys: Sequence[str],
    time_col: str,
    bound_cols: tuple[str, str],
    period_id_col: str,
    measures: Mapping[str, Column],
) -> DataFrame:
    """Return each period's id and the sum of each measure over its same-key points, or 0 if none.

    Each total is the difference between the prefix sums at the period's end and start, so the cost
    scales with the number of points plus periods, regardless of overlap. Use integer or decimal
    measures to keep that subtraction exact. If ``keys`` is empty, all points are considered.
    """
    start, end = bound_cols
    point_totals = (
        points.where(all_not_null(*keys, time_col))
        .groupBy(*keys, col(time_col).alias("_time"))
        .agg(*[F.sum(measure).alias(name) for name, measure in measures.items()])
        .withColumns({"_never": lit(False), "_is_point": lit(True)})
    )
    effective_end = when(_is_not_empty(start, end), col(end)).otherwise(col(start))
    boundaries = stack(lit(2), lit(False), start, lit(True), effective_end)
    boundary_events = periods.select(
        *keys, period_id_col, boundaries.alias("_is_end", "_time")
    ).withColumns({"_never": col("_time").isNull(), "_is_point": lit(False)})

    timeline = point_totals.unionByName(boundary_events, allowMissingColumns=True)
    # Boundaries sort before points with the same timestamp, and open ends sort last.
    order_cols = ["_never", "_time", "_is_point", period_id_col, "_is_end"]
    prefix_sums = (
        Sequences.of(timeline, keys, order_cols)
        .add(**{name: RunningSum(col(name)) for name in measures})
        .rows.where(~col("_is_point"))
    )
    return prefix_sums.groupBy(period_id_col).agg(
        *[_prefix_sum_difference(name).alias(name) for name in measures]
    )


def _prefix_sum_difference(name: str) -> Column:
    signed = when(col("_is_end"), col(name)).otherwise(-col(name))
    return coalesce(F.sum(signed), lit(0))


def _is_not_empty(start: str, end: str) -> Column:
    return all_not_null(start) & (col(end).isNull() | (col(end) > col(start)))
