"""Resampling irregular observations into regular time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    hour,
    lag,
    lead,
    least,
    lit,
    make_dt_interval,
    max_by,
    min_by,
    sequence,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.functions.nulls import all_not_null
from tallyhouse.functions.numbers import safe_divide
from tallyhouse.functions.times import (
    WEEK,
    date_of,
    epoch_micros,
    to_micros,
    start_of_day,
    week_start,
)
from tallyhouse.operators.sequences import Lead, Sequences
from tallyhouse.sources.scratch import materialize


def resample_daily(
    observations: DataFrame, keys: Sequence[str], order: tuple[str, str], value_col: str
) -> DataFrame:
    """Resample each key to one row per ``date``, from its first non-null value to its last.

    ``order`` names a time column and an id that breaks ties. The value is the latest on or before
    the date, ``n_observations`` counts that date's observations, and ``days_stale`` is the value's
    age. Gaps are forward-filled from daily closing values, so a key never has more rows than days.
    """
    daily_closes = (
        observations.where(all_not_null(order[0], value_col))
        .groupBy(*keys, date_of(order[0]).alias("_day"))
        .agg(
            F.count("*").alias("_count"),
            max_by(value_col, struct(*order)).alias(value_col),
        )
    )
    next_day = lead("_day").over(Window.partitionBy(*keys).orderBy("_day"))
    return (
        daily_closes.withColumn(
            "_gap", coalesce(datediff(next_day, "_day") - 1, lit(0))
        )
        .withColumn("days_stale", explode(sequence(lit(0), "_gap")))
        .select(
            *keys,
            date_add("_day", "days_stale").alias("date"),
            when(col("days_stale") == 0, col("_count"))
            .otherwise(0)
            .alias("n_observations"),
            value_col,
            "days_stale",
        )
    )


def weekly_bars(
    observations: DataFrame, keys: Sequence[str], order: tuple[str, str], value_col: str
) -> DataFrame:
    """Aggregate each key's non-null values into one OHLC bar per ``week_start`` with data.

    A bar has ``open``, ``high``, ``low``, ``close``, ``n_observations`` and ``mean``. The mean is
    time-weighted, with each value in effect until the next one. It includes the value carried
    forward from an earlier week and excludes the time before the key's first value.
    """
    time_col = order[0]
    week_start_micros = epoch_micros(start_of_day("week_start"))
    valid_until = least(epoch_micros("_next_time"), week_start_micros + to_micros(WEEK))
    bars = (
        Sequences.of(observations.where(all_not_null(time_col, value_col)), keys, order)
        .add(_next_time=Lead(col(time_col)))
        .rows.withColumn("week_start", week_start(time_col))
        .withColumn("_held", valid_until - epoch_micros(time_col))
        .groupBy(*keys, "week_start")
        .agg(
            min_by(value_col, struct(*order)).alias("open"),
            F.max(value_col).alias("high"),
            F.min(value_col).alias("low"),
            max_by(value_col, struct(*order)).alias("close"),
            F.count("*").alias("n_observations"),
            F.sum(col(value_col) * col("_held")).alias("_area"),
            F.sum("_held").alias("_held"),
        )
    )
    previous_close = lag("close").over(Window.partitionBy(*keys).orderBy("week_start"))
    weighted_sum = col("_area") + previous_close * (to_micros(WEEK) - col("_held"))
    mean = coalesce(
        safe_divide(weighted_sum, lit(to_micros(WEEK))),
        safe_divide(col("_area"), col("_held")),
    )
    return bars.withColumn("mean", mean).drop("_area", "_held")


def hourly_deviations(
    events: DataFrame, series_col: str, time_col: str, baseline_days: int
) -> DataFrame:
    """Score each hour's event count against the same hour of the previous ``baseline_days`` days.

    Returns ``hour_start``, ``n_events``, ``baseline`` (the mean of the earlier counts) and
    ``z_score`` (null if they are all equal) per non-null ``series_col`` value and hour, including
    hours with no events. Covers the date range of ``events``, except the first ``baseline_days``.
    """
    hourly_counts = materialize(
        events.where(all_not_null(time_col))
        .groupBy(
            series_col, date_of(time_col).alias("_day"), hour(time_col).alias("_hour")
        )
        .agg(F.count("*").alias("n_events")),
        "hourly-counts",
    )
    date_range = hourly_counts.agg(sequence(F.min("_day"), F.max("_day"))).scalar()
    grid = (
        hourly_counts.where(all_not_null(series_col))
        .select(series_col)
        .distinct()
        .withColumn("_hour", explode(sequence(lit(0), lit(23))))
        .withColumn("_days", date_range)
        .select(series_col, "_hour", explode("_days").alias("_day"))
        .join(hourly_counts, [series_col, "_day", "_hour"], "left")
        .withColumn("n_events", zeroifnull("n_events"))
    )

    # Integer sums keep zero variance and zero deviation from the mean free of rounding error.
    window = (
        Window.partitionBy(series_col, "_hour")
        .orderBy("_day")
        .rowsBetween(-baseline_days, -1)
    )
    n = baseline_days
    count = col("n_events")
    total = F.sum("n_events").over(window)
    variance_numerator = n * F.sum(_square(count)).over(window) - _square(total)
    stddev = sqrt(safe_divide(variance_numerator, lit(n * (n - 1))))
    return (
        grid.select(
            series_col,
            (start_of_day("_day") + make_dt_interval(hours="_hour")).alias(
                "hour_start"
            ),
            count,
            (total / n).alias("baseline"),
            safe_divide((n * count - total) / n, stddev).alias("z_score"),
            F.count("*").over(window).alias("_days_before"),
        )
        .where(col("_days_before") == n)
        .drop("_days_before")
    )


def _square(count: Column) -> Column:
    as_decimal = count.cast("decimal(18,0)")
    return as_decimal * as_decimal
