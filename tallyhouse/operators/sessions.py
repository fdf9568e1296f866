"""Sessionization: grouping each key's events into sessions separated by an inactivity gap."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    date_from_unix_date,
    inline,
    lead,
    least,
    lit,
    min_by,
    struct,
    when,
)

from tallyhouse.functions.nulls import all_not_null
from tallyhouse.functions.numbers import floor_div, safe_divide
from tallyhouse.functions.times import DAY, epoch_micros, from_epoch_micros, to_micros
from tallyhouse.operators.sequences import LastNonNull, Lag, RunningSum, Sequences

# Deltas are aggregated per microsecond, which bounds the rows per interval regardless of traffic.
SWEEP_INTERVAL = timedelta(seconds=10)


def with_session_numbers(
    events: DataFrame, keys: Sequence[str], order: tuple[str, str], gap: timedelta
) -> DataFrame:
    """Add ``session_no``, starting at 1 per key and incrementing when inactivity exceeds ``gap``.

    ``order`` names a non-null time column and an id column. Duplicate events are dropped.
    """
    time_col = order[0]
    return (
        Sequences.of_distinct(events, keys, order)
        .add(_previous_time=Lag(col(time_col)))
        .add(session_no=RunningSum(_starts_session(time_col, gap).cast("int")))
        .rows.drop("_previous_time")
    )


def forward_fill_within_sessions(
    events: DataFrame,
    keys: Sequence[str],
    order: tuple[str, str],
    gap: timedelta,
    column: str,
) -> DataFrame:
    """Fill each null in ``column`` with the last non-null value in the same session, if any.

    Sessions are defined as in :func:`with_session_numbers`. Duplicate events are dropped.
    """
    time_col = order[0]
    # Wrapping in a struct lets a null at the start of a session be carried forward like any value.
    fill_value = when(
        all_not_null(column) | _starts_session(time_col, gap), struct(column)
    )
    return (
        Sequences.of_distinct(events, keys, order)
        .add(_previous_time=Lag(col(time_col)))
        .add(_latest=LastNonNull(fill_value))
        .rows.withColumn(column, col("_latest")[column])
        .drop("_previous_time", "_latest")
    )


def count_paths(
    events: DataFrame,
    keys: Sequence[str],
    order: tuple[str, str],
    gap: timedelta,
    step_col: str,
) -> DataFrame:
    """Count each path of three consecutive ``step_col`` values within a session.

    Returns ``first``, ``second`` and ``third``, the path's ``n_occurrences``, the ``n_sessions``
    that contain it, and ``next_share``: the conditional probability of ``third`` given the first
    two. Duplicate events count once.
    """
    time_col = order[0]
    is_session_start = _starts_session(time_col, gap)
    previous_step = when(~is_session_start, col("_previous_step"))
    occurrences = (
        Sequences.of_distinct(events.where(all_not_null(step_col)), keys, order)
        .add(_previous_time=Lag(col(time_col)), _previous_step=Lag(col(step_col)))
        .add(
            _session_no=RunningSum(is_session_start.cast("int")),
            _first=Lag(previous_step),
        )
        .rows.select(
            *keys,
            "_session_no",
            col("_first").alias("first"),
            previous_step.alias("second"),
            col(step_col).alias("third"),
        )
        .where(all_not_null("first", "second"))
    )
    paths = occurrences.groupBy("first", "second", "third").agg(
        count("*").alias("n_occurrences"),
        count_distinct(*keys, "_session_no").alias("n_sessions"),
    )
    prefix_total = F.sum("n_occurrences").over(Window.partitionBy("first", "second"))
    return paths.withColumn(
        "next_share", safe_divide(col("n_occurrences"), prefix_total)
    )


def _starts_session(time_col: str, gap: timedelta) -> Column:
    return coalesce(col(time_col) - col("_previous_time") > lit(gap), lit(True))


def daily_peak_concurrency(
    events: DataFrame, keys: Sequence[str], time_col: str, timeout: timedelta
) -> DataFrame:
    """Compute the daily peak of active keys; an event keeps its key active for ``timeout``.

    Returns one row per ``activity_date`` with an event: the maximum number of concurrently active
    keys (``peak_open``) and the date's first timestamp with that number (``peak_ts``).

    To avoid a running count over a whole day's rows, each short interval is reduced to its net
    change and local peak, and the intervals are then combined per day.
    """
    if not timedelta(0) < timeout <= DAY:
        raise ValueError(
            f"The timeout must be positive and at most a day, not {timeout}"
        )
    deltas = _concurrency_deltas(
        events.where(all_not_null(*keys, time_col)), keys, time_col, to_micros(timeout)
    )

    interval_window = Window.partitionBy("_stretch").orderBy("_at")
    intervals = (
        deltas.withColumn("_stretch", floor_div(col("_at"), to_micros(SWEEP_INTERVAL)))
        .withColumn("_level", F.sum("_change").over(interval_window))
        .groupBy("_stretch")
        .agg(F.sum("_change").alias("_change"), *_peak_aggregates())
        .withColumn("_day", floor_div(col("_at"), to_micros(DAY)))
    )
    offset = F.sum("_change").over(Window.partitionBy("_day").orderBy("_at")) - col(
        "_change"
    )
    daily_peaks = (
        intervals.withColumn("_level", col("_level") + offset)
        .groupBy("_day")
        .agg(*_peak_aggregates())
    )
    return daily_peaks.where("_has_event").select(
        date_from_unix_date(col("_day").cast("int")).alias("activity_date"),
        col("_level").alias("peak_open"),
        from_epoch_micros("_at").alias("peak_ts"),
    )


def _peak_aggregates() -> list[Column]:
    return [
        F.max("_level").alias("_level"),
        min_by("_at", struct(-col("_level"), "_at")).alias("_at"),
        bool_or("_has_event").alias("_has_event"),
    ]


def _concurrency_deltas(
    events: DataFrame, keys: Sequence[str], time_col: str, timeout_micros: int
) -> DataFrame:
    """Return the net ``_change`` in active keys per timestamp ``_at``, counting each day from 0."""
    # A time bucket is no longer than the timeout, so a key stays active between its events. Only
    # a bucket's first and last event matter, and a key has a bounded number of buckets per day.
    ts = col("_at")
    buckets = (
        events.select(*keys, epoch_micros(time_col).alias("_at"))
        .groupBy(
            *keys,
            floor_div(ts, to_micros(DAY)).alias("_day"),
            floor_div(ts, timeout_micros),
        )
        .agg(F.min(ts).alias("_opens"), (F.max(ts) + timeout_micros).alias("_closes"))
    )
    start = col("_opens")
    end = col("_closes")
    day_end = (col("_day") + 1) * to_micros(DAY)
    next_start = lead(start).over(Window.partitionBy(*keys).orderBy(start))
    spans = buckets.withColumn("_closes", least(end, next_start))

    def make_delta(timestamp: Column, delta: int, has_event: bool = False) -> Column:
        return struct(
            timestamp.alias("_at"),
            lit(delta).alias("_change"),
            lit(has_event).alias("_has_event"),
        )

    deltas = array(
        make_delta(start, 1, has_event=True),
        make_delta(when(end > day_end, day_end), 1),
        make_delta(when(end != day_end, end), -1),
    )
    return (
        spans.select(inline(deltas))
        .where(all_not_null("_at"))
        .groupBy("_at")
        .agg(
            F.sum("_change").alias("_change"), bool_or("_has_event").alias("_has_event")
        )
    )
