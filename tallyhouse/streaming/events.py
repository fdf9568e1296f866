"""Deduplicate the activity stream, and optionally filter it to on-time events.

First deliveries must arrive in ``received_ts`` order. Duplicates are identical and may arrive at
any later time: they are dropped because they either match the state or are behind the watermark.
Pass the ``columns`` a job needs besides the event ID and timestamps; by default all are kept.
"""

from collections.abc import Iterable, Iterator, Sequence
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.functions.times import from_instant, to_instant
from tallyhouse.sources.catalog import MAX_CLOCK_LEAD

ARRIVAL_ORDER = ("received_ts", "event_id")
MAX_LATENESS = timedelta(hours=2)

# Spark also drops rows exactly at the watermark, which has millisecond precision.
_WATERMARK_MARGIN = timedelta(seconds=1)
# Spark's initial watermark is the Unix epoch, which is also what an unset clock reports.
# Watermarked columns are shifted forward by this offset so every date from year 1 falls after it.
CLOCK_OFFSET = timedelta(days=720_000)


def interval_text(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark's watermark and window functions."""
    return f"{duration // timedelta(microseconds=1)} microseconds"


def to_stream_time(time_col: str) -> Column:
    """Shift a timestamp by ``CLOCK_OFFSET`` and convert it to an instant for watermarking."""
    return to_instant(col(time_col) + lit(CLOCK_OFFSET))


def from_stream_time(stream_time_col: str) -> Column:
    """Invert :func:`to_stream_time`."""
    return from_instant(stream_time_col) - lit(CLOCK_OFFSET)


def drop_local_duplicates(events_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop nearby duplicates within each partition, without a shuffle or streaming state.

    Spark's deduplication has no map-side step, so a burst of duplicates of one event would all be
    shuffled to the same task. This reduces them to roughly one per input partition.
    Spark cannot prune columns across this step, so ``columns``, if given, are selected up front.
    """
    events_df = events_df.select(*ARRIVAL_ORDER, *columns) if columns else events_df

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        previous_ids = np.zeros(0, np.int64)
        for batch in batches:
            ids, indices = np.unique(batch["event_id"].to_numpy(), return_index=True)
            indices = indices[~np.isin(ids, previous_ids, assume_unique=True)]
            previous_ids = ids
            yield batch if len(indices) == len(batch) else batch.take(indices)

    return events_df.mapInArrow(deduplicate_batches, events_df.schema)


def deduplicate_events(events_df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate events regardless of lateness. Only the latest arrivals are kept in state."""
    return (
        drop_local_duplicates(events_df, columns)
        .withColumn("_received", to_stream_time("received_ts"))
        .withWatermark("_received", interval_text(_WATERMARK_MARGIN))
        .dropDuplicates(["event_id", "_received"])
        .drop("_received")
    )


def deduplicate_on_time_events(events_df: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated on-time events, with their watermarked stream time as ``event_time``.

    An event is on time if it occurred at most ``MAX_LATENESS`` before it was received, and at most
    ``MAX_CLOCK_LEAD`` after. This check depends only on the row. The watermark delay is long enough
    that no on-time event is dropped, so results do not depend on micro-batch boundaries.
    """
    lateness = col("received_ts") - col("event_ts")
    watermark_delay = MAX_LATENESS + MAX_CLOCK_LEAD + _WATERMARK_MARGIN
    on_time_df = events_df.where(
        lateness.between(lit(-MAX_CLOCK_LEAD), lit(MAX_LATENESS))
    )
    return (
        drop_local_duplicates(on_time_df, columns and ["event_ts", *columns])
        .withColumn("event_time", to_stream_time("event_ts"))
        .withWatermark("event_time", interval_text(watermark_delay))
        .dropDuplicates(["event_id", "event_time"])
    )


ON_TIME_EVENTS_SQL = """
    SELECT DISTINCT * FROM activity_log
    WHERE event_ts BETWEEN received_ts - INTERVAL 2 HOUR AND received_ts + INTERVAL 5 MINUTE
"""
