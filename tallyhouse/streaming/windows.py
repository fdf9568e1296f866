"""Tumbling, sliding and session window aggregations on a stream's watermarked ``event_time``."""

import re
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, session_window, struct
from pyspark.sql.types import StructType

from tallyhouse.sources.folders import list_names
from tallyhouse.sources.tables import AppendTable, empty_table
from tallyhouse.streaming.events import CLOCK_OFFSET, from_stream_time, interval_text
from tallyhouse.streaming.sinks import (
    StreamJob,
    get_batch_load_name,
    get_checkpoint_folder,
    foreach_batch_once,
    upsert_into_table,
)

# Merges events into sessions within each partition before the shuffle, avoiding hot-key skew.
_LOCAL_SESSION_MERGE_SETTING = (
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
)


def aggregate_windows(
    events_df: DataFrame,
    folder: str,
    aggregates: Sequence[Column],
    size: timedelta,
    slide: timedelta | None = None,
    keys: Sequence[str] = (),
) -> StreamJob:
    """Maintain a table of aggregates per ``window_start``, keys and exclusive ``window_end``.

    Windows overlap if ``slide`` is shorter than ``size``. A window's row is inserted on its first
    event and updated until the watermark passes the window, at which point its state is evicted.
    """
    slide = slide or size
    window = F.window(
        "event_time", *map(interval_text, (size, slide, CLOCK_OFFSET % slide))
    )
    aggregated_df = events_df.groupBy(window, *keys).agg(
        struct(*aggregates).alias("_totals")
    )
    output_df = aggregated_df.select(
        from_stream_time("window.start").alias("window_start"),
        *keys,
        from_stream_time("window.end").alias("window_end"),
        "_totals.*",
    )
    return upsert_into_table(output_df, ["window_start", *keys], folder)


def aggregate_sessions(
    events_df: DataFrame, folder: str, key: str, gap: timedelta, **conditions: Column
) -> StreamJob:
    """Sessionize events by key and write each session once, after the watermark closes it.

    Inactivity longer than ``gap`` ends a session, and a late event may merge two sessions. Each row
    contains the key, ``start_ts``, ``end_ts`` and a count of matching events per named condition.

    The job's result also includes open sessions. These are read from the checkpoint rather than
    force-closed, so the stream can still extend them. Open and closed sessions are both read as of
    the last committed batch, so a session that is being closed never appears twice.
    """
    checkpoint = get_checkpoint_folder(events_df.sparkSession, folder)
    if re.search(r"[\s%?#]", checkpoint):
        raise ValueError(
            f"Spark cannot read state from a path that needs escaping: {checkpoint}"
        )
    counts = [count_if(condition).alias(name) for name, condition in conditions.items()]
    sessions_df = (
        events_df.groupBy(key, session_window("event_time", interval_text(gap)))
        .agg(
            F.min("event_ts").alias("start_ts"),
            F.max("event_ts").alias("end_ts"),
            *counts,
        )
        .drop("session_window")
    )
    table = AppendTable(events_df.sparkSession, f"{folder}/table", sessions_df.schema)

    def read_all_sessions() -> DataFrame:
        commit_files = list_names(table.spark, f"{checkpoint}/commits")
        last_batch_id = max(
            (int(name) for name in commit_files if name.isdigit()), default=None
        )
        if last_batch_id is None:
            return empty_table(table.spark, table.schema)
        open_sessions_df = _read_open_sessions(
            table.spark, checkpoint, last_batch_id, table.schema
        )
        return table.read_as_of(get_batch_load_name(last_batch_id)).unionByName(
            open_sessions_df
        )

    writer = foreach_batch_once(sessions_df, folder, table, table.append)
    return StreamJob(
        table.spark, writer, read_all_sessions, {_LOCAL_SESSION_MERGE_SETTING: "true"}
    )


def _read_open_sessions(
    spark: SparkSession, checkpoint: str, batch_id: int, schema: StructType
) -> DataFrame:
    state_df = (
        spark.read.format("statestore").option("batchId", batch_id).load(checkpoint)
    )
    # The state value holds the key, the window, then the aggregates in order without their aliases.
    key_field, *agg_fields = schema
    window_field = state_df.schema["value"].dataType["session_window"]
    value_col = col("value").cast(
        StructType([key_field, window_field, *agg_fields]).toNullable()
    )
    return state_df.select(value_col).select("value.*").select(*schema.names)
