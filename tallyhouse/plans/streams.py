"""Structured Streaming jobs.

Each ``..._job`` function takes a streaming DataFrame from any source and a working directory, and
returns a job that can be started with any trigger. The ``stream_...`` function after it backfills
that job by replaying the stored table, and returns the result.
"""

from collections.abc import Callable
from dataclasses import replace
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct

from tallyhouse.functions.nulls import all_not_null
from tallyhouse.functions.numbers import sum_money
from tallyhouse.functions.times import date_of, epoch_micros
from tallyhouse.sources.catalog import (
    SESSION_GAP,
    TICK_ORDER,
    is_event_type,
    read_table,
)
from tallyhouse.sources.scratch import create_scratch_folder
from tallyhouse.streaming.events import (
    ARRIVAL_ORDER,
    ON_TIME_EVENTS_SQL,
    deduplicate_events,
    deduplicate_on_time_events,
)
from tallyhouse.streaming.joins import MAX_WATERMARK_SETTINGS, join_within
from tallyhouse.streaming.replay import replay
from tallyhouse.streaming.sinks import StreamJob, append_to_table, upsert_into_table
from tallyhouse.streaming.totals import accumulate_totals, emit_threshold_alerts
from tallyhouse.streaming.windows import aggregate_sessions, aggregate_windows

HOUR = timedelta(hours=1)
ERROR_RATE_SLIDE = timedelta(minutes=15)
VIEW_TO_PURCHASE_WINDOW = timedelta(minutes=30)
SPEND_LIMIT = Decimal("250.00")


def hourly_totals_job(events: DataFrame, folder: str) -> StreamJob:
    """Aggregate on-time event counts and amounts by type over hourly tumbling windows."""
    aggregations = [
        count("*").alias("n_events"),
        sum_money("amount").alias("amount_total"),
    ]
    on_time = deduplicate_on_time_events(events, "event_type", "amount")
    return aggregate_windows(on_time, folder, aggregations, HOUR, keys=["event_type"])


def stream_windows_tumbling(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream hourly event counts and amounts by type, dropping late events."""
    events = _read_activity_log(spark, data_dir, "event_ts", "event_type", "amount")
    return _backfill(hourly_totals_job, events, work_dir)


HOURLY_TOTALS_SQL = f"""
    SELECT date_trunc('hour', event_ts) AS window_start, event_type,
           window_start + INTERVAL 1 HOUR AS window_end, count(*) AS n_events,
           coalesce(sum(amount), 0) AS amount_total
    FROM ({ON_TIME_EVENTS_SQL}) GROUP BY ALL
"""


def error_rate_job(events: DataFrame, folder: str) -> StreamJob:
    """Compute the error rate of on-time events over one-hour windows sliding every 15 minutes."""
    n_events = count("*")
    n_errors = count_if(is_event_type("error"))
    aggregations = [
        n_events.alias("n_events"),
        n_errors.alias("n_errors"),
        (n_errors / n_events).alias("error_rate"),
    ]
    on_time = deduplicate_on_time_events(events, "event_type")
    return aggregate_windows(on_time, folder, aggregations, HOUR, ERROR_RATE_SLIDE)


def stream_windows_sliding(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the error rate over one-hour windows sliding every 15 minutes."""
    events = _read_activity_log(spark, data_dir, "event_ts", "event_type")
    return _backfill(error_rate_job, events, work_dir)


SLIDING_ERROR_RATE_SQL = f"""
    SELECT time_bucket(INTERVAL 15 MINUTE, event_ts) - to_minutes(minutes_back) AS window_start,
           window_start + INTERVAL 1 HOUR AS window_end, count(*) AS n_events,
           count(*) FILTER (event_type = 'error') AS n_errors, n_errors / n_events AS error_rate
    FROM (SELECT *, unnest([0, 15, 30, 45]) AS minutes_back FROM ({ON_TIME_EVENTS_SQL}))
    GROUP BY window_start
"""


def device_sessions_job(events: DataFrame, folder: str) -> StreamJob:
    """Sessionize on-time events by device, counting events and purchases per session."""
    on_time = deduplicate_on_time_events(
        events.where(all_not_null("device_id")), "device_id", "event_type"
    )
    count_conditions = {"n_events": lit(True), "n_purchases": is_event_type("purchase")}
    return aggregate_sessions(
        on_time, folder, "device_id", SESSION_GAP, **count_conditions
    )


def stream_sessions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream device sessions with a 30-minute inactivity gap, including open sessions."""
    events = _read_activity_log(spark, data_dir, "event_ts", "device_id", "event_type")
    return _backfill(device_sessions_job, events, work_dir)


DEVICE_SESSIONS_SQL = f"""
    WITH marked AS (
        SELECT *, event_ts > INTERVAL 30 MINUTE + lag(event_ts)
                  OVER (PARTITION BY device_id ORDER BY event_ts, event_id) AS after_pause
        FROM ({ON_TIME_EVENTS_SQL}) WHERE device_id IS NOT NULL),
    numbered AS (
        SELECT *, count(*) FILTER (after_pause)
                  OVER (PARTITION BY device_id ORDER BY event_ts, event_id) AS session_no
        FROM marked)
    SELECT device_id, min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(*) AS n_events,
           count(*) FILTER (event_type = 'purchase') AS n_purchases
    FROM numbered GROUP BY device_id, session_no
"""


def unique_events_job(events: DataFrame, folder: str) -> StreamJob:
    """Append every event to a table exactly once."""
    return append_to_table(deduplicate_events(events), folder)


def stream_dedup(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate the at-least-once event stream into a table."""
    return _backfill(unique_events_job, _read_activity_log(spark, data_dir), work_dir)


UNIQUE_EVENTS_SQL = "SELECT DISTINCT * FROM activity_log"


def viewed_purchases_job(events: DataFrame, folder: str) -> StreamJob:
    """Interval-join on-time purchases to preceding on-time views and append each matching pair."""
    join_keys = ["account_id", "product_id"]
    views, purchases = (
        deduplicate_on_time_events(
            events.where(is_event_type(name) & all_not_null(*join_keys)), *join_keys
        )
        for name in ("view", "purchase")
    )
    pairs = join_within(views, purchases, join_keys, VIEW_TO_PURCHASE_WINDOW).select(
        col("cause.event_id").alias("view_id"),
        col("effect.event_id").alias("purchase_id"),
        "cause.account_id",
        "cause.product_id",
        col("cause.event_ts").alias("view_ts"),
        col("effect.event_ts").alias("purchase_ts"),
    )
    return replace(append_to_table(pairs, folder), settings=MAX_WATERMARK_SETTINGS)


def stream_interval_join(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Join streamed purchases to views in the preceding 30 minutes, by account and product."""
    events = _read_activity_log(
        spark, data_dir, "event_ts", "event_type", "account_id", "product_id"
    )
    views_and_purchases = events.where(
        is_event_type("view") | is_event_type("purchase")
    )
    return _backfill(viewed_purchases_job, views_and_purchases, work_dir)


VIEWED_PURCHASES_SQL = f"""
    WITH timely AS ({ON_TIME_EVENTS_SQL})
    SELECT v.event_id AS view_id, p.event_id AS purchase_id, account_id, product_id,
           v.event_ts AS view_ts, p.event_ts AS purchase_ts
    FROM timely v JOIN timely p USING (account_id, product_id)
    WHERE v.event_type = 'view' AND p.event_type = 'purchase'
      AND p.event_ts BETWEEN v.event_ts AND v.event_ts + INTERVAL 30 MINUTE
"""


def spend_alerts_job(
    events: DataFrame, folder: str, limit: Decimal = SPEND_LIMIT
) -> StreamJob:
    """Alert once per account when cumulative spend, in arrival order, first exceeds ``limit``."""
    purchases = deduplicate_events(
        events.where(is_event_type("purchase")), "account_id", "amount"
    )
    job = emit_threshold_alerts(
        purchases, folder, "account_id", ARRIVAL_ORDER, "amount", limit
    )
    n_purchases = col("n_rows").alias("n_purchases")
    columns = ["account_id", "event_id", "received_ts", "running_total", n_purchases]
    return replace(job, result=lambda: job.result().select(columns))


def stream_threshold_alerts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Emit one alert per account when its streamed spend, net of refunds, first exceeds 250."""
    events = _read_activity_log(spark, data_dir, "event_type", "amount", "account_id")
    return _backfill(
        spend_alerts_job, events.where(is_event_type("purchase")), work_dir
    )


SPEND_ALERTS_SQL = """
    SELECT *
    FROM (SELECT account_id, event_id, received_ts, sum(amount) OVER arrival AS running_total,
                 count(*) OVER arrival AS n_purchases
          FROM (SELECT DISTINCT * FROM activity_log)
          WHERE event_type = 'purchase' AND account_id IS NOT NULL AND amount IS NOT NULL
          WINDOW arrival AS (PARTITION BY account_id ORDER BY received_ts, event_id))
    WHERE running_total > 250 QUALIFY n_purchases = min(n_purchases) OVER (PARTITION BY account_id)
"""


def latest_prices_job(ticks: DataFrame, folder: str) -> StreamJob:
    """Upsert each product's latest priced tick and priced tick count; ticks may be out of order."""
    latest_prices = (
        ticks.where(all_not_null("price"))
        .groupBy("product_id")
        .agg(
            F.max(struct(*TICK_ORDER, "price")).alias("tick"),
            count("*").alias("n_ticks"),
        )
        .select("product_id", "tick.tick_id", "tick.tick_ts", "tick.price", "n_ticks")
    )
    return upsert_into_table(latest_prices, ["product_id"], folder)


def stream_latest_prices(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain a table of the latest prices from the out-of-order tick stream."""
    ticks = read_table(spark, data_dir, "price_ticks")
    return _backfill(latest_prices_job, ticks, work_dir, position=col("tick_id"))


LATEST_PRICES_SQL = """
    SELECT product_id, tick_id, tick_ts, price, count(*) OVER (PARTITION BY product_id) AS n_ticks
    FROM price_ticks WHERE price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY tick_ts DESC, tick_id DESC) = 1
"""


def category_revenue_job(
    events: DataFrame, folder: str, products: DataFrame, categories: DataFrame
) -> StreamJob:
    """Aggregate daily purchases and revenue by category; late events count on their event date."""

    def aggregate_revenue(purchases: DataFrame) -> DataFrame:
        return (
            purchases.groupBy(date_of("event_ts").alias("event_date"), "product_id")
            .agg(count("*").alias("n_purchases"), F.sum("amount").alias("revenue"))
            .join(products, "product_id", "left")
            .groupBy("event_date", "category_id")
            .agg(
                F.sum("n_purchases").alias("n_purchases"),
                sum_money("revenue").alias("revenue"),
            )
        )

    def get_enriched_totals() -> DataFrame:
        enriched = job.result().join(categories, "category_id", "left")
        return enriched.select(
            "event_date", "category_id", "category_name", "n_purchases", "revenue"
        )

    valid_purchases = events.where(is_event_type("purchase") & all_not_null("event_ts"))
    purchases = deduplicate_events(valid_purchases, "event_ts", "product_id", "amount")
    job = accumulate_totals(
        purchases, folder, ["event_date", "category_id"], aggregate_revenue
    )
    return replace(job, result=get_enriched_totals)


def stream_category_revenue(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Join streamed purchases to the static catalogue and maintain daily revenue per category."""
    events = _read_activity_log(
        spark, data_dir, "event_ts", "event_type", "product_id", "amount"
    )
    return _backfill(
        category_revenue_job,
        events.where(is_event_type("purchase")),
        work_dir,
        products=read_table(spark, data_dir, "products"),
        categories=read_table(spark, data_dir, "categories"),
    )


DAILY_CATEGORY_REVENUE_SQL = """
    SELECT event_ts::DATE AS event_date, category_id, category_name, count(*) AS n_purchases,
           coalesce(sum(amount), 0) AS revenue
    FROM (SELECT DISTINCT * FROM activity_log)
    LEFT JOIN products USING (product_id) LEFT JOIN categories USING (category_id)
    WHERE event_type = 'purchase' AND event_ts IS NOT NULL GROUP BY ALL
"""


def _read_activity_log(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the activity log's arrival order columns plus ``columns``, or all columns by default."""
    events = read_table(spark, data_dir, "activity_log")
    return events.select(*ARRIVAL_ORDER, *columns) if columns else events


def _backfill(
    build_job: Callable[..., StreamJob],
    df: DataFrame,
    work_dir: str | None,
    position: Column | None = None,
    **static_tables: DataFrame,
) -> DataFrame:
    """Run a job over a replay of ``df``, in a subdirectory of ``work_dir`` named after the job.

    Rows are replayed in ``position`` order, which defaults to arrival time.
    """
    position = epoch_micros("received_ts") if position is None else position
    work_dir = work_dir or create_scratch_folder(df.sparkSession, "stream")
    job_dir = f"{work_dir}/{build_job.__name__.removesuffix('_job')}"
    source = replay(df, position, f"{job_dir}/replay")
    return source.run(build_job(source.stream, job_dir, **static_tables))
