"""Tests for streaming job restarts, batch retries, late duplicates and state management."""

import os
import random
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, expr

from tallyhouse.plans import streams
from tallyhouse.session import temporary_settings
from tallyhouse.sources.catalog import SCHEMAS, read_table
from tallyhouse.streaming.replay import replay
from tallyhouse.streaming.sinks import StreamJob, append_to_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    make_event,
    run_sql,
    stop_at_commit,
    write_rows,
    write_tables,
)


class LiveFeed:
    """A streaming file source that tests write to one file (one micro-batch) at a time."""

    def __init__(self, spark, folder: Path, table_name: str = "activity_log"):
        self.folder = folder / "feed"
        self.schema = SCHEMAS[table_name]
        self.folder.mkdir()
        self.stream = spark.readStream.schema(self.schema).parquet(str(self.folder))

    def deliver(self, rows: list) -> None:
        write_rows(
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
            rows,
            self.schema,
        )


def _count_state_rows(job) -> int:
    query = job.start(1, availableNow=True)
    query.awaitTermination()
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)


EVENT_JOBS = {
    streams.hourly_totals_job: streams.HOURLY_TOTALS_SQL,
    streams.error_rate_job: streams.SLIDING_ERROR_RATE_SQL,
    streams.device_sessions_job: streams.DEVICE_SESSIONS_SQL,
    streams.unique_events_job: streams.UNIQUE_EVENTS_SQL,
    streams.viewed_purchases_job: streams.VIEWED_PURCHASES_SQL,
    streams.spend_alerts_job: streams.SPEND_ALERTS_SQL,
    streams.category_revenue_job: streams.DAILY_CATEGORY_REVENUE_SQL,
}


def _build_stream_job(spark, build_job, feed: LiveFeed, data_dir: str):
    static_tables = (
        ["products", "categories"] if build_job is streams.category_revenue_job else []
    )
    static_dfs = [read_table(spark, data_dir, name) for name in static_tables]
    return build_job(feed.stream, str(feed.folder.parent / "job"), *static_dfs)


@pytest.mark.parametrize("build_job", EVENT_JOBS)
def test_restarts_and_late_duplicates_do_not_affect_results(
    spark, awkward_shop, tmp_path, build_job
):
    ordered_events_sql = (
        "SELECT DISTINCT * FROM activity_log ORDER BY received_ts, event_id"
    )
    events = run_sql(awkward_shop, ordered_events_sql).to_pylist()
    rng = random.Random(0)
    feed = LiveFeed(spark, tmp_path)
    for start, end in [(0, 70), (70, 560), (560, len(events))]:
        feed.deliver(events[start:end] + rng.sample(events[:end], 60))
        result = _build_stream_job(spark, build_job, feed, awkward_shop).catch_up(
            state_partitions=2
        )
    assert assert_matches_sql(result, awkward_shop, EVENT_JOBS[build_job]) > 0


@pytest.mark.parametrize("build_job", EVENT_JOBS)
def test_expired_state_is_evicted(spark, awkward_shop, tmp_path, build_job):
    feed = LiveFeed(spark, tmp_path)
    sale_fields = {"product_id": 1, "amount": Decimal("1.00")}
    event_types = ["view", "purchase"]
    feed.deliver(
        [
            make_event(i, at(days=i // 2), event_type=event_types[i % 2], **sale_fields)
            for i in range(100)
        ]
    )
    assert (
        0
        < _count_state_rows(_build_stream_job(spark, build_job, feed, awkward_shop))
        <= 6
    )


@pytest.mark.parametrize(
    "job, sql, commit",
    [
        (streams.stream_windows_tumbling, streams.HOURLY_TOTALS_SQL, 2),
        (streams.stream_latest_prices, streams.LATEST_PRICES_SQL, 2),
        (streams.stream_category_revenue, streams.DAILY_CATEGORY_REVENUE_SQL, 2),
        (streams.stream_threshold_alerts, streams.SPEND_ALERTS_SQL, 3),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_batch_retry_after_crash_is_idempotent(
    spark, awkward_shop, tmp_path, job, sql, commit
):
    with stop_at_commit(commit, committed=True), pytest.raises(StreamingQueryException):
        job(spark, awkward_shop, str(tmp_path))
    assert_matches_sql(job(spark, awkward_shop, str(tmp_path)), awkward_shop, sql)


def test_work_folder_supports_relative_path_with_spaces(spark, awkward_shop, tmp_path):
    folder = os.path.relpath(tmp_path / "my work")
    events = streams.stream_dedup(spark, awkward_shop, folder)
    assert_matches_sql(events, awkward_shop, streams.UNIQUE_EVENTS_SQL)
    assert [entry.name for entry in tmp_path.iterdir()] == ["my work"]


def test_session_job_rejects_state_path_that_needs_escaping(spark, tmp_path):
    with pytest.raises(ValueError, match="needs escaping"):
        streams.device_sessions_job(
            LiveFeed(spark, tmp_path).stream, str(tmp_path / "my work")
        )


def test_late_event_merges_two_open_sessions(spark, tmp_path):
    feed = LiveFeed(spark, tmp_path)
    job = streams.device_sessions_job(feed.stream, str(tmp_path / "job"))
    first_ts, last_ts = at(minutes=0), at(minutes=60)
    feed.deliver(
        [make_event(1, first_ts), make_event(2, last_ts, event_type="purchase")]
    )
    assert_same_rows(
        job.catch_up(1), [(1, first_ts, first_ts, 1, 0), (1, last_ts, last_ts, 1, 1)]
    )
    feed.deliver([make_event(3, at(minutes=150), event_ts=at(minutes=30))])
    assert_same_rows(job.catch_up(1), [(1, first_ts, last_ts, 3, 1)])


def test_account_alerts_once_when_total_crosses_threshold_twice(spark, tmp_path):
    feed = LiveFeed(spark, tmp_path)
    job = streams.spend_alerts_job(feed.stream, str(tmp_path / "job"))
    amounts = ["250.00", "0.01", "-200.00", "500.00"]
    events = [
        make_event(i, at(days=i), event_type="purchase", amount=Decimal(amount))
        for i, amount in enumerate(amounts)
    ]
    for batch in (events[:1], events[1:3], events[3:]):
        feed.deliver(batch)
        alerts = job.catch_up(1)
    assert_same_rows(alerts, [(1, 1, at(days=1), Decimal("250.01"), 2)])


def test_out_of_order_tick_is_counted_but_does_not_overwrite_latest_price(
    spark, tmp_path
):
    feed = LiveFeed(spark, tmp_path, "price_ticks")
    job = streams.latest_prices_job(feed.stream, str(tmp_path / "job"))
    feed.deliver([(1, 7, at(days=9), Decimal("2.00"))])
    job.catch_up(1)
    feed.deliver([(2, 7, at(days=1), Decimal("1.00")), (3, 7, at(days=10), None)])
    assert_same_rows(job.catch_up(1), [(7, 1, at(days=9), Decimal("2.00"), 2)])


def test_replay_delivers_rows_exactly_once_in_ordered_batches(spark, tmp_path):
    df = spark.range(1000).select((col("id") * 7 % 1000).alias("n"))
    batches = []
    feed = replay(df, col("n"), str(tmp_path / "replay"), min_batches=6)
    writer = feed.stream.writeStream.foreachBatch(
        lambda batch_df, _: batches.append(sorted(row.n for row in batch_df.collect()))
    ).option("checkpointLocation", str(tmp_path / "checkpoint"))
    feed.run(StreamJob(spark, writer, result=lambda: df))
    assert len(batches) == 6
    assert [n for batch in batches for n in batch] == list(range(1000))

    for modified_df in (df.where("n > 0"), df.withColumn("n", col("n") + 1)):
        with pytest.raises(ValueError, match="different input"):
            replay(modified_df, col("n"), str(tmp_path / "replay"))


def test_large_replay_caps_state_partitions_at_default_parallelism(spark, tmp_path):
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": 200}):
        feed = replay(spark.range(600_000), col("id"), str(tmp_path / "replay"))
        buckets_df = feed.stream.select(expr("id div 1000").alias("n")).dropDuplicates()
        result = feed.run(append_to_table(buckets_df, str(tmp_path / "job")))
    assert_same_rows(result, [(n,) for n in range(600)])
    partitions = list(tmp_path.glob("job/checkpoint/state/0/[0-9]*"))
    assert len(partitions) == spark.sparkContext.defaultParallelism


def test_heavily_duplicated_events_are_deduplicated_before_keyed_shuffle(
    spark, tmp_path
):
    feed = LiveFeed(spark, tmp_path)
    for n in range(4):
        feed.deliver([make_event(0, at())] * 50_000 + [make_event(n + 1, at())])
    job = streams.unique_events_job(feed.stream, str(tmp_path / "job"))
    query = job.start(2, availableNow=True)
    query.awaitTermination()
    progress = query.recentProgress[0]
    assert progress.numInputRows == 200_004 and job.result().count() == 5
    assert progress.stateOperators[0].customMetrics["numDroppedDuplicateRows"] < 4


@pytest.mark.parametrize("first, rest", [("purchase", "view"), ("view", "purchase")])
def test_stream_join_evicts_state_when_one_side_is_idle(spark, tmp_path, first, rest):
    feed = LiveFeed(spark, tmp_path)
    feed.deliver(
        [
            make_event(i, at(days=i), event_type=rest if i else first, product_id=1)
            for i in range(100)
        ]
    )
    assert (
        _count_state_rows(
            streams.viewed_purchases_job(feed.stream, str(tmp_path / "job"))
        )
        <= 3
    )


def test_timestamp_ties_across_batches_leave_no_false_alert(spark, tmp_path):
    feed = LiveFeed(spark, tmp_path)
    job = streams.spend_alerts_job(feed.stream, str(tmp_path / "job"))
    for event_id, day, amount, expected_alerts in [
        (2, 0, 300, [(2,)]),
        (1, 0, -100, []),
        (3, 1, 60, [(3,)]),
        (4, 2, 1, [(3,)]),
    ]:
        feed.deliver(
            [
                make_event(
                    event_id,
                    at(days=day),
                    event_type="purchase",
                    amount=Decimal(amount),
                )
            ]
        )
        assert_same_rows(job.catch_up(1).select("event_id"), expected_alerts)


@pytest.mark.parametrize("build_job", EVENT_JOBS)
def test_events_at_or_before_unix_epoch_are_not_dropped(spark, tmp_path, build_job):
    timestamps = [
        datetime(1969, 12, 31, 23, 50),
        datetime(1970, 1, 1),
        at(),
        at(days=1),
    ]
    sale_fields = {"product_id": 1, "amount": Decimal(100)}
    events = [
        make_event(i, t, event_type="purchase" if i else "view", **sale_fields)
        for i, t in enumerate(timestamps)
    ]
    data_dir = write_tables(
        tmp_path / "shop", activity_log=events, products=[], categories=[]
    )
    feed = LiveFeed(spark, tmp_path)
    feed.deliver(events)
    result = _build_stream_job(spark, build_job, feed, data_dir).catch_up(1)
    assert assert_matches_sql(result, data_dir, EVENT_JOBS[build_job]) > 0


def test_crash_between_table_and_checkpoint_commits_does_not_duplicate_sessions(
    spark, tmp_path
):
    feed = LiveFeed(spark, tmp_path)
    feed.deliver([make_event(1, at()), make_event(2, at(days=9))])
    job = streams.device_sessions_job(feed.stream, str(tmp_path / "job"))
    with stop_at_commit(2, committed=True), pytest.raises(StreamingQueryException):
        job.catch_up(1)
    files_before_read = set(tmp_path.rglob("*"))
    assert_same_rows(job.result().select("start_ts"), [(at(),), (at(days=9),)])
    assert set(tmp_path.rglob("*")) == files_before_read
