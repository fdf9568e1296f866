"""Jobs that ingest raw feeds into validated tables and incrementally refresh daily metrics."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    isnull,
    lit,
    when,
)

from tallyhouse.functions.nulls import all_not_null
from tallyhouse.functions.numbers import sum_money
from tallyhouse.functions.times import date_of
from tallyhouse.operators.sequences import Lead, Sequences
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.catalog import MAX_CLOCK_LEAD, is_event_type, read_table
from tallyhouse.sources.loads import pending_monthly_loads
from tallyhouse.sources.scratch import (
    materialize,
    materialize_with_metrics,
    create_scratch_folder,
    short_lived_table,
)
from tallyhouse.sources.settlements import (
    FIELDS,
    PARSED_SETTLEMENT_LINES_SQL,
    REJECTED_STATUSES,
    parse_settlement_lines,
)
from tallyhouse.sources.tables import AppendTable, PartitionedTable, Table

EVENT_TYPES = ("visit", "search", "view", "cart", "purchase", "error")
# A longer apparent delivery delay is treated as device clock skew.
MAX_DELIVERY_DELAY = timedelta(days=7)


def activity_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load valid events into date-partitioned ``clean_events`` and the rest into ``bad_events``.

    Events that are already stored are skipped, so the job is safe to rerun after an interruption or
    with overlapping input. Returns the union of both tables; ``status`` gives the rejection reason.
    """
    work_dir = work_dir or create_scratch_folder(spark, "activity")
    raw_events = read_table(spark, data_dir, "activity_log", verify=True)
    events = _with_event_date(raw_events.distinct())
    partition_columns = ["event_date"]
    clean_table = AppendTable(
        spark, f"{work_dir}/clean_events", events.schema, partition_columns
    )
    if clean_table.n_writes():
        existing = _read_overlapping_events(
            clean_table, _with_event_date(raw_events), "event_date"
        )
        is_duplicate = events["event_date"].isNotNull() & (
            events["event_id"] == existing["event_id"]
        )
        events = events.join(existing, is_duplicate, "left_anti")

    # Write each date partition once, as a few evenly sized files that the clean table reuses.
    # Only the invalid events (null event_date) are read back.
    events = events.hint("rebalance", *partition_columns)
    with short_lived_table(
        events, "classified-events", partition_columns, work_dir, keep_in=clean_table
    ) as staged:
        invalid = staged.where(isnull("event_date")).drop("event_date")
        rejected = invalid.withColumn("status", _event_status())
        quarantine_table = AppendTable(spark, f"{work_dir}/bad_events", rejected.schema)
        _append_new_events(quarantine_table, rejected, "received_ts")
    return (
        clean_table.read()
        .withColumn("status", lit("ok"))
        .unionByName(quarantine_table.read(), allowMissingColumns=True)
        .select(
            "event_id", "status", "event_date", *raw_events.drop("event_id").columns
        )
    )


def _with_event_date(events: DataFrame) -> DataFrame:
    """Validate events and add ``event_date``, which is null if and only if the event is invalid."""
    return events.withColumn(
        "event_date", when(_event_status() == "ok", date_of("event_ts"))
    )


def _event_status() -> Column:
    delay = col("received_ts") - col("event_ts")
    return (
        when(isnull("event_ts"), "no_time")
        .when(
            ~delay.between(lit(-MAX_CLOCK_LEAD), lit(MAX_DELIVERY_DELAY)), "bad_clock"
        )
        .when(isnull("event_type") | ~col("event_type").isin(*EVENT_TYPES), "bad_type")
        .when(
            is_event_type("purchase")
            & ~all_not_null("product_id", "order_ref", "amount"),
            "bad_purchase",
        )
        .otherwise("ok")
    )


def _append_new_events(table: AppendTable, events: DataFrame, time_column: str) -> None:
    """Append events that are not already in the table. The input must be deduplicated."""
    if table.n_writes():
        events = events.join(
            _read_overlapping_events(table, events, time_column),
            "event_id",
            "left_anti",
        )
    table.append(events)


def _read_overlapping_events(
    table: AppendTable, events: DataFrame, time_column: str
) -> DataFrame:
    """Read stored rows in the time range of ``events``, since duplicates share the same times."""
    min_time, max_time = events.agg(
        F.min(time_column).cast("string"), F.max(time_column).cast("string")
    ).first()
    return table.read().where(col(time_column).between(min_time, max_time))


VALIDATED_EVENTS_SQL = """
    SELECT event_id,
           CASE WHEN event_ts IS NULL THEN 'no_time'
                WHEN event_ts > received_ts + INTERVAL 5 MINUTE
                     OR event_ts < received_ts - INTERVAL 7 DAY THEN 'bad_clock'
                WHEN coalesce(event_type, '')
                     NOT IN ('visit', 'search', 'view', 'cart', 'purchase', 'error') THEN 'bad_type'
                WHEN event_type = 'purchase'
                     AND (product_id IS NULL OR order_ref IS NULL OR amount IS NULL)
                     THEN 'bad_purchase'
                ELSE 'ok' END AS status,
           CASE WHEN status = 'ok' THEN event_ts::DATE END AS event_date, * EXCLUDE (event_id)
    FROM (SELECT DISTINCT * FROM activity_log)
"""


def payment_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Parse settlement lines into ``payments`` and quarantine rejected lines in ``bad_lines``.

    Resent payments are deduplicated to their latest valid version; earlier versions get the status
    'replaced'. Returns ``line_ledger``, which records the status of every line. A rerun overwrites
    all three tables.
    """
    work_dir = work_dir or create_scratch_folder(spark, "payments")
    lines = read_table(spark, data_dir, "payment_lines", verify=True)
    parsed = materialize(parse_settlement_lines(lines), "parsed-lines")
    is_ok = col("status") == "ok"
    versions = (
        Sequences.of(parsed.where(is_ok).drop("raw_line"), ["payment_ref"], ["line_id"])
        .add(next_line=Lead(col("line_id")))
        .rows.withColumn(
            "status", when(all_not_null("next_line"), "replaced").otherwise("ok")
        )
    )

    def overwrite_table(name: str, df: DataFrame) -> DataFrame:
        table = Table(spark, f"{work_dir}/{name}", df.schema)
        table.replace(df)
        return table.read()

    classified_lines = versions.unionByName(
        parsed.where(~is_ok), allowMissingColumns=True
    )
    ledger = overwrite_table(
        "line_ledger", classified_lines.select("line_id", "status", *FIELDS)
    )
    overwrite_table("payments", ledger.where(is_ok).drop("status"))
    rejected = parsed.where(col("status").isin(*REJECTED_STATUSES))
    overwrite_table(
        "bad_lines", rejected.select("line_id", "file_name", "raw_line", "status")
    )
    return ledger


SETTLEMENT_LEDGER_SQL = f"""
    WITH parsed AS ({PARSED_SETTLEMENT_LINES_SQL})
    SELECT line_id,
           if(line_id = max(line_id) OVER (PARTITION BY payment_ref), 'ok', 'replaced') AS status,
           payment_ref, order_ref, paid_ts, amount, memo
    FROM parsed WHERE parsed.status = 'ok'
    UNION ALL BY NAME SELECT line_id, status FROM parsed WHERE status <> 'ok'
"""


def daily_metrics_refresh(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh and return ``daily_metrics``, running one load per arrival month.

    Distinct event and account counts are not additive across loads, so each load appends its new
    events to the narrow, date-partitioned ``counted_events`` table and then recomputes only the
    affected dates. The input may therefore contain partial months or previously loaded events. A
    load is complete once its metrics are committed, and a rerun resumes the incomplete loads.
    """
    work_dir = work_dir or create_scratch_folder(spark, "daily-metrics")
    feed = (
        read_table(spark, data_dir, "activity_log", verify=True)
        .where(all_not_null("event_ts"))
        .withColumn("event_date", date_of("event_ts"))
        .select(
            "received_ts",
            "event_id",
            "event_date",
            "event_type",
            "account_id",
            "amount",
        )
    )
    schema = feed.drop("received_ts").schema
    partition_columns = ["event_date"]
    events_table = AppendTable(
        spark, f"{work_dir}/counted_events", schema, partition_columns
    )
    metrics_table = PartitionedTable(
        spark,
        f"{work_dir}/daily_metrics",
        _aggregate_daily_metrics(feed).schema,
        partition_columns,
    )
    for load_id, batch in pending_monthly_loads(feed, "received_ts", metrics_table):
        events, batch_stats = materialize_with_metrics(
            batch.drop("received_ts").distinct(),
            "load",
            days=collect_set(col("event_date").cast("string")),
        )
        affected_dates = list(batch_stats["days"])
        existing_events = events_table.read().where(
            col("event_date").isin(affected_dates)
        )
        new_events = events.join(existing_events, "event_id", "left_anti")
        events_table.append(new_events.hint("rebalance", *partition_columns), load_id)
        metrics = _aggregate_daily_metrics(existing_events.unionByName(new_events))
        n_partitions = min(len(affected_dates), get_shuffle_partitions(spark))
        metrics_table.replace_partitions(
            metrics.repartition(n_partitions, *partition_columns), load_id
        )
    return metrics_table.read()


def _aggregate_daily_metrics(events: DataFrame) -> DataFrame:
    return events.groupBy("event_date", "event_type").agg(
        count("*").alias("n_events"),
        count_distinct("account_id").alias("n_accounts"),
        sum_money("amount").alias("amount_total"),
    )


DAILY_METRICS_SQL = """
    SELECT event_ts::DATE AS event_date, event_type, count(*) AS n_events,
           count(DISTINCT account_id) AS n_accounts, coalesce(sum(amount), 0) AS amount_total
    FROM (SELECT DISTINCT * FROM activity_log) WHERE event_ts IS NOT NULL GROUP BY ALL
"""
