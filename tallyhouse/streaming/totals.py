"""Unbounded running totals stored in tables. Each batch reads and writes only its own keys."""

from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct, when

from tallyhouse.functions.nulls import all_not_null
from tallyhouse.functions.numbers import MONEY_TOTAL_TYPE
from tallyhouse.operators.sequences import RunningSum, Sequences
from tallyhouse.sources.scratch import cached
from tallyhouse.sources.tables import AppendTable, KeyedTable, Table, empty_table
from tallyhouse.streaming.sinks import StreamJob, foreach_batch_once


def accumulate_totals(
    stream: DataFrame,
    folder: str,
    keys: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
) -> StreamJob:
    """Add ``aggregate(batch_df)`` to the stored totals for each batch, never dropping late rows.

    ``aggregate`` must return the keys and additive columns. It runs as ordinary batch code, so it
    can aggregate before joining, which a streaming aggregation cannot.
    """
    spark = stream.sparkSession
    schema = aggregate(empty_table(spark, stream.schema)).schema
    totals = KeyedTable(spark, f"{folder}/table", schema, keys)
    sums = [
        F.sum(f.name).cast(f.dataType).alias(f.name)
        for f in schema
        if f.name not in keys
    ]

    def update_totals(batch_df: DataFrame, load_name: str) -> None:
        with cached(aggregate(batch_df)) as increments_df:
            if increments_df.count():
                combined_df = increments_df.unionByName(totals.look_up(increments_df))
                totals.upsert(combined_df.groupBy(*keys).agg(*sums), load_name)

    return StreamJob(
        spark, foreach_batch_once(stream, folder, totals, update_totals), totals.read
    )


def emit_threshold_alerts(
    stream: DataFrame,
    folder: str,
    key: str,
    order: Sequence[str],
    amount_col: str,
    threshold: Decimal,
) -> StreamJob:
    """Append one alert per key, at the first row where its running total exceeds ``threshold``.

    ``order`` lists a timestamp column followed by tie-breakers, all non-null. An alert contains the
    key, the row's ``order`` columns, and the ``running_total`` and ``n_rows`` through that row.

    Batches only need to be ordered by timestamp. Rows with the latest timestamp stay *pending*
    until a later one arrives, since a future batch may contain ties that sort before them. The
    job's result includes their provisional alerts; only confirmed alerts are written to the table.

    Totals are stored in a table rather than per-key state, because a stateful function would have
    to collect and sort all of a hot key's rows for a batch in a single task.
    """
    spark = stream.sparkSession
    increments_df = stream.where(all_not_null(key, amount_col)).select(
        key,
        *order,
        col(amount_col).cast(MONEY_TOTAL_TYPE).alias("running_total"),
        lit(1).cast("bigint").alias("n_rows"),
        lit(False).alias("alerted"),
    )
    alerts = AppendTable(spark, f"{folder}/table", increments_df.drop("alerted").schema)
    totals = KeyedTable(
        spark, f"{folder}/totals", increments_df.drop(*order).schema, [key]
    )
    pending = Table(spark, f"{folder}/pending", increments_df.schema)

    def compute_updates(df: DataFrame) -> DataFrame:
        return _detect_threshold_crossings(
            df, totals.look_up(df), key, order, threshold
        )

    def extract_alerts(updates_df: DataFrame) -> DataFrame:
        return updates_df.where(all_not_null("alert")).select(key, "alert.*")

    def process_batch(batch_df: DataFrame, load_name: str) -> None:
        with cached(batch_df):
            if (
                latest_ts := batch_df.agg(F.max(order[0]).cast("string")).first()[0]
            ) is None:
                return
            df = batch_df.unionByName(pending.read())
            is_latest = col(order[0]) >= latest_ts
            with cached(compute_updates(df.where(~is_latest))) as updates_df:
                alerts.append(extract_alerts(updates_df), load_name)
                totals.upsert(updates_df, load_name)
            pending.replace(df.where(is_latest), load_name)

    def read_alerts() -> DataFrame:
        n_batches = pending.n_writes()
        confirmed_df = alerts.read()
        provisional_df = extract_alerts(compute_updates(pending.read()))
        # While a batch is partially committed, the other tables may already include pending rows.
        return (
            confirmed_df.unionByName(provisional_df)
            if alerts.n_writes() == n_batches
            else alerts.read()
        )

    return StreamJob(
        spark,
        foreach_batch_once(increments_df, folder, pending, process_batch),
        read_alerts,
    )


def _detect_threshold_crossings(
    increments_df: DataFrame,
    stored_df: DataFrame,
    key: str,
    order: Sequence[str],
    threshold: Decimal,
) -> DataFrame:
    """Return updated totals for the keys in ``increments_df``, with any new ``alert``."""
    # Stored totals seed each key's running sum: their order columns are null, so they sort first.
    combined_df = increments_df.unionByName(stored_df, allowMissingColumns=True)
    running_totals = Sequences.of(combined_df, [key], order, like=increments_df).add(
        _total=RunningSum(col("running_total")), _count=RunningSum(col("n_rows"))
    )
    alert = struct(
        *order, col("_total").alias("running_total"), col("_count").alias("n_rows")
    )
    crossing = F.min(when(col("_total") > threshold, alert))
    alerted = bool_or("alerted")
    return running_totals.rows.groupBy(key).agg(
        F.sum("running_total").alias("running_total"),
        F.sum("n_rows").alias("n_rows"),
        (alerted | crossing.isNotNull()).alias("alerted"),
        when(~alerted, crossing).alias("alert"),
    )
