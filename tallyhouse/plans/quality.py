"""Data quality checks for the raw tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tallyhouse.functions.times import date_of, epoch_micros
from tallyhouse.operators.audits import (
    diff_tables,
    find_duplicate_keys,
    find_orphan_keys,
    profile_columns,
)
from tallyhouse.operators.quantiles import exact_percentiles
from tallyhouse.operators.sketches import find_frequent_values
from tallyhouse.sources.catalog import read_deliveries, read_table
from tallyhouse.sources.scratch import materialize

# Unique key constraints, as (table, column).
UNIQUE_KEYS = (("activity_log", "event_id"), ("account_mirror", "account_id"))

# Foreign key constraints, as (table, column, parent table, parent key).
FOREIGN_KEYS = (
    ("activity_log", "product_id", "products", "product_id"),
    ("promotions", "product_id", "products", "product_id"),
    ("products", "category_id", "categories", "category_id"),
    ("accounts", "referred_by", "accounts", "account_id"),
)


def table_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the accounts table against its external mirror row by row, counting duplicates.

    The mirror has no primary key, so a changed account appears as one removed and one added row.
    """
    mirror = read_table(spark, data_dir, "account_mirror")
    return diff_tables(
        read_table(spark, data_dir, "accounts").select(*mirror.columns), mirror
    )


ACCOUNT_MIRROR_DIFF_SQL = """
    SELECT account_id, display_name, email, country, tier,
           least(a, b) AS n_shared, a - least(a, b) AS n_removed, b - least(a, b) AS n_added
    FROM (SELECT account_id, display_name, email, country, tier,
                 count(*) FILTER (is_old) AS a, count(*) FILTER (NOT is_old) AS b
          FROM (SELECT *, true AS is_old FROM accounts
                UNION ALL BY NAME SELECT *, false AS is_old FROM account_mirror)
          GROUP BY ALL)
"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the raw activity log: null count, distinct count, min and max."""
    return profile_columns(read_table(spark, data_dir, "activity_log"))


ACTIVITY_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS n_nulls,
           count(DISTINCT {name}) AS n_distinct, {template.format(f"min({name})")} AS min_value,
           {template.format(f"max({name})")} AS max_value
    FROM activity_log
    """
    for template, names in {
        "{}::VARCHAR": "event_id account_id device_id event_type product_id order_ref amount props",
        "strftime({}, '%Y-%m-%d %H:%M:%S.%f')": "received_ts event_ts",
    }.items()
    for name in names.split()
)


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys and orphaned foreign keys, with the number of affected rows."""
    violations = {
        ("duplicate", f"{table}.{key}"): find_duplicate_keys(
            read_table(spark, data_dir, table), key
        )
        for table, key in UNIQUE_KEYS
    }
    for table, column, parent, key in FOREIGN_KEYS:
        violations["orphan", f"{table}.{column}"] = find_orphan_keys(
            read_table(spark, data_dir, table),
            column,
            read_table(spark, data_dir, parent),
            key,
        )
    reports = [
        keys.select(
            lit(violation).alias("violation"), lit(name).alias("column_name"), "*"
        )
        for (violation, name), keys in violations.items()
    ]
    return reduce(DataFrame.unionByName, reports)


KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    [f"""
        SELECT 'duplicate' AS violation, '{table}.{key}' AS column_name, {key} AS key_value,
               count(*) AS n_rows
        FROM {table} WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1
        """ for table, key in UNIQUE_KEYS]
    + [f"""
        SELECT 'orphan', '{table}.{column}', child.{column}, count(*)
        FROM {table} child ANTI JOIN {parent} parent ON child.{column} = parent.{key}
        WHERE child.{column} IS NOT NULL GROUP BY child.{column}
        """ for table, column, parent, key in FOREIGN_KEYS]
)


def approx_heavy_hitters(
    spark: SparkSession,
    data_dir: str,
    min_share: float = 0.002,
    max_error: float = 0.001,
) -> DataFrame:
    """Estimate the most frequent accounts, devices and products in the raw activity log."""
    deliveries = read_table(spark, data_dir, "activity_log")
    columns = ["account_id", "device_id", "product_id"]
    return find_frequent_values(deliveries, columns, min_share, max_error)


def delivery_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily duplicate delivery rate and exact ingestion delay percentiles.

    Use these metrics to choose watermarks. Delay is arrival time minus event time, in
    microseconds, counted once per event regardless of redelivery. Clock skew is not corrected.
    """
    received_date = date_of("received_ts").alias("received_date")
    delay = (epoch_micros("received_ts") - epoch_micros("event_ts")).alias("delay")
    deliveries = read_deliveries(spark, data_dir, received_date, delay)
    events = deliveries.groupBy(deliveries.columns).agg(count("*").alias("n_copies"))
    events = materialize(events.drop("event_id"), "delays")

    n_deliveries = F.sum("n_copies")
    n_events = count("*")
    totals = events.groupBy("received_date").agg(
        n_deliveries.alias("n_deliveries"),
        n_events.alias("n_events"),
        ((n_deliveries - n_events) / n_deliveries).alias("repeat_share"),
        count("delay").alias("n_timed"),
        F.max("delay").alias("delay_max_us"),
    )
    percentile_columns = {
        f"delay_p{percent}_us": percent for percent in (50, 90, 95, 99)
    }
    percentiles = exact_percentiles(
        events, ["received_date"], "delay", percentile_columns
    )
    report = totals.join(percentiles, "received_date", "left")
    return report.select(*totals.columns[:-1], *percentile_columns, "delay_max_us")


DELIVERY_HEALTH_SQL = """
    SELECT received_date, sum(n_copies)::BIGINT AS n_deliveries, count(*) AS n_events,
           (n_deliveries - n_events) / n_deliveries AS repeat_share, count(delay) AS n_timed,
           quantile_disc(delay, 0.5) AS delay_p50_us, quantile_disc(delay, 0.9) AS delay_p90_us,
           quantile_disc(delay, 0.95) AS delay_p95_us, quantile_disc(delay, 0.99) AS delay_p99_us,
           max(delay) AS delay_max_us
    FROM (SELECT event_id, received_ts::DATE AS received_date, count(*) AS n_copies,
                 epoch_us(received_ts) - epoch_us(event_ts) AS delay
          FROM activity_log GROUP BY ALL)
    GROUP BY received_date
"""
