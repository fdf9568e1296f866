"""Schemas, conventions and readers for the input tables."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

# Timestamps are UTC. Table ``name`` is stored as the Parquet file or directory ``name.parquet``.
SCHEMAS = {
    "region": "r_regionkey int, r_name string",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "customer": (
        "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string"
    ),
    "orders": (
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
        "o_orderdate timestamp_ntz, o_orderpriority string"
    ),
    "lineitem": (
        "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, "
        "l_quantity double, l_extendedprice double, l_discount double, l_tax double, "
        "l_returnflag string, l_linestatus string, l_shipdate timestamp_ntz"
    ),
    "activity_log": (
        "event_id bigint, received_ts timestamp_ntz, event_ts timestamp_ntz, account_id bigint, "
        "device_id bigint, event_type string, product_id bigint, order_ref string, "
        "amount decimal(12,2), props string"
    ),
    "accounts": (
        "account_id bigint, created_ts timestamp_ntz, display_name string, email string, "
        "country string, tier string, referred_by bigint"
    ),
    "account_updates": (
        "change_id bigint, account_id bigint, op string, changed_ts timestamp_ntz, "
        "received_ts timestamp_ntz, display_name string, email string, country string, tier string"
    ),
    "account_mirror": (
        "account_id bigint, display_name string, email string, country string, tier string"
    ),
    "products": "product_id bigint, category_id bigint, title string, list_price decimal(12,2)",
    "categories": "category_id bigint, parent_id bigint, category_name string",
    "price_ticks": "tick_id bigint, product_id bigint, tick_ts timestamp_ntz, price decimal(12,2)",
    "promotions": (
        "promo_id bigint, product_id bigint, starts_ts timestamp_ntz, ends_ts timestamp_ntz"
    ),
    "payment_lines": "line_id bigint, file_name string, raw_line string",
}

# Chronological sort keys: a timestamp, then an ID as the tiebreaker.
EVENT_ORDER = ("event_ts", "event_id")
CHANGE_ORDER = ("changed_ts", "change_id")
TICK_ORDER = ("tick_ts", "tick_id")

PROMOTION_BOUNDS = ("starts_ts", "ends_ts")

# Inactivity longer than this ends a session.
SESSION_GAP = timedelta(minutes=30)
# Clock skew tolerance: how far a device's clock may run ahead of the collector's.
MAX_CLOCK_LEAD = timedelta(minutes=5)


class SchemaMismatchError(ValueError):
    """A declared column is missing from a stored table or has a different type."""


def read_table(
    spark: SparkSession, data_dir: str, name: str, verify: bool = False
) -> DataFrame:
    """Read an input table with its declared schema.

    Missing Parquet columns are read as null. With ``verify``, the stored schema is validated
    first, and any mismatch in a declared column raises :class:`SchemaMismatchError`.
    """
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    if verify:
        actual_types = dict(spark.read.parquet(path).dtypes)
        mismatches = [
            f"{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
            for column, expected_type in df.dtypes
            if actual_types.get(column) != expected_type
        ]
        if mismatches:
            raise SchemaMismatchError(f"{path}: {'; '.join(mismatches)}")
    return df


def read_deliveries(
    spark: SparkSession,
    data_dir: str,
    *columns: Column | str,
    where: Column | None = None,
) -> DataFrame:
    """Read ``event_id`` and ``columns`` from the activity log, including duplicate events."""
    deliveries = read_table(spark, data_dir, "activity_log")
    if where is not None:
        deliveries = deliveries.where(where)
    return deliveries.select("event_id", *columns)


def read_events(
    spark: SparkSession,
    data_dir: str,
    *columns: Column | str,
    where: Column | None = None,
) -> DataFrame:
    """Like :func:`read_deliveries`, but with events deduplicated.

    Duplicates are identical, so deduplicating after the filter and projection is safe and cheaper.
    """
    return read_deliveries(spark, data_dir, *columns, where=where).distinct()


def is_event_type(event_type: str) -> Column:
    """Return a predicate matching activity log rows with exactly this event type."""
    return col("event_type") == event_type


def is_deletion() -> Column:
    """Return a predicate matching deletes in the account change feed. Any other op is an upsert."""
    return col("op") == "D"
