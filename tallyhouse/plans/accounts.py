"""Maintenance and export jobs for the accounts table."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, year

from tallyhouse.operators.changes import latest_per_key, build_validity_periods
from tallyhouse.sources.catalog import CHANGE_ORDER, is_deletion, read_table
from tallyhouse.sources.formats import EXPORT_FORMATS
from tallyhouse.sources.loads import pending_monthly_loads
from tallyhouse.sources.scratch import create_scratch_folder
from tallyhouse.sources.tables import KeyedTable, Table, export

PROFILE_COLUMNS = ("display_name", "email", "country", "tier")


def accounts_merge(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the change feed into the ``accounts`` table, with one load per arrival month.

    A change overwrites the stored row only if it is newer, and deletes are kept as tombstones, so
    late or duplicate changes are safe and cannot restore a deleted account. Each load writes only
    the affected accounts, and a rerun resumes unfinished loads. Returns the non-deleted accounts.
    """
    work_dir = work_dir or create_scratch_folder(spark, "accounts")
    initial = _read_initial_snapshot(spark, data_dir)
    table = KeyedTable(
        spark, f"{work_dir}/accounts", initial.schema, ["account_id"], CHANGE_ORDER
    )
    table.replace(initial, "opening")
    change_feed = read_table(spark, data_dir, "account_updates", verify=True)
    for load_id, changes in pending_monthly_loads(change_feed, "received_ts", table):
        table.upsert(latest_per_key(changes, ["account_id"], CHANGE_ORDER), load_id)
    active = table.read().where(~is_deletion())
    return active.select(
        "account_id", *PROFILE_COLUMNS, col("change_id").alias("last_change_id")
    )


CURRENT_ACCOUNTS_SQL = """
    SELECT account_id, display_name, email, country, tier, change_id AS last_change_id
    FROM account_updates
    QUALIFY op <> 'D' AND row_number() OVER (PARTITION BY account_id
                                             ORDER BY changed_ts DESC, change_id DESC) = 1
    UNION ALL
    SELECT account_id, display_name, email, country, tier, NULL
    FROM accounts ANTI JOIN account_updates USING (account_id)
"""


def account_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rebuild ``account_history``, the SCD Type 2 history of each account's country and tier."""
    work_dir = work_dir or create_scratch_folder(spark, "account-history")
    initial = _read_initial_snapshot(spark, data_dir)
    changes = read_table(spark, data_dir, "account_updates").select(*initial.columns)
    periods = build_validity_periods(
        initial.union(changes),
        ["account_id"],
        CHANGE_ORDER,
        ["country", "tier"],
        is_deletion(),
    ).withColumn("version_no", col("version_no").cast("int"))
    table = Table(spark, f"{work_dir}/account_history", periods.schema)
    table.replace(periods)
    return table.read()


ACCOUNT_HISTORY_SQL = """
    WITH states AS (
        SELECT account_id, changed_ts AS valid_from, if(op = 'D', NULL, [country, tier]) AS state
        FROM account_updates
        QUALIFY row_number() OVER (PARTITION BY account_id, changed_ts ORDER BY change_id DESC) = 1
        UNION ALL SELECT account_id, NULL, [country, tier] FROM accounts),
    turns AS (
        FROM states
        QUALIFY state IS DISTINCT FROM
                lag(state) OVER (PARTITION BY account_id ORDER BY valid_from NULLS FIRST))
    SELECT account_id, (count(state) OVER timeline)::INT AS version_no, state[1] AS country,
           state[2] AS tier, valid_from, lead(valid_from) OVER timeline AS valid_to
    FROM turns WINDOW timeline AS (PARTITION BY account_id ORDER BY valid_from NULLS FIRST)
    QUALIFY state IS NOT NULL
"""


def _read_initial_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account snapshot as null-timestamp inserts, which sort before all real changes."""
    return read_table(spark, data_dir, "accounts").select(
        "account_id",
        *PROFILE_COLUMNS,
        lit("I").alias("op"),
        lit(None).cast("timestamp_ntz").alias("changed_ts"),
        lit(None).cast("bigint").alias("change_id"),
    )


def format_roundtrip(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export accounts to Parquet, ORC, CSV and JSON Lines, partitioned by year, and read them back.

    The round trip is lossless, so the result contains the same rows once per ``file_format``. A
    rerun overwrites the export, so reading its directory directly returns each account once.
    """
    work_dir = work_dir or create_scratch_folder(spark, "account-exports")
    accounts = read_table(spark, data_dir, "accounts").withColumn(
        "created_year", year("created_ts")
    )
    exports = []
    for file_format in EXPORT_FORMATS:
        name = f"accounts_{file_format.name}"
        exported = export(accounts, work_dir, name, file_format, ["created_year"])
        exports.append(exported.select(lit(file_format.name).alias("file_format"), "*"))
    return reduce(DataFrame.unionByName, exports)


EXPORTED_ACCOUNTS_SQL = """
    SELECT unnest(['parquet', 'orc', 'csv', 'json']) AS file_format, *,
           year(created_ts)::INT AS created_year
    FROM accounts
"""
