"""Personal data erasure for closed accounts."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, every, isnull, lit, when
from pyspark.sql.types import StructType

from tallyhouse.functions.nulls import all_not_null
from tallyhouse.operators.changes import latest_per_key
from tallyhouse.operators.skew import is_broadcastable, lookup_join
from tallyhouse.sources.catalog import (
    CHANGE_ORDER,
    is_deletion,
    is_event_type,
    read_table,
)
from tallyhouse.sources.folders import list_names, short_lived_folder
from tallyhouse.sources.loads import combine_content_hashes, content_hash
from tallyhouse.sources.scratch import create_scratch_folder, materialize_to
from tallyhouse.sources.tables import Table

# Tables that reference accounts, mapped to their row ID columns.
ROW_ID_COLUMNS = {
    "accounts": "account_id",
    "account_updates": "change_id",
    "account_mirror": "account_id",
    "activity_log": "event_id",
}
IDENTIFYING_EVENT_COLUMNS = ("account_id", "device_id", "props")
AUDIT_SCHEMA = "table_name string, n_deleted bigint, n_blanked bigint"

_SNAPSHOT_PREFIX = "unerased"


class IncompleteErasureError(RuntimeError):
    """Folders from an earlier run may still contain erased data and must be removed manually."""


def account_erasure(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Erase closed accounts from stored copies of the account and event tables.

    Deletes their rows, plus signed-out events from devices used only by closed accounts. Purchases
    are anonymized and retained for accounting. The ``erasure_record`` audit table counts the
    deleted and redacted rows. Returns the remaining rows of all four tables.

    All files containing erased data are cleaned up whether the job succeeds or fails. Only a killed
    process or a run on different input leaves stale folders. A run never deletes another run's
    output, so the next one finishes writing the tables and then raises an error listing the folders.
    """
    work_dir = work_dir or create_scratch_folder(spark, "erasure")
    sources = {name: read_table(spark, data_dir, name) for name in ROW_ID_COLUMNS}
    targets = {
        name: Table(spark, f"{work_dir}/{name}", df.schema)
        for name, df in sources.items()
    }
    audit_table = Table(
        spark, f"{work_dir}/erasure_record", StructType.fromDDL(AUDIT_SCHEMA)
    )
    # Scan the input for its content hash only if an earlier run may have already processed it.
    load_id = None
    if audit_table.n_writes():
        combined = _union_tables(sources)
        load_id = combined.agg(content_hash(combined.columns)).first()[0]

    if load_id is None or not audit_table.has_load(load_id):
        with short_lived_folder(spark, work_dir, _SNAPSHOT_PREFIX) as temp_dir:
            snapshots, load_id = _snapshot_tables(sources, temp_dir)
            audit_counts = {
                name: _write_retained_rows(df, targets[name], load_id)
                for name, df in _apply_erasure_rules(snapshots, temp_dir).items()
            }
            audit_table.replace(_union_tables(audit_counts), load_id)

    stale_dirs = [
        f"{work_dir}/{name}"
        for name in list_names(spark, work_dir)
        if _SNAPSHOT_PREFIX in name
    ]
    for table in targets.values():
        stale_dirs += [
            path
            for path in table.obsolete_folders()
            if not path.endswith(f"-{load_id}")
        ]
    if stale_dirs:
        raise IncompleteErasureError(
            f"Remove these folders to finish the erasure: {stale_dirs}"
        )
    remaining = {
        name: targets[name].read().withColumn("row_id", col(row_id))
        for name, row_id in ROW_ID_COLUMNS.items()
    }
    value_columns = [
        "account_id",
        "referred_by",
        "email",
        "device_id",
        "amount",
        "props",
    ]
    return _union_tables(remaining).select("table_name", "row_id", *value_columns)


def _snapshot_tables(
    sources: Mapping[str, DataFrame], temp_dir: str
) -> tuple[dict[str, DataFrame], str]:
    """Materialize the full tables and return the snapshots and the content hash of their union."""
    columns = _union_tables(sources).columns
    snapshots, hashes = {}, []
    for name, df in sources.items():
        exprs = {"table_name": lit(name)} | {
            column: col(column) for column in df.columns
        }
        hash_expr = content_hash([exprs.get(column, lit(None)) for column in columns])
        observation = Observation()
        snapshots[name] = materialize_to(
            df.observe(observation, hash_expr.alias("content")), f"{temp_dir}/{name}"
        )
        hashes.append(observation.get["content"])
    return snapshots, combine_content_hashes(hashes)


def _write_retained_rows(
    flagged_df: DataFrame, table: Table, load_id: str
) -> DataFrame:
    """Write the non-deleted rows and return one row with the deleted and redacted counts."""
    counts = [count_if(flag).alias(f"n_{flag}") for flag in ("deleted", "blanked")]
    if table.has_load(load_id):
        # An interrupted run already wrote this table, so there is no write to observe.
        return flagged_df.agg(*counts)
    # There is no shuffle between the observation and the write, so task retries don't double-count.
    observation = Observation()
    table.replace(
        flagged_df.observe(observation, *counts).where(~col("deleted")), load_id
    )
    totals = [
        lit(total).cast("bigint").alias(name) for name, total in observation.get.items()
    ]
    return table.spark.range(1, numPartitions=1).select(totals)


def _apply_erasure_rules(
    snapshots: Mapping[str, DataFrame], temp_dir: str
) -> dict[str, DataFrame]:
    """Return the tables with redactions applied and ``deleted`` and ``blanked`` flags added."""
    changes = snapshots["account_updates"].select("account_id", "op", *CHANGE_ORDER)
    latest_changes = latest_per_key(changes, ["account_id"], CHANGE_ORDER)
    closed_ids = materialize_to(
        latest_changes.where(is_deletion()).select("account_id"), f"{temp_dir}/closed"
    )
    flagged = {
        name: _flag_matches(df, "account_id", closed_ids, "deleted").withColumn(
            "blanked", lit(False)
        )
        for name, df in snapshots.items()
    }

    accounts = _flag_matches(
        flagged["accounts"],
        "referred_by",
        closed_ids,
        "orphaned",
        like=snapshots["accounts"],
    )
    flagged["accounts"] = _nullify_columns(
        accounts, col("orphaned") & ~col("deleted"), "referred_by"
    )

    log = snapshots["activity_log"]
    device_accounts = log.select("device_id", "account_id").dropna().distinct()
    if not is_broadcastable(closed_ids):
        # Without a broadcast, the pairs are read twice: for hot key detection and for the join.
        device_accounts = materialize_to(device_accounts, f"{temp_dir}/sightings")
    by_device = _flag_matches(
        device_accounts, "account_id", closed_ids, "is_closed"
    ).groupBy("device_id")
    devices_to_erase = by_device.agg(every("is_closed").alias("all_closed")).where(
        "all_closed"
    )
    device_ids = materialize_to(
        devices_to_erase.select("device_id"), f"{temp_dir}/devices"
    )
    events = _flag_matches(
        flagged["activity_log"], "device_id", device_ids, "is_private", like=log
    )
    is_personal = col("deleted") | isnull("account_id") & col("is_private")
    events = _nullify_columns(
        events.withColumn("deleted", is_personal),
        col("deleted") & is_event_type("purchase").eqNullSafe(True),
        *IDENTIFYING_EVENT_COLUMNS,
    )
    flagged["activity_log"] = events.withColumn(
        "deleted", col("deleted") & ~col("blanked")
    )
    return flagged


def _flag_matches(
    df: DataFrame,
    join_key: str,
    lookup_df: DataFrame,
    flag: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add a ``flag`` column that is true where ``join_key`` is in the single-column ``lookup_df``.

    If ``df`` is expensive to compute, pass a materialized table with the same keys as ``like``.
    """
    flags = lookup_df.toDF(join_key).withColumn(flag, lit(True))
    return lookup_join(df, flags, [join_key], "left", like=like).withColumn(
        flag, all_not_null(flag)
    )


def _nullify_columns(df: DataFrame, condition: Column, *columns: str) -> DataFrame:
    redacted_columns = {name: when(~condition, col(name)) for name in columns}
    return df.withColumns({"blanked": condition, **redacted_columns})


def _union_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    tagged_dfs = [df.withColumn("table_name", lit(name)) for name, df in tables.items()]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


ROWS_AFTER_ERASURE_SQL = """
    WITH closed AS (
        SELECT account_id FROM account_updates
        GROUP BY account_id HAVING arg_max(op, (changed_ts, change_id)) = 'D'),
    private AS (
        SELECT device_id FROM activity_log WHERE account_id IS NOT NULL AND device_id IS NOT NULL
        GROUP BY device_id HAVING bool_and(account_id IN (FROM closed))),
    events AS (
        SELECT *, if(account_id IS NULL, device_id IN (FROM private), account_id IN (FROM closed))
                  IS TRUE AS personal
        FROM activity_log)
    SELECT 'accounts' AS table_name, account_id AS row_id, account_id,
           if(referred_by IN (FROM closed), NULL, referred_by) AS referred_by, email
    FROM accounts ANTI JOIN closed USING (account_id)
    UNION ALL BY NAME SELECT 'account_updates' AS table_name, change_id AS row_id, account_id, email
    FROM account_updates ANTI JOIN closed USING (account_id)
    UNION ALL BY NAME SELECT 'account_mirror' AS table_name, account_id AS row_id, account_id, email
    FROM account_mirror ANTI JOIN closed USING (account_id)
    UNION ALL BY NAME
    SELECT 'activity_log' AS table_name, event_id AS row_id, account_id, device_id, amount, props
    FROM events WHERE NOT personal
    UNION ALL BY NAME SELECT 'activity_log' AS table_name, event_id AS row_id, amount
    FROM events WHERE personal AND event_type = 'purchase'
"""
