"""Helpers for building input tables and comparing results."""

import math
from contextlib import contextmanager
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.catalog import SCHEMAS
from tallyhouse.sources.folders import create_marker

START = datetime(2024, 1, 1)


def at(**offset) -> datetime:
    """Return midnight on 2024-01-01 (a Monday) plus ``offset``."""
    return START + timedelta(**offset)


def make_event(event_id: int, received_ts: datetime, **overrides) -> dict:
    """Return an activity log row, defaulting to a view event with no ingestion delay."""
    defaults = {
        "event_ts": received_ts,
        "event_type": "view",
        "account_id": 1,
        "device_id": 1,
    }
    return {"event_id": event_id, "received_ts": received_ts, **defaults, **overrides}


def _to_arrow_table(rows: list, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark, rows: list, schema: str) -> DataFrame:
    """Build a DataFrame from tuples or dicts, without starting Python workers."""
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_tables(folder: Path, **tables: list) -> str:
    """Write input tables from tuples or dicts; columns missing from a dict default to null."""
    folder.mkdir(exist_ok=True)
    for name, rows in tables.items():
        write_rows(folder / f"{name}.parquet", rows, SCHEMAS[name])
    return str(folder)


def write_rows(path: Path, rows: list, schema: str) -> None:
    pq.write_table(_to_arrow_table(rows, schema), path)


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the job under test."""


@contextmanager
def stop_at_commit(number: int, committed: bool = False):
    """Simulate a crash on a job's n-th table write, after its data files are written.

    The crash occurs after the commit if ``committed`` is true, and before it otherwise.
    """
    write_counter = count(1)

    def commit_or_crash(spark, path):
        should_crash = next(write_counter) == number
        if committed or not should_crash:
            create_marker(spark, path)
        if should_crash:
            raise SimulatedCrash

    with patch("tallyhouse.sources.tables.create_marker", commit_or_crash):
        yield


@contextmanager
def rows_scanned(spark):
    """Yield a function that returns the number of rows Spark has read from files in the block."""
    sc = spark.sparkContext
    job_group_id = uuid4().hex

    def count_input_records() -> int:
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = sc.statusTracker()
        store = sc._jsc.sc().statusStore()
        jobs = [
            tracker.getJobInfo(job_id)
            for job_id in tracker.getJobIdsForGroup(job_group_id)
        ]
        stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
        return sum(
            store.lastStageAttempt(stage_id).inputRecords() for stage_id in stage_ids
        )

    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield count_input_records
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def collect_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual: DataFrame | pa.Table, expected: list[tuple]) -> None:
    """Assert rows match in any order: floats within 1e-9 (relative), other values exactly."""
    actual_rows = sorted(collect_tuples(actual), key=_row_sort_key)
    expected_rows = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> int:
    """Assert column names, types and rows match a DuckDB query, and return the row count."""
    actual_table = actual.toArrow()
    expected_table = run_sql(data_dir, sql)
    assert (actual_table.schema.names, actual_table.schema.types) == (
        expected_table.schema.names,
        expected_table.schema.types,
    )
    assert_same_rows(actual_table, collect_tuples(expected_table))
    return actual_table.num_rows


def _row_sort_key(row: tuple) -> list:
    """Return a nulls-first sort key, rounding floats so numerical error cannot reorder rows."""
    return [
        (
            value is not None,
            float(f"{value:.7g}") if isinstance(value, float) else value,
        )
        for value in row
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9)
    return got == wanted
