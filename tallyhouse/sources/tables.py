"""Output tables with atomic, idempotent writes.

Spark's overwrite mode deletes the old data before writing the new, so an interrupted job would
corrupt the table. Instead, each write goes to a new ``version=...`` folder and is committed by
creating an empty marker of the same name in ``_commits``. A write may specify a *load name* as its
idempotency key; a load that is already committed is skipped.

A table instance deletes only superseded versions that it wrote itself, after a grace period.
:meth:`Table.obsolete_folders` lists what else a retention job can delete. A table supports
concurrent readers, but only one writer at a time.
"""

import re
from collections import deque
from collections.abc import Sequence
from threading import Lock
from typing import NamedTuple, Self
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StringType, StructField, StructType

from tallyhouse.sources.folders import (
    create_folder,
    create_marker,
    exists,
    list_names,
    move,
    remove_own_folder,
)
from tallyhouse.sources.formats import FileFormat

# Lookups of up to this many key values use the Parquet indexes; larger ones do a full scan.
MAX_POINT_LOOKUPS = 256
KEYED_ROWS_PER_PAGE = 1000
# Retain a superseded version for this many more overwrites or compactions so readers can finish.
REWRITES_OF_GRACE = 32

_VERSION = "version"
_BASE, _DELTA, _FOLD = "base", "delta", "fold"
_EXPORT_MARKER = "_EXPORT"


class _Version(NamedTuple):
    """A write: a snapshot (base), an increment (delta) or a compaction of the last N (foldN)."""

    number: str
    kind: str
    attempt: str
    load: str

    @property
    def name(self) -> str:
        return "-".join(self)

    @property
    def folder(self) -> str:
        return f"{_VERSION}={self.name}"


class _CommitLog:
    """A cache of a table's commit markers, refreshed only when another writer has committed."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._lock = Lock()
        self.versions: list[_Version] = []
        self.live: list[_Version] = []
        self.loads: set[str] = set()

    def current(self) -> Self:
        if not self.versions or exists(
            self._spark, self._notice(len(self.versions) + 1)
        ):
            for marker in list_names(self._spark, f"{self._path}/_commits"):
                if marker[0].isdigit():
                    self._note(_Version(*marker.split("-", 3)))
        return self

    def add(self, version: _Version) -> None:
        create_folder(self._spark, self._notice(int(version.number)))
        create_marker(self._spark, f"{self._path}/_commits/{version.name}")
        self._note(version)

    def _notice(self, version_number: int) -> str:
        """Return the predictable path, created just before a commit, that readers poll for."""
        return f"{self._path}/_notices/{version_number}"

    def _note(self, version: _Version) -> None:
        with self._lock:
            if int(version.number) <= len(self.versions):
                return
            retained = [] if version.kind == _BASE else self.live
            if version.kind.startswith(_FOLD):
                retained = retained[: -int(version.kind.removeprefix(_FOLD))]
            self.live = [*retained, version]
            self.versions.append(version)
            self.loads.add(version.load)


def export(
    df: DataFrame,
    parent: str,
    name: str,
    file_format: FileFormat,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Export ``df`` to an unversioned folder for external readers, and read it back.

    The data is staged, then renamed into place once complete. A previous export is archived under
    ``_replaced``; any other folder at the target path is left as is and raises ``FileExistsError``.
    """
    spark = df.sparkSession
    target = f"{parent}/{name}"
    attempt_id = f"{name}-{uuid4().hex[:12]}"
    is_rerun = exists(spark, target)
    if is_rerun and not exists(spark, f"{target}/{_EXPORT_MARKER}"):
        raise FileExistsError(f"{target} exists and is not an export")
    staging_path = f"{parent}/_drafts/{attempt_id}"
    writer = df.write.format(file_format.name).options(**file_format.write_options)
    writer.partitionBy(*partition_by).save(staging_path)
    create_marker(spark, f"{staging_path}/{_EXPORT_MARKER}")
    if is_rerun:
        move(spark, target, f"{parent}/_replaced/{attempt_id}")
    move(spark, staging_path, target)
    reader = spark.read.format(file_format.name).options(**file_format.read_options)
    return reader.schema(df.schema).load(target).select(*df.columns)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can eliminate from unions and joins."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(columns).limit(0)


class Table:
    """A versioned table that is overwritten in full. Subclasses add incremental writes."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ):
        if _VERSION in schema.names:
            raise ValueError(
                f"The column name '{_VERSION}' is reserved for the table's folders"
            )
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = list(partition_by)
        self._commits = _CommitLog(spark, path)
        self._own: set[_Version] = set()
        self._superseded: deque[set[_Version]] = deque()

    def loads(self) -> list[str]:
        """Return the names of the committed loads, oldest first."""
        return [version.load for version in self._commits.current().versions]

    def has_load(self, load_name: str) -> bool:
        """Return whether a load is committed, using a constant-time lookup."""
        return load_name in self._commits.current().loads

    def n_writes(self) -> int:
        """Return the number of committed writes."""
        return len(self._commits.current().versions)

    def replace(self, df: DataFrame, load_name: str | None = None) -> None:
        """Overwrite the entire table with ``df``."""
        self._write(df, _BASE, load_name)

    def read(self) -> DataFrame:
        """Return a snapshot of the committed data, unaffected by later writes."""
        return self._read_with_version(self.live_folders()).select(*self.schema.names)

    def live_folders(self) -> list[str]:
        """List the folders in the current snapshot, for use by external readers."""
        return [f"{self.path}/{folder}" for folder in self._live_subfolders()]

    def obsolete_folders(self) -> list[str]:
        """List superseded and uncommitted version folders. Do not call this during a write."""
        live_names = {folder.split("/")[0] for folder in self._live_subfolders()}
        return [
            f"{self.path}/{name}"
            for name in list_names(self.spark, self.path)
            if name.startswith(f"{_VERSION}=") and name not in live_names
        ]

    def _live_subfolders(self) -> list[str]:
        """Return the current snapshot's folders relative to the table path, oldest first."""
        return [version.folder for version in self._commits.current().live]

    def _read_with_version(self, folders: list[str]) -> DataFrame:
        schema = StructType([*self.schema.fields, StructField(_VERSION, StringType())])
        if not folders:
            return empty_table(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )

    def _write(self, df: DataFrame, kind: str, load_name: str | None) -> None:
        """Write and commit a version, unless its load is already committed."""
        if load_name is not None and not re.fullmatch(r"[A-Za-z0-9_.-]+", load_name):
            raise ValueError(
                f"A load name may hold letters, digits, '_', '.' and '-': {load_name!r}"
            )
        if self.has_load(load_name):
            return
        version = self._next_version(kind, load_name)
        self._writer(df.select(*self.schema.names)).parquet(
            f"{self.path}/{version.folder}"
        )
        self._commits.add(version)
        self._own.add(version)
        if kind != _DELTA:
            self._retire(self._own.difference(self._commits.live))

    def _next_version(self, kind: str, load_name: str | None = None) -> _Version:
        return _Version(
            f"{self.n_writes() + 1:08d}", kind, uuid4().hex[:12], load_name or "unnamed"
        )

    def _retire(self, superseded: set[_Version]) -> None:
        self._own -= superseded
        self._superseded.append(superseded)
        if len(self._superseded) > REWRITES_OF_GRACE:
            for version in self._superseded.popleft():
                remove_own_folder(self.spark, f"{self.path}/{version.folder}")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.partitionBy(*self.partition_by)


class AppendTable(Table):
    """A table that supports atomic appends."""

    def append(self, df: DataFrame, load_name: str | None = None) -> None:
        """Append ``df`` to the table."""
        self._write(df, _DELTA, load_name)

    def append_folder(self, folder: str) -> None:
        """Append fully written Parquet files by moving their folder, without reading them.

        The files must match the table's schema and partitioning, and be on the same file system.
        """
        version = self._next_version(_DELTA)
        move(self.spark, folder, f"{self.path}/{version.folder}")
        self._commits.add(version)
        self._own.add(version)

    def read_as_of(self, load_name: str) -> DataFrame:
        """Return a snapshot of the table up to and including the given load."""
        live_versions = self._commits.current().live
        end = [version.load for version in live_versions].index(load_name) + 1
        folders = [f"{self.path}/{version.folder}" for version in live_versions[:end]]
        return self._read_with_version(folders).select(*self.schema.names)


class PartitionedTable(Table):
    """A table that supports dynamic partition overwrite."""

    def replace_partitions(self, df: DataFrame, load_name: str | None = None) -> None:
        """Atomically overwrite the partitions present in ``df``, leaving the others unchanged."""
        self._write(df, _DELTA, load_name)

    def _live_subfolders(self) -> list[str]:
        folders = super()._live_subfolders()
        for column in self.partition_by:
            folders = [
                f"{folder}/{name}"
                for folder in folders
                for name in list_names(self.spark, f"{self.path}/{folder}")
                if name.startswith(f"{column}=")
            ]
        latest_by_partition = {folder.partition("/")[2]: folder for folder in folders}
        return list(latest_by_partition.values())


class KeyedTable(Table):
    """A merge-on-read table with one row per key, optimized for frequent small upserts.

    An upsert writes only the incoming rows, and reads select the latest row per key. Once
    ``max_versions`` versions are live, the next upsert compacts the recent ones to keep reads
    cheap. An older version is included only if it covers no more upserts than the newer ones
    combined, so the bulk of the table is rewritten less and less often.

    By default the last write wins. If ``order`` is given, those columns determine the latest row:
    an upsert does not overwrite a stored row that sorts after the incoming one. Nulls sort first.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        order: Sequence[str] = (),
        max_versions: int = 16,
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.order = list(order)
        self.max_versions = max_versions

    def upsert(self, df: DataFrame, load_name: str | None = None) -> None:
        """Insert or update the rows in ``df``, whose keys must be unique. Null is a valid key."""
        live_versions = self._commits.current().live
        if len(live_versions) < self.max_versions:
            self._write(df, _DELTA, load_name)
            return
        bounds = [0, *(int(version.number) for version in live_versions)]
        start = len(live_versions) - 1
        while (
            start
            and bounds[start] - bounds[start - 1] <= bounds[-1] + 1 - bounds[start]
        ):
            start -= 1
        to_compact = live_versions[start:]
        # Stored version names start with a digit, so "incoming" sorts after all of them.
        incoming_df = df.select(*self.schema.names, lit("incoming").alias(_VERSION))
        stored_df = self._read_with_version(
            [f"{self.path}/{version.folder}" for version in to_compact]
        )
        kind = f"{_FOLD}{len(to_compact)}" if start else _BASE
        self._write(self._newest(stored_df.unionByName(incoming_df)), kind, load_name)

    def look_up(self, lookup_df: DataFrame) -> DataFrame:
        """Return the latest row for each key in ``lookup_df``, which is scanned eagerly.

        Files are sorted by key and use small Parquet pages. When looking up only a few values of
        the first key column, predicate pushdown skips the pages that cannot contain them.
        """
        first_key = col(self.keys[0])
        # Cast to string so that dates and timestamps round-trip through Python unchanged.
        values_df = lookup_df.select(first_key.cast("string")).distinct()
        values = [row[0] for row in values_df.take(MAX_POINT_LOOKUPS + 1)]
        stored_df = self._read_with_version(self.live_folders())
        if len(values) <= MAX_POINT_LOOKUPS:
            is_match = first_key.isin([value for value in values if value is not None])
            stored_df = stored_df.where(
                is_match | first_key.isNull() if None in values else is_match
            )
        join_key = struct(*self.keys)
        keys_df = lookup_df.select(join_key.alias("_key")).distinct()
        return self._newest(
            stored_df.join(keys_df, join_key == col("_key"), "left_semi")
        )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        folders = self.live_folders()
        df = self._read_with_version(folders)
        return self._newest(df) if len(folders) > 1 else df.drop(_VERSION)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        sorted_df = df.sortWithinPartitions(*self.keys)
        return sorted_df.write.option(
            "parquet.page.row.count.limit", KEYED_ROWS_PER_PAGE
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        values = struct(*[name for name in self.schema.names if name not in self.keys])
        sort_key = struct(*self.order, _VERSION)
        latest_df = df.groupBy(*self.keys).agg(
            max_by(values, sort_key).alias("_values")
        )
        return latest_df.select(*self.keys, "_values.*").select(*self.schema.names)
