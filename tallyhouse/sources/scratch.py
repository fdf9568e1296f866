"""Materialize intermediate tables in the cluster's shared storage."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallyhouse.session import temporary_settings
from tallyhouse.sources.folders import (
    create_temporary_folder,
    remove_own_folder,
    short_lived_folder,
)
from tallyhouse.sources.tables import AppendTable

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Upstream shuffle files are never read again once the rows are materialized.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Spark's placeholder for null in a partition folder name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset and fall back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return _get_local_temp_folder()


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="tallyhouse-")


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a subfolder of the shared folder that is removed when the application exits."""
    return create_temporary_folder(
        spark, get_shared_folder(spark), f"tallyhouse-{label}"
    )


def materialize(
    rows: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads from it.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, it computes the
    rows once, stores them in a columnar format, and gives the optimizer accurate size statistics.
    """
    return materialize_to(
        rows, create_scratch_folder(rows.sparkSession, label), partition_by
    )


def materialize_with_metrics(
    rows: DataFrame, label: str, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return aggregate metrics observed during the write."""
    observation = Observation()
    metrics = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return materialize(rows.observe(observation, *metrics), label), observation.get


@contextmanager
def short_lived_table(
    rows: DataFrame,
    label: str,
    partition_by: Sequence[str] = (),
    parent: str | None = None,
    keep_in: AppendTable | None = None,
) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the table when the ``with`` block exits.

    The table is written to a new folder under ``parent``, which defaults to the shared folder. If
    ``keep_in`` is given and the block succeeds, only rows whose first partition column is null are
    deleted; the remaining files are moved into ``keep_in``. See :meth:`AppendTable.append_folder`.
    """
    spark = rows.sparkSession
    with short_lived_folder(
        spark, parent or get_shared_folder(spark), f"tallyhouse-{label}"
    ) as folder:
        yield materialize_to(rows, folder, partition_by)
        if keep_in:
            remove_own_folder(
                spark, f"{folder}/rows/{partition_by[0]}={_NULL_PARTITION}"
            )
            keep_in.append_folder(f"{folder}/rows")


def materialize_to(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` as Parquet under ``folder`` and return a DataFrame that reads them back."""
    spark, path = rows.sparkSession, f"{folder}/rows"
    with temporary_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block, keeping the lineage for recovery."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
