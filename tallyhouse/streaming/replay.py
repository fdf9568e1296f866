"""Replay a stored table as a stream, so that a streaming job can run on historical data."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, lit, percentile_approx, when

from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.folders import create_folder, list_names, move
from tallyhouse.sources.loads import content_hash
from tallyhouse.sources.tables import Table
from tallyhouse.streaming.sinks import StreamJob

MIN_BATCHES, MAX_BATCHES = 3, 1024
# As the input grows, raise parallelism until all cores are busy, then rows per task up to the
# maximum, then the number of batches. A task's rows stay in state until the next batch completes.
MIN_ROWS_PER_TASK = 20_000
MAX_ROWS_PER_TASK = 250_000

_RANGE_COLUMN = "replay_range"
_INTERMEDIATE_BATCH_SETTINGS = {
    # The next range advances the watermark, so a no-data micro-batch is unnecessary.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    # Snapshot often, because each restart rebuilds state from all deltas since the last snapshot.
    "spark.sql.streaming.stateStore.minDeltasForSnapshot": "1",
}


@dataclass(frozen=True)
class Replay:
    """A streaming DataFrame and the staged range partitions to be moved into its source folder."""

    stream: DataFrame
    waiting: str
    delivered: str
    width: int

    def run(self, job: StreamJob) -> DataFrame:
        """Deliver one range at a time to a job reading ``stream``, and return the job's result.

        The job runs only between deliveries, so processing order does not depend on the file
        system's modification times or rename semantics.
        """
        intermediate_job = replace(
            job, settings={**job.settings, **_INTERMEDIATE_BATCH_SETTINGS}
        )
        ranges = [
            name
            for name in list_names(job.spark, self.waiting)
            if name.startswith(_RANGE_COLUMN)
        ]
        for name in ranges:
            move(job.spark, f"{self.waiting}/{name}", f"{self.delivered}/{name}")
            if name != ranges[-1]:
                intermediate_job.consume(self.width)
        return job.catch_up(self.width)


def replay(
    df: DataFrame, sort_key: Column, folder: str, min_batches: int = MIN_BATCHES
) -> Replay:
    """Prepare to stream ``df``, unchanged, in batches ordered by the integer ``sort_key``.

    The rows are staged under ``folder`` in range partitions of roughly equal size, without a
    shuffle. Calling this again resumes the replay. It raises ``ValueError`` if the input has
    changed, since a job's watermark may already have passed the changed rows.
    """
    spark = df.sparkSession
    fractions = expr(
        f"array({', '.join(f'{n / MAX_BATCHES}d' for n in range(MAX_BATCHES))})"
    )
    load_name, n_rows, quantiles = df.agg(
        content_hash(df.columns), count("*"), percentile_approx(sort_key, fractions)
    ).first()

    # Every stateful task sends the driver a metric for each state partition, so that traffic grows
    # quadratically with parallelism. Having more partitions than cores would give no speedup.
    max_parallelism = min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    parallelism = min(max_parallelism, n_rows // (min_batches * MIN_ROWS_PER_TASK) + 2)
    n_batches = max(min_batches, math.ceil(n_rows / (parallelism * MAX_ROWS_PER_TASK)))
    boundaries = {
        quantiles[n * MAX_BATCHES // n_batches] for n in range(1, n_batches) if n_rows
    }
    range_id = _assign_range(col(_RANGE_COLUMN), sorted(boundaries))
    staging_df = df.withColumn(_RANGE_COLUMN, sort_key).withColumn(
        _RANGE_COLUMN, range_id
    )
    table = Table(spark, f"{folder}/waiting", staging_df.schema, [_RANGE_COLUMN])
    if table.loads() not in ([], [load_name]):
        raise ValueError(
            f"{folder} holds the replay of a different input; use a new folder"
        )
    table.replace(staging_df, load_name)

    source_folder = create_folder(spark, f"{folder}/delivered")
    reader = spark.readStream.schema(df.schema).option("recursiveFileLookup", True)
    return Replay(
        reader.parquet(source_folder), *table.live_folders(), source_folder, parallelism
    )


def _assign_range(
    sort_key: Column, boundaries: Sequence[int], first_id: int = 0
) -> Column:
    """Binary search the sorted boundaries for each row's range ID, zero-padded to sort as text."""
    if not boundaries:
        return lit(f"{first_id:04}")
    middle = len(boundaries) // 2
    lower = _assign_range(sort_key, boundaries[:middle], first_id)
    upper = _assign_range(sort_key, boundaries[middle + 1 :], first_id + middle + 1)
    return when(sort_key < boundaries[middle], lower).otherwise(upper)
