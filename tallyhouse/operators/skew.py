"""Hot key detection and salted joins for skewed data.

A key is *hot* if it has more than one *share* of the rows: the average shuffle partition size or
the per-task row limit, whichever is smaller. A table has at most ``MAX_SHARES`` shares and so at
most that many hot keys, which makes them safe to broadcast. Hot keys are detected from a small
sample, but the sample only affects how work is distributed: every row is processed, and results
do not depend on which keys are classified as hot.

Adaptive query execution also splits skewed joins, but not full outer joins, joins that feed or
follow an aggregation on the same key, or windows.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from tallyhouse.functions.nulls import all_not_null
from tallyhouse.session import get_shuffle_partitions

# A key with fewer rows than this is not worth splitting, regardless of its share.
MIN_HOT_ROWS_SETTING = "spark.tallyhouse.minHotKeyRows"
DEFAULT_MIN_HOT_ROWS = 50_000
# A key with more rows than this is split, even if it is a small fraction of the table.
MAX_TASK_ROWS_SETTING = "spark.tallyhouse.maxKeyRowsPerTask"
DEFAULT_MAX_TASK_ROWS = 10_000_000
# A table larger than this never counts as small, regardless of the broadcast threshold.
MAX_SMALL_BYTES = 64 * 2**20

# Parts are hash-partitioned, so several small parts balance better than one full-size part.
PARTS_PER_SHARE = 4
MAX_SHARES = 2**17
SAMPLED_ROWS_PER_PART = 40

PARTS = "_parts"
SALT = "_salt"


@dataclass(frozen=True)
class HotKeys:
    """The hot keys of a table, each with the number of parts to split it into. Falsy if empty."""

    keys: Sequence[str]
    row_id: Sequence[str] = ()
    parts: DataFrame | None = None
    n_parts: int = 0

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], row_id: Sequence[str] = ()
    ) -> Self:
        """Eagerly scan ``df`` and return its hot keys. Null counts as a key.

        ``row_id`` optionally names columns that uniquely identify a row; see
        :func:`planning_sample`. A small table is not scanned and has no hot keys.
        """
        if is_broadcastable(df):
            return cls(keys, row_id)
        rate = planning_sample_rate(df.sparkSession)
        return cls.in_sample(planning_sample(df, rate, row_id), rate, keys, row_id)

    @classmethod
    def in_sample(
        cls,
        sample: DataFrame,
        rate: float,
        keys: Sequence[str],
        row_id: Sequence[str] = (),
    ) -> Self:
        """Return the hot keys of a table, given a sample that was taken from it at ``rate``."""
        key_sizes = sample.groupBy(*keys).agg((count("*") / rate).alias("_size"))
        return cls.by_size(key_sizes, col("_size"), keys, row_id)

    @classmethod
    def by_size(
        cls,
        key_sizes: DataFrame,
        size: Column,
        keys: Sequence[str],
        row_id: Sequence[str] = (),
    ) -> Self:
        """Return the hot keys of a table, given one row per key with its row count."""
        spark = key_sizes.sparkSession
        share = col("_share")
        hot_df = (
            key_sizes.withColumn(
                "_share", key_sizes.agg(_rows_per_share(spark, F.sum(size))).scalar()
            )
            .where(size > greatest(share, lit(_min_hot_rows(spark))))
            .select(
                *keys, ceil(size / share * PARTS_PER_SHARE).cast("int").alias(PARTS)
            )
        )
        if not len(collected := hot_df.toArrow()):
            return cls(keys, row_id)
        parts = spark.createDataFrame(collected, hot_df.schema)
        return cls(keys, row_id, parts, sum(collected[PARTS].to_pylist()))

    def __bool__(self) -> bool:
        return self.parts is not None

    @property
    def join_columns(self) -> list[str]:
        """The join keys, including the salt column if there are hot keys."""
        return [*self.keys, SALT] if self else list(self.keys)

    def tag(self, df: DataFrame) -> DataFrame:
        """Add the ``PARTS`` column, which is null for rows of non-hot keys."""
        if not self:
            return df.withColumn(PARTS, lit(None).cast("int"))
        return broadcast_left_join(df, self.parts, self.keys)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the rows of non-hot keys and the rows of hot keys."""
        tagged = self.tag(df)
        is_non_hot = col(PARTS).isNull()
        return tagged.where(is_non_hot).drop(PARTS), tagged.where(~is_non_hot).drop(
            PARTS
        )

    def scatter(self, df: DataFrame) -> DataFrame:
        """Salt each hot key's rows across its parts. Salts are deterministic on task retry."""
        if not self:
            return df
        hash_cols = self.row_id or [spark_partition_id(), *df.columns]
        salt = pmod(xxhash64(*hash_cols), coalesce(PARTS, lit(1))).cast("int")
        return self.tag(df).withColumn(SALT, salt).drop(PARTS)

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each hot key's rows once per salt value."""
        if not self:
            return df
        salts = sequence(lit(0), coalesce(PARTS, lit(1)) - 1)
        return self.tag(df).withColumn(SALT, explode(salts)).drop(PARTS)

    def join(
        self, facts: DataFrame, lookup: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join ``facts`` to a lookup table with few rows per key, salting these hot keys."""
        if how not in ("inner", "left"):
            raise ValueError(f"A salted join is 'inner' or 'left', not {how!r}")
        return (
            self.scatter(facts)
            .join(self.replicate(lookup), self.join_columns, how)
            .drop(SALT)
        )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    row_id: Sequence[str] = (),
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to a table with few rows per key; ``how`` is 'inner' or 'left'.

    A small lookup table is broadcast. Otherwise the keys that are hot in ``facts`` are salted.
    Pass ``like`` to detect them from a cheaper table with a similar key distribution.
    """
    if is_broadcastable(lookup):
        return HotKeys(keys).join(facts, broadcast(lookup), how)
    return HotKeys.find(facts if like is None else like, keys, row_id).join(
        facts, lookup, how
    )


def full_lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like :func:`lookup_join`, but as a full outer join."""
    hot_keys = HotKeys.find(facts, keys)
    if not hot_keys:
        return facts.join(lookup, list(keys), "full")
    salted = hot_keys.scatter(facts).withColumn("_is_fact", lit(True))
    joined = salted.join(
        hot_keys.tag(hot_keys.replicate(lookup)), hot_keys.join_columns, "full"
    )
    # A hot key always has fact rows, so unmatched replicas of its lookup row are dropped. The
    # exception is a null key, which never matches, so one replica is kept.
    is_unmatched = isnull(PARTS) | (~all_not_null(*keys) & (col(SALT) == 0))
    return joined.where(col("_is_fact") | is_unmatched).drop("_is_fact", PARTS, SALT)


def repartition_if_small(df: DataFrame, row_id: Sequence[str]) -> DataFrame:
    """Repartition a small table across all cores before expensive per-row work.

    Such a table may be a single row group, which only one task can read.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parallelism, *row_id) if is_broadcastable(df) else df


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a table is within the session's broadcast threshold, without running a job.

    This is the check that Spark makes before it broadcasts: the optimizer's size estimate against
    ``spark.sql.autoBroadcastJoinThreshold``. PySpark has no public API for it.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= min(threshold, MAX_SMALL_BYTES)


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's estimate of a table's size."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def planning_sample_rate(spark: SparkSession) -> float:
    """Return the lowest sampling rate at which the smallest hot key is still detectable."""
    return min(1.0, SAMPLED_ROWS_PER_PART / _min_hot_rows(spark))


def planning_sample(
    df: DataFrame, rate: float, row_id: Sequence[str] = ()
) -> DataFrame:
    """Sample about ``rate`` of the rows, for planning how to distribute work across tasks.

    With ``row_id``, rows are sampled by a hash of those columns. Spark pushes that filter through
    a ``distinct`` down to the scan, so sampling avoids a full shuffle.
    """
    if rate >= 1:
        return df
    if not row_id:
        return df.sample(rate, seed=0)
    return df.where(xxhash64(*row_id) < int((2 * rate - 1) * 2**63))


def broadcast_left_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a null-safe broadcast left join. Without keys, ``lookup`` must have one row.

    Only for lookup tables with at most one row per part of a hot key. That bounds them to
    ``MAX_SHARES * (PARTS_PER_SHARE + 1)`` rows, regardless of data size.
    """
    value_cols = [name for name in lookup.columns if name not in keys]
    if not keys:
        return df.withColumns(
            {name: lookup.select(name).scalar() for name in value_cols}
        )
    join_key = struct(*keys).alias("_key")
    broadcast_df = broadcast(lookup.select(join_key, *value_cols))
    return df.select("*", join_key).join(broadcast_df, "_key", "left").drop("_key")


def _rows_per_share(spark: SparkSession, n_rows: Column) -> Column:
    max_task_rows = int(
        spark.conf.get(MAX_TASK_ROWS_SETTING, str(DEFAULT_MAX_TASK_ROWS))
    )
    target_rows = least(n_rows / get_shuffle_partitions(spark), lit(max_task_rows))
    return greatest(target_rows, n_rows / MAX_SHARES)


def _min_hot_rows(spark: SparkSession) -> int:
    return max(1, int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(DEFAULT_MIN_HOT_ROWS))))
