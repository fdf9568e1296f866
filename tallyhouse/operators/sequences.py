"""Skew-tolerant window functions over ordered rows.

A standard window sorts all rows of a key in one task. Here each hot key is range-partitioned into
slices of similar size, and the window runs per slice. State that crosses slice boundaries (a
running total, the preceding row) is computed from one summary row per slice and broadcast back.
Non-hot keys form a single slice, and without hot keys the plan is identical to that of a standard
window.

Example::

    Sequences.of(orders, ["customer"], ["day", "order_id"]).add(
        spent=RunningSum(F.col("price")), last_price=Lag(F.col("price"))
    ).rows
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    cume_dist,
    get,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DecimalType

from tallyhouse.functions.nulls import all_not_null
from tallyhouse.operators.skew import (
    PARTS,
    SAMPLED_ROWS_PER_PART,
    HotKeys,
    broadcast_left_join,
    is_broadcastable,
    planning_sample_rate,
    planning_sample,
)
from tallyhouse.sources.scratch import materialize

SMALL_SEQUENCE_SLICES = 16

SLICE = "_slice"
IS_SLICED = "_is_sliced"


@dataclass(frozen=True)
class WindowFunction(ABC):
    """A window function that can be evaluated slice by slice."""

    value: Column

    @abstractmethod
    def summarize(self, sort_key: Column) -> Column:
        """Aggregate a slice's rows into the summary that other slices need."""

    @abstractmethod
    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        """Combine the summaries of a key's other slices into the value carried into this slice."""

    @abstractmethod
    def evaluate(self, carried: Column, row_window: WindowSpec) -> Column:
        """Compute a row's result from its own slice and the carried value, which may be null."""


class RunningSum(WindowFunction):
    """The sum of the non-null values up to and including the current row."""

    def summarize(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        return F.sum(summary).over(
            slice_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def evaluate(self, carried: Column, row_window: WindowSpec) -> Column:
        slice_sum = F.sum(self.value).over(
            row_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return coalesce(slice_sum + carried, slice_sum, carried)


class LastNonNull(WindowFunction):
    """The last non-null value up to and including the current row."""

    def summarize(self, sort_key: Column) -> Column:
        return max_by(self.value, when(self.value.isNotNull(), sort_key))

    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        return last(summary, True).over(
            slice_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def evaluate(self, carried: Column, row_window: WindowSpec) -> Column:
        latest = last(self.value, True).over(
            row_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return coalesce(latest, carried)


class Lag(WindowFunction):
    """The value in the previous row, or null for a key's first row."""

    def summarize(self, sort_key: Column) -> Column:
        return max_by(self.value, sort_key)

    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        return lag(summary).over(slice_window)

    def evaluate(self, carried: Column, row_window: WindowSpec) -> Column:
        has_previous = lag(lit(True)).over(row_window)
        return when(has_previous, lag(self.value).over(row_window)).otherwise(carried)


class Lead(WindowFunction):
    """The value in the next row, or null for a key's last row."""

    def summarize(self, sort_key: Column) -> Column:
        return min_by(self.value, sort_key)

    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        return lead(summary).over(slice_window)

    def evaluate(self, carried: Column, row_window: WindowSpec) -> Column:
        has_next = lead(lit(True)).over(row_window)
        return when(has_next, lead(self.value).over(row_window)).otherwise(carried)


@dataclass(frozen=True)
class _SliceBoundaries:
    """Slice boundaries per hot key: ``_cuts`` is the sorted array of sort keys that start a slice.

    The table is a constant, so a row's slice depends only on the row itself. The assignment is
    therefore deterministic across plan branches and task retries.
    """

    table: DataFrame
    longest: int

    @classmethod
    def even(cls, sample: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Self:
        """Compute boundaries that split each key's sampled rows into ``PARTS`` equal slices."""
        quantile = cume_dist().over(Window.partitionBy(*keys).orderBy(*order))
        boundaries = (
            sample.withColumn("_part", ceil(quantile * col(PARTS)))
            .where(col("_part") > 1)
            .groupBy(*keys, "_part")
            .agg(F.min(struct(*order)).alias("_first"))
            .groupBy(*keys)
            .agg(sort_array(collect_list("_first")).alias("_cuts"))
        )
        collected = boundaries.toArrow()
        max_length = max(
            (len(sort_keys) for sort_keys in collected["_cuts"]), default=0
        )
        return cls(
            sample.sparkSession.createDataFrame(collected, boundaries.schema),
            max_length,
        )

    def assign(
        self, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> DataFrame:
        """Add ``SLICE``, which is non-decreasing in a key's order, and the ``IS_SLICED`` flag."""
        df = broadcast_left_join(df, self.table, keys).withColumns(
            {
                IS_SLICED: all_not_null("_cuts"),
                SLICE: lit(0),
                "_position": struct(*order),
            }
        )
        # Binary search for the number of boundaries at or before the row, one bit per projection.
        for bit in reversed(range(self.longest.bit_length())):
            past_boundary = get("_cuts", col(SLICE) + (2**bit - 1)) <= col("_position")
            df = df.withColumn(
                SLICE, col(SLICE) + when(past_boundary, 2**bit).otherwise(0)
            )
        return df.drop("_cuts", "_position")


@dataclass(frozen=True)
class Sequences:
    """Rows in ascending order within each key. Successive steps share one shuffle and one sort."""

    _rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        like: DataFrame | None = None,
    ) -> Self:
        """Build sequences, eagerly scanning ``df`` (or the cheaper proxy ``like``) for hot keys.

        ``order`` must be unique within a key, and sorts nulls first. Without keys, all rows form
        one sequence.
        """
        boundaries = _plan_slice_boundaries(
            df if like is None else like, keys, order, row_id=[*keys, *order]
        )
        return cls(
            boundaries.assign(df, keys, order) if boundaries else df, keys, order
        )

    @classmethod
    def of_distinct(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> Self:
        """Like ``of(df.distinct(), ...)``, for data where only exact duplicates tie in ``order``.

        Duplicates are adjacent after sorting, so dropping them needs no extra shuffle. Only hot
        keys, where any heavy duplication would be, are deduplicated up front. Their rows are
        materialized so that computing the carried values does not rescan the rest of the table.
        """
        if boundaries := _plan_slice_boundaries(df, keys, order):
            sliced = boundaries.assign(df, keys, order)
            hot_df = materialize(sliced.where(IS_SLICED).distinct(), "hot-rows")
            non_hot_df = sliced.where(~col(IS_SLICED)).withColumn(IS_SLICED, lit(False))
            df = hot_df.unionByName(non_hot_df)
        sequences = cls(df, keys, order)
        sort_key = struct(*order)
        is_duplicate = sort_key.eqNullSafe(lag(sort_key).over(sequences._window()))
        flagged = sequences._rows.withColumn("_is_copy", is_duplicate)
        return replace(
            sequences, _rows=flagged.where(~col("_is_copy")).drop("_is_copy")
        )

    @property
    def rows(self) -> DataFrame:
        """The rows with all columns added so far."""
        return self._rows.drop(SLICE, IS_SLICED)

    def where(self, condition: Column) -> Self:
        """Filter the rows; later window functions see only those that match."""
        return replace(self, _rows=self._rows.where(condition))

    def add(self, **functions: WindowFunction) -> Self:
        """Add one column per window function. Each may use columns from an earlier ``add``."""
        window = self._window()
        without_carry = self._rows.withColumns(
            {name: fn.evaluate(lit(None), window) for name, fn in functions.items()}
        )
        if SLICE not in self._rows.columns:
            return replace(self, _rows=without_carry)

        results = {}
        for name, fn in functions.items():
            result = fn.evaluate(col("_carried")[name], window)
            # Adding a carried total widens a decimal, but the type must not depend on the data.
            dtype = without_carry.schema[name].dataType
            results[name] = (
                result.cast(dtype) if isinstance(dtype, DecimalType) else result
            )
        df = broadcast_left_join(
            self._rows, self._carried(functions), [*self.keys, SLICE]
        )
        return replace(self, _rows=df.withColumns(results).drop("_carried"))

    def _window(self) -> WindowSpec:
        # Partitioning by the flag too lets a later summary sort only the rows of hot keys.
        slice_cols = [SLICE, IS_SLICED] if SLICE in self._rows.columns else []
        return Window.partitionBy(*self.keys, *slice_cols).orderBy(*self.order)

    def _carried(self, functions: dict[str, WindowFunction]) -> DataFrame:
        """Return one row per slice of a hot key, with each window function's carried value."""
        sort_key = struct(*self.order)
        aggregates = [
            fn.summarize(sort_key).alias(name) for name, fn in functions.items()
        ]
        summaries = (
            self._rows.where(IS_SLICED)
            .groupBy(*self.keys, SLICE)
            .agg(struct(*aggregates).alias("_summary"))
        )
        window = Window.partitionBy(*self.keys).orderBy(SLICE)
        carried = [
            fn.carry(col("_summary")[name], window).alias(name)
            for name, fn in functions.items()
        ]
        return summaries.select(*self.keys, SLICE, struct(*carried).alias("_carried"))


def _plan_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], row_id: Sequence[str] = ()
) -> _SliceBoundaries | None:
    """Compute slice boundaries for the hot keys, if there are any, in a single scan of ``df``."""
    if is_broadcastable(df):
        if keys:
            return None
        # An unkeyed sequence is always sliced; for a small one, arbitrary boundaries suffice.
        split_points = (
            df.select(*order).orderBy(xxhash64(*order)).limit(SMALL_SEQUENCE_SLICES)
        )
        return _SliceBoundaries.even(
            split_points.withColumn(PARTS, lit(SMALL_SEQUENCE_SLICES)), keys, order
        )

    rate = planning_sample_rate(df.sparkSession)
    sample = planning_sample(df.select(*keys, *order), rate, row_id).persist()
    try:
        hot_keys = HotKeys.in_sample(sample, rate, keys)
        total_parts = hot_keys.n_parts or SMALL_SEQUENCE_SLICES
        if not keys:
            hot_df = sample.withColumn(PARTS, lit(total_parts))
        elif hot_keys:
            hot_df = hot_keys.tag(sample).where(all_not_null(PARTS))
        else:
            return None
        # The sample grows with the table, so downsample it to a fixed size before sorting.
        downsample_rate = total_parts * SAMPLED_ROWS_PER_PART / max(sample.count(), 1)
        return _SliceBoundaries.even(
            planning_sample(hot_df, downsample_rate), keys, order
        )
    finally:
        sample.unpersist()
