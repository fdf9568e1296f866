"""As-of (point-in-time) joins."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from tallyhouse.functions.nulls import all_not_null
from tallyhouse.operators.sequences import LastNonNull, Sequences


def join_asof(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_order: tuple[str, str],
    right_order: tuple[str, str],
    tolerance: timedelta | None = None,
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its timestamp.

    ``left_order`` and ``right_order`` each name a timestamp column and an id column. Rows with the
    same id are treated as duplicates and count once. Timestamp ties on the right are broken by the
    highest id. The right columns are null if there is no match, if the match is more than
    ``tolerance`` older, or if the left key or timestamp is null. The two sides must not share
    column names other than the join keys.

    To avoid generating row pairs, both tables are unioned into one timeline per key and the latest
    right row is forward-filled.
    """
    (left_time, left_id), (right_time, right_id) = left_order, right_order
    value_cols = [name for name in right.columns if name not in keys]
    if conflicting_cols := sorted(set(value_cols) & set(left.columns)):
        raise ValueError(f"Both sides have the columns {conflicting_cols}")

    tagged_right = right.where(all_not_null(*keys, right_time)).select(
        *keys,
        col(right_time).alias(left_time),
        col(right_id).alias("_state_id"),
        lit(False).alias("_is_left"),
        struct(*value_cols).alias("_state"),
    )
    tagged_left = left.withColumn("_is_left", lit(True))
    timeline = tagged_left.unionByName(tagged_right, allowMissingColumns=True)
    matched = (
        Sequences.of_distinct(
            timeline, keys, [left_time, "_is_left", "_state_id", left_id]
        )
        .add(_match=LastNonNull(col("_state")))
        .rows.where("_is_left")
    )
    if tolerance is not None:
        match_age = col(left_time) - col("_match")[right_time]
        matched = matched.withColumn(
            "_match", when(match_age <= lit(tolerance), col("_match"))
        )
    return matched.select(*left.columns, "_match.*")
