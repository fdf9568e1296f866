"""Change data capture (CDC) operators for feeds with late, out-of-order and duplicate records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, struct, when

from tallyhouse.functions.nulls import all_not_null
from tallyhouse.operators.sequences import Lead, Lag, RunningSum, Sequences


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate to the latest row per key, ordered by ``order_cols`` with nulls first.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    payload = struct(*[name for name in df.columns if name not in keys])
    latest = df.groupBy(*keys).agg(
        max_by(payload, struct(*order_cols)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(*df.columns)


def build_validity_periods(
    changes: DataFrame,
    keys: Sequence[str],
    order_cols: tuple[str, str],
    tracked_cols: Sequence[str],
    is_deletion: Column,
) -> DataFrame:
    """Build SCD Type 2 validity periods, merging consecutive versions with equal ``tracked_cols``.

    ``order_cols`` names the timestamp and change id columns. If a key has several changes at one
    timestamp, only the one with the highest id applies. A null timestamp marks the initial state.

    Returns the keys, ``version_no`` (starting at 1), the tracked columns, ``valid_from`` and the
    exclusive ``valid_to`` (null for the current version).
    """
    time_col, change_id_col = order_cols
    state = when(~is_deletion, struct(*tracked_cols))
    states = changes.groupBy(*keys, col(time_col).alias("valid_from")).agg(
        max_by(state, struct(change_id_col)).alias("_state")
    )
    is_active = all_not_null("_state")
    return (
        Sequences.of(states, keys, ["valid_from"])
        .add(_previous=Lag(col("_state")))
        .where(~col("_state").eqNullSafe(col("_previous")))
        .add(
            version_no=RunningSum(is_active.cast("int")),
            valid_to=Lead(col("valid_from")),
        )
        .rows.where(is_active)
        .select(*keys, "version_no", "_state.*", "valid_from", "valid_to")
    )
