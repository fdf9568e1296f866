"""Per-key window metrics: row number, previous value, running and trailing totals, and rank."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, lit, rank, row_number, unix_date, when

from tallyhouse.functions.times import date_of
from tallyhouse.operators.sequences import LastNonNull, Lag, RunningSum, Sequences
from tallyhouse.operators.skew import HotKeys, lookup_join
from tallyhouse.sources.scratch import materialize


def with_standings(
    df: DataFrame,
    keys: Sequence[str],
    order: tuple[str, str],
    value_col: str,
    trailing_days: int,
) -> DataFrame:
    """Add five window metrics, computed within each key.

    ``order`` names a time column and a unique id. Keys, times and values must not be null.

    - ``position``: the 1-based row number in that order.
    - ``previous_value``: the value of the previous row.
    - ``running_total``: the sum of the values up to and including the row.
    - ``trailing_total``: the sum over the ``trailing_days`` full days ending on the row's date.
    - ``value_rank``: 1 plus the number of rows with a greater value.

    Non-hot keys need a single shuffle. Only hot keys use the more expensive sliced computation.
    """
    time_col, row_id = order
    with_day = df.withColumn("_day", unix_date(date_of(time_col)))
    hot_keys = HotKeys.find(df, keys, [row_id])
    if not hot_keys:
        return _standings_by_window(
            with_day, keys, order, value_col, trailing_days
        ).drop("_day")
    non_hot_df, hot_df = hot_keys.split(with_day)
    return (
        _standings_by_window(non_hot_df, keys, order, value_col, trailing_days)
        .unionByName(
            _standings_by_slice(
                materialize(hot_df, "hot-keys"), keys, order, value_col, trailing_days
            )
        )
        .drop("_day")
    )


def _standings_by_window(
    df: DataFrame,
    keys: Sequence[str],
    order: tuple[str, str],
    value_col: str,
    trailing_days: int,
) -> DataFrame:
    key_window = Window.partitionBy(*keys)
    # Ordering by day first lets this window and the trailing window share a sort.
    time_window = key_window.orderBy("_day", *order)
    running_window = time_window.rowsBetween(Window.unboundedPreceding, 0)
    trailing_window = key_window.orderBy("_day").rangeBetween(1 - trailing_days, 0)
    return df.withColumns(
        {
            "position": row_number().over(time_window).cast("bigint"),
            "previous_value": lag(value_col).over(time_window),
            "running_total": F.sum(value_col).over(running_window),
            "trailing_total": F.sum(value_col).over(trailing_window),
            "value_rank": rank()
            .over(key_window.orderBy(desc(value_col)))
            .cast("bigint"),
        }
    )


def _standings_by_slice(
    df: DataFrame,
    keys: Sequence[str],
    order: tuple[str, str],
    value_col: str,
    trailing_days: int,
) -> DataFrame:
    """Compute the same columns by slicing on time, then value; trailing totals use daily sums."""
    row_id = order[1]
    value = col(value_col)
    one = lit(1)
    by_time = Sequences.of(df, keys, order).add(
        position=RunningSum(one),
        previous_value=Lag(value),
        running_total=RunningSum(value),
    )

    # Tied values take the row number of the first tied row as their rank.
    rank_if_first = when(~value.eqNullSafe(col("_above")), col("_place"))
    by_value = materialize(by_time.rows, "hot-keys").withColumn("_negated", -value)
    ranked = (
        Sequences.of(by_value, keys, ["_negated", row_id])
        .add(_place=RunningSum(one), _above=Lag(value))
        .add(value_rank=LastNonNull(rank_if_first))
        .rows.drop("_negated", "_place", "_above")
    )

    window = (
        Window.partitionBy(*keys).orderBy("_day").rangeBetween(1 - trailing_days, 0)
    )
    daily_sums = df.groupBy(*keys, "_day").agg(F.sum(value_col).alias("_total"))
    totals = daily_sums.select(
        *keys, "_day", F.sum("_total").over(window).alias("trailing_total")
    )
    totals = materialize(totals, "trailing-totals")
    return lookup_join(ranked, totals, [*keys, "_day"], row_id=[row_id], like=df)
