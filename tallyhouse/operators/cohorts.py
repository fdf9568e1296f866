"""Cohort retention and exact rolling counts of active keys.

Both operators first deduplicate events to one row per key and day or week. This limits skew: the
row count per key is bounded by the date range, regardless of event volume.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    date_add,
    datediff,
    explode,
    lead,
    least,
    lit,
    sequence,
    when,
)

from tallyhouse.functions.nulls import all_not_null
from tallyhouse.functions.numbers import safe_divide
from tallyhouse.functions.times import date_of, week_start


def weekly_retention(
    events: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Count active keys by the week they were first seen and the number of weeks since.

    Returns ``cohort_week``, ``age_weeks``, ``n_active``, ``cohort_size`` and ``retained_share``.
    """
    weeks = events.where(all_not_null(*keys, time_col)).select(
        *keys, week_start(time_col).alias("_week")
    )
    age_weeks = (datediff("_week", "cohort_week") / 7).cast("int")
    # The whole cohort is active in its first week, so the maximum count is the cohort size.
    cohort_size = F.max("n_active").over(Window.partitionBy("cohort_week"))
    return (
        weeks.distinct()
        .withColumn("cohort_week", F.min("_week").over(Window.partitionBy(*keys)))
        .groupBy("cohort_week", age_weeks.alias("age_weeks"))
        .agg(count("*").alias("n_active"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retained_share", safe_divide(col("n_active"), col("cohort_size")))
    )


def rolling_distinct_counts(
    events: DataFrame, keys: Sequence[str], time_col: str, spans: Sequence[int]
) -> DataFrame:
    """Count distinct keys over trailing windows, for each ``activity_date`` with events.

    Each window length ``n`` in ``spans``, in days, produces a column ``active_{n}d``. On any date,
    a key is counted only through its most recent active day, which turns the distinct counts into
    sums. Active days are pre-aggregated by how long they remain the most recent, then exploded over
    the following dates, so longer windows add no work per key.
    """
    days = (
        events.where(all_not_null(*keys, time_col))
        .select(*keys, date_of(time_col).alias("_day"))
        .distinct()
    )
    next_active_day = lead("_day").over(Window.partitionBy(*keys).orderBy("_day"))
    age_days = col("_age")
    return (
        days.withColumn(
            "_latest_for", least(datediff(next_active_day, "_day"), lit(max(spans)))
        )
        .groupBy("_day", "_latest_for")
        .agg(count("*").alias("_keys"))
        .withColumn("_age", explode(sequence(lit(0), col("_latest_for") - 1)))
        .groupBy(date_add("_day", age_days).alias("activity_date"))
        .agg(
            bool_or(age_days == 0).alias("_has_events"),
            *[
                F.sum(when(age_days < n, col("_keys"))).alias(f"active_{n}d")
                for n in spans
            ],
        )
        .where("_has_events")
        .drop("_has_events")
    )
