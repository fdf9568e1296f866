"""Survival analysis of right-censored time-to-event data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, product, sqrt

from tallyhouse.functions.numbers import safe_divide


def survival_curves(
    subjects: DataFrame, keys: Sequence[str], duration_col: str, event_col: str
) -> DataFrame:
    """Return the Kaplan-Meier curve of each key, with one row per distinct duration.

    ``duration_col`` is the number of whole days a subject was observed, and ``event_col`` is
    whether the event occurred on the last of them. Rows have ``n_at_risk``, ``n_events``, the
    estimated probability of ``survival`` beyond that day, and its Greenwood ``std_error``. Subjects
    are aggregated by duration first, so the window sorts at most one row per key and day.
    """
    window = Window.partitionBy(*keys).orderBy(duration_col)
    risk_window = window.rowsBetween(0, Window.unboundedFollowing)
    at_risk = col("n_at_risk")
    events = col("n_events")
    survival = product(1 - events / at_risk).over(window)
    relative_variance = F.sum(safe_divide(events / at_risk, at_risk - events)).over(
        window
    )
    std_error = survival * sqrt(coalesce(relative_variance, lit(0.0)))
    return (
        subjects.groupBy(*keys, duration_col)
        .agg(count("*").alias("_n_leaving"), count_if(event_col).alias("n_events"))
        .select(
            *keys,
            duration_col,
            F.sum("_n_leaving").over(risk_window).alias("n_at_risk"),
            events
        )
        .withColumns({"survival": survival, "std_error": std_error})
    )
