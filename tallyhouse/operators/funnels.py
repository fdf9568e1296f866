"""Conversion funnel analysis over an ordered sequence of steps."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, get, inline, lit, struct

from tallyhouse.functions.nulls import all_not_null
from tallyhouse.functions.numbers import safe_divide
from tallyhouse.operators.skew import HotKeys, is_broadcastable
from tallyhouse.sources.scratch import materialize


def count_funnel(
    events: DataFrame,
    keys: Sequence[str],
    order_cols: tuple[str, str],
    step_col: str,
    steps: Sequence[str],
    conversion_window: timedelta,
) -> DataFrame:
    """Return ``step_no``, ``step_name``, ``n_reached`` and ``conversion`` for each of ``steps``.

    ``order_cols`` names the timestamp and event id columns. A key enters the funnel at its earliest
    event whose ``step_col`` equals the first step. It reaches each later step at the first matching
    event after the previous step, within ``conversion_window`` of entry (inclusive). Duplicate
    events do not affect the result.

    Each step is a join and a min aggregation, so a key's events are never sorted or collected.
    """
    time_col = order_cols[0]
    events = events.where(all_not_null(*keys, time_col) & col(step_col).isin(*steps))
    if not is_broadcastable(events):
        # Partition by step so that each step reads only its own events.
        events = materialize(
            events.select(*keys, *order_cols, step_col), "funnel-steps", [step_col]
        )
    hot_keys = HotKeys.find(events, keys)

    def get_step_events(name: str) -> DataFrame:
        return events.where(col(step_col) == name).select(
            *keys, struct(*order_cols).alias("_event")
        )

    progress = (
        get_step_events(steps[0])
        .groupBy(*keys)
        .agg(F.min("_event").alias("_reached"))
        .withColumns(
            {
                "_deadline": col("_reached")[time_col] + lit(conversion_window),
                "_depth": lit(1),
            }
        )
    )
    join_conditions = [
        *[
            col(f"so_far.{name}") == col(f"next.{name}")
            for name in hot_keys.join_columns
        ],
        col("_event") > col("_reached"),
        col("_event")[time_col] <= col("_deadline"),
    ]
    for name in steps[1:]:
        progress = (
            hot_keys.replicate(progress)
            .alias("so_far")
            .join(
                hot_keys.scatter(get_step_events(name)).alias("next"),
                join_conditions,
                "left",
            )
            .groupBy(*[f"so_far.{key}" for key in keys])
            .agg(
                F.min("_event").alias("_reached"),
                F.min("_deadline").alias("_deadline"),
                F.max(col("_depth") + all_not_null("_event").cast("int")).alias(
                    "_depth"
                ),
            )
        )

    step_counts = [count_if(col("_depth") > index) for index in range(len(steps))]
    step_metrics = [
        struct(
            lit(index + 1).alias("step_no"),
            lit(name).alias("step_name"),
            col("_counts")[index].alias("n_reached"),
            safe_divide(col("_counts")[index], get("_counts", index - 1)).alias(
                "conversion"
            ),
        )
        for index, name in enumerate(steps)
    ]
    return progress.agg(array(*step_counts).alias("_counts")).select(
        inline(array(*step_metrics))
    )
