"""Stream-stream interval joins on event time."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit, unix_micros

from tallyhouse.functions.numbers import floor_div
from tallyhouse.functions.times import to_micros

# For two streams derived from the same ordered feed, where either watermark is valid for both.
# By default Spark uses the minimum watermark, and evicts no state while the slower stream is idle.
MAX_WATERMARK_SETTINGS = {"spark.sql.streaming.multipleWatermarkPolicy": "max"}


def join_within(
    causes_df: DataFrame,
    effects_df: DataFrame,
    keys: Sequence[str],
    max_delay: timedelta,
) -> DataFrame:
    """Join each effect to all causes with the same keys from up to ``max_delay`` before it.

    Both streams need a watermarked ``event_time``; rows are evicted from state once they can no
    longer match. Select from the result with the prefixes ``cause.`` and ``effect.``.

    The join key includes a time bin, which spreads a hot key's state across partitions and limits
    comparisons to rows that are close in time. Effects are replicated to two bins, so pass the
    lower-volume stream as ``effects_df`` where possible.
    """
    bin_id = floor_div(unix_micros("event_time"), to_micros(max_delay))
    left_df = causes_df.withColumn("_bin", bin_id).alias("cause")
    right_df = effects_df.withColumn("_bin", explode(array(bin_id - 1, bin_id))).alias(
        "effect"
    )
    cause_time = col("cause.event_time")
    effect_time = col("effect.event_time")
    return left_df.join(
        right_df,
        [
            *[
                col(f"cause.{name}") == col(f"effect.{name}")
                for name in [*keys, "_bin"]
            ],
            effect_time >= cause_time,
            effect_time <= cause_time + lit(max_delay),
        ],
    )
