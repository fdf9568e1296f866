"""Jobs for price outlier detection, price elasticity and promotion analysis."""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    log,
    log1p,
    stack,
    struct,
    when,
)

from tallyhouse.functions.nulls import all_not_null
from tallyhouse.functions.numbers import safe_divide
from tallyhouse.functions.times import DAY, epoch_micros, to_micros, week_start
from tallyhouse.models.slopes import fit_fixed_effects_slopes
from tallyhouse.operators.periods import merge_periods, period_totals
from tallyhouse.operators.quantiles import exact_quantile
from tallyhouse.operators.sequences import Lag, Sequences
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.catalog import (
    PROMOTION_BOUNDS,
    is_event_type,
    read_events,
    read_table,
)
from tallyhouse.sources.scratch import materialize

# Prices drift, so a tick that is 100x too high may still be less than 100x the median.
OUTLIER_FACTOR = 10


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each price tick as missing, zero, high or ok using its product's exact median."""
    ticks = read_table(spark, data_dir, "price_ticks")
    price = col("price")
    median = col("median_price")
    # Scale by 1000 so every price, and the mean of any two, is an integer a double stores exactly.
    scaled_ticks = ticks.withColumn("thousandths", (price * 1000).cast("bigint"))
    decimal_median = (col("quantile").cast("bigint") * lit(Decimal("0.001"))).cast(
        "decimal(13,3)"
    )
    medians = exact_quantile(scaled_ticks, ["product_id"], "thousandths", 0.5).select(
        "product_id", decimal_median.alias("median_price")
    )
    status = (
        when(price.isNull(), "missing")
        .when(price <= 0, "zero")
        .when((median > 0) & (price >= OUTLIER_FACTOR * median), "high")
        .otherwise("ok")
    )
    ticks_with_median = lookup_join(ticks, medians, ["product_id"], "left", ["tick_id"])
    return ticks_with_median.select(*ticks.columns, median, status.alias("status"))


PRICE_OUTLIERS_SQL = """
    SELECT *, median(price::DECIMAL(13,3)) OVER (PARTITION BY product_id) AS median_price,
           CASE WHEN price IS NULL THEN 'missing' WHEN price <= 0 THEN 'zero'
                WHEN median_price > 0 AND price >= 10 * median_price THEN 'high'
                ELSE 'ok' END AS status
    FROM price_ticks
"""


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price elasticity per category from weekly product purchases and minimum prices.

    The elasticity is the slope of ln(1 + purchases) on ln(price). Product fixed effects prevent
    differences between expensive and cheap products from being mistaken for a price effect.
    """
    join_keys = ["product_id", "week"]
    weekly_prices = (
        read_table(spark, data_dir, "price_ticks")
        .where(col("price") > 0)
        .groupBy("product_id", week_start("tick_ts").alias("week"))
        .agg(F.min("price").alias("price"))
    )
    week = week_start("event_ts").alias("week")
    is_purchase = is_event_type("purchase")
    weekly_purchases = read_events(
        spark, data_dir, "product_id", week, where=is_purchase
    ).groupBy(join_keys)
    products = read_table(spark, data_dir, "products").where(
        all_not_null("category_id")
    )
    observations = weekly_prices.join(weekly_purchases.count(), join_keys, "left").join(
        products, "product_id"
    )
    log_demand = log1p(coalesce("count", lit(0)))
    slopes = fit_fixed_effects_slopes(
        observations, ["category_id"], "product_id", log("price"), log_demand
    )
    return slopes.toDF(
        "category_id", "n_products", "n_observations", "elasticity", "std_error"
    )


def promotion_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each product's overlapping or adjacent promotions into continuous periods."""
    promotions = read_table(spark, data_dir, "promotions")
    periods = merge_periods(promotions, ["product_id"], PROMOTION_BOUNDS)
    return periods.withColumnRenamed("n_merged", "n_promotions")


PROMOTED_PERIODS_SQL = """
    WITH reaches AS (
        SELECT *, max(until) OVER (PARTITION BY product_id ORDER BY starts_ts, promo_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered
        FROM (SELECT *, coalesce(ends_ts, 'infinity') AS until FROM promotions)
        WHERE until > starts_ts),
    numbered AS (
        SELECT *, count(*) FILTER (covered IS NULL OR covered < starts_ts)
                  OVER (PARTITION BY product_id ORDER BY starts_ts, promo_id) AS period_no
        FROM reaches)
    SELECT product_id, period_no, min(starts_ts) AS starts_ts,
           nullif(max(until), 'infinity') AS ends_ts, count(*) AS n_promotions
    FROM numbered GROUP BY ALL
"""


def promotion_uplift(
    spark: SparkSession, data_dir: str, baseline_days: int = 28
) -> DataFrame:
    """Compare a product's daily purchase rate in each promotion period with the preceding baseline.

    The baseline looks back up to ``baseline_days`` without overlapping the product's previous
    promotion period. Both intervals are clipped to the log's time range, and periods outside it are
    excluded. ``uplift`` is the relative increase (0.5 means +50%), or null if the baseline has no
    purchases.
    """
    activity_log = read_table(spark, data_dir, "activity_log")
    bound_aggregations = F.min("received_ts").alias("log_start"), F.max(
        "received_ts"
    ).alias("log_end")
    log_bounds = materialize(activity_log.agg(*bound_aggregations), "span")
    promotion_periods = materialize(promotion_calendar(spark, data_dir), "calendar")
    period_keys = ["product_id", "period_no"]
    baseline_start = col("since")
    promo_start = col("start")
    promo_end = col("end")
    lookback_start = col("starts_ts") - lit(timedelta(days=baseline_days))
    phases = stack(
        lit(2),
        lit(False),
        baseline_start,
        promo_start,
        lit(True),
        promo_start,
        promo_end,
    )
    duration_days = (epoch_micros("until") - epoch_micros("since")) / to_micros(DAY)
    intervals = (
        Sequences.of(promotion_periods, ["product_id"], ["period_no"])
        .add(previous_end=Lag(col("ends_ts")))
        .rows.withColumns(
            {name: log_bounds.select(name).scalar() for name in log_bounds.columns}
        )
        .withColumn("since", greatest(lookback_start, "previous_end", "log_start"))
        .withColumn("start", greatest("starts_ts", "log_start"))
        .withColumn("end", least("ends_ts", "log_end"))
        .where(all_not_null("log_end") & (promo_start < promo_end))
        .select(*period_keys, phases.alias("promoted", "since", "until"))
        .withColumn(
            "stretch", struct(*period_keys, "promoted", duration_days.alias("days"))
        )
    )
    sales = read_events(
        spark, data_dir, "product_id", "event_ts", where=is_event_type("purchase")
    )
    purchase_counts = period_totals(
        materialize(sales.drop("event_id"), "sales"),
        materialize(intervals, "stretches"),
        ["product_id"],
        "event_ts",
        ("since", "until"),
        "stretch",
        {"purchases": lit(1)},
    ).select("stretch.*", "purchases")

    def compute_daily_rate(phase: str) -> Column:
        return safe_divide(col(f"{phase}_purchases"), col(f"{phase}_days"))

    phase_aggregations = [
        F.max(when(col("promoted") == is_promoted, col(metric))).alias(
            f"{phase}_{metric}"
        )
        for phase, is_promoted in (("promoted", True), ("baseline", False))
        for metric in ("days", "purchases")
    ]
    uplift = (
        safe_divide(compute_daily_rate("promoted"), compute_daily_rate("baseline")) - 1
    )
    return (
        purchase_counts.groupBy(*period_keys)
        .agg(*phase_aggregations)
        .withColumn("uplift", uplift)
    )


PROMOTION_UPLIFT_SQL = f"""
    WITH span AS (SELECT min(received_ts) AS log_start, max(received_ts) AS log_end
                  FROM activity_log HAVING count(*) > 0),
    periods AS (
        SELECT product_id, period_no, greatest(starts_ts, log_start) AS opens,
               least(ends_ts, log_end) AS closes,
               greatest(starts_ts - INTERVAL 28 DAY, log_start,
                        lag(ends_ts) OVER (PARTITION BY product_id ORDER BY period_no)) AS since
        FROM ({PROMOTED_PERIODS_SQL}), span)
    SELECT product_id, period_no,
           date_diff('microsecond', opens, closes) / 86400e6 AS promoted_days,
           count(*) FILTER (event_ts >= opens AND event_ts < closes) AS promoted_purchases,
           date_diff('microsecond', since, opens) / 86400e6 AS baseline_days,
           count(*) FILTER (event_ts >= since AND event_ts < opens) AS baseline_purchases,
           promoted_purchases / promoted_days
               / (nullif(baseline_purchases, 0) / baseline_days) - 1 AS uplift
    FROM periods
    LEFT JOIN (SELECT DISTINCT * FROM activity_log WHERE event_type = 'purchase') USING (product_id)
    WHERE opens < closes GROUP BY product_id, period_no, since, opens, closes
"""
