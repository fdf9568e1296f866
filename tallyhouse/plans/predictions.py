"""Machine learning jobs trained on the activity log.

Prediction jobs take a ``cutoff`` date and train only on earlier data, so that their output can be
evaluated against the actual outcomes.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, log1p, zeroifnull

from tallyhouse.functions.nulls import all_not_null
from tallyhouse.functions.times import date_of, timestamp_literal
from tallyhouse.models.churn import ChurnModel, active_days, build_feature_snapshot
from tallyhouse.models.forecast import ShareForecast
from tallyhouse.models.recommendations import learn_topics, recommend
from tallyhouse.models.segments import SegmentModel
from tallyhouse.sources.catalog import (
    EVENT_ORDER,
    is_event_type,
    read_events,
    read_table,
)
from tallyhouse.sources.scratch import materialize

HISTORY_START = date(2024, 1, 1)
CUTOFF = date(2024, 3, 18)
HORIZON_DAYS = 14


def churn_scores(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Return each account's probability of churning after the cutoff, with its actual label."""
    daily_activity = active_days(
        read_table(spark, data_dir, "activity_log"), "account_id", "event_ts"
    )
    daily_activity = materialize(daily_activity, "active-days")
    model = ChurnModel.fit(daily_activity, "account_id", cutoff, horizon_days)
    return build_feature_snapshot(
        daily_activity, "account_id", cutoff, horizon_days
    ).select(
        "account_id",
        "last_seen_ts",
        "churned",
        model.probability().alias("churn_score"),
    )


def account_segments(
    spark: SparkSession, data_dir: str, n_segments: int = 5
) -> DataFrame:
    """Segment accounts by browsing and purchase activity; segment 0 is the least active.

    Counts are log-transformed so that a few highly active accounts do not dominate.
    """
    event_filters = {
        f"n_{name}s": is_event_type(name)
        for name in ("visit", "view", "cart", "purchase")
    }
    event_counts = materialize(
        read_events(
            spark,
            data_dir,
            "account_id",
            "event_type",
            where=all_not_null("account_id"),
        )
        .groupBy("account_id")
        .agg(
            *[
                count_if(condition).alias(name)
                for name, condition in event_filters.items()
            ]
        ),
        "account-volumes",
    )
    model = SegmentModel.fit(
        event_counts, [log1p(name) for name in event_filters], n_segments
    )
    return event_counts.withColumn("segment", model.segment())


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF, k: int = 10
) -> DataFrame:
    """Recommend the top ``k`` products per account, excluding those it has already viewed."""
    columns = ["account_id", "product_id", "event_ts"]
    is_training_view = (
        is_event_type("view")
        & all_not_null(*columns)
        & (col("event_ts") < timestamp_literal(cutoff))
    )
    views = materialize(
        read_events(spark, data_dir, *columns, where=is_training_view), "views"
    )
    topics = learn_topics(views, "account_id", "product_id", EVENT_ORDER)
    return recommend(views, topics, "account_id", "product_id", k)


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    history_start: date = HISTORY_START,
    cutoff: date = CUTOFF,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Return forecast and actual daily views per category, starting at the cutoff."""
    event_ts = col("event_ts")
    horizon_end = cutoff + timedelta(days=horizon_days)
    view_filter = (
        is_event_type("view")
        & (event_ts >= timestamp_literal(history_start))
        & (event_ts < timestamp_literal(horizon_end))
    )
    products = read_table(spark, data_dir, "products").where(
        all_not_null("category_id")
    )
    daily_views = materialize(
        read_events(
            spark,
            data_dir,
            "product_id",
            date_of(event_ts).alias("day"),
            where=view_filter,
        )
        .groupBy("product_id", "day")
        .count()
        .join(products, "product_id")
        .groupBy("category_id", "day")
        .agg(F.sum("count").alias("count")),
        "category-views",
    )
    model = ShareForecast.fit(
        daily_views, "category_id", history_start, cutoff - timedelta(days=1)
    )
    return (
        model.predict(daily_views, horizon_days)
        .join(daily_views, ["category_id", "day"], "left")
        .select(
            "category_id",
            col("day").alias("forecast_date"),
            zeroifnull("count").alias("actual_views"),
            col("forecast").alias("forecast_views"),
        )
    )
