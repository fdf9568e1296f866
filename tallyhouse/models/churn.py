"""Predict each key's churn probability from its activity history."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, timedelta
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, exp, lit, log1p, when

from tallyhouse.functions.nulls import all_not_null
from tallyhouse.functions.times import DAY, date_of, timestamp_literal
from tallyhouse.sources.scratch import materialize_with_metrics

LOOKBACK_DAYS = (7, 28, 56)
FEATURES = ("absence", *[f"active_days_{days}" for days in LOOKBACK_DAYS])
RIDGE_PENALTY = 0.01
# Round weights for reproducibility: distributed floating-point sums vary slightly between runs.
WEIGHT_DECIMALS = 4


def active_days(events: DataFrame, key: str, time_col: str) -> DataFrame:
    """Aggregate events to one row per key and ``day``, with that day's ``last_seen_ts``."""
    grouped = events.where(all_not_null(key, time_col)).groupBy(
        key, date_of(time_col).alias("day")
    )
    return grouped.agg(F.max(time_col).alias("last_seen_ts"))


def build_feature_snapshot(
    activity: DataFrame, key: str, cutoff: date, horizon_days: int
) -> DataFrame:
    """Build point-in-time features and a churn label for each key active before ``cutoff``.

    ``last_seen_ts`` and the ``FEATURES`` use only days before the cutoff. ``churned`` is true if
    the key has no activity in the ``horizon_days`` starting at the cutoff.
    """
    age = datediff(lit(cutoff), "day")
    last_seen = F.max(when(age > 0, col("last_seen_ts")))
    days_inactive = (timestamp_literal(cutoff) - last_seen).cast(
        "bigint"
    ) / DAY.total_seconds()
    raw_features = [
        days_inactive,
        *[count_if(age.between(1, lookback)) for lookback in LOOKBACK_DAYS],
    ]
    return (
        activity.groupBy(key)
        .agg(
            last_seen.alias("last_seen_ts"),
            (count_if(age.between(1 - horizon_days, 0)) == 0).alias("churned"),
            *[
                log1p(feature).alias(name)
                for name, feature in zip(FEATURES, raw_features)
            ],
        )
        .where(all_not_null("last_seen_ts"))
    )


@dataclass(frozen=True)
class ChurnModel:
    """A logistic regression on activity recency and frequency."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls, activity: DataFrame, key: str, cutoff: date, horizon_days: int
    ) -> Self:
        """Fit the model using only activity before ``cutoff``.

        The training set is a feature snapshot taken one horizon earlier, so its labels are known
        by the cutoff. If either class is missing, the model predicts the smoothed churn rate.
        """
        history = activity.where(col("day") < cutoff)
        examples, counts = materialize_with_metrics(
            build_feature_snapshot(
                history, key, cutoff - timedelta(days=horizon_days), horizon_days
            ),
            "churn-examples",
            gone=count_if("churned"),
            back=count_if(~col("churned")),
        )
        if not (counts["gone"] and counts["back"]):
            return cls(math.log((counts["gone"] + 1) / (counts["back"] + 1)), {})
        assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        train_df = examples.withColumn("label", col("churned").cast("double"))
        model = LogisticRegression(regParam=RIDGE_PENALTY).fit(
            assembler.transform(train_df)
        )
        weights = [
            round(float(weight), WEIGHT_DECIMALS) for weight in model.coefficients
        ]
        return cls(
            round(model.intercept, WEIGHT_DECIMALS), dict(zip(FEATURES, weights))
        )

    def probability(self) -> Column:
        """Return the churn probability of a :func:`build_feature_snapshot` row."""
        terms = (col(name) * weight for name, weight in self.weights.items())
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))
