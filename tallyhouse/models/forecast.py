"""Top-down forecasting for many correlated daily count series.

A single series is usually too sparse to estimate its weekly seasonality. The total across all
series is therefore forecast first, then allocated to each series by its recent share.
"""

from dataclasses import dataclass, replace
from datetime import date, timedelta
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

# Candidate half-lives for a series' exponentially weighted share. A backtest selects one.
HALF_LIVES_DAYS = (7, 14, 28, 56, 112)
BACKTEST_DAYS = 14
LEVEL_WEEKS = 4


@dataclass(frozen=True)
class ShareForecast:
    """A forecast model for tables with a series column, ``day`` and ``count``.

    Missing rows count as 0. Days are indexed by *age*: the last day of history has age 0.
    """

    series: str
    last_day: date
    totals_by_age: np.ndarray
    half_life_days: int = HALF_LIVES_DAYS[-1]

    @classmethod
    def fit(
        cls, counts: DataFrame, series_col: str, first_day: date, last_day: date
    ) -> Self:
        """Fit only on ``first_day`` through ``last_day``, which must span at least a week."""
        n_days = (last_day - first_day).days + 1
        if n_days < 7:
            raise ValueError("A forecast needs at least a week of history")
        history = counts.where(col("day").between(first_day, last_day))
        totals = dict(
            history.groupBy(datediff(lit(last_day), "day")).sum("count").collect()
        )
        model = cls(
            series_col,
            last_day,
            np.array([totals.get(age, 0.0) for age in range(n_days)]),
        )
        return replace(model, half_life_days=model._best_half_life(counts))

    def predict(self, counts: DataFrame, horizon_days: int) -> DataFrame:
        """Return a ``forecast`` per ``day`` of the horizon for each series that has history."""
        weekday_totals = self._total_by_weekday()
        daily_forecasts = [
            struct(
                lit(self.last_day + timedelta(days=days_ahead)).alias("day"),
                (col("_share") * float(weekday_totals[-days_ahead % 7])).alias(
                    "forecast"
                ),
            )
            for days_ahead in range(1, horizon_days + 1)
        ]
        return (
            self._history(counts)
            .groupBy(self.series)
            .agg(self._share(self.half_life_days).alias("_share"))
            .select(self.series, inline(array(*daily_forecasts)))
        )

    def _history(self, counts: DataFrame) -> DataFrame:
        with_age = counts.withColumn("_age", datediff(lit(self.last_day), "day"))
        return with_age.where(col("_age").between(0, len(self.totals_by_age) - 1))

    def _share(self, half_life_days: int, min_age: int = 0) -> Column:
        """Compute a series' exponentially weighted share of the total over ages >= ``min_age``."""
        ages = np.arange(len(self.totals_by_age))
        # Integer weights keep the sum exact, so it does not depend on summation order.
        weights = np.ceil(10_000 * 0.5 ** ((ages - min_age) / half_life_days)) * (
            ages >= min_age
        )
        weight = lit(weights.astype(np.int64))[col("_age")]
        return F.sum(col("count") * weight) / max(
            float(weights @ self.totals_by_age), 1.0
        )

    def _best_half_life(self, counts: DataFrame) -> int:
        """Select the half-life that minimizes squared allocation error on the last ``BACKTEST_DAYS``."""
        actual = F.sum(when(col("_age") < BACKTEST_DAYS, col("count")).otherwise(0))
        total = float(self.totals_by_age[:BACKTEST_DAYS].sum())
        errors = [
            self._share(half_life, BACKTEST_DAYS) * total - actual
            for half_life in HALF_LIVES_DAYS
        ]
        by_series = (
            self._history(counts).groupBy(self.series).agg(array(*errors).alias("miss"))
        )
        squared_errors = [
            zeroifnull(F.sum(col("miss")[i] ** 2)) for i in range(len(errors))
        ]
        return HALF_LIVES_DAYS[int(np.argmin(by_series.agg(*squared_errors).first()))]

    def _total_by_weekday(self) -> np.ndarray:
        """Forecast the total by age modulo 7. Medians are robust to outliers such as sale days."""
        weeks = self.totals_by_age[: len(self.totals_by_age) // 7 * 7].reshape(-1, 7)
        nonzero_weeks = weeks[weeks.any(axis=1)]
        if not len(nonzero_weeks):
            return np.zeros(7)
        weekday_shares = nonzero_weeks / nonzero_weeks.sum(axis=1, keepdims=True)
        seasonality = np.median(weekday_shares, axis=0)
        if not seasonality.any():
            seasonality = weekday_shares.mean(axis=0)
        return (
            seasonality / seasonality.sum() * np.median(weeks[:LEVEL_WEEKS].sum(axis=1))
        )
