"""Segmentation with k-means clustering."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, col, count, lit, struct

from tallyhouse.sources.scratch import materialize_with_metrics

MAX_ITERATIONS = 100
# Convergence tolerance on centroid movement. Assumes features of roughly unit scale.
CENTRE_TOLERANCE = 0.01


@dataclass(frozen=True)
class SegmentModel:
    """A k-means model defined by feature expressions and one centroid per segment."""

    features: Sequence[Column]
    centres: Sequence[Sequence[float]]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[Column], n_segments: int) -> Self:
        """Fit ``n_segments`` non-empty segments, or one per distinct point if there are fewer.

        Rows with identical features are first aggregated into one weighted point. For count-based
        features, this greatly reduces the data each iteration processes. Segments are numbered in
        ascending order of their centroid's feature sum.
        """
        points, metrics = materialize_with_metrics(
            df.groupBy(array(*features).alias("point")).count(), "points", n=count("*")
        )
        if metrics["n"] <= n_segments:
            return cls(features, _sort_centres([row.point for row in points.collect()]))
        train_df = points.select(
            array_to_vector(col("point")).alias("features"), "count"
        )
        model = KMeans(
            k=n_segments,
            maxIter=MAX_ITERATIONS,
            tol=CENTRE_TOLERANCE,
            seed=0,
            weightCol="count",
        ).fit(train_df)
        centres = [centre.tolist() for centre in model.clusterCenters()]
        if sum(map(bool, model.summary.clusterSizes)) < n_segments:
            centres = reseed_empty_segments(points, centres, n_segments)
        return cls(features, _sort_centres(centres))

    def segment(self) -> Column:
        """Return the zero-based index of a row's nearest centroid."""
        return (
            _nearest_centre(self.features, self.centres)["number"]
            if self.centres
            else lit(0)
        )


def reseed_empty_segments(
    points: DataFrame, centres: list[list[float]], n_segments: int
) -> list[list[float]]:
    """Reseed empty segments, one at a time, with the ``point`` farthest from its nearest centroid."""
    coordinates = [col("point")[axis] for axis in range(len(centres[0]))]
    while True:
        centres = _sort_centres(centres)
        nearest = _nearest_centre(coordinates, centres)
        farthest = F.max(struct(nearest["distance"], "point"))
        farthest_by_segment = dict(
            points.groupBy(nearest["number"]).agg(farthest).collect()
        )
        if len(farthest_by_segment) == n_segments:
            return centres
        centres = [
            *(centres[i] for i in farthest_by_segment),
            max(farthest_by_segment.values()).point,
        ]


def _nearest_centre(
    features: Sequence[Column], centres: Sequence[Sequence[float]]
) -> Column:
    """Return a struct with the nearest centroid's squared ``distance`` and index (``number``)."""
    distances = [
        sum((feature - value) ** 2 for feature, value in zip(features, centre)).alias(
            "distance"
        )
        for centre in centres
    ]
    candidates = [
        struct(distance, lit(i).alias("number")) for i, distance in enumerate(distances)
    ]
    return array_min(array(*candidates))


def _sort_centres(centres: list[list[float]]) -> list[list[float]]:
    return sorted(centres, key=lambda centre: (sum(centre), centre))
