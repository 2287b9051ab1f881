"""Segment requests by k-means clustering on price and latitude."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitloom.functions.browsers import browser_family
from hitloom.models.saving import JsonModelMixin
from hitloom.operators.dedupe import deduplicate_requests
from hitloom.operators.kmeans import FeatureSpace, kmeans, with_nearest_centre
from hitloom.sources.datasets import write_parquet
from hitloom.sources.scratch import materialize

_FEATURE_COLUMNS = ("price", "latitude")
# Standardized values rarely lie more than five standard deviations from their mean.
_FEATURE_SPACE = FeatureSpace(("standard_price", "standard_latitude"), extent=5.0)
_MAX_REASSIGNED_FRACTION = 0.002


@dataclass(frozen=True)
class SegmentModel(JsonModelMixin):
    """A k-means model in standardized units, with segments ordered by ascending mean price.

    ``scaling`` holds each feature's mean and standard deviation. A request is assigned to the
    nearest of ``centres``; ``means`` are the means of the resulting segments.
    """

    scaling: dict[str, list[float]]
    centres: list[list[float]]
    means: list[list[float]]

    @classmethod
    def fit(
        cls, requests: DataFrame, segments: int = 4, seed: int = 0
    ) -> "SegmentModel":
        """Cluster ``requests``. The input is scanned several times and should be materialized."""
        moments = requests.agg(
            *(F.array(F.avg(name), F.stddev_pop(name)) for name in _FEATURE_COLUMNS)
        )
        scaling = dict(zip(_FEATURE_COLUMNS, moments.first()))
        points = _standardize(requests, scaling)
        clustering = kmeans(
            points,
            _FEATURE_SPACE,
            segments,
            seed,
            max_moving_share=_MAX_REASSIGNED_FRACTION,
        )
        price_order = np.lexsort(clustering.means.T[::-1])
        return cls(
            scaling,
            clustering.centres[price_order].tolist(),
            clustering.means[price_order].tolist(),
        )

    def assign(self, requests: DataFrame) -> DataFrame:
        """Add the 1-based ``segment`` number."""
        points = _standardize(requests, self.scaling)
        assigned = with_nearest_centre(points, _FEATURE_SPACE.axes, self.centres)
        return assigned.select(
            *requests.columns, (F.col("cluster") + 1).alias("segment")
        )


def segment_requests(requests: DataFrame, output: str, segments: int = 4) -> DataFrame:
    """Fit a model and return the ``segment`` and ``family`` of each distinct request.

    Writes ``model.json`` and the ``counts`` per segment and family to the new directory ``output``.
    """
    deduplicated = materialize(
        deduplicate_requests(requests, browser_family(), *_FEATURE_COLUMNS)
    )
    model = SegmentModel.fit(deduplicated, segments)
    model.save(requests.sparkSession, f"{output}/model.json")
    assigned = model.assign(deduplicated).select("uuid", "segment", "family")
    write_parquet(assigned.groupBy("segment", "family").count(), f"{output}/counts")
    return assigned


def _standardize(requests: DataFrame, scaling: dict[str, list[float]]) -> DataFrame:
    return requests.withColumns(
        {
            f"standard_{name}": (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, (mean, stddev) in scaling.items()
        }
    )
