"""Find geographic centres of traffic with spherical k-means, for example to place serving sites."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitloom.functions.geo import (
    EARTH_RADIUS_KM,
    chord_to_km,
    has_valid_coordinates,
    unit_vector,
)
from hitloom.operators.dedupe import deduplicate_requests
from hitloom.operators.kmeans import FeatureSpace, kmeans, with_nearest_centre
from hitloom.sources.scratch import materialize

_CONVERGENCE_TOLERANCE_KM = 5.0
# About 0.1 mm. Further digits would only reflect the floating-point summation order across tasks.
_DEGREE_DECIMALS = 9


def find_traffic_centres(
    requests: DataFrame, centres: int = 8, seed: int = 0
) -> DataFrame:
    """Cluster requests by position and return the cluster centres, numbered from west to east.

    Positions are clustered as unit vectors, so the date line and poles need no special handling.
    Each centre has its number of distinct requests and their mean distance to it.
    """
    positions = deduplicate_requests(
        requests.filter(has_valid_coordinates()), "latitude", "longitude"
    )
    points = materialize(positions.select(*unit_vector()))
    sphere = FeatureSpace(
        points.columns, extent=1.0, to_centres=_normalize_and_sort_by_longitude
    )
    clustering = kmeans(
        points,
        sphere,
        centres,
        seed,
        max_shift=_CONVERGENCE_TOLERANCE_KM / EARTH_RADIUS_KM,
    )

    assigned = with_nearest_centre(points, sphere.axes, clustering.centres)
    cluster_stats = assigned.groupBy("cluster").agg(
        F.count("*").alias("count"),
        F.avg(chord_to_km(F.col("distance"))).alias("mean_km"),
    )
    latitude, longitude = (
        F.get(F.lit(degrees.round(_DEGREE_DECIMALS)), "cluster")
        for degrees in _to_lat_lon(clustering.centres)
    )
    return cluster_stats.select(
        (F.col("cluster") + 1).alias("centre"),
        latitude.alias("latitude"),
        longitude.alias("longitude"),
        "count",
        "mean_km",
    )


def _normalize_and_sort_by_longitude(means: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(means, axis=1, keepdims=True)
    unit_vectors = means / np.where(norms > 0, norms, 1.0)
    return unit_vectors[
        np.lexsort(np.round(_to_lat_lon(unit_vectors), _DEGREE_DECIMALS))
    ]


def _to_lat_lon(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    x, y, z = vectors.T
    return np.degrees(np.arctan2(z, np.hypot(x, y))), np.degrees(np.arctan2(y, x))
