"""k-means clustering, run to convergence in the plane or on the sphere.

Each Lloyd iteration is a Spark aggregation over all points. Random initialization would need dozens
of passes, so the centres are initialized from the best clustering of a coarse, bounded-size grid of
the points, after which a few passes suffice. Unlike MLlib's k-means, the result is independent of
partitioning, no cluster is empty, and convergence is verified.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitloom.functions.geo import clamp

_CELLS_PER_HALF_AXIS = 40
_NUM_INITS = 6
_MAX_ITERATIONS = 300


@dataclass(frozen=True)
class FeatureSpace:
    """The feature columns (``axes``) and a bound on nearly all their absolute values (``extent``).

    ``to_centres`` maps cluster means to centres, e.g. by projecting them back onto a sphere. It may
    also reorder them, which determines cluster indices and tie-breaking.
    """

    axes: Sequence[str]
    extent: float
    to_centres: Callable[[np.ndarray], np.ndarray] = np.asarray


@dataclass(frozen=True)
class KMeansResult:
    """The ``centres`` used to assign points, and the ``means`` of the resulting clusters."""

    centres: np.ndarray
    means: np.ndarray


def with_nearest_centre(
    points: DataFrame, feature_cols: Sequence[str], centres: ArrayLike
) -> DataFrame:
    """Add ``cluster``, the index of each point's nearest centre, and the ``distance`` to it."""
    cluster, squared_distance = _nearest_centre(feature_cols, centres)
    return points.withColumns(
        {"cluster": cluster, "distance": F.sqrt(squared_distance)}
    )


def kmeans(
    points: DataFrame,
    space: FeatureSpace,
    k: int,
    seed: int,
    max_shift: float = np.inf,
    max_moving_share: float = 1.0,
) -> KMeansResult:
    """Group materialized ``points`` into ``k`` clusters, or one per distinct point if fewer.

    Runs until convergence: another iteration would shift no centre by more than ``max_shift`` and
    would reassign at most ``max_moving_share`` of the points.
    """
    centres = _init_centres(points, space, k, seed)
    if len(centres) < k:
        distinct_points = points.select(*space.axes).distinct().take(k + 1)
        if len(distinct_points) <= k:
            centres = space.to_centres(
                np.array(sorted(distinct_points), float).reshape(-1, len(space.axes))
            )
            return KMeansResult(centres, centres)
    centres = space.to_centres(centres)
    for _ in range(_MAX_ITERATIONS):
        means = _cluster_means(points, space.axes, centres)
        if len(means) < k:
            centres = space.to_centres(
                np.vstack([means, _find_farthest_point(points, space.axes, centres)])
            )
            continue
        new_centres = space.to_centres(means)
        if np.linalg.norm(new_centres - centres, axis=1).max() <= max_shift and (
            max_moving_share >= 1
            or _reassigned_fraction(points, space.axes, centres, new_centres)
            <= max_moving_share
        ):
            return KMeansResult(centres, means)
        centres = new_centres
    raise RuntimeError(f"k-means has not settled after {_MAX_ITERATIONS} passes")


def _nearest_centre(
    feature_cols: Sequence[str], centres: ArrayLike
) -> tuple[Column, Column]:
    """Return the nearest centre's index and squared distance. Ties go to the lowest index."""
    distance_exprs = (
        " + ".join(
            f"{diff} * {diff}"
            for diff in map(_axis_difference_sql, feature_cols, centre)
        )
        for centre in centres
    )
    distances = F.expr(f"CAST(array({', '.join(distance_exprs)}) AS array<double>)")
    min_distance = F.array_min(distances)
    return (F.array_position(distances, min_distance) - 1).cast("int"), min_distance


def _axis_difference_sql(axis: str, coordinate: float) -> str:
    return f"(`{axis}` - {float(coordinate)!r}D)"


def _cluster_means(
    points: DataFrame, feature_cols: Sequence[str], centres: np.ndarray
) -> np.ndarray:
    """Return the mean of each non-empty cluster, in the order of ``centres``."""
    cluster, _ = _nearest_centre(feature_cols, centres)
    return np.array(
        sorted(points.groupBy(cluster).agg(*map(F.avg, feature_cols)).collect())
    )[:, 1:]


def _reassigned_fraction(
    points: DataFrame,
    feature_cols: Sequence[str],
    centres: np.ndarray,
    new_centres: np.ndarray,
) -> float:
    is_reassigned = (
        _nearest_centre(feature_cols, centres)[0]
        != _nearest_centre(feature_cols, new_centres)[0]
    )
    return points.agg(F.avg(is_reassigned.cast("int"))).first()[0]


def _find_farthest_point(
    points: DataFrame, feature_cols: Sequence[str], centres: np.ndarray
) -> np.ndarray:
    _, squared_distance = _nearest_centre(feature_cols, centres)
    return np.array(
        points.select(*feature_cols)
        .orderBy(squared_distance.desc(), *feature_cols)
        .first()
    )


def _init_centres(
    points: DataFrame, space: FeatureSpace, k: int, seed: int
) -> np.ndarray:
    max_index = _CELLS_PER_HALF_AXIS
    raw_indices = (
        F.floor(F.col(axis) / space.extent * max_index) for axis in space.axes
    )
    cell_indices = [clamp(index, -max_index, max_index) for index in raw_indices]
    grid = sorted(
        points.groupBy(*cell_indices)
        .agg(F.count("*"), *map(F.avg, space.axes))
        .collect()
    )
    cell_stats = np.array(grid, float).reshape(-1, 2 * len(cell_indices) + 1)[
        :, len(cell_indices) :
    ]
    weights = cell_stats[:, 0]
    cells = cell_stats[:, 1:]
    if len(cells) <= k:
        return cells
    rng = np.random.default_rng(seed)
    # One initialization splits by coordinate sign, so the result is never worse than that baseline.
    orthant_means = _weighted_means(
        cells, weights, (cells >= 0) @ 2 ** np.arange(cells.shape[1])
    )
    inits = [
        orthant_means[:k],
        *(cells[[i]] for i in rng.integers(len(cells), size=_NUM_INITS)),
    ]
    results = (_weighted_kmeans(cells, weights, init, k, rng) for init in inits)
    return min(results, key=lambda result: result[0])[1]


def _weighted_kmeans(
    cells: np.ndarray,
    weights: np.ndarray,
    centres: np.ndarray,
    k: int,
    rng: np.random.Generator,
) -> tuple[float, np.ndarray]:
    """Run weighted k-means on the grid cells, sampling missing centres as in k-means++."""
    for _ in range(_MAX_ITERATIONS + k):
        squared_distances = sum(
            np.subtract.outer(*pair) ** 2 for pair in zip(cells.T, centres.T)
        )
        costs = weights * squared_distances.min(axis=1)
        if len(centres) < k:
            new_centres = np.vstack([centres, rng.choice(cells, p=costs / costs.sum())])
        else:
            new_centres = _weighted_means(
                cells, weights, squared_distances.argmin(axis=1)
            )
        if np.array_equal(new_centres, centres):
            break
        centres = new_centres
    return costs.sum(), centres


def _weighted_means(
    cells: np.ndarray, weights: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    total_weights = np.bincount(labels, weights)
    weighted_sums = np.column_stack(
        [np.bincount(labels, weights * axis) for axis in cells.T]
    )
    return weighted_sums[total_weights > 0] / total_weights[total_weights > 0, None]
