"""User segmentation with k-means on log-transformed recency and frequency.

Randomly initialised k-means needs dozens of iterations, and several restarts to avoid a poor local optimum.
In two dimensions, a fixed-size grid approximates the users well enough to run that search on the grid. The
best result is then refined on the full data, which takes only two or three passes.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.plans.lineage import cached
from footfall.request import RECENCY, measure_name
from footfall.sinks.folders import write_table
from footfall.sources.tables import table_from_rows

Centre = tuple[float, float]

_GRID_STEPS = 128
_MAX_ITERATIONS = 100
# The fit has converged once updating the centres to their cluster means reassigns at most this fraction of users.
_CONVERGENCE_THRESHOLD = 0.005
# Round means so that they do not depend on task completion order.
_DIGITS = 11


class _Cluster(NamedTuple):
    mean: Centre
    centre: Centre
    users: int
    newcomers: int


def fit_centres(
    metrics: DataFrame, window: int, n_clusters: int, n_init: int = 20
) -> list[Centre]:
    """Fit cluster centres, ordered from most to least recent. Returns fewer if there are too few distinct points."""
    x, y = _coordinates(window)
    counts = metrics.groupBy(RECENCY, measure_name(window)).agg(
        F.count("*").alias("users")
    )
    with cached(counts.select(x.alias("x"), y.alias("y"), "users")) as points:
        grid = _aggregate_to_grid(points)
        if not len(grid):
            return []
        _, centres = min(
            _fit_grid(grid[:, :2], grid[:, 2], n_clusters, seed)
            for seed in range(n_init)
        )
        return _refine_centres(points, centres, n_clusters)


def assign_clusters(
    metrics: DataFrame, window: int, centres: list[Centre]
) -> DataFrame:
    """Add ``cluster_no``, the index of each user's nearest centre."""
    return metrics.withColumn(
        "cluster_no", _nearest_centre_index(centres, *_coordinates(window))
    )


def save_centres(spark: SparkSession, centres: list[Centre], path: str) -> None:
    rows = [(cluster_no, *centre) for cluster_no, centre in enumerate(centres)]
    schema = "cluster_no int, log_dur double, log_fre double"
    write_table(table_from_rows(spark, rows, schema).coalesce(1), path)


def load_centres(spark: SparkSession, path: str) -> list[Centre]:
    return [
        (row.log_dur, row.log_fre) for row in sorted(spark.read.parquet(path).collect())
    ]


def _aggregate_to_grid(points: DataFrame) -> np.ndarray:
    """Return the mean ``x``, mean ``y`` and user count of each non-empty grid cell (at most 129 * 129 rows)."""
    bin_columns = []
    ranges = points.agg(*(F.array(F.min(axis), F.max(axis)) for axis in "xy")).first()
    for axis, (low, high) in zip("xy", ranges, strict=True):
        step = (high - low) / _GRID_STEPS if low != high else 1.0
        bin_columns.append(F.floor((F.col(axis) - low) / step))
    summary = points.groupBy(*bin_columns).agg(
        _weighted_mean("x"), _weighted_mean("y"), F.sum("users").alias("users")
    )
    return np.array(sorted(summary.select("x", "y", "users").collect()))


def _fit_grid(
    cells: np.ndarray, weights: np.ndarray, n_clusters: int, seed: int
) -> tuple[float, list[Centre]]:
    """Run Lloyd's algorithm with k-means++ initialisation. Return the weighted inertia and the centres."""

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((cells[:, None] - centres) ** 2).sum(axis=2)

    rng = np.random.default_rng(seed)
    centres, sampling_weights = np.empty((0, 2)), weights
    for _ in range(min(n_clusters, len(cells))):
        centres = np.vstack(
            [centres, rng.choice(cells, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances(centres).min(axis=1)

    labels = None
    for _ in range(_MAX_ITERATIONS):
        prev_labels = labels
        labels = squared_distances(centres).argmin(axis=1)
        if np.array_equal(prev_labels, labels):
            break
        for cluster_no in np.unique(labels):
            centres[cluster_no] = np.average(
                cells, axis=0, weights=weights * (labels == cluster_no)
            )
    return weights @ squared_distances(centres).min(axis=1), list(
        map(tuple, centres.tolist())
    )


def _refine_centres(
    points: DataFrame, centres: list[Centre], n_clusters: int
) -> list[Centre]:
    """Run Lloyd's algorithm on the exact points, seeding missing clusters at the point farthest from any centre."""
    prev_centres = []
    for _ in range(n_clusters + _MAX_ITERATIONS):
        stats = _compute_cluster_stats(points, centres, prev_centres)
        if len(stats) < n_clusters and (outlier := _farthest_point(points, centres)):
            prev_centres = []
            centres = [*(cluster.centre for cluster in stats), outlier]
            continue
        reassigned_fraction = sum(cluster.newcomers for cluster in stats) / sum(
            cluster.users for cluster in stats
        )
        if prev_centres and reassigned_fraction <= _CONVERGENCE_THRESHOLD:
            return prev_centres
        prev_centres = [cluster.centre for cluster in stats]
        centres = [cluster.mean for cluster in stats]
    raise ArithmeticError(f"the clusters did not settle in {_MAX_ITERATIONS} steps")


def _compute_cluster_stats(
    points: DataFrame, centres: list[Centre], prev_centres: list[Centre]
) -> list[_Cluster]:
    """Return non-empty clusters sorted by mean. ``newcomers`` counts users reassigned since ``prev_centres``."""
    x, y = F.col("x"), F.col("y")
    reassigned = F.when(
        _nearest_centre_index(prev_centres, x, y) == F.col("cluster_no"), 0
    ).otherwise(F.col("users"))
    rows = (
        points.withColumn("cluster_no", _nearest_centre_index(centres, x, y))
        .groupBy("cluster_no")
        .agg(
            _weighted_mean("x"),
            _weighted_mean("y"),
            F.sum("users").alias("users"),
            F.sum(reassigned).alias("newcomers"),
        )
        .collect()
    )
    return sorted(
        _Cluster((row.x, row.y), centres[row.cluster_no], row.users, row.newcomers)
        for row in rows
    )


def _farthest_point(points: DataFrame, centres: list[Centre]) -> Centre | None:
    """Return the point farthest from its nearest centre, or None if every point coincides with a centre."""
    distance = F.array_min(_distances(centres, F.col("x"), F.col("y")))
    candidates = points.filter(distance > 10.0**-_DIGITS)
    point = candidates.orderBy(distance.desc(), "x", "y").select("x", "y").first()
    return point and tuple(point)


def _coordinates(window: int) -> tuple[Column, Column]:
    return F.log(RECENCY), F.log1p(measure_name(window))


def _weighted_mean(axis: str) -> Column:
    return F.round(F.sum(F.col(axis) * F.col("users")) / F.sum("users"), _DIGITS).alias(
        axis
    )


def _distances(centres: list[Centre], x: Column, y: Column) -> Column:
    return F.array(*(F.hypot(x - cx, y - cy) for cx, cy in centres)).cast(
        "array<double>"
    )


def _nearest_centre_index(centres: list[Centre], x: Column, y: Column) -> Column:
    distances = _distances(centres, x, y)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
