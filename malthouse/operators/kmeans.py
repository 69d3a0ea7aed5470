"""Deterministic k-means over latitude and longitude that runs to convergence.

MLlib's k-means depends on how the rows are partitioned and may leave clusters empty. This implementation
initializes from a coarse density grid, sums coordinates as decimals so that row order does not matter, and
relocates the centre of an empty cluster to the point farthest from its assigned centre.
"""

import json
from math import dist

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    avg,
    col,
    count,
    element_at,
    floor,
    from_json,
    hypot,
    lit,
    struct,
    transform,
)

Point = tuple[float, float]

# Resolution of the density grid, which bounds it to 361 x 721 rows.
CELLS_PER_DEGREE = 2
# Number of initializations on the density grid, and the iteration limit of each. The lowest-cost result is kept.
SEEDINGS, SEEDING_STEPS = 8, 100


def with_nearest_centre(points: DataFrame, centres: list[Point]) -> DataFrame:
    """Add the nearest centre's ``distance``, 1-based ``number``, ``centre_lat`` and ``centre_lon``."""
    # A single literal keeps the centres out of the generated code, so all iterations can reuse that code.
    centre_array = from_json(lit(json.dumps(centres)), "array<array<double>>")
    distances = transform(
        centre_array,
        lambda centre: hypot(col("lat") - centre[0], col("lon") - centre[1]),
    )
    nearest_centre = element_at(centre_array, col("number"))
    return (
        points.withColumn("distances", distances)
        .withColumn("distance", array_min("distances"))
        .withColumn("number", array_position("distances", col("distance")).cast("int"))
        .withColumns({"centre_lat": nearest_centre[0], "centre_lon": nearest_centre[1]})
        .drop("distances")
    )


def fit_centres(points: DataFrame, k: int, tolerance: float) -> list[Point]:
    """Fit ``k`` centres to materialized points, or one per distinct point if there are fewer than ``k``.

    Every cluster is non-empty, and its centre lies within ``tolerance`` of the mean of its points.
    """
    cell = [floor(col(name) * CELLS_PER_DEGREE) for name in ("lat", "lon")]
    density = (
        points.groupBy(*cell)
        .agg(*_mean_coordinates(), count("*").alias("weight"))
        .select("lat", "lon", "weight")
    )
    previous_centres = []
    centres = _init_centres(np.array(sorted(density.collect())), k)

    # Every iteration that changes a centre lowers the sum of squared distances, so the loop terminates.
    while centres != previous_centres:
        assignments = with_nearest_centre(points, centres)
        new_centres = set()
        for cluster in (
            assignments.groupBy("number").agg(*_mean_coordinates()).collect()
        ):
            centre = centres[cluster.number - 1]
            mean = (cluster.lat, cluster.lon)
            new_centres.add(mean if dist(centre, mean) > tolerance else centre)
        if len(new_centres) < k:
            new_centres.update(
                _find_farthest_points(assignments)[: k - len(new_centres)]
            )
        previous_centres = centres
        centres = sorted(new_centres)
    return centres


def _mean_coordinates() -> list[Column]:
    return [
        avg(col(name).cast("decimal(9, 6)")).cast("double").alias(name)
        for name in ("lat", "lon")
    ]


def _find_farthest_points(assignments: DataFrame) -> list[Point]:
    """Return the point farthest from the centre in each cluster, ordered by descending distance."""
    clusters = assignments.filter(col("distance") > 0).groupBy("number")
    farthest = clusters.agg(
        F.max(struct("distance", "lat", "lon")).alias("point")
    ).select("point.*")
    return [(lat, lon) for _, lat, lon in sorted(farthest.collect(), reverse=True)]


def _init_centres(density: np.ndarray, k: int) -> list[Point]:
    """Initialize centres with weighted k-means++ on the (latitude, longitude, weight) rows of the density grid."""
    if len(density) == 0:
        return []
    cells, weights = density[:, :2], density[:, 2]
    rng = np.random.default_rng(0)

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((cells[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)

    def compute_costs(centres: np.ndarray) -> np.ndarray:
        return weights * squared_distances(centres).min(axis=1)

    def run_kmeans() -> np.ndarray:
        centres = np.empty((0, 2))
        sampling_weights = weights
        while len(centres) < k and sampling_weights.sum() > 0:
            centres = np.vstack(
                [
                    centres,
                    rng.choice(cells, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = compute_costs(centres)
        for _ in range(SEEDING_STEPS):
            labels = squared_distances(centres).argmin(axis=1)
            means = np.array(
                [
                    np.average(cells[labels == i], 0, weights[labels == i])
                    for i in np.unique(labels)
                ]
            )
            if np.array_equal(means, centres):
                break
            centres = means
        return centres

    best_centres = min(
        (run_kmeans() for _ in range(SEEDINGS)),
        key=lambda centres: compute_costs(centres).sum(),
    )
    return sorted({(lat, lon) for lat, lon in best_centres.tolist()})
