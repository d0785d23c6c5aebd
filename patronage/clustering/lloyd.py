"""K-means on continuous features, where nearly every customer is a distinct point.

Every restart uses all points, regardless of data size. Each iteration is a single Spark aggregation
shared by all restarts, and only centroids are collected to the driver.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.clustering import kernels
from patronage.clustering.cells import aggregate_points, require_points
from patronage.clustering.model import Centroid
from patronage.schema import FEATURE_COLUMNS

MAX_ITERATIONS = 300
# A restart has converged once the sum of its squared centroid shifts is at most this value.
TOLERANCE = 1e-4
# Sums use fixed-point arithmetic so that results do not depend on partitioning.
_FIXED_POINT_UNIT = 2.0**-20


def fit_continuous(
    features: DataFrame, k: int = 5, restarts: int = 20, seed: int = 42
) -> list[Centroid]:
    """Fit k-means and return the centroids of the restart with the lowest total squared error, ranked best first."""
    if restarts < 1 or k < 1:
        raise ValueError("the numbers of clusters and of starts must be at least 1")
    weighted = aggregate_points(features)
    require_points(weighted, k)
    centroids = np.zeros((restarts, 0, len(FEATURE_COLUMNS)))
    for _ in range(k):
        centroids = np.concatenate(
            [
                centroids,
                _sample_next_centroids(weighted.points, centroids, seed)[:, None],
            ],
            axis=1,
        )

    errors = np.zeros(restarts)
    active = np.arange(restarts)
    for remaining in reversed(range(MAX_ITERATIONS)):
        sizes, squared_errors, sums = np.split(
            _cluster_sums(weighted.points, centroids[active]), [1, 2], axis=2
        )
        errors[active] = np.where(
            sizes.all(axis=(1, 2)), squared_errors.sum(axis=(1, 2)), np.inf
        )
        means = np.divide(sums, sizes, out=centroids[active], where=sizes > 0)
        unconverged = ((means - centroids[active]) ** 2).sum(axis=(1, 2)) > TOLERANCE
        if not (remaining and unconverged.any()):
            break
        active = active[unconverged]
        centroids[active] = means[unconverged]
    ranked = sorted(centroids[errors.argmin()].tolist(), key=sum, reverse=True)
    return [Centroid(cluster, tuple(centre)) for cluster, centre in enumerate(ranked)]


def run_distributed_lloyd(
    points: DataFrame, centroids: np.ndarray, max_iterations: int
) -> np.ndarray:
    """Run Lloyd's algorithm on weighted points, stopping early on convergence. Empty clusters keep their centroid."""
    for _ in range(max_iterations):
        sizes, _, sums = np.split(
            _cluster_sums(points, centroids[None], digits=3)[0], [1, 2], axis=1
        )
        means = np.divide(sums, sizes, out=centroids.astype(float), where=sizes > 0)
        if np.array_equal(means, centroids):
            break
        centroids = means
    return centroids


def _sample_next_centroids(
    points: DataFrame, centroids: np.ndarray, seed: int
) -> np.ndarray:
    """Sample the next k-means++ centroid for each restart.

    A point's sampling weight is its weight times its squared distance to the nearest existing centroid.
    Dividing that by a hash-derived exponential variate and taking the maximum gives a weighted random sample.
    """

    def sample_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coords, weights = (
                kernels.to_matrix(batch, FEATURE_COLUMNS),
                batch["weight"].to_numpy(),
            )
            variates = -np.log(
                batch["draws"].flatten().to_numpy().reshape(len(batch), -1).T / 2**32
                + 2.0**-33
            )
            distances = [
                (
                    kernels.squared_distances(coords, chosen).min(axis=1)
                    if len(chosen)
                    else 1
                )
                for chosen in centroids
            ]
            priorities = np.array(
                [
                    weights * distance / variate
                    for distance, variate in zip(distances, variates)
                ]
            )
            candidates = coords[priorities.argmax(axis=1)].tolist()
            yield pa.record_batch(
                {
                    "start": np.arange(len(centroids)),
                    "pace": priorities.max(axis=1),
                    "centre": candidates,
                }
            )

    def random_uint32(restart):
        return F.shiftrightunsigned(
            F.xxhash64(
                F.lit(seed), F.lit(centroids.shape[1]), restart, *FEATURE_COLUMNS
            ),
            32,
        )

    with_draws = points.withColumn(
        "draws", F.transform(F.sequence(F.lit(1), F.lit(len(centroids))), random_uint32)
    )
    candidates = with_draws.mapInArrow(
        sample_candidates, "start long, pace double, centre array<double>"
    )
    selected = candidates.groupBy("start").agg(
        F.max(F.struct("pace", "centre"))["centre"]
    )
    return np.array([centre for _, centre in sorted(selected.collect())])


def _cluster_sums(
    points: DataFrame, centroids: np.ndarray, digits: int = 1
) -> np.ndarray:
    """Return the customer count, sum of squared distances and feature sums for each restart and cluster.

    `digits` is the number of fixed-point digits. Each extra digit accumulates the rounding residual of
    the previous one; three match double precision.
    """
    shape = (len(centroids), digits, centroids.shape[1], 2 + len(FEATURE_COLUMNS))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape, np.int64)
        for batch in batches:
            coords = kernels.to_matrix(batch, FEATURE_COLUMNS)
            weights = batch["weight"].to_numpy()
            for restart_sums, restart_centroids in zip(sums, centroids):
                distances = kernels.squared_distances(coords, restart_centroids)
                residual = np.column_stack(
                    [np.ones(len(batch)), distances.min(axis=1), coords]
                )
                for digit_sums in restart_sums:
                    terms = np.rint(residual / _FIXED_POINT_UNIT)
                    np.add.at(
                        digit_sums,
                        distances.argmin(axis=1),
                        terms.astype(np.int64) * weights[:, None],
                    )
                    residual = residual / _FIXED_POINT_UNIT - terms
        yield pa.record_batch({"place": np.arange(sums.size), "units": sums.ravel()})

    totals_df = (
        points.mapInArrow(sum_partition, "place long, units long")
        .groupBy("place")
        .sum("units")
    )
    totals = np.array([units for _, units in sorted(totals_df.collect())]).reshape(
        shape
    )
    return sum(
        totals[:, digit] * _FIXED_POINT_UNIT ** (digit + 1) for digit in range(digits)
    )
