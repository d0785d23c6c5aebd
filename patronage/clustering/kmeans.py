"""K-means on scores with multiple random restarts, using a single aggregation over the customers.

Restarts run in the tasks of one Spark job. Each uses all weighted points, of which there are at most `tiles ** 3`.
For continuous features, see `patronage.clustering.lloyd`.
"""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from patronage.clustering import kernels
from patronage.clustering.cells import WeightedPoints, aggregate_points, require_points
from patronage.clustering.features import standardize_points
from patronage.clustering.lloyd import MAX_ITERATIONS, run_distributed_lloyd
from patronage.clustering.model import (
    Centroid,
    centroids_from_table,
    centroid_score,
    nearest_centroid,
)
from patronage.schema import FEATURE_COLUMNS, RANKED_LABELS, SCORE_COLUMNS
from patronage.support.joins import lookup, shuffle_partitions
from patronage.support.scratch import checkpoint
from patronage.support.small import create_small_df

CENTROID_COLUMNS = tuple(f"centre_{feature}" for feature in FEATURE_COLUMNS)

# Restarts are batched into one task up to about this many points in total. Affects load balancing, not results.
_POINTS_PER_BATCH = 16_000
_FIT_COLUMNS = [
    *[StructField(name, IntegerType()) for name in ("k", "start_no", "cluster")],
    *[StructField(name, DoubleType()) for name in (*CENTROID_COLUMNS, "squared_error")],
]


def fit_kmeans(
    features: DataFrame, k: int = 5, restarts: int = 20, seed: int = 42
) -> list[Centroid]:
    """Return the centroids of the restart with the lowest squared error. Deterministic regardless of row order."""
    return fit_weighted_kmeans(aggregate_points(features), k, restarts, seed)


def fit_weighted_kmeans(
    weighted_points: WeightedPoints, k: int = 5, restarts: int = 20, seed: int = 42
) -> list[Centroid]:
    """Fit k-means as in `fit_kmeans`, on customers already aggregated into weighted points."""
    require_points(weighted_points, k)
    return centroids_from_table(
        extract_centroids(
            select_best_fits(
                weighted_points.points, weighted_points.point_count, [k], restarts, seed
            )
        )
    )


def fit_restarts(
    points: DataFrame,
    k_values: Sequence[int],
    restarts: int,
    seed: int,
    by: Sequence[str] = (),
    restarts_per_batch: int = 1,
) -> DataFrame:
    """Run all restarts for each `k` and `by` group of a bounded table of weighted points.

    Restarts run in batches, and only the best fit per batch is kept. The result has one row per point and retained
    fit (`k`, `start_no`), with the point's `cluster`, that cluster's `CENTROID_COLUMNS` and the fit's `squared_error`.
    """
    if restarts < 1 or any(k < 1 for k in k_values):
        raise ValueError("the numbers of clusters and of starts must be at least 1")

    def run_batch(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(list(FEATURE_COLUMNS), ignore_index=True)
        features = group[list(FEATURE_COLUMNS)].to_numpy()
        weights = group["weight"].to_numpy(float)
        k = group["k"][0]
        first_restart = group["start_no"][0]
        restart_ids = range(
            first_restart, min(first_restart + restarts_per_batch, restarts + 1)
        )
        fits = {
            restart_id: kernels.fit(
                features, weights, k, [seed, k, restart_id], MAX_ITERATIONS
            )
            for restart_id in restart_ids
        }
        best_restart = min(restart_ids, key=lambda restart_id: fits[restart_id][0])
        error, centroids, assignments = fits[best_restart]
        assigned_centroids = dict(zip(CENTROID_COLUMNS, centroids[assignments].T))
        return group.assign(
            start_no=best_restart,
            cluster=assignments,
            **assigned_centroids,
            squared_error=error,
        )

    k_col = F.explode(F.lit(list(k_values)).cast("array<int>"))
    first_restart_col = F.explode(
        F.sequence(F.lit(1), F.lit(restarts), F.lit(restarts_per_batch))
    )
    batch_keys = [*by, "k", "start_no"]
    batches = points.withColumn("k", k_col).withColumn("start_no", first_restart_col)
    # Batches are small in bytes but CPU-intensive, so repartition explicitly to prevent size-based coalescing.
    repartitioned = batches.repartition(
        shuffle_partitions(points.sparkSession), *batch_keys
    )
    return repartitioned.groupBy(*batch_keys).applyInPandas(
        run_batch, StructType([*points.schema, *_FIT_COLUMNS])
    )


def select_best_fits(
    points: DataFrame,
    point_count: int,
    k_values: Sequence[int],
    restarts: int,
    seed: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the `fit_restarts` rows of the lowest-error restart per group and `k`, breaking ties by lowest `start_no`.

    `point_count` is the size of the largest group. Smaller groups allow more restarts per batch.
    """
    fits = fit_restarts(
        points,
        k_values,
        restarts,
        seed,
        by,
        math.ceil(_POINTS_PER_BATCH / max(point_count, 1)),
    )
    rank = F.rank().over(
        Window.partitionBy(*by, "k").orderBy("squared_error", "start_no")
    )
    return fits.withColumn("place", rank).where(F.col("place") == 1).drop("place")


def extract_centroids(fits: DataFrame) -> DataFrame:
    """Return one row per fit and cluster, with its centroid in the feature columns and its customer count."""
    centroid_cols = [
        F.col(name).alias(feature)
        for name, feature in zip(CENTROID_COLUMNS, FEATURE_COLUMNS)
    ]
    return fits.groupBy(
        "k", "start_no", "cluster", *centroid_cols, "squared_error"
    ).agg(F.sum("weight").alias("customers"))


def refine_centroids(
    weighted_points: WeightedPoints,
    initial_centroids: Sequence[Centroid],
    max_iterations: int = MAX_ITERATIONS,
) -> list[Centroid]:
    """Run Lloyd's algorithm from the given centroids until convergence or `max_iterations`.

    Cluster ids are preserved, and an empty cluster keeps its centroid.
    """
    initial_centroids = sorted(initial_centroids)
    if not weighted_points.point_count:
        return initial_centroids
    refined_coords = run_distributed_lloyd(
        weighted_points.points,
        np.array([centroid.centre for centroid in initial_centroids], float),
        max_iterations,
    )
    return [
        Centroid(centroid.cluster, tuple(coords))
        for centroid, coords in zip(initial_centroids, refined_coords.tolist())
    ]


def cluster_sizes(
    weighted_points: WeightedPoints, centroids: Sequence[Centroid]
) -> DataFrame:
    """Return one row per centroid with its `customers` count and `squared_error`. Both are 0 for an empty cluster."""
    rows = [(cluster, *coords) for cluster, coords in centroids]
    centroids_df = create_small_df(
        weighted_points.points.sparkSession,
        rows,
        "cluster bigint, r_z double, f_z double, m_z double",
    )
    assignments = weighted_points.points.select(
        "weight", nearest_centroid(centroids).alias("nearest")
    ).select("weight", "nearest.*")
    sizes = assignments.groupBy("cluster").agg(
        F.sum("weight").alias("customers"),
        F.sum(F.col("weight") * F.col("squared_distance")).alias("squared_error"),
    )
    return centroids_df.join(sizes, "cluster", "left").fillna(
        0, ["customers", "squared_error"]
    )


def cluster_within_groups(
    scores: DataFrame,
    by: Sequence[str],
    labels: Sequence[str] = RANKED_LABELS,
    restarts: int = 20,
    seed: int = 42,
) -> DataFrame:
    """Add `cluster` and `segment` from a separate model per `by` group, all fitted in one job.

    A group with fewer distinct score triples than labels gets nulls. `scores` is read twice.
    """
    points = standardize_points(
        scores.groupBy(*by, *SCORE_COLUMNS).agg(F.count("*").alias("weight")), by
    )
    points = checkpoint(
        points.withColumn("triples", F.count("*").over(Window.partitionBy(*by)))
    )
    max_group_size = points.agg(F.max("triples")).first()[0] or 0
    fits = select_best_fits(
        points.where(F.col("triples") >= len(labels)),
        max_group_size,
        [len(labels)],
        restarts,
        seed,
        by,
    )
    rank = F.dense_rank().over(
        Window.partitionBy(*by, "k").orderBy(
            centroid_score(*map(F.col, CENTROID_COLUMNS)).desc(), "cluster"
        )
    )
    labelled_points = fits.select(
        *by, *SCORE_COLUMNS, "cluster", F.lit(list(labels))[rank - 1].alias("segment")
    )
    return lookup(scores, labelled_points, [*by, *SCORE_COLUMNS], "left")
