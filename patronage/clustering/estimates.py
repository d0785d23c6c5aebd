"""Approximate silhouette for continuous features, with a guaranteed error bound and time linear in the customer count.

Each cluster is summarised by grid cells. The mean distance from a point to the customers in a cell is
bounded below by its distance to their mean, and above by its root mean squared distance to them.
This bounds every customer's silhouette, and the grid is refined until the bounds are within tolerance.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.clustering import kernels
from patronage.clustering.cells import aggregate_points
from patronage.functions.money import deterministic_sum
from patronage.schema import FEATURE_COLUMNS
from patronage.support.joins import lookup
from patronage.support.small import collect_small, create_small_df

# Initial grid cell width, as a fraction of the cluster's radius.
_INITIAL_GRID_WIDTH = 0.4
_MIN_RADIUS = 1e-5


def estimate_silhouette(
    features: DataFrame, label_col: str = "cluster", max_error: float = 0.02
) -> DataFrame:
    """Return the customer count and mean silhouette (within `max_error`) per cluster and overall (null label).

    The estimate is deterministic and uses every customer. With fewer than two clusters the silhouette is null.
    """
    if max_error < 1e-4:
        raise ValueError(
            "the error must be at least 0.0001; the exact silhouette has none"
        )
    spark = features.sparkSession
    label_type = dict(features.dtypes)[label_col]
    points = aggregate_points(features, [label_col]).points
    clusters = collect_small(
        points.groupBy(label_col).agg(*_moment_aggregates()).orderBy(label_col),
        "clusters",
    )
    sizes = np.array([cluster.customers for cluster in clusters])
    means = [None] * (len(clusters) + 1)
    if len(clusters) > 1:
        radii = [
            (cluster[label_col], index, max(cluster.spread**0.5, _MIN_RADIUS))
            for index, cluster in enumerate(clusters)
        ]
        indexed_points = lookup(
            points,
            create_small_df(
                spark, radii, f"`{label_col}` {label_type}, number long, radius double"
            ),
            [label_col],
        )
        grid_width = _INITIAL_GRID_WIDTH
        while (
            np.ptp(
                bounds := _sum_silhouette_bounds(indexed_points, grid_width)
                / sizes[:, None],
                axis=1,
            ).max()
            > 2 * max_error
        ):
            grid_width /= 2
        midpoints = bounds.mean(axis=1)
        means = [*midpoints, np.average(midpoints, weights=sizes)]
    rows = zip(
        [*(cluster[label_col] for cluster in clusters), None],
        [*sizes, int(sizes.sum())],
        means,
    )
    return create_small_df(
        spark, rows, f"`{label_col}` {label_type}, customers bigint, silhouette double"
    )


def _moment_aggregates() -> list[Column]:
    """Build aggregates for a group's customer count, mean squared distance to its centroid, and centroid."""
    weight = F.col("weight")
    customer_count = F.sum("weight")
    means = [
        deterministic_sum(weight * F.col(feature)) / customer_count
        for feature in FEATURE_COLUMNS
    ]
    mean_sq_norm = (
        deterministic_sum(
            weight * sum(F.col(feature) ** 2 for feature in FEATURE_COLUMNS)
        )
        / customer_count
    )
    variance = F.when(
        F.count("*") > 1,
        F.greatest(mean_sq_norm - sum(mean**2 for mean in means), F.lit(0.0)),
    ).otherwise(0.0)
    return [
        customer_count.alias("customers"),
        variance.alias("spread"),
        *[m.alias(f) for m, f in zip(means, FEATURE_COLUMNS)],
    ]


def _sum_silhouette_bounds(points: DataFrame, grid_width: float) -> np.ndarray:
    """Sum the customers' lower and upper silhouette bounds for each cluster index.

    The number of grid cells depends on `grid_width` and the cluster shapes, not on the number of customers.
    """
    grid_cell = F.array(
        *[
            F.floor(F.col(feature) / (F.col("radius") * grid_width))
            for feature in FEATURE_COLUMNS
        ]
    ).alias("box")
    cell_stats = (
        points.groupBy("number", grid_cell)
        .agg(*_moment_aggregates())
        .orderBy("number", "box")
        .drop("box")
        .toArrow()
    )

    def compute_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell_means = kernels.to_matrix(cell_stats, FEATURE_COLUMNS)
        weights, labels, variances = (
            cell_stats[name].to_numpy() for name in ("customers", "number", "spread")
        )
        sizes = np.bincount(labels, weights)
        for batch in batches:
            batch_points = kernels.to_matrix(batch, FEATURE_COLUMNS)
            batch_labels = batch["number"].to_numpy()
            lower_sums = kernels.sum_cluster_distances(
                batch_points, cell_means, weights, labels
            )
            upper_sums = kernels.sum_cluster_distances(
                batch_points, cell_means, weights, labels, variances
            )
            low = kernels.silhouette_scores(upper_sums, lower_sums, batch_labels, sizes)
            high = kernels.silhouette_scores(
                lower_sums, upper_sums, batch_labels, sizes
            )
            yield pa.record_batch(
                {
                    "number": batch_labels,
                    "weight": batch["weight"],
                    "low": low,
                    "high": high,
                }
            )

    point_bounds = points.select("number", "weight", *FEATURE_COLUMNS).mapInArrow(
        compute_bounds, "number long, weight long, low double, high double"
    )
    sums = point_bounds.groupBy("number").agg(
        *[
            deterministic_sum(F.col("weight") * F.col(bound))
            for bound in ("low", "high")
        ]
    )
    return np.array(sorted(sums.collect()))[:, 1:]
