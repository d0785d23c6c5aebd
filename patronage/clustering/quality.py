"""Clustering evaluation: silhouette scores, selection of k and stability across restarts."""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from patronage.clustering import kernels
from patronage.clustering.cells import WeightedPoints, aggregate_points, require_points
from patronage.clustering.kmeans import (
    select_best_fits,
    fit_restarts,
    extract_centroids,
)
from patronage.functions.money import safe_divide, deterministic_sum
from patronage.schema import FEATURE_COLUMNS
from patronage.support.scratch import materialize
from patronage.support.small import create_small_df

_POINTS_PER_BLOCK = 1_000


def silhouette(features: DataFrame, label_column: str = "cluster") -> DataFrame:
    """Compute the exact mean Euclidean silhouette per cluster, plus an overall row with a null label.

    `misplaced` counts the customers with a negative silhouette. With fewer than two clusters the
    silhouette is null. The cost is quadratic in the number of distinct points rather than customers,
    so `estimates.estimate_silhouette` is far cheaper for continuous features.
    """
    return weighted_silhouette(aggregate_points(features, [label_column]), label_column)


def compare_cluster_counts(
    features: DataFrame,
    cluster_counts: Sequence[int] = range(2, 9),
    restarts: int = 20,
    seed: int = 42,
) -> DataFrame:
    """Return the best fit per feasible `k`, one row per cluster; `chosen` flags the `k` with the best silhouette."""
    weighted = aggregate_points(features)
    feasible_counts = [k for k in cluster_counts if k <= weighted.point_count]
    fits = materialize(
        select_best_fits(
            weighted.points, weighted.point_count, feasible_counts, restarts, seed
        )
    )
    scores = (
        _point_silhouettes(fits, weighted.point_count, "cluster", by=["k"])
        .groupBy("k")
        .agg(_mean_silhouette())
    )
    flagged_scores = scores.withColumn(
        "chosen", F.row_number().over(Window.orderBy(F.desc("silhouette"), "k")) == 1
    )
    summary = extract_centroids(fits).join(flagged_scores, "k")
    return summary.select(
        "k",
        "cluster",
        *FEATURE_COLUMNS,
        "customers",
        "squared_error",
        "silhouette",
        "chosen",
    )


def cluster_stability(
    features: DataFrame, k: int = 5, restarts: int = 20, seed: int = 42
) -> DataFrame:
    """Return each restart's centroids, squared error and `agreement` (adjusted Rand index) with the best restart."""
    weighted = aggregate_points(features)
    require_points(weighted, k)
    fits = materialize(fit_restarts(weighted.points, [k], restarts, seed))
    best_fit = F.min(F.struct("squared_error", "start_no", "cluster")).over(
        Window.partitionBy(*FEATURE_COLUMNS)
    )
    assignments = fits.withColumn("winner", best_fit).select(
        "start_no",
        "cluster",
        "weight",
        F.col("winner.cluster").alias("best_cluster"),
        (F.col("winner.start_no") == F.col("start_no")).alias("best"),
    )
    summary = extract_centroids(fits).join(
        _adjusted_rand_index(assignments), "start_no"
    )
    return summary.select(
        "start_no", "cluster", *FEATURE_COLUMNS, "squared_error", "best", "agreement"
    )


def weighted_silhouette(
    weighted: WeightedPoints, label_column: str = "cluster"
) -> DataFrame:
    """Compute `silhouette` for labelled, weighted points.

    A zero-weight placeholder row ensures that the overall row is present even for empty input.
    """
    scores = _point_silhouettes(weighted.points, weighted.point_count, label_column)
    placeholder = create_small_df(scores.sparkSession, [(0,)], "weight bigint")
    grouped = scores.unionByName(placeholder, allowMissingColumns=True).rollup(
        label_column
    )
    summary = grouped.agg(
        F.sum("weight").alias("customers"),
        _mean_silhouette(),
        F.sum(F.when(F.col("silhouette") < 0, F.col("weight")).otherwise(0)).alias(
            "misplaced"
        ),
        F.grouping(label_column).alias("overall"),
    )
    return summary.where((F.col("customers") > 0) | (F.col("overall") == 1)).drop(
        "overall"
    )


def _point_silhouettes(
    points: DataFrame, point_count: int, label_column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each point's silhouette within its `by` group. Each block scores a slice against the whole group."""
    block_count = max(1, math.ceil(point_count / _POINTS_PER_BLOCK))
    output_columns = [*by, label_column, "weight"]

    def score_block(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values([label_column, *FEATURE_COLUMNS], ignore_index=True)
        rows = np.arange(group["block"][0], len(group), block_count)
        labels, unique_labels = pd.factorize(group[label_column], use_na_sentinel=False)
        coords = group[list(FEATURE_COLUMNS)].to_numpy()
        weights = group["weight"].to_numpy(float)
        if len(unique_labels) < 2:
            return group.loc[rows, output_columns].assign(silhouette=None)
        distance_sums = kernels.sum_cluster_distances(
            coords[rows], coords, weights, labels
        )
        scores = kernels.silhouette_scores(
            distance_sums, distance_sums, labels[rows], np.bincount(labels, weights)
        )
        return group.loc[rows, output_columns].assign(silhouette=scores)

    replicated = points.select(
        *output_columns,
        *FEATURE_COLUMNS,
        F.explode(F.sequence(F.lit(0), F.lit(block_count - 1))).alias("block"),
    )
    output_schema = points.select(*output_columns).schema.add(
        "silhouette", DoubleType()
    )
    return (
        replicated.repartitionById(block_count, "block")
        .groupBy(*by, "block")
        .applyInPandas(score_block, output_schema)
    )


def _mean_silhouette() -> Column:
    return safe_divide(
        deterministic_sum(F.col("weight") * F.col("silhouette")), F.sum("weight")
    ).alias("silhouette")


def _adjusted_rand_index(assignments: DataFrame) -> DataFrame:
    """Compute Hubert and Arabie's ARI per restart from the contingency table of `cluster` and `best_cluster`.

    Pairs are counted in both directions, which leaves the index unchanged.
    """
    contingency = assignments.groupBy(
        "start_no", "best", "cluster", "best_cluster"
    ).agg(F.sum("weight").alias("both"))
    marginals = {
        "own": F.sum("both").over(Window.partitionBy("start_no", "cluster")),
        "other": F.sum("both").over(Window.partitionBy("start_no", "best_cluster")),
    }

    def count_pairs(size_column: str) -> Column:
        return F.sum(
            F.col("both").cast("decimal(19, 0)") * (F.col(size_column) - 1)
        ).cast("double")

    customer_count = F.sum("both").cast("double")
    expected = safe_divide(
        count_pairs("own") * count_pairs("other"), customer_count * (customer_count - 1)
    )
    ari = safe_divide(
        count_pairs("both") - expected,
        (count_pairs("own") + count_pairs("other")) / 2 - expected,
    )
    return (
        contingency.withColumns(marginals)
        .groupBy("start_no", "best")
        .agg(F.coalesce(ari, F.lit(1.0)).alias("agreement"))
    )
