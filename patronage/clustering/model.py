"""Cluster assignment, cluster labelling and model persistence."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.clustering.features import Scaling
from patronage.schema import FEATURE_COLUMNS, RANKED_LABELS
from patronage.sources.stored import CommitLog
from patronage.support.small import collect_small, create_small_df

_MODEL_SCHEMA = "cluster bigint, centre array<double>, segment string, means array<double>, deviations array<double>"


class Centroid(NamedTuple):
    """A cluster's id and its centre in feature space."""

    cluster: int
    centre: tuple[float, ...]


def centroids_from_table(df: DataFrame, id_column: str = "cluster") -> list[Centroid]:
    """Collect centroids from a DataFrame with an id column and the three feature columns, sorted by id."""
    rows = collect_small(df.select(id_column, *FEATURE_COLUMNS), "cluster centres")
    return sorted(Centroid(cluster, tuple(centre)) for cluster, *centre in rows)


def centroid_shift(initial_centroids: Sequence[Centroid]) -> Column:
    """Return the distance from each row of a centroid table to the initial centroid of its `cluster`."""
    cases = " ".join(
        f"WHEN {cluster} THEN {_squared_distance(centre)}"
        for cluster, centre in initial_centroids
    )
    return F.expr(f"sqrt(CASE cluster {cases} END)")


def nearest_centroid(centroids: Sequence[Centroid]) -> Column:
    """Return a struct of the nearest centroid's `squared_distance` and `cluster`; ties go to the lowest id."""
    if not centroids:
        raise ValueError("a model needs at least one cluster centre")
    candidates = [
        F.expr(
            f"struct({_squared_distance(centre)} AS squared_distance, {cluster:d}L AS cluster)"
        )
        for cluster, centre in centroids
    ]
    return F.array_min(F.array(*candidates))


def assign_clusters(features: DataFrame, centroids: Sequence[Centroid]) -> DataFrame:
    """Add the `cluster` of the nearest centroid and the Euclidean `distance` to it, without a shuffle."""
    with_nearest = features.withColumn("_nearest", nearest_centroid(centroids))
    assignment_columns = {
        "cluster": F.col("_nearest.cluster"),
        "distance": F.sqrt("_nearest.squared_distance"),
    }
    return with_nearest.withColumns(assignment_columns).drop("_nearest")


def rank_centroids(centroids: Sequence[Centroid]) -> list[Centroid]:
    """Sort centroids from best to worst: by descending coordinate sum, then by id."""
    return sorted(
        centroids,
        key=lambda centroid: (-centroid_score(*centroid.centre), centroid.cluster),
    )


def centroid_score(
    recency: float | Column, frequency: float | Column, monetary: float | Column
) -> float | Column:
    """Return a centroid's ranking score, using the same summation order in Python and Spark."""
    return recency + frequency + monetary


def cluster_names(
    centroids: Sequence[Centroid], labels: Sequence[str] = RANKED_LABELS
) -> dict[int, str]:
    """Map cluster ids to labels by rank. Clusters ranked beyond the last label are omitted."""
    return {
        centroid.cluster: label
        for centroid, label in zip(rank_centroids(centroids), labels)
    }


def label_clusters(
    clustered: DataFrame,
    centroids: Sequence[Centroid],
    labels: Sequence[str] = RANKED_LABELS,
) -> DataFrame:
    """Add `segment`, the label of the row's `cluster`."""
    label_map = F.create_map(
        *map(F.lit, chain(*cluster_names(centroids, labels).items()))
    ).cast("map<bigint, string>")
    return clustered.withColumn(
        "segment", F.try_element_at(label_map, F.col("cluster"))
    )


@dataclass(frozen=True)
class ClusterModel:
    """The scaling, centroids and labels needed to segment each scored customer independently."""

    scaling: Scaling
    centroids: Sequence[Centroid]
    labels: Sequence[str] = RANKED_LABELS

    def segment(self, scores: DataFrame) -> DataFrame:
        """Add the feature columns, `cluster`, `distance` and `segment`. Supports streaming DataFrames."""
        return label_clusters(
            assign_clusters(self.scaling.apply(scores), self.centroids),
            self.centroids,
            self.labels,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as the latest version at `path`."""
        names = cluster_names(self.centroids, self.labels)
        scaling = self.scaling.means, self.scaling.deviations
        rows = [
            (cluster, centre, names.get(cluster), *scaling)
            for cluster, centre in self.centroids
        ]
        CommitLog(spark, path).commit(
            "model", centres=create_small_df(spark, rows, _MODEL_SCHEMA).coalesce(1)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ClusterModel":
        """Load the latest model version from `path`."""
        rows = {
            row.cluster: row
            for row in collect_small(
                CommitLog(spark, path).read_latest("centres"), "centres"
            )
        }
        centroids = sorted(
            Centroid(cluster, tuple(row.centre)) for cluster, row in rows.items()
        )
        ranked = [rows[centroid.cluster] for centroid in rank_centroids(centroids)]
        labels = tuple(row.segment for row in ranked if row.segment is not None)
        return cls(Scaling(ranked[0].means, ranked[0].deviations), centroids, labels)


def _squared_distance(centre: Sequence[float]) -> str:
    return " + ".join(
        f"pow({feature} - double('{float(coord)!r}'), 2)"
        for feature, coord in zip(FEATURE_COLUMNS, centre)
    )
