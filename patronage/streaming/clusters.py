"""Cluster assignment and incremental centroid updates on a stream of scored customers."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from patronage.clustering.model import (
    Centroid,
    ClusterModel,
    assign_clusters,
    cluster_names,
)
from patronage.schema import FEATURE_COLUMNS
from patronage.sources.stored import CommitLog
from patronage.streaming.runner import start_appends, start_foreach_batch, table_folder
from patronage.support.small import collect_small, create_small_df

_ASSIGNMENT_SCHEMA = (
    "customer_id string, cluster bigint, distance double, segment string"
)
_CENTROID_SCHEMA = "cluster bigint, segment string, r_z double, f_z double, m_z double, weight double, customers bigint"


def start_cluster_assignment(
    scores: DataFrame, output: str, model: ClusterModel, every: str | None = None
) -> StreamingQuery:
    """Append each incoming customer's cluster, distance and segment using a fixed model. The query is stateless."""
    return start_appends(
        model.segment(scores).select("customer_id", "cluster", "distance", "segment"),
        output,
        every,
    )


def read_assignments(spark: SparkSession, output: str) -> DataFrame:
    """Read the cluster assignments written by `start_cluster_assignment`."""
    return spark.read.schema(_ASSIGNMENT_SCHEMA).parquet(table_folder(output))


def start_moving_centres(
    scores: DataFrame,
    output: str,
    model: ClusterModel,
    half_life: float,
    every: str | None = None,
) -> StreamingQuery:
    """Update a model's centroids with mini-batch k-means, preserving its cluster IDs and scaling.

    Each batch moves a centroid to the weighted mean of its previous position and its newly assigned
    customers. A customer's weight halves for every `half_life` subsequent customers. Customers within a
    batch are unordered and weighted equally, so the total weight does not depend on batch boundaries.
    Each initial centroid has the weight of one customer. Replayed batches are detected and skipped.
    """
    if half_life <= 0:
        raise ValueError("the half-life must be a positive number of customers")
    spark = scores.sparkSession
    centroid_log = CommitLog(spark, table_folder(output))

    def commit_centroids(tag: str, states: list[tuple[Centroid, float, int]]) -> None:
        names = cluster_names([centroid for centroid, _, _ in states], model.labels)
        rows = [
            (cluster, names.get(cluster), *coords, weight, count)
            for (cluster, coords), weight, count in states
        ]
        centroid_log.commit(
            tag, centres=create_small_df(spark, rows, _CENTROID_SCHEMA).coalesce(1)
        )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        if tag == centroid_log.latest().tag:
            return
        state_rows = collect_small(
            centroid_log.read_latest("centres"), "cluster centres"
        )
        centroids = [
            Centroid(row.cluster, tuple(row[feature] for feature in FEATURE_COLUMNS))
            for row in state_rows
        ]
        by_cluster = assign_clusters(model.scaling.apply(batch_df), centroids).groupBy(
            "cluster"
        )
        stats_rows = by_cluster.agg(
            F.count("*"), F.array(*map(F.sum, FEATURE_COLUMNS))
        ).collect()
        batch_stats = {cluster: (count, sums) for cluster, count, sums in stats_rows}
        decay, mean_weight = _compute_decay_factors(
            sum(count for count, _ in batch_stats.values()), half_life
        )

        states = []
        for row, (cluster, coords) in zip(state_rows, centroids):
            count, sums = batch_stats.get(cluster, (0, None))
            decayed_weight = row.weight * decay
            weight = decayed_weight + mean_weight * count
            if count:
                coords = tuple(
                    (decayed_weight * old + mean_weight * total) / weight
                    for old, total in zip(coords, sums)
                )
            states.append((Centroid(cluster, coords), weight, row.customers + count))
        commit_centroids(tag, states)

    if not centroid_log.latest():
        commit_centroids("start", [(centroid, 1.0, 0) for centroid in model.centroids])
    return start_foreach_batch(scores, output, process_batch, every)


def read_streaming_centroids(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest centroids with their rank-based name, decayed `weight` and cumulative `customers` count."""
    return CommitLog(spark, table_folder(output)).read_latest("centres")


def _compute_decay_factors(batch_size: int, half_life: float) -> tuple[float, float]:
    """Return the decay factor for earlier weights and the mean weight of the batch's customers, as of batch end."""
    rate = -math.log(2) / half_life
    return math.exp(rate * batch_size), math.expm1(rate * batch_size) / math.expm1(
        rate
    ) / max(batch_size, 1)
