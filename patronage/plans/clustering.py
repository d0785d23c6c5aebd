"""Clustering job: read a score file and write a segment file with cluster labels and actions."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from patronage.clustering.cells import WeightedPoints, aggregate_points
from patronage.clustering.features import Scaling, standardize_metrics
from patronage.clustering.kmeans import cluster_sizes, fit_weighted_kmeans
from patronage.clustering.lloyd import fit_continuous
from patronage.clustering.model import ClusterModel, assign_clusters, label_clusters
from patronage.clustering.quality import weighted_silhouette
from patronage.operators.actions import add_localized_actions
from patronage.operators.scores import rf_code, total_score
from patronage.operators.summaries import summarize_clusters
from patronage.schema import RANKED_LABELS, SCORE_COLUMNS, SEGMENT_FILE_SCHEMA
from patronage.sources.csv_files import read_scores, write_segments
from patronage.support.filesystem import require_source_outside_output
from patronage.support.overlap import run_concurrently
from patronage.support.scratch import materialize
from patronage.support.small import log_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ClusterSettings:
    """K-means settings: cluster count, labels ordered from best to worst, restart count and random seed."""

    k: int = 5
    labels: Sequence[str] = RANKED_LABELS
    restarts: int = 20
    seed: int = 42

    def __post_init__(self):
        if len(self.labels) != self.k:
            raise ValueError(
                f"{self.k} clusters need {self.k} labels, but {len(self.labels)} were given"
            )


DEFAULT_SETTINGS = ClusterSettings()


@dataclass(frozen=True)
class ClusteringRun:
    """Result of a clustering run: segmented customers, exact mean silhouette score and per-segment summary."""

    segments: DataFrame
    silhouette: float | None
    summary: list[Row]


def fit_model(
    scores: DataFrame, settings: ClusterSettings = DEFAULT_SETTINGS
) -> ClusterModel:
    """Fit the feature scaling and centroids on scored customers."""
    return _fit_cluster_model(scores, settings)[0]


def build_segment_file_rows(
    scores: DataFrame, model: ClusterModel, catalog: DataFrame | None = None
) -> DataFrame:
    """Apply `model` to scored customers, adding total score, RF code, cluster, segment and actions."""
    segments_df = model.segment(scores).transform(total_score).transform(rf_code)
    typed_df = segments_df.withColumn("cluster", F.col("cluster").cast("int"))
    return add_localized_actions(typed_df, catalog).select(*SEGMENT_FILE_SCHEMA.names)


def segment_by_clusters(
    scores: DataFrame,
    settings: ClusterSettings = DEFAULT_SETTINGS,
    catalog: DataFrame | None = None,
) -> DataFrame:
    """Fit a model on `scores` and return the segment file rows for the same customers."""
    return build_segment_file_rows(scores, fit_model(scores, settings), catalog)


def segment_by_raw_metrics(
    metrics: DataFrame, settings: ClusterSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cluster on raw RFM metrics instead of scores, adding the feature columns, `cluster` and `segment`."""
    features_df = standardize_metrics(metrics)
    centroids = fit_continuous(
        features_df, settings.k, settings.restarts, settings.seed
    )
    segments_df = label_clusters(
        assign_clusters(features_df, centroids), centroids, settings.labels
    )
    return segments_df.withColumn("cluster", F.col("cluster").cast("int"))


def run_clustering(
    spark: SparkSession,
    source: str,
    output: str,
    settings: ClusterSettings = DEFAULT_SETTINGS,
    catalog: DataFrame | None = None,
    missing_texts: Sequence[str] = (),
) -> ClusteringRun:
    """Cluster the score file at `source` and overwrite the segment file at `output`.

    The output is written only after all other steps succeed. Metrics may be null, but scores may not.
    """
    require_source_outside_output(spark, source, output)
    scores_df = materialize(read_scores(spark, source, missing_texts))
    if unscored_row := scores_df.filter(
        " OR ".join(f"{score} IS NULL" for score in SCORE_COLUMNS)
    ).first():
        raise ValueError(
            f"{source}: the customer {unscored_row.customer_id} lacks a score"
        )
    model, weighted_points = _fit_cluster_model(scores_df, settings)
    segments_df = build_segment_file_rows(scores_df, model, catalog)
    clustered_points = WeightedPoints(
        assign_clusters(weighted_points.points, model.centroids),
        weighted_points.point_count,
    )
    overall, summary = run_concurrently(
        spark,
        lambda: weighted_silhouette(clustered_points)
        .filter(F.col("cluster").isNull())
        .first(),
        lambda: log_table(log, "Segments", summarize_clusters(segments_df)),
    )

    write_segments(segments_df, output)
    log.info(
        "Wrote %d customers to %s; mean silhouette %s",
        overall.customers,
        output,
        overall.silhouette,
    )
    return ClusteringRun(segments_df, overall.silhouette, summary)


def run_model_fit(
    scores: DataFrame, output: str, settings: ClusterSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit a model, save it to `output`, and return the label, centroid, size and error of each saved cluster."""
    spark = scores.sparkSession
    model, weighted_points = _fit_cluster_model(scores, settings)
    model.save(spark, output)
    saved_model = ClusterModel.load(spark, output)
    return label_clusters(
        cluster_sizes(weighted_points, saved_model.centroids),
        saved_model.centroids,
        saved_model.labels,
    )


def _fit_cluster_model(
    scores: DataFrame, settings: ClusterSettings
) -> tuple[ClusterModel, WeightedPoints]:
    scaling = Scaling.fit(scores)
    weighted_points = aggregate_points(scaling.apply(scores))
    return (
        ClusterModel(
            scaling,
            fit_weighted_kmeans(
                weighted_points, settings.k, settings.restarts, settings.seed
            ),
            settings.labels,
        ),
        weighted_points,
    )
