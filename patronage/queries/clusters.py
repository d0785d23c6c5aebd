"""K-means segmentation queries: model fitting, inference with a saved model and evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.clustering import estimates, features, kmeans, quality
from patronage.clustering.cells import aggregate_points
from patronage.clustering.model import centroid_shift
from patronage.operators import summaries
from patronage.operators.actions import add_localized_actions
from patronage.operators.metrics import calendar_metrics
from patronage.operators.tiles import ntile_scores
from patronage.plans.clustering import (
    run_clustering,
    run_model_fit,
    segment_by_raw_metrics,
)
from patronage.queries import retailer
from patronage.schema import FEATURE_COLUMNS, SCORE_COLUMNS, SEGMENT_FILE_SCHEMA
from patronage.sources.csv_files import read_csv
from patronage.sources.tables import load_table
from patronage.support.scratch import scratch_path


def segment_by_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the clustering job on a CSV export of the stored scores, and read back the segment file."""
    source = retailer.export_to_csv(retailer.stored_scores(spark, sf_dir))
    output = scratch_path(spark, "segments")
    run_clustering(
        spark, source, output, catalog=retailer.read_action_catalog(spark, sf_dir)
    )
    return read_csv(spark, output, SEGMENT_FILE_SCHEMA)


def standardize_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the three stored scores as standardised features."""
    return features.standardize_scores(retailer.stored_scores(spark, sf_dir)).select(
        "customer_id", *FEATURE_COLUMNS
    )


def fit_kmeans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit and save the five-cluster model, and return a summary of its clusters."""
    clusters = run_model_fit(
        retailer.stored_scores(spark, sf_dir), scratch_path(spark, "model")
    )
    return clusters.select(
        "segment",
        F.col("cluster").cast("int"),
        *FEATURE_COLUMNS,
        "customers",
        "squared_error"
    )


def assign_saved_centroids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each customer to the nearest saved centroid, with its rank-based label and actions in two languages."""
    segments = _segment_with_saved_model(spark, sf_dir)
    assigned = segments.select(
        "customer_id", F.col("cluster").alias("cluster_id"), "distance", "segment"
    )
    return add_localized_actions(assigned, retailer.read_action_catalog(spark, sf_dir))


def cluster_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the size, means and revenue share of the saved model's segments."""
    return summaries.summarize_clusters(_segment_with_saved_model(spark, sf_dir))


def rule_cluster_crosstab(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cross-tabulate rule labels against the saved model's labels, by customer count and revenue."""
    return summaries.build_rule_cluster_crosstab(
        _segment_with_saved_model(spark, sf_dir)
    )


def cluster_silhouette(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the saved model's exact silhouette score, per cluster and overall."""
    return quality.silhouette(
        _segment_with_saved_model(spark, sf_dir)
    ).withColumnRenamed("cluster", "cluster_id")


def approx_metric_silhouette(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the saved model's silhouette score on standardised recency, frequency and spend."""
    estimate = estimates.estimate_silhouette(
        features.standardize_metrics(_segment_with_saved_model(spark, sf_dir))
    )
    return estimate.withColumnRenamed("cluster", "cluster_id")


def refine_centroids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refit the saved model with a warm start from its centroids, so that cluster ids are preserved."""
    centroids = retailer.saved_centroids(spark, sf_dir)
    cells = aggregate_points(standardize_scores(spark, sf_dir))
    refined = kmeans.cluster_sizes(cells, kmeans.refine_centroids(cells, centroids))
    return refined.withColumn("moved", centroid_shift(centroids)).withColumnRenamed(
        "cluster", "cluster_id"
    )


def choose_cluster_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare models with two to eight clusters by error and silhouette score."""
    return quality.compare_cluster_counts(standardize_scores(spark, sf_dir))


def cluster_stability(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how closely twenty randomly initialised runs agree with the best run."""
    return quality.cluster_stability(standardize_scores(spark, sf_dir))


def cluster_raw_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit five clusters on raw recency, frequency and spend, which retain the detail lost in scoring."""
    segments = segment_by_raw_metrics(retailer.stored_scores(spark, sf_dir))
    return segments.select("customer_id", *FEATURE_COLUMNS, "cluster", "segment")


def clusters_per_market(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute ntile scores and fit a separate five-cluster model for each market in the orders data."""
    orders = retailer.read_order_purchases(spark, sf_dir).dropna(subset="customer_id")
    markets = load_table(spark, sf_dir, "customer").select(
        F.col("c_custkey").alias("customer_id"), F.col("c_mktsegment").alias("market")
    )
    metrics = calendar_metrics(orders, retailer.ORDERS_AS_OF).join(
        markets, "customer_id", "left"
    )
    segments = kmeans.cluster_within_groups(
        ntile_scores(metrics, by=["market"]), by=["market"]
    )
    return segments.select(
        "customer_id", "market", *SCORE_COLUMNS, "cluster", "segment"
    )


def _segment_with_saved_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    scores = retailer.stored_scores(spark, sf_dir)
    return retailer.load_saved_model(spark, sf_dir, scores).segment(scores)
