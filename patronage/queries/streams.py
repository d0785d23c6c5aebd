"""Streaming jobs that replay a stored table. Each query returns the job's output after the last micro-batch."""

from pyspark.sql import DataFrame, SparkSession

from patronage.clustering.model import ClusterModel, centroid_shift
from patronage.plans.baseline import load_edges, run_edge_freeze
from patronage.queries import retailer
from patronage.queries.retailer import AS_OF, BASELINE_DAY
from patronage.schema import (
    DELIVERY_SCHEMA,
    LEDGER_SCHEMA,
    PURCHASE_SCHEMA,
    SCORE_TABLE_SCHEMA,
    SCORE_COLUMNS,
)
from patronage.sources.tables import load_table
from patronage.streaming import branch_report, clusters, customers, ledger
from patronage.streaming.runner import finish, run_on_table
from patronage.support.scratch import scratch_path


def stream_customer_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update each customer's last purchase, recency, frequency and spend from the purchase stream."""
    output_path = scratch_path(spark, "live-metrics")
    finish(
        customers.start_customer_totals(
            retailer.read_purchase_stream(spark, sf_dir), output_path
        )
    )
    return customers.read_customer_metrics(spark, output_path, AS_OF)


def stream_customer_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update each customer's scores, segment and action using bin edges saved before the stream starts."""
    purchases = retailer.ledger(spark, sf_dir)
    catalog = retailer.read_action_catalog(spark, sf_dir)
    edges_path = scratch_path(spark, "edges")
    output_path = scratch_path(spark, "live-segments")
    run_edge_freeze(purchases, edges_path, BASELINE_DAY)
    edges = load_edges(spark, edges_path)
    finish(
        customers.start_customer_segments(
            retailer.read_purchase_stream(spark, sf_dir),
            output_path,
            edges,
            AS_OF,
            catalog,
        )
    )
    return customers.read_customers(spark, output_path).select(
        "customer_id", *SCORE_COLUMNS, "segment", "recommended_action"
    )


def stream_lapse_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emit a win-back alert after 90 days without a purchase, and close it on the customer's next purchase."""
    output_path = scratch_path(spark, "lapse-alerts")
    run_on_table(
        retailer.ledger(spark, sf_dir),
        PURCHASE_SCHEMA,
        customers.start_lapse_alerts,
        output_path,
    )
    return customers.read_lapse_alerts(spark, output_path, AS_OF)


def stream_dedup_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate redelivered rows in the transaction stream."""
    output_path = scratch_path(spark, "clean-ledger")
    run_on_table(
        retailer.ledger(spark, sf_dir),
        PURCHASE_SCHEMA,
        ledger.start_clean_ledger,
        output_path,
    )
    return ledger.read_clean_ledger(spark, output_path)


def stream_daily_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate purchases, buyers and revenue by day, updating past days with late-arriving rows."""
    output_path = scratch_path(spark, "daily-profile")
    run_on_table(
        retailer.ledger(spark, sf_dir),
        LEDGER_SCHEMA,
        ledger.start_daily_profile,
        output_path,
    )
    return ledger.read_daily_profile(spark, output_path)


def stream_segment_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update the company-wide segment report as branch files arrive, are rejected or are resubmitted."""
    files = load_table(spark, sf_dir, "segment_files")
    output_path = scratch_path(spark, "live-report")
    run_on_table(
        files,
        DELIVERY_SCHEMA,
        branch_report.start_branch_report,
        output_path,
        retailer.read_action_catalog(spark, sf_dir),
    )
    return branch_report.read_branch_report(spark, output_path)


def stream_cluster_assignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign incoming score rows to clusters using a model and scaling parameters saved before the stream starts."""
    scores = retailer.stored_scores(spark, sf_dir)
    model_path = scratch_path(spark, "model")
    output_path = scratch_path(spark, "live-clusters")
    retailer.load_saved_model(spark, sf_dir, scores).save(spark, model_path)
    run_on_table(
        scores,
        SCORE_TABLE_SCHEMA,
        clusters.start_cluster_assignment,
        output_path,
        ClusterModel.load(spark, model_path),
    )
    return clusters.read_assignments(spark, output_path).withColumnRenamed(
        "cluster", "cluster_id"
    )


def stream_kmeans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update the saved centroids with streaming k-means, using a half-life of a quarter of the customer count.

    Returns one row per cluster: rank-based label, centroid, decayed weight, customer count and centroid shift (`moved`).
    """
    scores = retailer.stored_scores(spark, sf_dir)
    output_path = scratch_path(spark, "moving-centres")
    model = retailer.load_saved_model(spark, sf_dir, scores)
    half_life = max(scores.count() / 4, 1)
    run_on_table(
        scores,
        SCORE_TABLE_SCHEMA,
        clusters.start_moving_centres,
        output_path,
        model,
        half_life,
    )
    centroids = clusters.read_streaming_centroids(spark, output_path).withColumn(
        "moved", centroid_shift(model.centroids)
    )
    return centroids.withColumnRenamed("cluster", "cluster_id")
