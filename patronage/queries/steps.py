"""Individual pipeline steps as standalone queries, for testing a stage in isolation or composing new jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.clustering import model, quality
from patronage.clustering.features import standardize_scores
from patronage.functions.money import money_sum
from patronage.operators import (
    actions,
    quantiles,
    reports,
    rules,
    scores,
    summaries,
    tiles,
)
from patronage.operators.metrics import (
    calendar_metrics,
    drop_null_recency,
    elapsed_metrics,
)
from patronage.plans.clustering import fit_model, build_segment_file_rows
from patronage.queries import retailer
from patronage.queries.retailer import AS_OF
from patronage.schema import SCORE_FILE_SCHEMA, SCORE_COLUMNS, SEGMENT_FILE_SCHEMA
from patronage.sources import csv_files, segment_file, tables
from patronage.support.scratch import scratch_path
from patronage.support.small import create_small_df


def read_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read a CSV export of the ledger into typed purchase columns."""
    return csv_files.read_transactions(
        spark, retailer.export_to_csv(retailer.ledger(spark, sf_dir))
    )


def scan_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the orders table by name and map its columns to the purchase columns."""
    return tables.scan_transactions(
        spark, tables.register_table(spark, sf_dir, "orders"), retailer.ORDER_COLUMNS
    )


def read_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read a CSV export of the stored scores into typed columns."""
    return csv_files.read_scores(
        spark, retailer.export_to_csv(retailer.stored_scores(spark, sf_dir))
    )


def read_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read and validate a CSV export of the segment list, trimming labels and parsing invalid metrics as null."""
    segments = segment_file.read_segments(
        spark, retailer.export_to_csv(retailer.read_segment_list(spark, sf_dir))
    )
    return reports.parse_metrics(reports.clean_labels(segments))


def write_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the stored scores to a score file and read it back."""
    output_path = scratch_path(spark, "scores")
    csv_files.write_scores(scores.rf_code(total_score(spark, sf_dir)), output_path)
    return csv_files.read_csv(spark, output_path, SCORE_FILE_SCHEMA)


def write_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the saved model's segment assignments to a segment file and read it back."""
    stored_scores = retailer.stored_scores(spark, sf_dir)
    output_path = scratch_path(spark, "segments")
    saved_model = retailer.load_saved_model(spark, sf_dir, stored_scores)
    catalog = retailer.read_action_catalog(spark, sf_dir)
    csv_files.write_segments(
        build_segment_file_rows(stored_scores, saved_model, catalog), output_path
    )
    return csv_files.read_csv(spark, output_path, SEGMENT_FILE_SCHEMA)


def ntile_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add ntile scores to the ledger's calendar metrics."""
    return tiles.ntile_scores(calendar_metrics(retailer.ledger(spark, sf_dir), AS_OF))


def quantile_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add exact quantile scores to the ledger's elapsed metrics."""
    return quantiles.quantile_scores(
        drop_null_recency(elapsed_metrics(retailer.ledger(spark, sf_dir), AS_OF))
    )


def total_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add the total RFM score to the stored scores."""
    return scores.total_score(retailer.stored_scores(spark, sf_dir))


def rf_code(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add the recency-frequency code to the stored scores."""
    return scores.rf_code(retailer.stored_scores(spark, sf_dir))


def order_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sort the stored scores by descending total score and add row numbers."""
    return scores.order_customers(total_score(spark, sf_dir))


def rule_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the standard segmentation rules to the stored scores."""
    return rules.rule_segments(retailer.stored_scores(spark, sf_dir))


def rule_actions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the rule-based segment and recommended action for each customer in the stored scores."""
    segments = rule_segments(spark, sf_dir).select("customer_id", "segment")
    return actions.add_rule_actions(
        segments, retailer.read_action_catalog(spark, sf_dir)
    )


def localized_actions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the rule-based segment and its English and Spanish actions for each customer in the stored scores."""
    segments = rule_segments(spark, sf_dir).select("customer_id", "segment")
    return actions.add_localized_actions(
        segments, retailer.read_action_catalog(spark, sf_dir)
    )


def share_of_total(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute revenue and revenue share per rule-based segment of the stored scores."""
    by_segment = rule_segments(spark, sf_dir).groupBy("segment")
    revenue = by_segment.agg(money_sum("monetary").alias("total_revenue"))
    return summaries.with_share_of_total(revenue, "total_revenue", "pct_revenue")


def order_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count customers per rule-based segment of the stored scores, sorted by business priority."""
    segment_counts = (
        rule_segments(spark, sf_dir)
        .groupBy("segment")
        .agg(F.count("*").alias("customers"))
    )
    return summaries.order_segments(segment_counts, "priority")


def assign_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each customer in the stored scores to the nearest saved centroid."""
    features = standardize_scores(retailer.stored_scores(spark, sf_dir))
    assignments = model.assign_clusters(
        features, retailer.saved_centroids(spark, sf_dir)
    )
    return assignments.select("customer_id", *SCORE_COLUMNS, "cluster", "distance")


def label_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label each customer in the stored scores by the rank of the nearest saved centroid."""
    return model.label_clusters(
        assign_clusters(spark, sf_dir), retailer.saved_centroids(spark, sf_dir)
    )


def rank_centroids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a model on the stored scores and rank its centroids by the sum of their coordinates."""
    ranked = model.rank_centroids(
        fit_model(retailer.stored_scores(spark, sf_dir)).centroids
    )
    rows = [
        (rank, cluster_id, *coords, model.centroid_score(*coords))
        for rank, (cluster_id, coords) in enumerate(ranked, start=1)
    ]
    return create_small_df(
        spark,
        rows,
        "rank int, cluster int, r_z double, f_z double, m_z double, total double",
    )


def silhouette(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact silhouette of the stored scores' rule-based segments, as a baseline for clustering."""
    return quality.silhouette(
        standardize_scores(rule_segments(spark, sf_dir)), "segment"
    )


def filter_segment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter the segment list to the Lost segment, matching the label case-insensitively."""
    return reports.filter_segment(
        reports.clean_labels(retailer.read_segment_list(spark, sf_dir)), "lost"
    )


def coerce_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cast the segment list's metrics to numbers, defaulting missing or invalid values to 0."""
    return reports.coerce_metrics(retailer.read_segment_list(spark, sf_dir))


def segment_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the row count, revenue and metric means per label in the segment list."""
    return reports.compute_segment_stats(
        reports.aggregate_by_label(retailer.read_segment_list(spark, sf_dir))
    )


def report_actions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the customer count and short report action for each label in the segment list."""
    segment_counts = segment_stats(spark, sf_dir).select("segment", "customers")
    return actions.add_report_actions(
        segment_counts, retailer.read_action_catalog(spark, sf_dir)
    )
