"""Queries for ledger profiling, data quality and incremental updates of derived tables."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators import ledger, metrics, movement
from patronage.plans.nightly import run_nightly
from patronage.plans.scoring import score_customers
from patronage.plans.upkeep import (
    run_monthly_refreshes,
    run_order_corrections,
    run_score_upsert,
    read_stored_metrics,
)
from patronage.queries import retailer
from patronage.queries.retailer import AS_OF, YEAR_END
from patronage.schema import METRIC_COLUMNS
from patronage.sources.tables import load_table
from patronage.support.scratch import scratch_path


def transaction_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows and distinct customers in the ledger."""
    return metrics.transaction_profile(retailer.ledger(spark, sf_dir))


def transaction_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count missing values, refunds, and late-arriving, duplicate and misattributed rows per load month."""
    return ledger.transaction_quality(retailer.ledger(spark, sf_dir), AS_OF)


def customer_id_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find customer IDs that are likely mistyped variants of another ID, with their row counts and spend."""
    return ledger.find_customer_id_variants(retailer.ledger(spark, sf_dir))


def approx_monthly_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct customers and orders per month, and active customers over the trailing year."""
    return ledger.approx_monthly_profile(retailer.ledger(spark, sf_dir))


def repeated_row_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find customers whose spend or segment would change if the ledger were deduplicated."""
    return movement.duplicate_row_impact(retailer.ledger(spark, sf_dir), AS_OF)


def late_row_restatement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the year-end spend and segments that changed because of late-arriving purchases."""
    return movement.late_row_restatement(retailer.ledger(spark, sf_dir), YEAR_END)


def incremental_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build customer metrics incrementally: an initial load through year end, then monthly loads."""
    output_path = scratch_path(spark, "metrics")
    run_monthly_refreshes(
        retailer.ledger(spark, sf_dir), output_path, YEAR_END + timedelta(days=1)
    )
    return read_stored_metrics(spark, output_path, AS_OF).select(
        "customer_id", *METRIC_COLUMNS, "last_loaded_at"
    )


def apply_order_corrections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge order cancellations and replacements into the ledger and compute customer metrics."""
    corrections = load_table(spark, sf_dir, "order_corrections")
    corrected = run_order_corrections(
        retailer.ledger(spark, sf_dir), corrections, scratch_path(spark, "ledger")
    )
    return metrics.calendar_metrics(corrected, AS_OF, transactions=F.count("*"))


def sources_to_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile the ledger, shop exports and order corrections, then publish each customer's segment."""
    files, corrections = (
        load_table(spark, sf_dir, name)
        for name in ("transaction_files", "order_corrections")
    )
    output_path = scratch_path(spark, "nightly")
    catalog = retailer.read_action_catalog(spark, sf_dir)
    return run_nightly(
        retailer.ledger(spark, sf_dir), files, corrections, output_path, AS_OF, catalog
    ).segments


def upsert_stored_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert new scores into the stored score table and return it with each customer's merge outcome."""
    new_scores = score_customers(retailer.ledger(spark, sf_dir), AS_OF)
    return run_score_upsert(
        retailer.stored_scores(spark, sf_dir), new_scores, scratch_path(spark, "scores")
    ).scores
