"""Queries that track customers and their rule segments over time."""

from pyspark.sql import DataFrame, SparkSession

from patronage.operators import movement, retention
from patronage.plans.history import (
    read_snapshots,
    run_snapshot_backfill,
    run_spell_update,
)
from patronage.queries import retailer
from patronage.queries.retailer import AS_OF, QUARTER_AGO, SNAPSHOT_MONTHS, YEAR_AGO
from patronage.support.scratch import scratch_path


def monthly_segment_snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill a year of month-end scores and segments, and return the history table."""
    return read_snapshots(spark, _backfill_snapshots(spark, sf_dir))


def segment_spells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Collapse a year of snapshots into one validity period per consecutive run in a segment (SCD Type 2)."""
    return run_spell_update(
        spark, _backfill_snapshots(spark, sf_dir), scratch_path(spark, "spells")
    )


def segment_migration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return customer transitions between segments over the last 90 days."""
    return movement.segment_migration(
        retailer.ledger(spark, sf_dir), QUARTER_AGO, AS_OF
    )


def segment_share_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Project current segment shares eight quarters ahead, assuming the latest transition rates hold."""
    return movement.segment_share_forecast(segment_migration(spark, sf_dir))


def winback_targets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return last year's top customers who have since lapsed, ranked by descending spend."""
    return movement.winback_targets(retailer.ledger(spark, sf_dir), YEAR_AGO, AS_OF)


def segment_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backtest how well the segments from 90 days ago predicted repurchases."""
    return movement.segment_backtest(retailer.ledger(spark, sf_dir), QUARTER_AGO)


def cohort_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute retention for each monthly acquisition cohort, by months since acquisition."""
    return retention.cohort_retention(retailer.ledger(spark, sf_dir), AS_OF)


def return_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the probability of repurchase within a week, a month and so on, to help choose a churn threshold."""
    return retention.compute_return_curve(retailer.ledger(spark, sf_dir), AS_OF)


def _backfill_snapshots(spark: SparkSession, sf_dir: str) -> str:
    output = scratch_path(spark, "snapshots")
    run_snapshot_backfill(retailer.ledger(spark, sf_dir), output, *SNAPSHOT_MONTHS)
    return output
