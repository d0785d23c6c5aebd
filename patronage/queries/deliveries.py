"""Queries that ingest, validate and report on files delivered by shops and branches."""

from pyspark.sql import DataFrame, SparkSession

from patronage.plans.deliveries import (
    run_export_load,
    run_list_reports,
    run_list_validation,
)
from patronage.queries import retailer
from patronage.sources.tables import load_table
from patronage.support.scratch import scratch_path


def load_transaction_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the shop exports into a typed table, quarantining invalid files and records."""
    return run_export_load(
        load_table(spark, sf_dir, "transaction_files"), scratch_path(spark, "purchases")
    ).purchases


def validate_segment_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate each branch segment file as report input, and return its status and any rejection reason."""
    validation = run_list_validation(
        load_table(spark, sf_dir, "segment_files"), scratch_path(spark, "quarantine")
    )
    return validation.verdicts.drop("file_name")


def segment_file_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the segment report for each valid branch segment file."""
    files = load_table(spark, sf_dir, "segment_files")
    catalog = retailer.read_action_catalog(spark, sf_dir)
    return run_list_reports(files, scratch_path(spark, "quarantine"), catalog)
