"""Reports and chart data from segment lists."""

from pyspark.sql import DataFrame, SparkSession

from patronage.operators import points, reports
from patronage.plans.chain import run_pipeline
from patronage.plans.report import run_chart_points, run_report
from patronage.queries import retailer
from patronage.support.scratch import scratch_path


def segment_report(
    spark: SparkSession, sf_dir: str, segment: str | None = None
) -> DataFrame:
    """Validate a CSV export of the segment list and report each label's size, shares, means and action."""
    csv_path = retailer.export_to_csv(retailer.read_segment_list(spark, sf_dir))
    return run_report(
        spark, csv_path, segment, retailer.read_action_catalog(spark, sf_dir)
    ).report


def segment_report_filtered(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the report for the At Risk segment only, matching the label case-insensitively."""
    return segment_report(spark, sf_dir, "At Risk")


def segment_totals(
    spark: SparkSession, sf_dir: str, segment: str | None = None
) -> DataFrame:
    """Compute the report totals: customer count, segment count and revenue."""
    return reports.segment_totals(
        reports.aggregate_by_label(retailer.read_segment_list(spark, sf_dir), segment)
    )


def revenue_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return revenue and revenue share per label, followed by a grand total row."""
    return reports.revenue_summary(
        reports.aggregate_by_label(retailer.read_segment_list(spark, sf_dir))
    )


def segment_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the segment chart's data points from a CSV export of the segment list."""
    return run_chart_points(
        spark, retailer.export_to_csv(retailer.read_segment_list(spark, sf_dir))
    )


def sample_segment_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a stratified sample of up to 500 points per segment for plotting."""
    return points.sample_points(
        points.get_segment_points(retailer.read_segment_list(spark, sf_dir))
    )


def transactions_to_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the end-to-end scoring, clustering and reporting pipeline on a CSV export of the ledger."""
    csv_path = retailer.export_to_csv(retailer.ledger(spark, sf_dir))
    catalog = retailer.read_action_catalog(spark, sf_dir)
    return run_pipeline(
        spark, csv_path, scratch_path(spark, "chain"), retailer.AS_OF, catalog=catalog
    )
