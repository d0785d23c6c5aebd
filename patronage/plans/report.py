"""Report job: compute per-label statistics or chart points from a segment file."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from patronage.operators.points import get_segment_points
from patronage.operators.reports import (
    aggregate_by_label,
    revenue_summary,
    segment_report,
    segment_totals,
)
from patronage.schema import REPORT_INPUT_COLUMNS
from patronage.sources.csv_files import read_csv
from patronage.sources.segment_file import read_segments
from patronage.support.scratch import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReportRun:
    """Result of a report run: the report, its overall totals and the per-label sums used to compute both."""

    report: DataFrame
    totals: Row
    sums: DataFrame

    def revenue(self) -> DataFrame:
        """Return revenue per segment, followed by the grand total."""
        return revenue_summary(self.sums)


def run_report(
    spark: SparkSession,
    path: str,
    segment: str | None = None,
    catalog: DataFrame | None = None,
) -> ReportRun:
    """Validate the segment file at `path` and build its report, optionally filtered by `segment` (case-insensitive).

    Raises `InvalidCsvError` if the file fails validation. A filter that matches nothing returns an empty report.
    """
    if not path:
        raise ValueError("the report needs the path of a segment file")
    return build_report_from_sums(
        aggregate_by_label(read_segments(spark, path), segment), path, segment, catalog
    )


def build_report_from_sums(
    sums: DataFrame, path: str, segment: str | None, catalog: DataFrame | None
) -> ReportRun:
    """Build the report from a segment file's precomputed per-label sums."""
    sums = materialize(sums)
    totals = segment_totals(sums).first()
    if totals.customers:
        log.info("%s: %d customers in %d segments, total revenue %.2f", path, *totals)
    else:
        log.warning("%s has no customers in the segment %r", path, segment)
    return ReportRun(segment_report(sums, catalog, totals), totals, sums)


def run_chart_points(spark: SparkSession, path: str) -> DataFrame:
    """Return the chart points for the segment file at `path`. Labels are not normalized."""
    return get_segment_points(
        read_csv(
            spark,
            path,
            StructType(
                [StructField(name, StringType()) for name in REPORT_INPUT_COLUMNS]
            ),
        )
    )
