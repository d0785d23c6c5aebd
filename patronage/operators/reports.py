"""Segment reports for manually maintained lists, whose labels and numbers are free text.

Rows are first aggregated to additive sums per label. Sums from different files or batches are combined
with `merge_sums`, and every report is derived from them. Labels may have high cardinality.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from patronage.functions.money import exact_sum, percent
from patronage.functions.text import equals_ignoring_case, parse_number, strip
from patronage.operators.actions import add_report_actions
from patronage.operators.ranking import with_global_row_number
from patronage.operators.summaries import segment_sort_keys
from patronage.schema import METRIC_COLUMNS
from patronage.support.scratch import materialize

SUM_COLUMNS = (
    "customers",
    "recency_sum",
    "frequency_sum",
    "revenue_exact",
    "revenue_rest",
)
TOTAL_LABEL = "TOTAL"
_FITS_DECIMAL = "abs(monetary) < 1e15 AND rint(monetary * 1e4) / 1e4 = monetary"


def clean_labels(segments_df: DataFrame) -> DataFrame:
    """Trim whitespace from `segment` and replace null labels with an empty string."""
    return segments_df.withColumn(
        "segment", F.coalesce(strip(F.col("segment")), F.lit(""))
    )


def filter_segment(segments_df: DataFrame, segment_name: str | None) -> DataFrame:
    """Keep rows whose label equals `segment_name`, ignoring case. Keep all rows if no name is given."""
    return (
        segments_df.filter(equals_ignoring_case(F.col("segment"), segment_name))
        if segment_name
        else segments_df
    )


def parse_metrics(segments_df: DataFrame) -> DataFrame:
    """Parse the three metric columns as numbers, using null for unparseable values."""
    return segments_df.withColumns(
        {
            metric: parse_number(F.col(metric).cast("string"))
            for metric in METRIC_COLUMNS
        }
    )


def coerce_metrics(segments_df: DataFrame) -> DataFrame:
    """Parse the three metric columns as numbers, using 0 for missing or unparseable values."""
    return parse_metrics(segments_df).withColumns(
        {metric: F.coalesce(metric, F.lit(0.0)) for metric in METRIC_COLUMNS}
    )


def aggregate_by_label(
    segments_df: DataFrame, segment_name: str | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `SUM_COLUMNS` per `by` group and cleaned label, optionally filtered to `segment_name`.

    Revenue is summed as a decimal so that offsetting amounts give exactly zero. Free-text values
    that do not fit the decimal type, such as 1e300, are summed separately as doubles.
    """
    cleaned_df = coerce_metrics(filter_segment(clean_labels(segments_df), segment_name))
    return cleaned_df.groupBy(*by, "segment").agg(
        F.count("*").alias("customers"),
        F.sum("recency").alias("recency_sum"),
        F.sum("frequency").alias("frequency_sum"),
        exact_sum(f"if({_FITS_DECIMAL}, monetary, 0)").alias("revenue_exact"),
        F.sum(F.expr(f"if({_FITS_DECIMAL}, 0, monetary)")).alias("revenue_rest"),
    )


def merge_sums(sums_df: DataFrame) -> DataFrame:
    """Merge the partial sums of several files or batches by label."""
    return sums_df.groupBy("segment").agg(
        *[F.sum(name).alias(name) for name in SUM_COLUMNS]
    )


def compute_segment_stats(sums_df: DataFrame) -> DataFrame:
    """Return the row count, revenue and unrounded means per label."""
    return sums_df.select(
        "segment",
        "customers",
        _total_revenue().alias("total_revenue"),
        *_mean_columns(),
    )


def segment_totals(sums_df: DataFrame) -> DataFrame:
    """Return one row of grand totals: customer count, segment count and revenue."""
    return sums_df.agg(
        F.coalesce(F.sum("customers"), F.lit(0)).alias("customers"),
        F.count("*").alias("segments"),
        F.coalesce(
            F.sum("revenue_exact").cast("double") + F.sum("revenue_rest"), F.lit(0.0)
        ).alias("total_revenue"),
    )


def segment_report(
    sums_df: DataFrame, catalog_df: DataFrame | None = None, totals: Row | None = None
) -> DataFrame:
    """Return the size, shares, means and action per label, sorted by business priority. Values are not rounded.

    Pass the `segment_totals` row as `totals` to avoid recomputing it.
    """
    sums_df = materialize(sums_df)
    totals = totals or segment_totals(sums_df).first()
    sorted_df = with_global_row_number(
        add_report_actions(sums_df, catalog_df), segment_sort_keys("priority")
    )
    return sorted_df.select(
        *_report_columns(F.lit(totals.customers), F.lit(totals.total_revenue))
    )


def build_report_per_file(
    sums_df: DataFrame, catalog_df: DataFrame | None = None
) -> DataFrame:
    """Build a separate `segment_report` per `file_id`. Each window partition holds one file's distinct labels."""
    priority_window = Window.partitionBy("file_id").orderBy(
        *segment_sort_keys("priority")
    )
    file_window = priority_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    file_revenue = F.sum("revenue_exact").over(file_window).cast("double") + F.sum(
        "revenue_rest"
    ).over(file_window)
    numbered_df = sums_df.withColumns(
        {
            "sort_position": F.row_number().over(priority_window),
            "all_customers": F.sum("customers").over(file_window),
            "all_revenue": file_revenue,
        }
    )
    report_cols = _report_columns(F.col("all_customers"), F.col("all_revenue"))
    return add_report_actions(numbered_df, catalog_df).select("file_id", *report_cols)


def revenue_summary(sums_df: DataFrame) -> DataFrame:
    """Return revenue and its share per label by business priority, then a grand total row flagged `is_total`."""
    rollup_df = materialize(
        sums_df.rollup("segment").agg(
            (F.grouping("segment") == 1).alias("is_total"),
            (F.sum("revenue_exact").cast("double") + F.sum("revenue_rest")).alias(
                "revenue"
            ),
        )
    )
    grand_total = rollup_df.filter("is_total").select("revenue").scalar()
    return with_global_row_number(
        rollup_df, ["is_total", *segment_sort_keys("priority")]
    ).select(
        F.when(F.col("is_total"), TOTAL_LABEL)
        .otherwise(F.col("segment"))
        .alias("segment"),
        "is_total",
        "revenue",
        percent(F.col("revenue"), grand_total).alias("pct_revenue"),
        F.col("sort_position").cast("int"),
    )


def _total_revenue() -> Column:
    return F.col("revenue_exact").cast("double") + F.col("revenue_rest")


def _mean_columns() -> list[Column]:
    totals = (F.col("recency_sum"), F.col("frequency_sum"), _total_revenue())
    return [
        (total / F.col("customers")).alias(f"avg_{metric}")
        for metric, total in zip(METRIC_COLUMNS, totals)
    ]


def _report_columns(
    overall_customers: Column, overall_revenue: Column
) -> list[Column | str]:
    return [
        "segment",
        "customers",
        percent(F.col("customers"), overall_customers).alias("pct_customers"),
        _total_revenue().alias("total_revenue"),
        percent(_total_revenue(), overall_revenue).alias("pct_revenue"),
        *_mean_columns(),
        "action",
        F.col("sort_position").cast("int"),
    ]
