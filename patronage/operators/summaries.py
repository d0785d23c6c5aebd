"""Summaries of rule-based and cluster-based segments.

Segment cardinality is bounded by the number of rules or clusters, so a window over the aggregated
rows is enough to compute shares and sort positions. Free-text labels have unbounded cardinality
and are handled in `patronage.operators.reports`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.dates import month_start
from patronage.functions.money import (
    exact,
    exact_sum,
    money_sum,
    oversized,
    percent,
    safe_divide,
    round_to_double,
    rounded_ratio,
)
from patronage.operators.rules import rule_label
from patronage.schema import METRIC_COLUMNS, RANKED_LABELS
from patronage.support.joins import lookup


def with_share_of_total(
    summary_df: DataFrame, value_col: str, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add `output_col` with `value_col` as a percentage of its total within each `by` group."""
    group_window = Window.partitionBy(*by)
    group_total = F.sum(exact(value_col)).over(group_window).cast("double") + F.sum(
        oversized(value_col)
    ).over(group_window)
    return summary_df.withColumn(output_col, percent(F.col(value_col), group_total))


def segment_sort_keys(by: str) -> list[Column]:
    """Return the keys for sorting segments by `revenue` (descending), `name` or business `priority`."""
    priority_rank = F.array_position(F.lit(list(RANKED_LABELS)), F.col("segment"))
    leading_keys = {
        "revenue": [F.desc_nulls_last("total_revenue")],
        "name": [],
        "priority": [F.when(priority_rank > 0, priority_rank).asc_nulls_last()],
    }
    if by not in leading_keys:
        raise ValueError(
            f"segments can be ordered by {', '.join(leading_keys)}, not by {by}"
        )
    return [*leading_keys[by], F.asc("segment")]


def order_segments(summary_df: DataFrame, by: str) -> DataFrame:
    """Sort a summary by `segment_sort_keys` and number its rows in `sort_position`."""
    row_number = F.row_number().over(Window.orderBy(*segment_sort_keys(by)))
    return summary_df.withColumn("sort_position", row_number).orderBy("sort_position")


def segment_distribution(segments_df: DataFrame) -> DataFrame:
    """Return size, means and revenue share per segment, by revenue descending, rounding half away from zero."""
    summary_df = _aggregate_by_segment(segments_df).select(
        "segment",
        "customers",
        _rounded_share(F.col("customers")).alias("pct_customers"),
        _rounded_mean("recency", 1).alias("avg_recency_days"),
        _rounded_mean("frequency", 1).alias("avg_frequency"),
        _rounded_mean("monetary", 2).alias("avg_monetary"),
        (round_to_double(F.col("monetary_sum")) + F.col("oversized")).alias(
            "total_revenue"
        ),
        _revenue_share(F.col("monetary_sum")).alias("pct_revenue"),
    )
    return order_segments(summary_df, "revenue")


def summarize_clusters(segments_df: DataFrame) -> DataFrame:
    """Return size, means and revenue share per non-null segment, by name, rounded half-even to one decimal place.

    The revenue share is computed from the rounded revenues, so it can be verified from the output alone.
    """
    rounded_revenue = F.bround("monetary_sum", 1)
    summary_df = (
        _aggregate_by_segment(segments_df, counted="segment")
        .filter(F.col("customers") > 0)
        .select(
            "segment",
            "customers",
            _rounded_share(F.col("customers"), half_even=True).alias("pct_customers"),
            *[
                _rounded_mean(metric, 1, half_even=True).alias(f"avg_{metric}")
                for metric in METRIC_COLUMNS
            ],
            (rounded_revenue.cast("double") + F.col("oversized")).alias(
                "total_revenue"
            ),
            _revenue_share(rounded_revenue, half_even=True).alias("pct_revenue"),
        )
    )
    return order_segments(summary_df, "name")


def build_rule_cluster_crosstab(clustered_df: DataFrame) -> DataFrame:
    """Return the customer count and revenue for each pair of default rule segment and cluster `segment`."""
    grouped = clustered_df.groupBy(
        rule_label().alias("rule_segment"), F.col("segment").alias("cluster_segment")
    )
    crosstab_df = grouped.agg(
        F.count("*").alias("customers"), money_sum("monetary", 2).alias("revenue")
    )
    return with_share_of_total(
        crosstab_df, "customers", "pct_of_rule_segment", by=["rule_segment"]
    )


def compute_cohort_segment_mix(segments_df: DataFrame) -> DataFrame:
    """Return the customer count and revenue per segment and `first_purchase` month."""
    cohorts_df = segments_df.groupBy(
        month_start("first_purchase").alias("cohort_month"), "segment"
    ).agg(F.count("*").alias("customers"), money_sum("monetary").alias("total_revenue"))
    segment_mix_df = with_share_of_total(
        cohorts_df, "customers", "pct_of_cohort", by=["cohort_month"]
    )
    return segment_mix_df.select(
        "cohort_month", "segment", "customers", "pct_of_cohort", "total_revenue"
    )


def segment_monthly_revenue(
    purchases_df: DataFrame, segments_df: DataFrame
) -> DataFrame:
    """Aggregate transactions, buyers, orders and revenue by purchase month and customer segment."""
    joined_df = lookup(
        purchases_df, segments_df.select("customer_id", "segment"), ["customer_id"]
    )
    monthly_df = joined_df.groupBy(
        "segment", month_start("purchase_date").alias("purchase_month")
    ).agg(
        F.count("*").alias("transactions"),
        F.count_distinct("customer_id").alias("buyers"),
        F.count_distinct("order_id").alias("order_count"),
        money_sum("order_value", 2).alias("revenue"),
    )
    return with_share_of_total(
        monthly_df, "revenue", "pct_of_month", by=["purchase_month"]
    )


def _aggregate_by_segment(segments_df: DataFrame, counted: str = "*") -> DataFrame:
    return segments_df.groupBy("segment").agg(
        F.count(counted).alias("customers"),
        F.sum("recency").alias("recency_sum"),
        F.sum("frequency").alias("frequency_sum"),
        exact_sum("monetary", empty=None).alias("monetary_sum"),
        F.sum(oversized("monetary")).alias("oversized"),
        *[F.count(metric).alias(f"{metric}_count") for metric in METRIC_COLUMNS],
    )


def _rounded_mean(metric: str, scale: int, half_even: bool = False) -> Column:
    count = F.col(f"{metric}_count")
    mean = rounded_ratio(F.col(f"{metric}_sum"), count, scale, half_even)
    return (
        mean + safe_divide(F.col("oversized"), count) if metric == "monetary" else mean
    )


def _rounded_share(value: Column, half_even: bool = False) -> Column:
    return rounded_ratio(
        value * 100, F.sum(value).over(Window.partitionBy()), 1, half_even
    )


def _revenue_share(revenue: Column, half_even: bool = False) -> Column:
    """Return the revenue share, falling back to double arithmetic if any segment has an oversized amount."""
    global_window = Window.partitionBy()
    segment_revenue = revenue.cast("double") + F.col("oversized")
    approx_share = round_to_double(
        percent(segment_revenue, F.sum(segment_revenue).over(global_window)),
        1,
        half_even,
    )
    has_oversized = F.bool_or(F.col("oversized") != 0).over(global_window)
    return F.when(has_oversized, approx_share).otherwise(
        _rounded_share(revenue, half_even)
    )
