"""Revenue analysis: concentration, Pareto customers, top customers per segment and outliers."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.money import exact, money_sum, oversized, percent
from patronage.operators.quantiles import compute_exact_edges
from patronage.operators.ranking import (
    with_running_totals,
    get_top_n_per_group,
    get_values_at_positions,
)
from patronage.schema import METRIC_COLUMNS
from patronage.support.joins import lookup
from patronage.support.scratch import materialize


def revenue_concentration(metrics: DataFrame) -> DataFrame:
    """Return customer count, revenue, minimum spend and revenue share for the top 1% to 100% by spend."""
    percentile_positions = F.expr("""
        transform(sequence(1, 100), top -> named_struct(
            'position', (rank_total * top - 1) div 100,
            'top_percent', top))""")
    spend_df = materialize(metrics.select("monetary")).withColumn(
        "value", -F.col("monetary")
    )
    cutoffs_df = get_values_at_positions(
        spend_df, percentile_positions, amounts=_spend_parts()
    )
    customer_count = F.col("position") + 1
    ties_past_cutoff = F.col("rank") - customer_count
    revenue = sum(
        (F.col(name) - ties_past_cutoff * part).cast("double")
        for name, part in _spend_parts("min_monetary").items()
    )
    return cutoffs_df.withColumn("min_monetary", 0.0 - F.col("value")).select(
        "top_percent",
        customer_count.alias("customers"),
        revenue.alias("revenue"),
        "min_monetary",
        percent(revenue, _summed_spend("_total")).alias("pct_revenue"),
    )


def pareto_customers(segments: DataFrame, target_percent: int = 80) -> DataFrame:
    """Return the smallest set of customers that accounts for `target_percent` of spend.

    Only customers with a non-null ID and positive spend are considered.
    """
    positive_spend_df = segments.filter(
        F.col("customer_id").isNotNull() & (F.col("monetary") > 0)
    )
    ranked_df = with_running_totals(
        positive_spend_df.select("customer_id", "monetary", "segment"),
        [F.desc("monetary"), "customer_id"],
        {"sort_position": F.lit(1), **_spend_parts()},
    )
    remaining_to_target = sum(
        (F.col(f"{name}_total") * target_percent - (F.col(name) - part) * 100).cast(
            "double"
        )
        for name, part in _spend_parts().items()
    )
    running_pct = percent(_summed_spend(), _summed_spend("_total")).alias("running_pct")
    return ranked_df.filter(remaining_to_target > 0).select(
        "customer_id", "sort_position", "monetary", "segment", running_pct
    )


def get_top_customers_per_segment(segments: DataFrame, n: int = 10) -> DataFrame:
    """Return each segment's top `n` customers by total score, then spend, then ID. Null IDs are excluded."""
    customers_df = segments.filter(F.col("customer_id").isNotNull())
    sort_order = [F.desc("rfm_score"), F.desc_nulls_last("monetary"), "customer_id"]
    top_df = get_top_n_per_group(
        customers_df, ["segment"], sort_order, n, "sort_position"
    )
    return top_df.select(
        "segment", "sort_position", "customer_id", *METRIC_COLUMNS, "rfm_score"
    )


def outlier_accounts(segments: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Return customers whose order count or spend is more than `iqr_multiplier` IQRs below Q1 or above Q3.

    These are typically pooled or trade accounts. `reason` is frequency, monetary or both, and
    `pct_of_segment_revenue` is the customer's share of their segment's revenue.
    """
    customers_df = materialize(
        segments.select("customer_id", *METRIC_COLUMNS, "segment")
    )
    quartiles = compute_exact_edges(customers_df, tiles=4).edges

    def is_outlier(metric: str) -> Column:
        if not quartiles[metric]:
            return F.lit(False)
        q1, q3 = (Decimal(repr(quartiles[metric][edge_index])) for edge_index in (1, 3))
        return ~F.col(metric).between(
            float(q1 - iqr_multiplier * (q3 - q1)),
            float(q3 + iqr_multiplier * (q3 - q1)),
        )

    frequency_outlier = is_outlier("frequency")
    monetary_outlier = is_outlier("monetary")
    reason = (
        F.when(frequency_outlier & monetary_outlier, "both")
        .when(frequency_outlier, "frequency")
        .otherwise("monetary")
    )
    segment_revenue_df = customers_df.groupBy("segment").agg(
        money_sum("monetary").alias("revenue")
    )
    revenue_share = percent(F.col("monetary"), F.col("revenue")).alias(
        "pct_of_segment_revenue"
    )
    outliers_df = lookup(
        customers_df.filter(frequency_outlier | monetary_outlier),
        segment_revenue_df,
        ["segment"],
    )
    return outliers_df.select(
        "customer_id",
        "frequency",
        "monetary",
        "segment",
        reason.alias("reason"),
        revenue_share,
    )


def _spend_parts(amount_col: str = "monetary") -> dict[str, Column]:
    return {"exact": exact(amount_col), "oversized": oversized(amount_col)}


def _summed_spend(suffix: str = "") -> Column:
    return sum(F.col(name + suffix).cast("double") for name in _spend_parts())
