"""Warehouse job: compute ntile scores, rule segments and their distribution from a purchases table."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from patronage.functions.dates import purchased_within
from patronage.operators.actions import add_rule_actions, filter_standard_entries
from patronage.operators.metrics import calendar_metrics
from patronage.operators.rules import rule_segments
from patronage.operators.scores import order_customers, total_score
from patronage.operators.summaries import segment_distribution
from patronage.operators.tiles import ntile_scores
from patronage.sources.tables import scan_transactions


def segment_metrics(metrics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ntile scores computed within each `by` group, their total and the standard rule segment."""
    return ntile_scores(metrics, by=by).transform(total_score).transform(rule_segments)


def segment_purchases(
    purchases: DataFrame, as_of: date | None = None, window_days: int | None = None
) -> DataFrame:
    """Return one row per customer with metrics, scores and segment, in no particular order.

    `as_of` defaults to today. If `window_days` is set, purchases are filtered to a lookback window of
    that many days, up to and including the as-of date.
    """
    as_of = as_of or date.today()
    if window_days is not None:
        if window_days < 1:
            raise ValueError("the window must be at least one day long")
        purchases = purchases.filter(
            purchased_within(as_of - timedelta(days=window_days - 1), as_of)
        )
    return segment_metrics(calendar_metrics(purchases, as_of))


def segment_by_rules(
    purchases: DataFrame,
    as_of: date | None = None,
    catalog: DataFrame | None = None,
    window_days: int | None = None,
) -> DataFrame:
    """Return the output of `segment_purchases` with recommended actions, sorted and ranked best first."""
    catalog = filter_standard_entries(purchases.sparkSession, catalog)
    segments = segment_purchases(purchases, as_of, window_days)
    with_actions = add_rule_actions(order_customers(segments), catalog)
    return with_actions.select(*segments.columns, "recommended_action", "sort_position")


def run_rule_segments(
    spark: SparkSession,
    table: str,
    columns: Mapping[str, str] | None = None,
    as_of: date | None = None,
    catalog: DataFrame | None = None,
    window_days: int | None = None,
) -> DataFrame:
    """Run `segment_by_rules` on a named table. `columns` maps purchase columns to source column names."""
    return segment_by_rules(
        scan_transactions(spark, table, columns), as_of, catalog, window_days
    )


def run_segment_distribution(
    spark: SparkSession,
    table: str,
    columns: Mapping[str, str] | None = None,
    as_of: date | None = None,
    window_days: int | None = None,
) -> DataFrame:
    """Return the size, means and revenue share of each segment produced by `run_rule_segments`."""
    return segment_distribution(
        segment_purchases(scan_transactions(spark, table, columns), as_of, window_days)
    )
