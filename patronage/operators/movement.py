"""Compare rule segments over time or across ledger views.

Each comparison aggregates the ledger once and keeps both sides in one row per customer, which avoids
joining two separate runs.
"""

from collections.abc import Mapping
from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.dates import timestamp_literal, purchased_by
from patronage.functions.money import (
    build_total,
    merge_totals,
    percent,
    safe_divide,
    sum_amounts,
    total_to_double,
)
from patronage.operators.ranking import with_global_row_number
from patronage.operators.rules import RULE_LABELS, rule_label, rule_segments
from patronage.operators.summaries import with_share_of_total
from patronage.operators.tiles import ntile_scores, with_ntile_scores_per_view
from patronage.operators.views import (
    LedgerView,
    compute_metrics_and_outcomes,
    compute_metrics_per_view,
)
from patronage.schema import PURCHASE_SCHEMA
from patronage.support.scratch import materialize
from patronage.support.small import collect_small, create_small_df

BEST_SEGMENTS = ("Champions", "Loyal")
INACTIVE_RECENCY_SCORE = 2


def segments_per_view(
    purchases: DataFrame, views: Mapping[str, LedgerView]
) -> DataFrame:
    """Extend `compute_metrics_per_view` with each view's ntile scores and `<view>_segment` (null for absent customers)."""
    labels = {
        f"{view}_segment": F.when(
            F.col(f"{view}_present"), rule_label(prefix=f"{view}_")
        )
        for view in views
    }
    metrics = compute_metrics_per_view(purchases, views).drop(
        *[f"{view}_spend" for view in views]
    )
    return with_ntile_scores_per_view(metrics, list(views)).withColumns(labels)


def segment_migration(
    purchases: DataFrame, from_date: date, to_date: date
) -> DataFrame:
    """Compute the customer count and spend change per segment transition. New customers have a null `from_segment`."""
    before = sum_amounts("from_monetary")
    after = sum_amounts("to_monetary")
    change = total_to_double(
        build_total(
            after["exact"] - before["exact"], after["oversized"] - before["oversized"]
        )
    )
    transitions = _segments_at_dates(purchases, from_date, to_date).groupBy(
        "from_segment", "to_segment"
    )
    totals = transitions.agg(
        F.count("*").alias("customers"), change.alias("revenue_change")
    )
    shares = with_share_of_total(
        totals, "customers", "pct_of_from", by=["from_segment"]
    )
    return shares.select(
        "from_segment", "to_segment", "customers", "pct_of_from", "revenue_change"
    )


def segment_share_forecast(migration: DataFrame, steps: int = 8) -> DataFrame:
    """Forecast the segment mix with a Markov chain built from `segment_migration` transitions.

    A segment with no starting customers is an absorbing state. The transition matrix is only 6x6.
    """
    transition_counts = np.zeros((len(RULE_LABELS), len(RULE_LABELS)))
    current_counts = np.zeros(len(RULE_LABELS))
    for row in collect_small(migration, "pairs of segments"):
        current_counts[RULE_LABELS.index(row.to_segment)] += row.customers
        if row.from_segment is not None:
            transition_counts[
                RULE_LABELS.index(row.from_segment), RULE_LABELS.index(row.to_segment)
            ] = row.customers
    transition_counts += np.diag(transition_counts.sum(axis=1) == 0)
    transition_matrix = transition_counts / transition_counts.sum(axis=1, keepdims=True)
    rows = [
        (step, segment, expected)
        for step in range(steps + 1)
        for segment, expected in zip(
            RULE_LABELS,
            current_counts @ np.linalg.matrix_power(transition_matrix, step),
        )
    ]
    forecast = create_small_df(
        migration.sparkSession,
        rows,
        "step_no int, segment string, expected_customers double",
    )
    return forecast.withColumn(
        "pct_customers",
        percent(F.col("expected_customers"), F.lit(float(current_counts.sum()))),
    )


def winback_targets(purchases: DataFrame, from_date: date, to_date: date) -> DataFrame:
    """Rank known customers who were in a top segment at `from_date` and are inactive at `to_date`, highest spend first."""
    was_top_customer = F.col("customer_id").isNotNull() & F.col("from_segment").isin(
        *BEST_SEGMENTS
    )
    is_inactive = F.col("to_r_score") <= INACTIVE_RECENCY_SCORE
    lapsed = _filter_without_pushdown(
        _segments_at_dates(purchases, from_date, to_date),
        was_top_customer & is_inactive,
    )
    current_columns = [
        F.col(f"to_{name}").alias(name) for name in ("segment", "recency", "monetary")
    ]
    targets = lapsed.select(
        "customer_id", F.col("from_segment").alias("past_segment"), *current_columns
    )
    return with_global_row_number(
        targets, [F.desc_nulls_last("monetary"), "customer_id"]
    )


def segment_backtest(
    purchases: DataFrame, cutoff: date, horizon_days: int = 90
) -> DataFrame:
    """Compute known customers' repurchase rate, revenue and lift within the horizon, by segment at the cutoff."""
    (customers,) = compute_metrics_and_outcomes(purchases, [cutoff], horizon_days)
    segments = rule_segments(ntile_scores(customers)).dropna(subset="customer_id")
    totals = segments.groupBy("segment").agg(
        F.count("*").alias("customers"),
        F.count_if("repurchased").alias("repurchasers"),
        total_to_double(merge_totals("later_amount"), 2).alias("later_revenue"),
    )
    global_window = Window.partitionBy()
    repurchase_rate = percent(F.col("repurchasers"), F.col("customers"))
    overall_rate = percent(
        F.sum("repurchasers").over(global_window),
        F.sum("customers").over(global_window),
    )
    return totals.select(
        "segment",
        "customers",
        "repurchasers",
        repurchase_rate.alias("pct_repurchasers"),
        "later_revenue",
        safe_divide(repurchase_rate, overall_rate).alias("lift"),
    )


def late_row_restatement(ledger: DataFrame, closing_date: date) -> DataFrame:
    """Return customers whose spend or segment as of `closing_date` was changed by rows loaded after that date."""
    is_on_time = F.col("loaded_at") < timestamp_literal(
        closing_date + timedelta(days=1)
    )
    views = {
        "reported": LedgerView(is_on_time, closing_date),
        "restated": LedgerView(F.lit(True), closing_date),
    }
    return _diff_views(ledger.filter(purchased_by(closing_date)), views)


def duplicate_row_impact(purchases: DataFrame, as_of: date) -> DataFrame:
    """Return customers whose spend or segment would change if identical purchase rows were deduplicated."""
    deduplicated = materialize(
        purchases.groupBy(*PURCHASE_SCHEMA.names).agg(F.count("*").alias("copies"))
    )
    views = {
        "raw": LedgerView(F.lit(True), as_of, F.col("copies")),
        "clean": LedgerView(F.lit(True), as_of),
    }
    return _diff_views(deduplicated, views)


def _segments_at_dates(
    purchases: DataFrame, from_date: date, to_date: date
) -> DataFrame:
    if from_date > to_date:
        raise ValueError(
            f"the earlier day {from_date} lies after the later day {to_date}"
        )
    views = {"from": LedgerView.on(from_date), "to": LedgerView.on(to_date)}
    return segments_per_view(purchases.filter(purchased_by(to_date)), views)


def _diff_views(purchases: DataFrame, views: Mapping[str, LedgerView]) -> DataFrame:
    """Return customers whose spend or segment differs between two views. The segment is null where a customer is absent."""
    customers = segments_per_view(purchases, views)
    spend_columns, segment_columns = (
        [F.col(f"{view}_{name}") for view in views] for name in ("monetary", "segment")
    )
    views_match = F.equal_null(*spend_columns) & F.equal_null(*segment_columns)
    return _filter_without_pushdown(customers, ~views_match).select(
        "customer_id", *spend_columns, *segment_columns
    )


def _filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on computed scores and segments while preventing predicate pushdown.

    Pushing down a regular filter inlines each score's expression once for every rule that
    uses it, which makes the generated method too large for the JVM to compile.
    """
    return df.withColumn(
        "_kept", F.explode(F.when(condition, F.array(F.lit(True))))
    ).drop("_kept")
