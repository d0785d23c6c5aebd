"""Customer and revenue analytics built on NTILE scores and rule-based segments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.dates import elapsed_days
from patronage.operators import (
    metrics,
    recommendations,
    rules,
    scores,
    summaries,
    value,
)
from patronage.plans.campaigns import read_campaign_lists, run_campaign_export
from patronage.plans.warehouse import (
    run_rule_segments,
    run_segment_distribution,
    segment_metrics,
    segment_purchases,
)
from patronage.queries import retailer
from patronage.queries.retailer import AS_OF, EVENTS_AS_OF, ORDERS_AS_OF
from patronage.schema import METRIC_COLUMNS, SCORE_COLUMNS
from patronage.sources.tables import select_purchase_columns, load_table, register_table
from patronage.support.joins import lookup
from patronage.support.scratch import scratch_path


def calendar_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each customer's recency in calendar days, distinct order count and total spend."""
    return metrics.calendar_metrics(retailer.ledger(spark, sf_dir), AS_OF)


def segment_by_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each customer's NTILE scores, rule-based segment and recommended action, highest RFM score first."""
    table = register_table(spark, sf_dir, "customer_transactions")
    return run_rule_segments(
        spark, table, as_of=AS_OF, catalog=retailer.read_action_catalog(spark, sf_dir)
    )


def segment_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the customer count, average metrics and revenue share of each rule-based segment."""
    return run_segment_distribution(
        spark, register_table(spark, sf_dir, "customer_transactions"), as_of=AS_OF
    )


def orders_segment_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the segment distribution of the `orders` table, which has its own column names and integer keys."""
    table = register_table(spark, sf_dir, "orders")
    return run_segment_distribution(spark, table, retailer.ORDER_COLUMNS, ORDERS_AS_OF)


def trailing_year_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign rule-based segments over a 365-day lookback window, so that old purchases do not inflate scores."""
    return segment_purchases(
        retailer.ledger(spark, sf_dir), AS_OF, window_days=365
    ).drop("rfm_score")


def event_purchase_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign rule-based segments to buyers in the event log, with recency in both calendar and elapsed days."""
    events = load_table(spark, sf_dir, "events").filter(
        F.col("event_type") == "purchase"
    )
    elapsed_recency = elapsed_days(F.max("purchase_date"), EVENTS_AS_OF)
    purchases = select_purchase_columns(events, retailer.EVENT_COLUMNS)
    customer_metrics = metrics.calendar_metrics(
        purchases, EVENTS_AS_OF, elapsed_recency=elapsed_recency
    )
    columns = [
        "customer_id",
        "recency",
        "elapsed_recency",
        "frequency",
        "monetary",
        *SCORE_COLUMNS,
        "segment",
    ]
    return segment_metrics(customer_metrics).select(*columns)


def segments_within_nation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign rule-based segments, ranking customers within each nation. Unknown nations form one group."""
    nations = load_table(spark, sf_dir, "nation")
    customer_nations = load_table(spark, sf_dir, "customer").join(
        nations, F.col("c_nationkey") == F.col("n_nationkey"), "left"
    )
    customer_nations = customer_nations.select(
        F.col("c_custkey").alias("customer_id"), F.col("n_name").alias("nation")
    )
    orders = retailer.read_order_purchases(spark, sf_dir).dropna(subset="customer_id")
    customer_metrics = metrics.calendar_metrics(orders, ORDERS_AS_OF)
    segments = segment_metrics(
        customer_metrics.join(customer_nations, "customer_id", "left"), by=["nation"]
    )
    return segments.select(
        "customer_id", "nation", *METRIC_COLUMNS, *SCORE_COLUMNS, "segment"
    )


def custom_rule_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign segments from the marketing rule table, with the applied rule and the number of matching rules."""
    customers = retailer.stored_scores(spark, sf_dir).select(
        "customer_id", *SCORE_COLUMNS
    )
    return rules.assign_segments_from_rule_table(
        customers, load_table(spark, sf_dir, "segment_rules")
    )


def rule_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the customers matched and assigned by each marketing rule, and identify unreachable rules."""
    return rules.compute_rule_coverage(
        retailer.stored_scores(spark, sf_dir),
        load_table(spark, sf_dir, "segment_rules"),
    )


def rf_grid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate customer counts and spend over the 5x5 grid of recency and frequency scores."""
    return scores.rf_grid(_segment_ledger(spark, sf_dir))


def pareto_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the smallest set of customers that accounts for 80% of revenue."""
    return value.pareto_customers(_segment_ledger(spark, sf_dir))


def top_customers_per_segment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten customers in each rule-based segment, for personal outreach."""
    return value.get_top_customers_per_segment(_segment_ledger(spark, sf_dir))


def outlier_accounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find outliers, such as shared or trade accounts, whose order count or spend skews their segment's metrics."""
    return value.outlier_accounts(_segment_ledger(spark, sf_dir))


def recommend_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend to each customer in `orders` the five most popular products in their segment they have not bought."""
    orders = retailer.read_order_purchases(spark, sf_dir)
    line_items = load_table(spark, sf_dir, "lineitem").selectExpr(
        "l_orderkey AS order_id", "l_partkey AS product_id"
    )
    purchased_products = lookup(
        line_items, orders.select("order_id", "customer_id"), ["order_id"]
    )
    return recommendations.recommend_products(
        segment_purchases(orders, ORDERS_AS_OF), purchased_products
    )


def campaign_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export a contact list per segment and language, then read the lists back."""
    output_path = scratch_path(spark, "campaigns")
    run_campaign_export(
        _segment_ledger(spark, sf_dir),
        output_path,
        retailer.read_action_catalog(spark, sf_dir),
    )
    return read_campaign_lists(spark, output_path)


def segment_monthly_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate monthly purchases and revenue by each customer's current segment."""
    purchases = retailer.ledger(spark, sf_dir)
    return summaries.segment_monthly_revenue(
        purchases, segment_purchases(purchases, AS_OF)
    )


def cohort_segment_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the current segment distribution of each monthly acquisition cohort."""
    customer_metrics = metrics.calendar_metrics(
        retailer.ledger(spark, sf_dir), AS_OF, first_purchase=F.min("purchase_date")
    )
    return summaries.compute_cohort_segment_mix(segment_metrics(customer_metrics))


def _segment_ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    return segment_purchases(retailer.ledger(spark, sf_dir), AS_OF)
