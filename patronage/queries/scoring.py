"""Queries that compute and summarize quantile scores, freeze their bin edges and compare them with ntile scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.money import money_sum
from patronage.operators import metrics, quantiles, scores, value
from patronage.operators.tiles import ntile_scores
from patronage.plans import scoring
from patronage.plans.baseline import (
    run_drift_check,
    run_edge_freeze,
    run_frozen_scoring,
)
from patronage.queries import retailer
from patronage.queries.retailer import AS_OF, BASELINE_DAY, ORDERS_AS_OF, SHOP_SPELLINGS
from patronage.schema import SCORE_FILE_SCHEMA
from patronage.sources.csv_files import read_csv
from patronage.sources.tables import load_table
from patronage.support.scratch import scratch_path


def elapsed_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute full days since the last purchase, distinct order count and spend per identified customer."""
    return metrics.elapsed_metrics(retailer.ledger(spark, sf_dir), AS_OF)


def score_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the scoring job on a CSV export of the ledger and read back the score file."""
    output_path = scratch_path(spark, "scores")
    scoring.run_scoring(
        spark,
        retailer.export_to_csv(retailer.ledger(spark, sf_dir)),
        output_path,
        AS_OF,
    )
    return read_csv(spark, output_path, SCORE_FILE_SCHEMA)


def score_with_shop_exports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the ledger together with the shop exports, parsing their local date formats and null markers."""
    files = load_table(spark, sf_dir, "transaction_files")
    output_path = scratch_path(spark, "scores")
    scoring.run_scoring_with_exports(
        retailer.ledger(spark, sf_dir),
        files,
        output_path,
        AS_OF,
        spellings=SHOP_SPELLINGS,
    )
    return read_csv(spark, output_path, SCORE_FILE_SCHEMA)


def order_line_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute quantile scores from order lines, pre-aggregated per order so the join to the headers is one-to-one."""
    lines_by_order = load_table(spark, sf_dir, "lineitem").groupBy(
        F.col("l_orderkey").alias("order_id")
    )
    order_totals = lines_by_order.agg(money_sum("l_extendedprice").alias("order_value"))
    order_headers = retailer.read_order_purchases(spark, sf_dir).drop("order_value")
    return scoring.score_customers(
        order_headers.join(order_totals, "order_id"), ORDERS_AS_OF
    )


def quantile_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact edges for 5, 10 and 100 bins, flagging duplicate edges that make a bin count unusable."""
    return quantiles.quantile_edges(
        metrics.drop_null_recency(elapsed_metrics(spark, sf_dir)), [5, 10, 100]
    )


def approx_quantile_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute quantile scores from approximate bin edges with a bounded rank error."""
    return scores.total_score(
        quantiles.approx_quantile_scores(
            metrics.drop_null_recency(elapsed_metrics(spark, sf_dir))
        )
    )


def score_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and quartiles of the RFM scores and their total."""
    return scores.score_summary(
        scoring.score_customers(retailer.ledger(spark, sf_dir), AS_OF)
    )


def top_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five customers with the highest total score."""
    return scores.top_customers(
        scoring.score_customers(retailer.ledger(spark, sf_dir), AS_OF)
    )


def score_ranges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the min, median and max of each RFM metric per score."""
    return scores.compute_score_ranges(
        scoring.score_customers(
            retailer.ledger(spark, sf_dir), AS_OF, allow_equal_edges=True
        )
    )


def scorer_agreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how often ntile and quantile scoring assign a customer different scores."""
    calendar_df, elapsed_df = metrics.calendar_and_elapsed_metrics(
        retailer.ledger(spark, sf_dir), AS_OF
    )
    return scores.compute_scorer_agreement(
        ntile_scores(calendar_df),
        scoring.score_metrics(elapsed_df, allow_equal_edges=True),
    )


def revenue_concentration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the cumulative revenue share of the top N% of customers, for N from 1 to 100."""
    return value.revenue_concentration(elapsed_metrics(spark, sf_dir))


def frozen_edge_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score current customers against baseline bin edges from six months earlier."""
    ledger = retailer.ledger(spark, sf_dir)
    edges_path = scratch_path(spark, "edges")
    run_edge_freeze(ledger, edges_path, BASELINE_DAY)
    return run_frozen_scoring(ledger, edges_path, AS_OF)


def score_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure score distribution drift from the baseline, to decide when to recompute the bin edges."""
    ledger = retailer.ledger(spark, sf_dir)
    edges_path = scratch_path(spark, "edges")
    run_edge_freeze(ledger, edges_path, BASELINE_DAY)
    return run_drift_check(ledger, edges_path, AS_OF)
