"""Baseline quantile edges, frozen at a given date so scores stay comparable as the customer base changes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.dates import timestamp_literal
from patronage.operators.metrics import drop_null_recency, elapsed_metrics
from patronage.operators.quantiles import ScoreEdges, compute_exact_edges
from patronage.operators.scores import score_drift
from patronage.schema import METRIC_COLUMNS
from patronage.sources.stored import CommitLog
from patronage.support.scratch import materialize
from patronage.support.small import collect_small, create_small_df

_EDGES_SCHEMA = "as_of date, tiles int, metric string, edges array<double>, customers_up_to array<bigint>"


def run_edge_freeze(
    purchases: DataFrame, output: str, as_of: date, tiles: int = 5
) -> None:
    """Compute quantile edges from the purchases before `as_of` and commit them to `output` with that date."""
    spark = purchases.sparkSession
    prior_purchases_df = purchases.filter(
        F.col("purchase_date") < timestamp_literal(as_of)
    )
    baseline = compute_exact_edges(
        materialize(elapsed_metrics(prior_purchases_df, as_of).select(*METRIC_COLUMNS)),
        tiles,
    )
    rows = [
        (as_of, tiles, metric, baseline.edges[metric], baseline.customers_up_to[metric])
        for metric in METRIC_COLUMNS
    ]
    CommitLog(spark, output).commit(
        as_of.isoformat(), edges=create_small_df(spark, rows, _EDGES_SCHEMA).coalesce(1)
    )


def load_edges(spark: SparkSession, path: str) -> ScoreEdges:
    """Load the latest edges committed at `path`."""
    rows = collect_small(CommitLog(spark, path).read_latest("edges"), "rows of edges")
    return ScoreEdges(
        rows[0].tiles,
        {row.metric: row.edges for row in rows},
        {row.metric: row.customers_up_to for row in rows},
    )


def run_frozen_scoring(purchases: DataFrame, edges_path: str, as_of: date) -> DataFrame:
    """Score customers with a non-null recency as of `as_of`, using the baseline edges at `edges_path`."""
    return load_edges(purchases.sparkSession, edges_path).score(
        drop_null_recency(elapsed_metrics(purchases, as_of))
    )


def run_drift_check(purchases: DataFrame, edges_path: str, as_of: date) -> DataFrame:
    """Measure score drift between the customers as of `as_of` and the baseline stored at `edges_path`."""
    return score_drift(
        drop_null_recency(elapsed_metrics(purchases, as_of)),
        load_edges(purchases.sparkSession, edges_path),
    )
