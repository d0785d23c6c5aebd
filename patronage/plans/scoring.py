"""Scoring job: read a purchase file and write a file of quantile scores."""

import logging
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from patronage.functions.spellings import STRICT_PARSING, ParseOptions
from patronage.operators.deliveries import read_shop_exports
from patronage.operators.metrics import (
    as_elapsed_metrics,
    drop_null_recency,
    elapsed_metrics,
    is_known_customer,
    purchase_totals,
    nullify_empty_order_ids,
)
from patronage.operators.quantiles import compute_exact_edges, quantile_scores
from patronage.operators.scores import (
    rf_code,
    score_summary,
    top_customers,
    total_score,
)
from patronage.schema import PURCHASE_SCHEMA
from patronage.sources.csv_files import read_transactions, write_csv, write_scores
from patronage.sources.stored import CommitLog
from patronage.support.filesystem import require_source_outside_output
from patronage.support.overlap import run_concurrently
from patronage.support.scratch import materialize
from patronage.support.small import log_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ScoringRun:
    """Input counts and results of a scoring run. `set_aside` holds the customers with no purchase date."""

    transactions: int
    customers: int
    scores: DataFrame
    set_aside: DataFrame
    statistics: list[Row]
    top_customers: list[Row]


def score_metrics(
    metrics: DataFrame, tiles: int = 5, allow_equal_edges: bool = False
) -> DataFrame:
    """Drop customers with null recency, then add quantile scores, total score and the recency-frequency code."""
    return (
        quantile_scores(drop_null_recency(metrics), tiles, allow_equal_edges)
        .transform(total_score)
        .transform(rf_code)
    )


def score_customers(
    purchases: DataFrame,
    as_of: date | datetime,
    tiles: int = 5,
    allow_equal_edges: bool = False,
) -> DataFrame:
    """Compute customer RFM scores from purchases."""
    return score_metrics(elapsed_metrics(purchases, as_of), tiles, allow_equal_edges)


def run_scoring(
    spark: SparkSession,
    source: str,
    output: str,
    as_of: date | datetime,
    tiles: int = 5,
    spellings: ParseOptions = STRICT_PARSING,
) -> ScoringRun:
    """Score the purchase CSV at `source` and overwrite the score file at `output`.

    The purchases are parsed once. Customers who cannot be scored are written to `<output>_set_aside`.
    An invalid file or duplicate quantile edges fail the job before either output is modified.
    """
    for path in (output, _sibling_path(output, "set_aside")):
        require_source_outside_output(spark, source, path)
    return _score_and_write(
        read_transactions(spark, source, spellings), output, as_of, tiles
    )


def run_scoring_with_exports(
    ledger: DataFrame,
    files: DataFrame,
    output: str,
    as_of: date | datetime,
    tiles: int = 5,
    spellings: ParseOptions = STRICT_PARSING,
) -> ScoringRun:
    """Score the union of a ledger and shop export records, writing the same outputs as `run_scoring`.

    Rejected files and records do not fail the job. They are committed to `<output>_quarantine`.
    """
    exports = read_shop_exports(files, spellings)
    purchases_df = ledger.select(*PURCHASE_SCHEMA.names).union(
        exports.purchases.select(*PURCHASE_SCHEMA.names)
    )
    result = _score_and_write(purchases_df, output, as_of, tiles)
    CommitLog(files.sparkSession, _sibling_path(output, "quarantine")).commit(
        "scoring", quarantine=exports.quarantine
    )
    return result


def _score_and_write(
    purchases: DataFrame, output: str, as_of: date | datetime, tiles: int
) -> ScoringRun:
    totals_df = materialize(
        purchase_totals(nullify_empty_order_ids(purchases), transactions=F.count("*"))
    )
    transaction_count, customer_count, unscored_count = totals_df.agg(
        F.coalesce(F.sum("transactions"), F.lit(0)),
        F.count_if(is_known_customer()),
        F.count_if(is_known_customer() & F.col("last_purchase").isNull()),
    ).first()
    log.info("Read %d rows of %d customers", transaction_count, customer_count)

    metrics_df = as_elapsed_metrics(totals_df.drop("transactions"), as_of)
    edges = compute_exact_edges(drop_null_recency(metrics_df), tiles)
    edges.require_distinct()
    scores_df = (
        edges.score(drop_null_recency(metrics_df))
        .transform(total_score)
        .transform(rf_code)
    )
    unscored_df = metrics_df.filter(F.col("recency").isNull())
    unscored_path = _sibling_path(output, "set_aside")
    statistics, top_customer_rows, *_ = run_concurrently(
        purchases.sparkSession,
        lambda: log_table(log, "Score statistics", score_summary(scores_df)),
        lambda: log_table(log, "Top customers", top_customers(scores_df)),
        lambda: write_csv(unscored_df, unscored_path),
        lambda: write_scores(scores_df, output),
    )
    log.info(
        "Wrote %d customers to %s and set %d aside in %s",
        customer_count - unscored_count,
        output,
        unscored_count,
        unscored_path,
    )
    return ScoringRun(
        transaction_count,
        customer_count,
        scores_df,
        unscored_df,
        statistics,
        top_customer_rows,
    )


def _sibling_path(output: str, suffix: str) -> str:
    return f"{output.rstrip('/')}_{suffix}"
