"""Nightly job: reconcile all sources into one ledger, then publish each customer's segment and action."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators.actions import add_rule_actions, filter_standard_entries
from patronage.operators.ledger import is_supported_change, get_latest_changes
from patronage.operators.metrics import calendar_metrics
from patronage.plans.deliveries import run_export_load
from patronage.plans.warehouse import segment_metrics
from patronage.schema import PURCHASE_SCHEMA
from patronage.sources.stored import CommitLog
from patronage.support.joins import lookup
from patronage.support.scratch import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RowCounts:
    """Reconciliation row counts, where carried + accepted - repeated - removed + added = kept.

    `carried` counts uncorrected rows from the previous ledger, and `accepted` counts rows from the sources.
    """

    carried: int
    accepted: int
    repeated: int
    removed: int
    added: int
    kept: int


@dataclass(frozen=True)
class NightlyRun:
    """Result of a nightly run: the published segment table and the ledger reconciliation counts."""

    segments: DataFrame
    counts: RowCounts


def run_nightly(
    ledger: DataFrame,
    files: DataFrame,
    corrections: DataFrame,
    output: str,
    as_of: date,
    catalog: DataFrame | None = None,
) -> NightlyRun:
    """Reconcile ledger rows, shop exports and order corrections, and publish the customer segments.

    Rows are deduplicated across sources, then each order's latest correction is applied. Later runs merge
    into the existing data at `output`, so the inputs may be full or incremental.

    Three stores are written under `output`: `exports` (including quarantined files and records), `ledger`
    (including quarantined unsupported changes) and `segments`. Each store commits its new version atomically.
    """
    spark = ledger.sparkSession
    exports_df = run_export_load(files, f"{output}/exports").purchases
    commit_log = CommitLog(spark, f"{output}/ledger")
    counts = _reconcile(
        ledger.select(*PURCHASE_SCHEMA.names).union(
            exports_df.select(*PURCHASE_SCHEMA.names)
        ),
        corrections,
        commit_log,
    )
    log.info("Reconciled the ledger in %s: %s", commit_log.path, counts)

    segments_df = segment_metrics(
        calendar_metrics(
            commit_log.read_latest("purchases"), as_of, transactions=F.count("*")
        )
    )
    with_actions_df = add_rule_actions(
        segments_df, filter_standard_entries(spark, catalog)
    ).select(*segments_df.columns, "recommended_action")
    CommitLog(spark, f"{output}/segments").commit(
        as_of.isoformat(), customers=with_actions_df
    )
    return NightlyRun(read_published_segments(spark, output), counts)


def read_published_segments(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest segment table committed by `run_nightly`."""
    return CommitLog(spark, f"{output}/segments").read_latest("customers")


def _reconcile(
    purchases: DataFrame, corrections: DataFrame, commit_log: CommitLog
) -> RowCounts:
    combined_df = purchases.withColumn("carried", F.lit(False))
    latest_changes_df = get_latest_changes(corrections)
    unsupported_df = corrections.filter(~is_supported_change())
    if commit_log.latest():
        previous_changes_df = commit_log.read_latest("winners")
        carried_over = lookup(
            commit_log.read_latest("purchases"),
            previous_changes_df.select("order_id"),
            ["order_id"],
            "left_anti",
        )
        combined_df = combined_df.unionByName(
            carried_over.withColumn("carried", F.lit(True))
        )
        latest_changes_df = get_latest_changes(
            latest_changes_df.unionByName(previous_changes_df)
        )
        unsupported_df = unsupported_df.unionByName(
            commit_log.read_latest("quarantine").drop("reason")
        )
    latest_changes_df = materialize(latest_changes_df)

    deduplicated_df = combined_df.groupBy(*PURCHASE_SCHEMA.names).agg(
        F.count("*").alias("copies"), F.count_if("carried").alias("carried")
    )
    joined_df = materialize(
        lookup(
            deduplicated_df,
            latest_changes_df.select("order_id", "change_kind"),
            ["order_id"],
            "left",
        )
    )
    unchanged_df = joined_df.filter(F.col("change_kind").isNull()).select(
        *PURCHASE_SCHEMA.names
    )
    replacements_df = latest_changes_df.filter(
        F.col("change_kind") == "replace"
    ).select(*PURCHASE_SCHEMA.names)
    quarantine_df = unsupported_df.dropDuplicates(["change_id"]).withColumn(
        "reason", F.lit("unknown_kind")
    )
    commit_log.commit(
        "reconciled",
        purchases=unchanged_df.union(replacements_df),
        winners=latest_changes_df,
        quarantine=quarantine_df,
    )

    copies = F.col("copies")
    carried_over = F.col("carried")
    totals = joined_df.agg(
        F.sum(carried_over),
        F.sum(copies - carried_over),
        F.sum(copies - 1),
        F.count("change_kind"),
    ).first()
    return RowCounts(
        *[count or 0 for count in totals],
        replacements_df.count(),
        commit_log.read_latest("purchases").count(),
    )
