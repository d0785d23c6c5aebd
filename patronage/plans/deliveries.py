"""Ingestion jobs for shop exports and branch lists. An invalid file never fails the job."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators.deliveries import (
    BranchLists,
    ShopExports,
    read_branch_lists,
    read_shop_exports,
)
from patronage.operators.reports import build_report_per_file
from patronage.sources.stored import CommitLog
from patronage.support.small import log_table

log = logging.getLogger(__name__)


def run_export_load(files: DataFrame, output: str) -> ShopExports:
    """Incrementally load new shop exports into the store at `output` and return its full contents.

    Purchases, quarantined records and per-file counts are committed atomically. The counts also track
    which files have been loaded, so the load is idempotent per `file_id` across reruns and restarts.
    """
    commit_log = CommitLog(files.sparkSession, output)
    is_initial_load = not commit_log.latest()
    if not is_initial_load:
        files = files.join(commit_log.read_part("files"), "file_id", "left_anti")
    if is_initial_load or not files.isEmpty():
        commit = commit_log.commit("load", **read_shop_exports(files)._asdict())
        count_aggs = [
            F.count("*").alias("files"),
            F.sum("accepted").alias("accepted"),
            F.sum("rejected").alias("rejected"),
        ]
        status_counts_df = (
            commit_log.read_part("files", [commit]).groupBy("status").agg(*count_aggs)
        )
        log_table(
            log,
            f"Loaded exports; the counts per file are in {commit.folder}/files",
            status_counts_df,
        )
    return read_loaded_exports(files.sparkSession, output)


def read_loaded_exports(spark: SparkSession, path: str) -> ShopExports:
    """Read the tables written to `path` by `run_export_load`."""
    commit_log = CommitLog(spark, path)
    commits = commit_log.commits()
    return ShopExports(
        *[commit_log.read_part(name, commits) for name in ShopExports._fields]
    )


def run_list_validation(files: DataFrame, quarantine_path: str) -> BranchLists:
    """Validate every branch list and write rejected ones to `quarantine_path` with their status and text."""
    branch_lists = read_branch_lists(files)
    rejected_df = branch_lists.refused(files)
    commit = CommitLog(files.sparkSession, quarantine_path).commit(
        "validation", refused=rejected_df
    )
    log_table(
        log,
        f"Branch lists; the refused ones are in {commit.folder}",
        branch_lists.verdicts.groupBy("status").count(),
    )
    return branch_lists


def run_list_reports(
    files: DataFrame, quarantine_path: str, catalog: DataFrame | None = None
) -> DataFrame:
    """Build a segment report for each valid branch list. Rejected files are recorded at `quarantine_path`."""
    return build_report_per_file(
        run_list_validation(files, quarantine_path).sums, catalog
    )
