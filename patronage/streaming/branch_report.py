"""Maintain a company-wide segment report as branch lists arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from patronage.operators.deliveries import read_branch_lists
from patronage.operators.reports import merge_sums, segment_report
from patronage.sources.stored import CommitLog, KeyedTable
from patronage.streaming.runner import start_foreach_batch, table_folder
from patronage.support.joins import lookup


def start_branch_report(
    files: DataFrame,
    output: str,
    catalog: DataFrame | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """After each micro-batch, write a report based on the latest accepted file for each file name.

    Sums are stored per active file and label, so a resent file replaces its previous version without
    any text being parsed twice. Rejected files are quarantined and never replace an accepted file.
    """
    active_files_table = _active_files_table(files.sparkSession, output)
    report_log = CommitLog(files.sparkSession, table_folder(output))

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        last_commit = active_files_table.latest()
        if not last_commit or last_commit.tag != tag:
            branch_lists = read_branch_lists(batch_df)
            latest_df = _get_latest_file_ids(branch_lists.sums)
            if last_commit:
                latest_df = _get_latest_file_ids(
                    latest_df.unionByName(
                        active_files_table.read(only=latest_df).select(
                            *latest_df.columns
                        )
                    )
                )
            latest_sums_df = lookup(
                branch_lists.sums, latest_df, ["file_id"], "left_semi"
            )
            active_files_table.upsert(
                latest_sums_df, tag, quarantine=branch_lists.refused(batch_df)
            )
        report_log.commit(
            tag, report=segment_report(merge_sums(active_files_table.read()), catalog)
        )

    return start_foreach_batch(files, output, process_batch, every)


def read_branch_report(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest committed report."""
    return (
        CommitLog(spark, table_folder(output))
        .read_latest("report")
        .orderBy("sort_position")
    )


def read_rejected_files(spark: SparkSession, output: str) -> DataFrame:
    """Read all rejected files with their status and text."""
    return _active_files_table(spark, output).read_part("quarantine")


def _get_latest_file_ids(files: DataFrame) -> DataFrame:
    return files.groupBy("file_name").agg(F.max("file_id").alias("file_id"))


def _active_files_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, f"{output}/files", ["file_name"])
