"""Segment history: month-end snapshots and the spells (continuous periods in a segment) derived from them."""

import hashlib
import logging
from collections.abc import Sequence
from contextlib import closing
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.dates import month_ends
from patronage.operators.spells import (
    SPELL_KEY,
    compute_spell_changes,
    build_spells_from_snapshots,
)
from patronage.operators.views import compute_snapshot_metrics
from patronage.plans.warehouse import segment_metrics
from patronage.sources.stages import is_finished, mark_finished
from patronage.sources.stored import KeyedTable
from patronage.support import filesystem
from patronage.support.overlap import run_concurrently

log = logging.getLogger(__name__)


def run_snapshot_backfill(
    purchases: DataFrame,
    output: str,
    start_date: date,
    end_date: date,
    redo: bool = False,
    months_per_pass: int = 12,
) -> list[date]:
    """Backfill month-end segment snapshots from `start_date`'s month to `end_date`'s and return the dates written.

    The table at `output` is partitioned by `snapshot_date`. Completed months are skipped unless `redo` is set,
    which overwrites only the requested months. Each ledger scan materializes the metrics for `months_per_pass`
    months. Each month is then written and marked complete separately, so an interrupted run keeps its progress.
    """
    spark = purchases.sparkSession
    completed_dates = [] if redo else list_completed_snapshots(spark, output)
    pending_dates = [
        day for day in month_ends(start_date, end_date) if day not in completed_dates
    ]
    for offset in range(0, len(pending_dates), months_per_pass):
        batch_dates = pending_dates[offset : offset + months_per_pass]
        # Sort by month before materializing so each month's scan can skip the other months' Parquet pages.
        metrics_df = compute_snapshot_metrics(
            purchases, batch_dates
        ).sortWithinPartitions("snapshot_date")
        snapshots_df = segment_metrics(metrics_df, by=["snapshot_date"]).drop(
            "rfm_score"
        )
        with closing(
            run_concurrently(
                spark,
                *[
                    partial(_overwrite_snapshot_partition, snapshots_df, output, day)
                    for day in batch_dates
                ],
            )
        ) as writes:
            for day, _ in zip(batch_dates, writes):
                mark_finished(spark, _partition_path(output, day))
                log.info("Wrote the snapshot of %s", day)
    return pending_dates


def list_completed_snapshots(spark: SparkSession, path: str) -> list[date]:
    """Return the dates of all completed snapshots in ascending order."""
    partition_dirs = filesystem.glob_paths(spark, _partition_path(path, "*"))
    return [
        date.fromisoformat(directory.rsplit("=", 1)[1])
        for directory in partition_dirs
        if is_finished(spark, directory)
    ]


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Read all completed snapshot partitions."""
    partition_dirs = [
        _partition_path(path, day) for day in list_completed_snapshots(spark, path)
    ]
    if not partition_dirs:
        raise FileNotFoundError(f"there is no finished snapshot at {path}")
    snapshots_df = spark.read.option("basePath", path).parquet(*partition_dirs)
    return snapshots_df.select(
        F.col("snapshot_date").cast("date"), *snapshots_df.drop("snapshot_date").columns
    )


def run_spell_update(spark: SparkSession, snapshots: str, output: str) -> DataFrame:
    """Incrementally merge new snapshots into the spell table at `output` and return the table.

    The merge is idempotent, and the table tracks which snapshot versions it contains. If the table is new, or
    a month in its range has since been overwritten or backfilled, it is fully rebuilt: all snapshots except
    the latest are processed in one pass, then the latest is upserted.
    """
    snapshots_df = read_snapshots(spark, snapshots)
    dates = list_completed_snapshots(spark, snapshots)
    version_tags = _compute_version_tags(spark, snapshots, dates)
    spell_table = KeyedTable(spark, output, SPELL_KEY)
    if (latest_commit := spell_table.latest()) and latest_commit.tag in version_tags:
        last_merged_index = version_tags.index(latest_commit.tag)
    else:
        last_merged_index = max(len(dates) - 2, 0)
        spell_table.replace(
            build_spells_from_snapshots(
                snapshots_df.filter(F.col("snapshot_date") <= dates[last_merged_index])
            ),
            version_tags[last_merged_index],
        )
    for day, tag in zip(
        dates[last_merged_index + 1 :], version_tags[last_merged_index + 1 :]
    ):
        spell_table.upsert(
            compute_spell_changes(
                spell_table.read(),
                snapshots_df.filter(F.col("snapshot_date") == day),
                day,
            ),
            tag,
        )
    return spell_table.read()


def _overwrite_snapshot_partition(snapshots: DataFrame, path: str, day: date) -> None:
    """Overwrite a month's partition, which also removes its completion marker.

    A month with no customers is written as an empty partition.
    """
    snapshots.filter(F.col("snapshot_date") == day).drop("snapshot_date").write.parquet(
        _partition_path(path, day), "overwrite"
    )


def _compute_version_tags(
    spark: SparkSession, path: str, dates: Sequence[date]
) -> list[str]:
    """Return a version tag per date that changes whenever a snapshot on or before that date changes.

    Hashing file names is sufficient because every write generates new ones.
    """
    digest, tags = hashlib.sha256(), []
    for day in dates:
        digest.update(
            repr(
                (
                    day,
                    sorted(
                        filesystem.list_entry_names(spark, _partition_path(path, day))
                    ),
                )
            ).encode()
        )
        tags.append(f"{day}-{digest.hexdigest()[:16]}")
    return tags


def _partition_path(path: str, day: date | str) -> str:
    return f"{path}/snapshot_date={day}"
