"""Tests for stored tables and their incremental update jobs, including recovery from mid-run failures."""

from datetime import date, datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from patronage.operators.metrics import calendar_metrics
from patronage.operators.spells import (
    compute_spell_changes,
    build_spells_from_snapshots,
)
from patronage.plans import history, nightly, upkeep
from patronage.queries import ledger_sql, retailer
from patronage.schema import LEDGER_SCHEMA, PURCHASE_SCHEMA, SCORE_TABLE_SCHEMA
from patronage.sources.stages import is_finished, mark_finished
from patronage.sources.stored import CommitLog, KeyedTable
from patronage.sources.tables import load_table
from tests.compare import assert_matches_sql, assert_same_rows
from tests.six_customers import AS_OF
from tests.stops import stopped_before_marking

MARCH = date(2025, 3, 31)
APRIL = date(2025, 4, 30)
MAY = date(2025, 5, 31)
JUNE = date(2025, 6, 30)


@pytest.mark.parametrize("compact_after", [2, 16])
def test_upsert_replaces_all_rows_for_matching_keys(spark, out, compact_after):
    def make_df(*rows):
        return spark.createDataFrame(rows, "key string, value int")

    table = KeyedTable(spark, out, ["key"], compact_after)
    table.replace(make_df(("a", 1), ("a", 2), ("b", 1), (None, 1), ("c", 1)), "first")
    initial_df = table.read()
    table.upsert(
        make_df(("a", 3), (None, 2), ("d", 1)),
        "second",
        removed=make_df(("b", 0)).select("key"),
    )
    table.upsert(
        make_df(("b", 5), ("b", 6)), "third", removed=make_df(("d", 0)).select("key")
    )
    table.upsert(make_df((None, 3)), "fourth")

    assert_same_rows(table.read(), [("a", 3), ("b", 5), ("b", 6), ("c", 1), (None, 3)])
    assert_same_rows(
        table.read(only=make_df(("c", 0), ("d", 0), (None, 0))), [("c", 1), (None, 3)]
    )
    assert initial_df.agg(F.sum("value")).first() == (6,)
    assert len(table.superseded()) == (3 if compact_after == 2 else 0)


def test_incomplete_commit_is_not_visible_to_readers(spark, out):
    commit_log = CommitLog(spark, out)
    with stopped_before_marking("lost"):
        commit_log.commit("lost", rows=spark.range(9))
    with pytest.raises(FileNotFoundError):
        commit_log.read_latest("rows")
    commit_log.commit("kept", rows=spark.range(2))
    assert commit_log.tags() == ["kept"] and commit_log.read_part("rows").count() == 2


def test_missing_data_file_invalidates_completion_marker(spark, out):
    spark.range(0, 10, 1, 2).write.parquet(out)
    assert not is_finished(spark, out, "recipe")
    mark_finished(spark, out, "recipe")
    assert is_finished(spark, out, "recipe") and not is_finished(
        spark, out, "another recipe"
    )
    next(Path(out).glob("*.parquet")).unlink()
    assert not is_finished(spark, out, "recipe")


def test_commit_rejects_path_traversal_in_tag(spark, out):
    with pytest.raises(ValueError, match="a tag may hold only"):
        CommitLog(spark, out).commit("../elsewhere", rows=spark.range(1))


def test_incremental_refresh_matches_full_recompute_after_failure_and_replay(
    spark, odd_ledger, out
):
    def read_metrics():
        return upkeep.read_stored_metrics(spark, out, AS_OF).drop("last_loaded_at")

    batch1, batch2, batch3 = (
        odd_ledger.filter(F.pmod(F.hash("order_value", "loaded_at"), 3) == i)
        for i in range(3)
    )
    assert upkeep.run_metrics_refresh(batch1, out, "first")
    with stopped_before_marking("second"):
        upkeep.run_metrics_refresh(batch2, out, "second")
    assert_same_rows(read_metrics(), calendar_metrics(batch1, AS_OF))

    assert upkeep.run_metrics_refresh(batch3, out, "third")
    assert upkeep.run_metrics_refresh(batch2, out, "second")
    assert not upkeep.run_metrics_refresh(batch1, out, "first")
    assert_same_rows(read_metrics(), calendar_metrics(odd_ledger, AS_OF))


def test_monthly_refresh_picks_up_appended_rows_and_keeps_orders_after_compaction(
    spark, out, monkeypatch
):
    monkeypatch.setattr(upkeep, "KeyedTable", partial(KeyedTable, compact_after=2))
    rows, commit_log = [], CommitLog(spark, out)

    def ingest(*timestamps):
        rows.extend(
            ("a", f"order {ts.day % 2}", ts, 10.0 ** len(rows), ts) for ts in timestamps
        )
        ledger_df = spark.createDataFrame(rows, LEDGER_SCHEMA).coalesce(1)
        upkeep.run_monthly_refreshes(ledger_df, out, date(2026, 1, 1))
        actual = upkeep.read_stored_metrics(spark, out, AS_OF).drop("last_loaded_at")
        assert_same_rows(actual, calendar_metrics(ledger_df, AS_OF))
        return [commit.kind for commit in commit_log.commits()]

    assert (
        ingest(datetime(2025, 11, 1), datetime(2025, 12, 1), datetime(2026, 2, 2))
        == ingest()
        == ["full", "changes"]
    )
    assert ingest(datetime(2026, 2, 20), datetime(2026, 3, 1))[2:] == [
        "full",
        "changes",
    ]
    assert ingest(datetime(2026, 3, 1))[4:] == ["full", "changes", "full"]


def test_incremental_nightly_runs_match_single_full_run(spark, odd_folder, out):
    table_names = "customer_transactions", "transaction_files", "order_corrections"
    source_dfs = [load_table(spark, odd_folder, name) for name in table_names]

    def run_on_buckets(*buckets):
        batch_dfs = [
            df.filter(F.pmod(F.hash(*df.columns), 3).isin(*buckets))
            for df in source_dfs
        ]
        return nightly.run_nightly(
            *batch_dfs, out, AS_OF, retailer.read_action_catalog(spark, odd_folder)
        )

    initial_segments = run_on_buckets(0, 1).segments.collect()
    with stopped_before_marking("/segments/"):
        run_on_buckets(2)
    assert_same_rows(nightly.read_published_segments(spark, out), initial_segments)

    final_run = run_on_buckets(1, 2)
    assert_matches_sql(final_run.segments, odd_folder, ledger_sql.SOURCES_TO_SEGMENTS)
    counts = final_run.counts
    assert (
        counts.carried
        + counts.accepted
        - counts.repeated
        - counts.removed
        + counts.added
        == counts.kept
    )
    assert (
        final_run.segments.agg(F.sum("transactions")).first() == (counts.kept,)
        and counts.removed
        and counts.added
    )
    invalid_df = (
        source_dfs[2]
        .filter("change_kind IN ('Cancel', 'void')")
        .distinct()
        .selectExpr("*", "'unknown_kind'")
    )
    assert_same_rows(
        CommitLog(spark, f"{out}/ledger").read_latest("quarantine"), invalid_df
    )


def test_corrections_are_idempotent_and_independent_of_arrival_order(
    spark, odd_folder, odd_ledger, tmp_path, out
):
    corrections_df = load_table(spark, odd_folder, "order_corrections")
    expected = upkeep.run_order_corrections(
        odd_ledger, corrections_df, str(tmp_path / "at-once")
    ).collect()
    table = KeyedTable(spark, out, ["order_id"])

    with stopped_before_marking("-corrections"):
        upkeep.run_order_corrections(odd_ledger, corrections_df, out)
    assert_same_rows(table.read(), odd_ledger.select(*PURCHASE_SCHEMA.names))

    is_recent = F.col("changed_at") >= F.lit(datetime(2026, 1, 2).isoformat()).cast(
        "timestamp_ntz"
    )
    upkeep.run_order_corrections(odd_ledger, corrections_df.filter(is_recent), out)
    assert_same_rows(
        upkeep.run_order_corrections(
            odd_ledger, corrections_df.filter(~is_recent), out
        ),
        expected,
    )
    commits = table.commits()
    assert_same_rows(
        upkeep.run_order_corrections(odd_ledger, corrections_df, out), expected
    )
    assert table.commits() == commits
    assert_same_rows(
        table.read_part("quarantine"),
        corrections_df.filter("change_kind IN ('Cancel', 'void')").distinct(),
    )


def test_score_upsert_counts_outcomes_and_is_idempotent(spark, out):
    def make_scores(**spend_by_customer):
        return spark.createDataFrame(
            [(name, 1, 1, spend, 1, 1, 1) for name, spend in spend_by_customer.items()],
            SCORE_TABLE_SCHEMA,
        )

    existing_df = make_scores(same=1.0, changed=1.0, old=1.0)
    updates_df = make_scores(same=1.0, changed=2.0, OLD=3.0)
    table = KeyedTable(spark, out, ["customer_id"])
    with stopped_before_marking("-fresh"):
        upkeep.run_score_upsert(existing_df, updates_df, out)
    assert_same_rows(table.read(), existing_df)

    result = upkeep.run_score_upsert(existing_df, updates_df, out)
    assert result.outcomes == {"inserted": 1, "updated": 1, "unchanged": 1, "kept": 1}
    commits = table.commits()
    rerun_result = upkeep.run_score_upsert(existing_df, updates_df, out)
    assert rerun_result.outcomes == result.outcomes and table.commits() == commits
    assert_same_rows(rerun_result.scores, result.scores)
    assert_same_rows(rerun_result.scores.drop("outcome"), table.read())
    assert_same_rows(table.read(), make_scores(same=1.0, changed=2.0, old=1.0, OLD=3.0))


def files_per_month(path):
    return {
        partition.name[-10:]: sorted(partition.glob("*.parquet"))
        for partition in Path(path).glob("snapshot_date=*")
    }


def test_interrupted_backfill_resumes_with_missing_months(
    spark, odd_ledger, tmp_path, out
):
    with stopped_before_marking(str(MAY)):
        history.run_snapshot_backfill(odd_ledger, out, MARCH, JUNE)
    assert_same_rows(
        history.read_snapshots(spark, out).select("snapshot_date").distinct(),
        [(MARCH,), (APRIL,)],
    )

    assert history.run_snapshot_backfill(odd_ledger, out, MARCH, JUNE) == [MAY, JUNE]
    assert history.run_snapshot_backfill(odd_ledger, out, MARCH, JUNE) == []
    uninterrupted_path = str(tmp_path / "unbroken")
    history.run_snapshot_backfill(
        odd_ledger, uninterrupted_path, MARCH, JUNE, months_per_pass=2
    )
    assert_same_rows(
        history.read_snapshots(spark, out),
        history.read_snapshots(spark, uninterrupted_path),
    )


def test_reprocessing_a_month_overwrites_only_its_partition(spark, odd_ledger, out):
    history.run_snapshot_backfill(odd_ledger, out, MARCH, MAY)
    files_before = files_per_month(out)
    history.run_snapshot_backfill(
        odd_ledger.filter("customer_id = 'C5'"), out, APRIL, APRIL, redo=True
    )
    history.run_snapshot_backfill(odd_ledger.limit(0), out, MAY, MAY, redo=True)
    assert files_per_month(out)[str(MARCH)] == files_before[str(MARCH)]
    reprocessed_df = history.read_snapshots(spark, out).filter(
        F.col("snapshot_date") > MARCH
    )
    assert reprocessed_df.select("snapshot_date", "customer_id").collect() == [
        (APRIL, "C5")
    ]


def test_incremental_spell_update_matches_full_rebuild(
    spark, odd_ledger, tmp_path, out
):
    snapshots_path = str(tmp_path / "snapshots")
    history.run_snapshot_backfill(odd_ledger, snapshots_path, MARCH, MARCH)
    history.run_spell_update(spark, snapshots_path, out)
    history.run_snapshot_backfill(odd_ledger, snapshots_path, MARCH, JUNE)
    expected = build_spells_from_snapshots(
        history.read_snapshots(spark, snapshots_path)
    ).collect()
    assert_same_rows(history.run_spell_update(spark, snapshots_path, out), expected)
    commits = CommitLog(spark, out).commits()
    assert_same_rows(history.run_spell_update(spark, snapshots_path, out), expected)
    assert CommitLog(spark, out).commits() == commits


def test_spell_update_reflects_backfilled_or_reprocessed_month(
    spark, odd_ledger, tmp_path, out
):
    snapshots_path = str(tmp_path / "snapshots")
    for month in (MARCH, MAY):
        history.run_snapshot_backfill(odd_ledger, snapshots_path, month, month)
    history.run_spell_update(spark, snapshots_path, out)
    for purchases_df in (
        odd_ledger,
        odd_ledger.withColumn("order_value", -F.col("order_value")),
    ):
        history.run_snapshot_backfill(
            purchases_df, snapshots_path, APRIL, APRIL, redo=True
        )
        expected = build_spells_from_snapshots(
            history.read_snapshots(spark, snapshots_path)
        )
        assert_same_rows(history.run_spell_update(spark, snapshots_path, out), expected)


def test_spell_is_closed_when_customer_is_missing_from_snapshot(spark):
    march_df = spark.createDataFrame(
        [(MARCH, "gone", "Lost")],
        "snapshot_date date, customer_id string, segment string",
    )
    changes_df = compute_spell_changes(
        build_spells_from_snapshots(march_df), march_df.limit(0), APRIL
    )
    assert changes_df.collect() == [("gone", MARCH, APRIL, "Lost", False, 1)]
