"""Check that streaming jobs match batch results despite out-of-order input, mid-batch failures and restarts."""

from datetime import date, datetime
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patronage.clustering.features import Scaling
from patronage.clustering.model import Centroid, ClusterModel
from patronage.plans.baseline import load_edges, run_edge_freeze
from patronage.queries import retailer, streams, streams_sql
from patronage.queries.retailer import AS_OF, BASELINE_DAY
from patronage.schema import (
    FEATURE_COLUMNS,
    PURCHASE_SCHEMA,
    RANKED_LABELS,
    SCORE_TABLE_SCHEMA,
    SCORE_COLUMNS,
)
from patronage.sources.file_streams import (
    read_parquet_stream,
    replay_table,
    replay_files,
)
from patronage.sources.tables import load_table
from patronage.streaming import branch_report, clusters, customers, ledger
from patronage.streaming.runner import finish, start_foreach_batch
from tests import kmeans_laws as laws
from tests.compare import assert_matches_sql, assert_same_rows
from tests.stops import stopped_before_marking


def uncommit_last_batch(output_path):
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in Path(output_path).glob("**/checkpoint/commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


def feed_with_restarts(df, tmp_path, output_path, start_query, slices=2):
    """Stream the rows out of order in hash-based slices, one run per slice. Each restart replays the previous batch."""
    landing_path = str(tmp_path / "landing")
    for i in range(slices):
        df.where(F.pmod(F.hash(*df.columns), slices) == i).write.mode("append").parquet(
            landing_path
        )
        uncommit_last_batch(output_path)
        finish(
            start_query(
                read_parquet_stream(df.sparkSession, landing_path, df.schema),
                output_path,
            )
        )


def test_customer_totals(spark, odd_folder, odd_ledger, tmp_path, out):
    feed_with_restarts(odd_ledger, tmp_path, out, customers.start_customer_totals)
    actual = customers.read_customer_metrics(spark, out, AS_OF)
    assert_matches_sql(actual, odd_folder, streams_sql.STREAM_CUSTOMER_METRICS)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_customer_segments(spark, odd_folder, odd_ledger, tmp_path, out):
    edges_path = str(tmp_path / "edges")
    catalog = retailer.read_action_catalog(spark, odd_folder)
    run_edge_freeze(odd_ledger, edges_path, BASELINE_DAY)

    def start_query(stream_df, output_path):
        return customers.start_customer_segments(
            stream_df, output_path, load_edges(spark, edges_path), AS_OF, catalog
        )

    feed_with_restarts(odd_ledger, tmp_path, out, start_query)
    actual = customers.read_customers(spark, out).select(
        "customer_id", *SCORE_COLUMNS, "segment", "recommended_action"
    )
    assert_matches_sql(actual, odd_folder, streams_sql.STREAM_CUSTOMER_SEGMENTS)


def ingest_purchases(spark, tmp_path, output_path, rows):
    """Append (customer_id, order_id, amount) rows to the landing directory and run the totals query to completion."""
    landing_path = str(tmp_path / "landing")
    if rows:
        purchases = [
            (customer_id, order_id, None, amount)
            for customer_id, order_id, amount in rows
        ]
        spark.createDataFrame(purchases, PURCHASE_SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(landing_path)
    query = customers.start_customer_totals(
        read_parquet_stream(spark, landing_path, PURCHASE_SCHEMA), output_path
    )
    finish(query)
    return query


def read_orders_and_spend(spark, output_path):
    return customers.read_customer_metrics(spark, output_path, AS_OF).select(
        "customer_id", "frequency", "monetary"
    )


def test_distinct_orders_are_counted_without_state_store(spark, tmp_path, out):
    keys = [
        ("a", "b1"),
        ("ab", "1"),
        ("", "ab1"),
        (None, "ab1"),
        ("é:1", ":2"),
        ("é:1", ""),
        ("none", None),
    ]
    for _ in range(2):
        query = ingest_purchases(spark, tmp_path, out, [(*key, 1.0) for key in keys])
        assert query.recentProgress and not any(
            progress.stateOperators for progress in query.recentProgress
        )
    expected = [
        ("a", 1, 2.0),
        ("ab", 1, 2.0),
        ("", 1, 2.0),
        (None, 1, 2.0),
        ("é:1", 2, 4.0),
        ("none", 0, 2.0),
    ]
    assert_same_rows(read_orders_and_spend(spark, out), expected)


def test_totals_recover_from_failure_before_each_commit_and_compaction(
    spark, tmp_path, out, monkeypatch
):
    monkeypatch.setattr("patronage.streaming.totals.COMPACT_AFTER", 1)
    ingest_purchases(spark, tmp_path, out, [("a", "1", 1.0), ("b", "2", 0.004)])
    rows = [("a", "1", 2.0), ("a", "3", 4.0)]
    for failure_point in (
        "/totals/orders/",
        "/totals/sums/",
        "-full-batch-1",
        "/table/",
    ):
        with stopped_before_marking(failure_point):
            ingest_purchases(spark, tmp_path, out, rows)
        rows = []
    with stopped_before_marking("-full-compacted"):
        ingest_purchases(
            spark, tmp_path, out, [("a", "3", 8.0), ("b", "2", 0.001), ("b", "4", None)]
        )
    ingest_purchases(spark, tmp_path, out, [])
    assert_same_rows(
        read_orders_and_spend(spark, out), [("a", 2, 15.0), ("b", 2, 0.01)]
    )


def test_lapse_alerts(spark, odd_folder, odd_ledger, tmp_path, out):
    feed_with_restarts(
        odd_ledger, tmp_path, out, customers.start_lapse_alerts, slices=3
    )
    assert_matches_sql(
        customers.read_lapse_alerts(spark, out, AS_OF),
        odd_folder,
        streams_sql.STREAM_LAPSE_ALERTS,
    )


def test_lapse_alert_opens_and_closes_based_on_as_of_date(spark, out):
    df = spark.createDataFrame(
        [("a", "1", datetime(2025, month, 1), 1.0) for month in (1, 6)], PURCHASE_SCHEMA
    )
    finish(customers.start_lapse_alerts(replay_table(df, PURCHASE_SCHEMA), out))

    def read_alerts(month, day):
        return (
            customers.read_lapse_alerts(spark, out, date(2025, month, day))
            .select("returned_day")
            .collect()
        )

    assert [read_alerts(4, 1), read_alerts(4, 2), read_alerts(6, 1)] == [
        [],
        [(None,)],
        [(date(2025, 6, 1),)],
    ]


def test_clean_ledger(spark, odd_folder, odd_ledger, tmp_path, out):
    feed_with_restarts(odd_ledger, tmp_path, out, ledger.start_clean_ledger)
    assert_matches_sql(
        ledger.read_clean_ledger(spark, out),
        odd_folder,
        streams_sql.STREAM_DEDUP_TRANSACTIONS,
    )


def test_deduplication_treats_zero_and_negative_zero_as_equal(spark, out):
    df = spark.createDataFrame(
        [("a", "1", None, amount) for amount in (0.0, -0.0, None, None)],
        PURCHASE_SCHEMA,
    )
    finish(ledger.start_clean_ledger(replay_table(df, PURCHASE_SCHEMA), out))
    assert ledger.read_clean_ledger(spark, out).count() == 2


def test_most_duplicates_are_dropped_before_reaching_state_store(spark, out):
    duplicates_df = spark.range(60_000).selectExpr(
        "'a' AS customer_id",
        "'1' AS order_id",
        "timestamp_ntz'2025-03-09 02:30' AS purchase_date",
        "1D AS order_value",
    )
    query = ledger.start_clean_ledger(replay_table(duplicates_df, PURCHASE_SCHEMA), out)
    finish(query)
    assert ledger.read_clean_ledger(spark, out).collect() == [
        ("a", "1", datetime(2025, 3, 9, 2, 30), 1.0)
    ]
    dropped_counts = [
        progress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        for progress in query.recentProgress
    ]
    assert sum(dropped_counts) < 20


def test_daily_profile(spark, odd_folder, odd_ledger, tmp_path, out):
    feed_with_restarts(odd_ledger, tmp_path, out, ledger.start_daily_profile)
    assert_matches_sql(
        ledger.read_daily_profile(spark, out),
        odd_folder,
        streams_sql.STREAM_DAILY_PROFILE,
    )
    undated_sql = "FROM customer_transactions WHERE purchase_date IS NULL"
    assert_matches_sql(ledger.read_undated_rows(spark, out), odd_folder, undated_sql)


def test_branch_report(spark, odd_folder, tmp_path, out):
    files_df = load_table(spark, odd_folder, "segment_files")
    catalog = retailer.read_action_catalog(spark, odd_folder)
    feed_with_restarts(
        files_df,
        tmp_path,
        out,
        lambda *args: branch_report.start_branch_report(*args, catalog),
    )
    assert_matches_sql(
        branch_report.read_branch_report(spark, out),
        odd_folder,
        streams_sql.STREAM_SEGMENT_REPORT,
    )
    assert branch_report.read_rejected_files(spark, out).count() == 11


def test_cluster_assignment(spark, odd_folder, tmp_path, out):
    scores_df = retailer.stored_scores(spark, odd_folder)
    model = retailer.load_saved_model(spark, odd_folder, scores_df)
    feed_with_restarts(
        scores_df,
        tmp_path,
        out,
        lambda *args: clusters.start_cluster_assignment(*args, model),
    )
    actual = clusters.read_assignments(spark, out).withColumnRenamed(
        "cluster", "cluster_id"
    )
    assert_matches_sql(actual, odd_folder, streams_sql.STREAM_CLUSTER_ASSIGNMENT)


@pytest.mark.parametrize("batch_ends", [[100], [100, 170]])
def test_streaming_centroids_decay_old_points_and_count_replayed_batches_once(
    spark, tmp_path, out, batch_ends
):
    model = ClusterModel(
        Scaling([0.0] * 3, [1.0] * 3),
        [Centroid(8, (1.0, 1.0, 1.0)), Centroid(9, (-9.0, 0.0, 0.0))],
    )
    landing_path = str(tmp_path / "landing")
    scores = np.repeat([1, 5], 100)
    for batch in np.split(scores, batch_ends):
        batch_df = spark.createDataFrame(
            [("c", 0, 0, 0.0, *[score] * 3) for score in batch.tolist()],
            SCORE_TABLE_SCHEMA,
        )
        batch_df.write.mode("append").parquet(landing_path)
        uncommit_last_batch(out)
        finish(
            clusters.start_moving_centres(
                read_parquet_stream(spark, landing_path, SCORE_TABLE_SCHEMA),
                out,
                model,
                half_life=50,
            )
        )

    active_cluster, empty_cluster = sorted(
        clusters.read_streaming_centroids(spark, out).collect()
    )
    decay_weights = 0.5 ** (np.arange(200, -1, -1) / 50)
    assert active_cluster.r_z == pytest.approx(
        np.average([1, *scores], weights=decay_weights)
    )
    assert (active_cluster.customers, active_cluster.weight) == (
        200,
        pytest.approx(decay_weights.sum()),
    )
    assert (empty_cluster.r_z, empty_cluster.customers) == (-9.0, 0)


def test_streaming_centroids_have_lower_squared_error_than_saved_centroids(
    spark, medium_folder
):
    points = laws.standardized(
        retailer.stored_scores(spark, medium_folder).select(*SCORE_COLUMNS).toPandas()
    )
    saved_centroids = np.array(
        [centroid for _, centroid in retailer.saved_centroids(spark, medium_folder)]
    )
    updated_pdf = streams.stream_kmeans(spark, medium_folder).toPandas()
    assert updated_pdf.customers.sum() == len(points) and set(
        updated_pdf.segment
    ) == set(RANKED_LABELS)
    assert laws.squared_error(
        points, updated_pdf[list(FEATURE_COLUMNS)].to_numpy()
    ) < laws.squared_error(points, saved_centroids)


def test_replay_table_delivers_all_rows_in_ordered_batches(spark, out):
    df, batches = spark.range(0, 120, 1, 2), []
    finish(
        start_foreach_batch(
            replay_table(df, df.schema),
            out,
            lambda batch_df, _: batches.append(sorted(batch_df.toPandas().id)),
        )
    )
    assert batches == [list(range(0, 40)), list(range(40, 80)), list(range(80, 120))]


@pytest.mark.parametrize(
    "files, kind, in_place",
    [(12, "bigint", True), (2, "bigint", False), (12, "int", False)],
)
def test_replay_files_reads_in_place_when_file_count_and_schema_allow(
    spark, tmp_path, out, files, kind, in_place
):
    df = spark.range(0, 120, 1, files)
    path = str(tmp_path / "stored")
    batches = []
    df.select(F.col("id").cast(kind)).write.parquet(path)
    stream_df = replay_files(spark, path, StructType().add("id", "long")).select(
        "id", "_metadata.file_path"
    )
    finish(
        start_foreach_batch(
            stream_df, out, lambda batch_df, _: batches.append(batch_df.collect())
        )
    )
    rows = sorted(row for batch in batches for row in batch)
    assert len(batches) == 3 and [row.id for row in rows] == list(range(120))
    assert {path in row.file_path for row in rows} == {in_place}
