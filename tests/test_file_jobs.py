"""Tests for the scoring, clustering and report jobs, individually and as a pipeline."""

import logging
import re
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from patronage.functions.spellings import ParseOptions
from patronage.plans.chain import run_pipeline
from patronage.plans.clustering import ClusterSettings, run_clustering
from patronage.plans.report import run_report
from patronage.plans.scoring import run_scoring, score_customers
from patronage.queries import reports, retailer
from patronage.schema import (
    RANKED_LABELS,
    SCORE_FILE_SCHEMA,
    SCORE_TABLE_SCHEMA,
    SCORE_COLUMNS,
    SEGMENT_FILE_SCHEMA,
)
from patronage.sources.csv_files import read_csv
from patronage.sources.csv_lines import InvalidCsvError
from tests.compare import assert_same_rows
from tests.kmeans_laws import assert_good_segments, standardized
from tests.odd_tables import BRANCH_HEADER
from tests.six_customers import AS_OF, PURCHASES_CSV
from tests.stops import stopped_before_marking


def parts(directory):
    return sorted(Path(directory).glob("*.csv"))


def test_scoring_reports_input_counts_and_excluded_customers(spark, tmp_path, out):
    source = tmp_path / "purchases.csv"
    source.write_text(
        PURCHASES_CSV[: PURCHASES_CSV.index("F,")]
        + "undated,u1,,5\n,guest,2026-01-01,7\n"
    )
    run = run_scoring(spark, str(source), out, AS_OF)

    assert (run.transactions, run.customers) == (18, 6)
    assert run.set_aside.collect() == [("undated", None, 1, 5.0)]
    assert "undated" in parts(f"{out}_set_aside")[0].read_text()
    assert [row.customer_id for row in run.top_customers] == ["A", "B", "D", "C", "E"]
    assert [row.r_score for row in run.statistics] == [5, 3, 1.58, 1, 2, 3, 4, 5]
    assert parts(out)[0].read_text().splitlines()[0] == ",".join(
        SCORE_FILE_SCHEMA.names
    )
    assert_same_rows(
        read_csv(spark, out, SCORE_FILE_SCHEMA).select("customer_id", *SCORE_COLUMNS),
        [
            ("A", 5, 5, 5),
            ("B", 3, 4, 4),
            ("C", 4, 1, 2),
            ("D", 2, 3, 3),
            ("E", 1, 2, 1),
        ],
    )

    two_tile_run = run_scoring(spark, str(source), out, AS_OF, tiles=2)
    assert_same_rows(read_csv(spark, out, SCORE_FILE_SCHEMA), two_tile_run.scores)


def test_scoring_fails_on_duplicate_bin_edges_before_writing(spark, tmp_path, out):
    source = tmp_path / "purchases.csv"
    source.write_text(PURCHASES_CSV)
    with pytest.raises(ValueError, match="frequency"):
        run_scoring(spark, str(source), out, AS_OF)
    assert list(tmp_path.iterdir()) == [source]


def test_localized_input_matches_iso_scores_and_invalid_input_preserves_output(
    spark, tmp_path, out
):
    iso_path = tmp_path / "iso.csv"
    localized_path = tmp_path / "local.csv"
    iso_path.write_text(PURCHASES_CSV)
    localized_path.write_text(
        re.sub(r"(\d{4})-(\d\d)-(\d\d)", r"\2/\3/\1", PURCHASES_CSV).replace(
            ",\n", ",N/A\n"
        )
    )
    expected = run_scoring(spark, str(iso_path), out, AS_OF, 2).scores
    assert_same_rows(
        run_scoring(
            spark,
            str(localized_path),
            out,
            AS_OF,
            2,
            ParseOptions(["MM/dd/yyyy"], ["N/A"]),
        ).scores,
        expected,
    )

    output_files = parts(out)
    iso_path.write_text(PURCHASES_CSV.replace("B,b1", '"B,b1'))
    with pytest.raises(InvalidCsvError, match="iso.csv"):
        run_scoring(spark, str(iso_path), out, AS_OF, 2)
    assert parts(out) == output_files


def test_output_cannot_overwrite_input(spark, tmp_path):
    source = tmp_path / "purchases.csv"
    source.write_text(PURCHASES_CSV)
    with pytest.raises(ValueError, match="would replace"):
        run_scoring(spark, str(source), str(tmp_path), AS_OF, tiles=2)
    assert source.exists()


def test_clustering_recovers_synthetic_clusters_with_custom_labels(spark, out):
    rows = [
        (f" C{score}-{i}", 9, 1, score * 1.5, score, score, score)
        for score in (1, 3, 5)
        for i in range(10)
    ]
    source = retailer.export_to_csv(spark.createDataFrame(rows, SCORE_TABLE_SCHEMA))
    catalog = spark.createDataFrame(
        [("Gold", 'Say "hi", twice', "¿Qué tal?")],
        ["segment", "action_en", "action_es"],
    )
    run = run_clustering(
        spark,
        source,
        out,
        ClusterSettings(3, ["Gold", "Silver", "Bronze"], restarts=2),
        catalog,
    )

    output_df = read_csv(spark, out, SEGMENT_FILE_SCHEMA)
    assert_same_rows(output_df, run.segments)
    assert_same_rows(
        output_df.select("rfm_score", "segment", "action_en", "action_es").distinct(),
        [(15, *catalog.first()), (9, "Silver", None, None), (3, "Bronze", None, None)],
    )
    assert run.silhouette == 1
    revenue_shares = [(row.segment, row.pct_revenue) for row in run.summary]
    assert revenue_shares == [("Bronze", 11.1), ("Gold", 55.6), ("Silver", 33.3)]
    with pytest.raises(
        ValueError, match="5 clusters need at least 5 distinct points, but there are 3"
    ):
        run_clustering(spark, source, out)


def test_clustering_supports_scores_with_thirty_tiles(spark, out):
    score_exprs = [F.expr(f"1 + id div {30**i} % 30") for i in range(3)]
    scores = (
        spark.range(18_000)
        .select("id", F.lit("NA"), F.lit(1), F.lit(1.0), *score_exprs)
        .toDF(*SCORE_TABLE_SCHEMA.names)
    )
    run = run_clustering(
        spark,
        retailer.export_to_csv(scores),
        out,
        ClusterSettings(restarts=2),
        missing_texts=["NA"],
    )
    assert (
        0.2 < run.silhouette < 0.4
        and sum(row.customers for row in run.summary) == 18_000
    )


def test_label_count_must_match_cluster_count():
    with pytest.raises(ValueError, match="4 clusters need 4 labels"):
        ClusterSettings(k=4)


def test_report_filter_is_case_insensitive_and_warns_on_no_match(
    spark, tmp_path, caplog
):
    path = tmp_path / "segments.csv"
    path.write_text(
        f"{BRANCH_HEADER}\nLOST,1,1,10\nLost,1,1,30\nLost,1,1,abc\nLost,1,1,\nLoyal,1,1,1e300\n"
    )

    lost_run = run_report(spark, str(path), "lost")
    assert lost_run.totals == (4, 2, 40.0)
    metrics = lost_run.report.select("segment", "pct_revenue", "avg_monetary")
    assert metrics.collect() == [("Lost", 75, 10), ("LOST", 25, 10)]
    assert lost_run.revenue().tail(1) == [("TOTAL", True, 40.0, 100.0, 3)]
    assert run_report(spark, str(path), "").totals == (5, 3, 1e300)
    with caplog.at_level(logging.WARNING):
        assert run_report(spark, str(path), " lost").report.isEmpty()
    assert "has no customers in the segment ' lost'" in caplog.text


def test_report_requires_input_path(spark):
    with pytest.raises(ValueError, match="needs the path"):
        run_report(spark, "")


@pytest.fixture(scope="module")
def unbroken(spark, odd_folder):
    return reports.transactions_to_report(spark, odd_folder).collect()


def test_pipeline_reports_valid_clustering_of_scored_customers(unbroken, odd_ledger):
    assert [(row.sort_position, row.segment) for row in unbroken] == list(
        enumerate(RANKED_LABELS, start=1)
    )
    scores = (
        score_customers(odd_ledger, AS_OF)
        .withColumn("triple", F.concat_ws("", *SCORE_COLUMNS))
        .toPandas()
    )
    assignments = [
        (triple, row.segment) for row in unbroken for triple in row.triples.split(",")
    ]
    assert sorted(triple for triple, _ in assignments) == sorted(set(scores.triple))

    segments = scores.triple.map(dict(assignments))
    assert_good_segments(standardized(scores[list(SCORE_COLUMNS)]), segments)
    for row in unbroken:
        members = scores[segments == row.segment]
        expected = len(members), members.monetary.sum(), members.recency.mean()
        assert (row.customers, row.total_revenue, row.avg_recency) == pytest.approx(
            expected
        )


def test_interrupted_pipeline_resumes_from_incomplete_stage(
    spark, odd_folder, odd_ledger, out, unbroken
):
    source = retailer.export_to_csv(odd_ledger)
    catalog = retailer.read_action_catalog(spark, odd_folder)
    with stopped_before_marking("/segments/"):
        run_pipeline(spark, source, out, AS_OF, catalog=catalog)
    score_files = parts(f"{out}/scores")
    uncommitted_files = parts(f"{out}/segments")

    assert (
        run_pipeline(spark, source, out, AS_OF, catalog=catalog).collect() == unbroken
    )
    segment_files = parts(f"{out}/segments")
    assert parts(f"{out}/scores") == score_files and segment_files != uncommitted_files

    run_pipeline(spark, source, out, AS_OF + timedelta(days=1), catalog=catalog)
    assert (
        parts(f"{out}/scores") != score_files
        and parts(f"{out}/segments") != segment_files
    )
