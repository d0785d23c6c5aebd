"""End-to-end tests for every CLI command."""

import shlex

import pytest

from patronage.cli import main
from patronage.plans.deliveries import read_loaded_exports
from patronage.plans.nightly import read_published_segments
from patronage.plans.upkeep import read_stored_metrics
from patronage.queries import (
    ledger_sql,
    retailer,
    scoring_sql,
    streams_sql,
    warehouse_sql,
)
from patronage.queries.retailer import AS_OF, BASELINE_DAY, ORDER_COLUMNS, ORDERS_AS_OF
from patronage.schema import SCORE_FILE_SCHEMA
from patronage.sources.csv_files import read_csv
from patronage.sources.stored import CommitLog
from patronage.sources.tables import load_table
from patronage.streaming import branch_report, clusters, customers, ledger
from tests.compare import assert_matches_sql


@pytest.fixture
def run(spark, small_folder, tmp_path):
    """Return a CLI runner that expands `@name` to an input table path and `%name` to a path under `tmp_path`."""

    def expand_arg(arg):
        paths_by_prefix = {
            "@": f"{small_folder}/{arg[1:]}.parquet",
            "%": str(tmp_path / arg[1:]),
        }
        return paths_by_prefix.get(arg[0], arg)

    def run(command, status=0):
        assert main(list(map(expand_arg, shlex.split(command))), spark) == status

    return run


@pytest.fixture
def landing(spark, small_folder, tmp_path):
    def copy_to_landing(name):
        load_table(spark, small_folder, name).write.parquet(str(tmp_path / name))
        return f"%{name}"

    return copy_to_landing


def test_rule_commands(run, spark, small_folder, tmp_path, capsys):
    run(
        f"rules @customer_transactions --as-of {AS_OF} --actions @segment_actions --output %ranked"
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "ranked")),
        small_folder,
        warehouse_sql.SEGMENT_BY_RULES,
    )

    load_table(spark, small_folder, "orders").createOrReplaceTempView("order_book")
    column_args = " ".join(
        f"--column {name}={source_name}" for name, source_name in ORDER_COLUMNS.items()
    )
    run(f"distribution order_book {column_args} --as-of {ORDERS_AS_OF}")
    run(f"audit @customer_transactions --as-of {AS_OF}")
    stdout = capsys.readouterr().out
    assert "Champions" in stdout and "repeated_rows" in stdout

    run(f"campaigns @customer_transactions %lists --as-of {AS_OF} --window-days 365")
    assert (tmp_path / "lists/segment=Lost/language=es").is_dir()


def test_file_commands(run, spark, small_folder, tmp_path, capsys):
    source = retailer.export_to_csv(retailer.ledger(spark, small_folder))
    run(f"score {source} %scores --as-of {AS_OF} --tiles 3")
    run(
        "cluster %scores %segments --clusters 2 --labels Loyal Lost --starts 3 --seed 1"
    )
    run("report %segments --segment LOYAL")
    stdout = capsys.readouterr().out
    assert "Loyal" in stdout and "TOTAL" in stdout and "Lost" not in stdout

    run("points %segments --sample 7 --output %points")
    run(f"chain {source} %chain --as-of {AS_OF} --output %report")
    assert [
        spark.read.parquet(str(tmp_path / name)).count()
        for name in ("points", "report")
    ] == [14, 5]


def test_builtin_queries_can_be_listed_and_run(
    run, spark, small_folder, tmp_path, capsys
):
    with pytest.raises(SystemExit, match="0"):
        main(["query", "--list"])
    assert "winback_targets" in capsys.readouterr().out
    run(f"query rf_grid {small_folder} --output %grid")
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "grid")), small_folder, warehouse_sql.RF_GRID
    )


def test_invalid_input_is_logged_and_returns_nonzero_status(run, caplog):
    run("report %absent.csv", status=1)
    run("rules @orders", status=1)
    assert "unreadable" in caplog.text and "has no column customer_id" in caplog.text


def test_maintenance_commands(run, spark, tmp_path):
    run("load-exports @transaction_files %loaded")
    run("branch-reports @segment_files %refused")
    run(
        "snapshots @customer_transactions %months 2025-01-01 2025-02-01 --spells %spells"
    )
    run("refresh-metrics @customer_transactions %totals all")
    run("correct-orders @customer_transactions @order_corrections %ledger")
    run(f"merge-scores @customer_transactions @stored_scores %scores --as-of {AS_OF}")
    assert not read_loaded_exports(spark, str(tmp_path / "loaded")).purchases.isEmpty()
    assert not read_stored_metrics(spark, str(tmp_path / "totals"), AS_OF).isEmpty()
    for name in ("spells", "ledger", "scores"):
        assert len(CommitLog(spark, str(tmp_path / name)).commits()) == 2


def test_commands_that_combine_the_ledger_with_shop_exports(
    run, spark, small_folder, tmp_path
):
    sources = "@customer_transactions @transaction_files"
    run(
        f"nightly {sources} @order_corrections %nightly --as-of {AS_OF} --actions @segment_actions"
    )
    published = read_published_segments(spark, str(tmp_path / "nightly"))
    assert_matches_sql(published, small_folder, ledger_sql.SOURCES_TO_SEGMENTS)

    options = [
        f"--date-format {pattern}" for pattern in retailer.SHOP_SPELLINGS.date_formats
    ]
    options += [f"--missing {text}" for text in retailer.SHOP_SPELLINGS.missing_texts]
    run(f"score-with-exports {sources} %scores --as-of {AS_OF} {' '.join(options)}")
    scores = read_csv(spark, str(tmp_path / "scores"), SCORE_FILE_SCHEMA)
    assert_matches_sql(scores, small_folder, scoring_sql.SCORE_WITH_SHOP_EXPORTS)
    assert (
        not CommitLog(spark, str(tmp_path / "scores_quarantine"))
        .read_latest("quarantine")
        .isEmpty()
    )


def test_frozen_edge_and_purchase_stream_commands(
    run, landing, spark, small_folder, tmp_path
):
    run(f"freeze-edges @customer_transactions %edges --as-of {BASELINE_DAY}")
    run(f"score-frozen @customer_transactions %edges --as-of {AS_OF} --output %frozen")
    run(f"drift @customer_transactions %edges --as-of {AS_OF} --output %drift")
    purchases = landing("customer_transactions")
    run(f"stream-totals {purchases} %totals")
    run(f"stream-segments {purchases} %segments %edges --as-of {AS_OF}")
    run(f"stream-alerts {purchases} %alerts")
    run(f"stream-ledger {purchases} %ledger")
    run(f"stream-days {purchases} %days")

    def get_output_path(name):
        return str(tmp_path / name)

    streaming_scores = customers.read_customers(
        spark, get_output_path("segments")
    ).drop("segment", "recommended_action")
    for result, sql in [
        (spark.read.parquet(get_output_path("frozen")), scoring_sql.FROZEN_EDGE_SCORES),
        (spark.read.parquet(get_output_path("drift")), scoring_sql.SCORE_DRIFT),
        (
            customers.read_customer_metrics(spark, get_output_path("totals"), AS_OF),
            streams_sql.STREAM_CUSTOMER_METRICS,
        ),
        (streaming_scores, scoring_sql.FROZEN_EDGE_SCORES),
        (
            customers.read_lapse_alerts(spark, get_output_path("alerts"), AS_OF),
            streams_sql.STREAM_LAPSE_ALERTS,
        ),
        (
            ledger.read_clean_ledger(spark, get_output_path("ledger")),
            streams_sql.STREAM_DEDUP_TRANSACTIONS,
        ),
        (
            ledger.read_daily_profile(spark, get_output_path("days")),
            streams_sql.STREAM_DAILY_PROFILE,
        ),
    ]:
        assert_matches_sql(result, small_folder, sql)


def test_model_and_branch_stream_commands(run, landing, spark, small_folder, tmp_path):
    run("fit-model @stored_scores %model")
    run("apply-model @stored_scores %model --output %segments")
    scores = landing("stored_scores")
    run(f"stream-clusters {scores} %labels %model")
    run(f"stream-centres {scores} %centres %model 100")
    run(f"stream-report {landing('segment_files')} %report --actions @segment_actions")

    cluster_sizes = dict(
        spark.read.parquet(str(tmp_path / "segments"))
        .groupBy("cluster")
        .count()
        .collect()
    )
    assignments = clusters.read_assignments(spark, str(tmp_path / "labels"))
    centroids = clusters.read_streaming_centroids(spark, str(tmp_path / "centres"))
    assert dict(assignments.groupBy("cluster").count().collect()) == cluster_sizes
    assert dict(centroids.select("cluster", "customers").collect()) == cluster_sizes
    report = branch_report.read_branch_report(spark, str(tmp_path / "report"))
    assert_matches_sql(report, small_folder, streams_sql.STREAM_SEGMENT_REPORT)
