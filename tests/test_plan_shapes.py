"""Tests for the physical plan properties that determine scalability on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F

from patronage.operators.ledger import transaction_quality
from patronage.operators.metrics import calendar_metrics, elapsed_metrics
from patronage.operators.views import (
    LedgerView,
    compute_snapshot_metrics,
    compute_metrics_per_view,
)
from patronage.queries import clusters, ledger, retailer, scoring, steps, warehouse
from patronage.sources.key_sets import read_keys, unknown_keys, write_keys
from tests.compare import assert_same_rows
from tests.six_customers import AS_OF


@pytest.fixture
def plan(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_shuffle_keys(plan_text):
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"hashpartitioning\((.*?)\)", plan_text)
    ]


@pytest.mark.parametrize("query", [warehouse.calendar_metrics, scoring.elapsed_metrics])
def test_metrics_preaggregate_by_order_to_mitigate_customer_skew(
    spark, small_folder, plan, query
):
    plan_text = plan(query(spark, small_folder))
    assert extract_shuffle_keys(plan_text) == [
        ["customer_id", "order_id"],
        ["customer_id"],
    ]
    assert "loaded_at" not in plan_text


@pytest.mark.parametrize("metrics", [calendar_metrics, elapsed_metrics])
def test_ledger_bucketed_by_customer_is_not_shuffled(
    spark, small_folder, plan, metrics
):
    table_name = f"bucketed_for_{metrics.__name__}"
    retailer.ledger(spark, small_folder).write.bucketBy(4, "customer_id").saveAsTable(
        table_name
    )
    assert "Exchange" not in plan(metrics(spark.table(table_name), AS_OF))


@pytest.mark.parametrize("rows, tasks", [(30_000, 10), (60_000, 20)])
def test_view_partition_count_scales_with_ledger_size(
    spark, plan, monkeypatch, rows, tasks
):
    """A third of the synthetic rows have a null customer_id and must not all be shuffled to one partition."""
    monkeypatch.setattr("patronage.operators.views.ROWS_PER_TASK", 3_000, raising=False)
    purchases = spark.range(rows).selectExpr(
        "if(id % 3 = 0, NULL, string(id div 30)) AS customer_id",
        "string(id div 6) AS order_id",
        f"timestamp_ntz'{AS_OF}' AS purchase_date",
        "0.5D AS order_value",
    )
    metrics = compute_metrics_per_view(purchases, {"now": LedgerView.on(AS_OF)})
    plan_text = plan(metrics)
    assert re.search(rf"hashpartitioning\(customer_id#\d+, {tasks}\)", plan_text)
    assert ["customer_id", "order_id"] in extract_shuffle_keys(plan_text)
    expected = [
        (None, rows // 6, rows / 6),
        *[(str(customer), 5, 10.0) for customer in range(rows // 30)],
    ]
    assert_same_rows(
        metrics.select("customer_id", "now_frequency", "now_monetary"), expected
    )


def test_date_filters_are_pushed_down(odd_ledger, plan):
    pushed_filters = re.findall(
        r"PushedFilters: (.*)", plan(compute_snapshot_metrics(odd_ledger, [AS_OF]))
    )
    assert pushed_filters and all(
        "LessThan(purchase_date" in filters for filters in pushed_filters
    )


def test_customer_count_prunes_unused_columns(spark, small_folder, plan):
    assert "ReadSchema: struct<customer_id:string>" in plan(
        ledger.transaction_profile(spark, small_folder)
    )


def test_quality_checks_and_snapshot_metrics_scan_ledger_once(odd_ledger, plan):
    for result in (
        transaction_quality(odd_ledger, AS_OF),
        compute_snapshot_metrics(odd_ledger, [retailer.YEAR_END, AS_OF]),
    ):
        assert plan(result).count("ReadSchema") == 1


def test_rule_table_uses_broadcast_join_without_shuffle(spark, small_folder, plan):
    plan_text = plan(warehouse.custom_rule_segments(spark, small_folder))
    assert "BroadcastHashJoin" in plan_text and not re.search(
        r"\bExchange|Window|Python|Pandas", plan_text
    )


def test_stored_keys_are_never_shuffled(spark, tmp_path, plan, monkeypatch, as_if_huge):
    def make_keys_df(start, end):
        return spark.range(start, end).select(F.col("id").cast("string").alias("key"))

    paths = [str(tmp_path / "it's one"), str(tmp_path / "two")]
    with monkeypatch.context() as patch:
        patch.setattr("patronage.sources.key_sets.shuffle_partitions", lambda _: 3)
        write_keys(make_keys_df(0, 50), paths[0])
    write_keys(make_keys_df(50, 98), paths[1], like=paths[0])
    with unknown_keys(make_keys_df(40, 100), paths) as new_keys:
        plan_text = plan(new_keys)
        assert sorted(new_keys.collect()) == [("98",), ("99",)]
    (lookup_key,) = re.findall(r"AS (key#\d+)", plan_text)
    assert set(re.findall(r"hashpartitioning\((key#\d+)", plan_text)) == {lookup_key}
    assert plan_text.count("Bucketed: true") == 2 and "Broadcast" not in plan_text
    assert read_keys(spark, paths).count() == 98 and not spark.catalog.listTables(
        pattern="patronage_keys_*"
    )


@pytest.mark.parametrize(
    "query",
    [steps.ntile_scores, steps.quantile_scores, clusters.assign_saved_centroids],
)
def test_labelling_avoids_shuffles_joins_and_python_udfs(
    spark, small_folder, plan, query
):
    assert not re.search(
        "Exchange|Join|Window|Python|Pandas", plan(query(spark, small_folder))
    )


def test_customer_filter_is_pushed_down(spark, small_folder, plan):
    customer_df = warehouse.calendar_metrics(spark, small_folder).where(
        F.col("customer_id") == "C1"
    )
    assert "EqualTo(customer_id,C1)" in plan(customer_df)
