from datetime import date, timedelta
from itertools import product
from pathlib import Path

import pytest

from patronage.operators import actions
from patronage.operators.rules import (
    Rule,
    assign_segments_from_rule_table,
    rule_segments,
    create_rule_table,
)
from patronage.plans.campaigns import read_campaign_lists, run_campaign_export
from patronage.plans.warehouse import run_rule_segments, run_segment_distribution
from patronage.schema import METRIC_COLUMNS, SCORE_COLUMNS
from tests.compare import assert_same_rows
from tests.six_customers import AS_OF, PURCHASES_CSV


@pytest.fixture(scope="module")
def sales(spark, tmp_path_factory):
    """Register the six-customer sample as a temp view with custom column names; return its name and column mapping."""
    path = tmp_path_factory.mktemp("sales") / "sales.csv"
    path.write_text(PURCHASES_CSV)
    schema = "buyer string, order_id string, `sold.on` date, amount decimal(9, 2)"
    spark.read.csv(str(path), schema, header=True).createOrReplaceTempView("sales")
    return "sales", {
        "customer_id": "Buyer",
        "purchase_date": "sold.on",
        "order_value": "amount",
    }


@pytest.fixture(scope="module")
def triples(spark):
    return spark.createDataFrame(
        list(product(range(1, 6), repeat=3)), list(SCORE_COLUMNS)
    )


def test_rule_segments_label_customers_and_sort_best_first(spark, sales):
    actual = run_rule_segments(spark, *sales, as_of=AS_OF)
    assert actual.select(
        "sort_position", "customer_id", *METRIC_COLUMNS, *SCORE_COLUMNS, "segment"
    ).collect() == [
        (1, "A", 0, 5, 1000.0, 5, 5, 5, "Champions"),
        (2, "B", 100, 4, 800.0, 2, 4, 4, "Loyal"),
        (3, "D", 200, 3, 500.0, 1, 3, 3, "At Risk"),
        (4, "F", 30, 2, 120.5, 3, 2, 2, "Potential"),
        (5, "C", 5, 1, 40.0, 4, 1, 1, "New Customers"),
        (6, "E", 365, 2, 20.0, 1, 1, 1, "Lost"),
    ]
    assert actual.dropna().select("recommended_action").distinct().count() == 6


def test_segment_distribution_is_sorted_by_revenue_descending(spark, sales):
    actual = run_segment_distribution(spark, *sales, as_of=AS_OF).collect()
    assert [row.pct_revenue for row in actual] == [40.3, 32.3, 20.2, 4.9, 1.6, 0.8]


def test_as_of_date_defaults_to_today(spark, sales):
    start_date = date.today()
    top_customer = run_rule_segments(spark, *sales).first()
    assert start_date <= AS_OF + timedelta(days=top_customer.recency) <= date.today()


def test_lookback_window_includes_first_and_last_day(spark, sales):
    def get_customer_ids(days):
        return {
            row.customer_id
            for row in run_rule_segments(
                spark, *sales, as_of=AS_OF, window_days=days
            ).collect()
        }

    assert (get_customer_ids(5), get_customer_ids(6)) == ({"A"}, {"A", "C"})


def test_missing_purchase_column_raises_with_column_name(spark, sales):
    table_name, column_mapping = sales
    with pytest.raises(ValueError, match="table sales has no column price"):
        run_rule_segments(spark, table_name, {**column_mapping, "order_value": "price"})
    with pytest.raises(
        ValueError, match="no column customer_id, purchase_date, order_value"
    ):
        run_segment_distribution(spark, table_name)


def test_standard_rules_cover_all_score_combinations(triples):
    expected_counts = {
        "Champions": 8,
        "Loyal": 12,
        "New Customers": 20,
        "At Risk": 10,
        "Lost": 20,
        "Potential": 55,
    }
    assert (
        dict(rule_segments(triples).groupBy("segment").count().collect())
        == expected_counts
    )


@pytest.mark.parametrize(
    ("rules", "outcome"),
    [([], (None, "Potential", 0)), ([Rule(4, "All")], (4, "All", 1))],
)
def test_empty_rule_table_or_unbounded_rule_assigns_single_segment(
    spark, triples, rules, outcome
):
    assert assign_segments_from_rule_table(
        triples, create_rule_table(spark, rules)
    ).drop(*SCORE_COLUMNS).distinct().collect() == [outcome]


def test_large_rule_table_is_applied_in_priority_order(spark, triples):
    rules = [Rule(i, f"rule {i}", r_min=6 - i // 400) for i in reversed(range(2_000))]
    actual = (
        assign_segments_from_rule_table(triples, create_rule_table(spark, rules))
        .drop("f_score", "m_score")
        .distinct()
    )
    expected = [
        (r, 2_400 - 400 * r, f"rule {2_400 - 400 * r}", 400 * r - 400)
        for r in range(2, 6)
    ]
    assert sorted(actual.collect()) == [(1, None, "Potential", 0), *expected]


def test_action_catalog_over_inline_limit_matches_inline_lookup(spark, monkeypatch):
    segments_df = spark.createDataFrame(
        [("Lost",), ("lost",), ("New Customers",), (None,)], "segment string"
    )

    def collect_actions():
        return actions.add_report_actions(
            actions.add_localized_actions(actions.add_rule_actions(segments_df))
        ).collect()

    inline_rows = collect_actions()
    assert [row.action == actions.NO_ACTION for row in inline_rows] == [
        False,
        True,
        True,
        True,
    ]
    monkeypatch.setattr(actions, "MAX_INLINE_ACTIONS", 2)
    assert_same_rows(collect_actions(), inline_rows)


def test_campaign_export_removes_stale_partitions(spark, out):
    schema = "customer_id string, segment string"
    run_campaign_export(spark.createDataFrame([("a", "Lost")], schema), out)
    latest_df = spark.createDataFrame(
        [(" b ", "At Risk"), (None, "At Risk"), ("c", "Staff"), ("d", "Staff")], schema
    )
    assert run_campaign_export(latest_df, out) == {"Staff": 2}
    assert sorted(str(path.relative_to(out)) for path in Path(out).glob("*/*")) == [
        "segment=At Risk/language=en",
        "segment=At Risk/language=es",
    ]
    contacts_df = read_campaign_lists(spark, out).drop("action")
    assert_same_rows(contacts_df, [(" b ", "en", "At Risk"), (" b ", "es", "At Risk")])
