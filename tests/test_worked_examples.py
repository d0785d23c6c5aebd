"""Tests on small synthetic inputs, with expected results computed by hand independently of the reference SQL."""

from datetime import date, datetime

import pytest

from patronage.operators import (
    ledger,
    movement,
    retention,
    rules,
    scores,
    summaries,
    value,
)
from patronage.operators.recommendations import recommend_products
from patronage.operators.rules import Rule, create_rule_table
from patronage.schema import LEDGER_SCHEMA, SCORE_TABLE_SCHEMA, SCORE_COLUMNS
from tests.compare import assert_same_rows

JANUARY = date(2025, 1, 1)
JUNE = date(2025, 6, 1)
MIDYEAR = date(2025, 6, 30)
# Customer n has n orders worth 10 each on the first day of month n. With five customers, customer n gets
# RFM scores (n, n, n), so the segments are Lost, Lost, Potential, Champions and Champions.
INCREASING_RFM_PURCHASES = [
    (f"c{n}", f"o{n}-{order}", f"2025-0{n}-01", 10.0)
    for n in range(1, 6)
    for order in range(n)
]


@pytest.fixture
def purchases(spark):
    def parse_row(customer_id, order_id, purchase_date, amount, loaded_at=None):
        return (
            customer_id,
            order_id,
            datetime.fromisoformat(purchase_date),
            amount,
            datetime.fromisoformat(loaded_at or purchase_date),
        )

    return lambda rows: spark.createDataFrame(
        [parse_row(*row) for row in rows], LEDGER_SCHEMA
    )


def test_customer_id_variants(purchases):
    rows = [("C1", 1.0)] * 3 + [("c1", 2.5), ("c1", 4.0), (" Ç1", None)]
    rows += [("b", 1.0), ("B", 1.0), ("C2", 9.0), (None, 9.0)]
    actual = ledger.find_customer_id_variants(
        purchases(
            [(customer_id, "o", "2025-01-01", amount) for customer_id, amount in rows]
        )
    )
    assert_same_rows(
        actual, [("c1", "C1", 2, 6.5), (" Ç1", "C1", 1, 0.0), ("b", "B", 1, 1.0)]
    )


def test_rule_coverage(spark):
    rules_df = create_rule_table(
        spark,
        [
            Rule(3, "Dead", r_min=2, f_min=2),
            Rule(1, "Recent", r_min=2),
            Rule(2, "Rich", m_min=2),
        ],
    )
    customers_df = spark.createDataFrame(
        [(2, 2, 2), (2, 2, 2), (2, 1, 1), (1, 1, 2), (1, 1, 1)], list(SCORE_COLUMNS)
    )
    expected = [(1, "Recent", 3, 3, 4), (2, "Rich", 3, 1, 2), (3, "Dead", 2, 0, 0)]
    assert_same_rows(
        rules.compute_rule_coverage(customers_df, rules_df, tiles=2), expected
    )


def test_cohort_retention(purchases):
    rows = [
        ("a", "1", "2025-01-05", 10.0),
        ("a", "2", "2025-01-31", 5.0),
        ("a", "3", "2025-03-01", 7.0),
    ]
    rows += [("b", "4", "2025-01-09", 1.0), ("b", "5", "2025-07-01", 99.0)]
    rows += [("c", "6", "2025-06-30", 2.0), (None, "7", "2025-01-01", 99.0)]
    expected = [
        (JANUARY, 0, 2, 16.0, 100.0),
        (JANUARY, 2, 1, 7.0, 50.0),
        (JUNE, 0, 1, 2.0, 100.0),
    ]
    assert_same_rows(retention.cohort_retention(purchases(rows), MIDYEAR), expected)


def test_return_curve(purchases):
    """Purchase gaps of 5 and 20 days are observed, and gaps of 9 and 24 days are right-censored.

    The Kaplan-Meier return probability is 1 - 3/4 after day 5 and 1 - 3/4 * 1/2 after day 20.
    """
    purchase_days = [("a", 1), ("a", 1), ("a", 6), ("b", 1), ("b", 21)]
    rows = [
        (customer_id, "o", f"2025-06-{day:02d}", 1.0)
        for customer_id, day in purchase_days
    ]
    expected = [(4, 0, 4, 0.0), (10, 1, 2, 25.0), (30, 2, 0, 62.5)]
    assert_same_rows(
        retention.compute_return_curve(purchases(rows), MIDYEAR, [4, 10, 30]), expected
    )


def test_segment_migration(purchases):
    """With six customers, two share the lowest tile.

    The RFM scores are 411, 121, 132, 243 and 354 for c1 to c5, and 515 for the new customer n.
    """
    rows = [
        *INCREASING_RFM_PURCHASES,
        ("c1", "o1-0", "2025-06-10", 1.0),
        ("n", "new", "2025-06-20", 99.0),
    ]
    expected = [
        ("Lost", "New Customers", 1, 50.0, 1.0),
        ("Lost", "Lost", 1, 50.0, 0.0),
        ("Potential", "Potential", 1, 100.0, 0.0),
        ("Champions", "At Risk", 1, 50.0, 0.0),
        ("Champions", "Loyal", 1, 50.0, 0.0),
        (None, "New Customers", 1, 100.0, 99.0),
    ]
    assert_same_rows(
        movement.segment_migration(purchases(rows), JUNE, MIDYEAR), expected
    )


def test_segment_backtest(purchases):
    holdout_rows = [
        ("c5", "x", "2025-06-02", 8.0),
        ("c4", "y", "2025-06-11", 4.0),
        ("c3", "z", "2025-06-05", -3.0),
    ]
    holdout_rows += [
        ("c2", "w", "2025-06-03", 1.0),
        ("c1", "too late", "2025-06-12", 50.0),
    ]
    expected = [
        ("Champions", 2, 2, 100.0, 12.0, 100 / 60),
        ("Potential", 1, 0, 0.0, -3.0, 0.0),
        ("Lost", 2, 1, 50.0, 1.0, 50 / 60),
    ]
    assert_same_rows(
        movement.segment_backtest(
            purchases(INCREASING_RFM_PURCHASES + holdout_rows), JUNE, horizon_days=10
        ),
        expected,
    )


def test_late_row_restatement(purchases):
    """The late-arriving row raises c3's spend above c4's, so c4 drops to an M score of 3 and leaves Champions."""
    rows = [
        *INCREASING_RFM_PURCHASES,
        ("c3", "o3-0", "2025-03-01", 15.0, "2025-06-02"),
        ("c1", "next year", "2026-01-01", 500.0),
    ]
    expected = [
        ("c3", 30.0, 45.0, "Potential", "Potential"),
        ("c4", 40.0, 40.0, "Champions", "Potential"),
    ]
    assert_same_rows(movement.late_row_restatement(purchases(rows), JUNE), expected)


def test_duplicate_row_impact(purchases):
    rows = [*INCREASING_RFM_PURCHASES, *[("c3", "o3-0", "2025-03-01", 10.0)] * 3]
    expected = [
        ("c3", 60.0, 30.0, "Potential", "Potential"),
        ("c4", 40.0, 40.0, "Potential", "Champions"),
    ]
    assert_same_rows(movement.duplicate_row_impact(purchases(rows), JUNE), expected)


def test_score_ranges(spark):
    rows = [
        ("a", 1, 1, 5.0, 2, 1, 1),
        ("b", 4, 2, 6.5, 2, 1, 2),
        ("c", 90, 9, 7.0, 1, 1, 2),
    ]
    expected = [
        ("recency", 2, 2, 1.0, 2.5, 4.0),
        ("recency", 1, 1, 90.0, 90.0, 90.0),
        ("frequency", 1, 3, 1.0, 2.0, 9.0),
        ("monetary", 1, 1, 5.0, 5.0, 5.0),
        ("monetary", 2, 2, 6.5, 6.75, 7.0),
    ]
    assert_same_rows(
        scores.compute_score_ranges(spark.createDataFrame(rows, SCORE_TABLE_SCHEMA)),
        expected,
    )


def test_scorer_agreement(spark):
    ntile_df = spark.createDataFrame(
        [("a", 1, 1, 3), ("b", 1, 2, 3), (None, 5, 5, 5)],
        ["customer_id", *SCORE_COLUMNS],
    )
    quantile_df = spark.createDataFrame(
        [(name, 9, 1, 5.0, 1, 1, 4) for name in "ab"], SCORE_TABLE_SCHEMA
    )
    expected = [
        ("recency", 1, 1, 2, 100.0),
        ("frequency", 1, 1, 1, 50.0),
        ("frequency", 2, 1, 1, 50.0),
        ("monetary", 3, 4, 2, 100.0),
    ]
    assert_same_rows(scores.compute_scorer_agreement(ntile_df, quantile_df), expected)


def test_rule_cluster_crosstab(spark):
    rows = [(5, 5, 5, 10.0, "Champions")] * 3 + [
        (4, 4, 4, 1.5, "Loyal"),
        (1, 1, 1, 2.0, "Lost"),
    ]
    actual = summaries.build_rule_cluster_crosstab(
        spark.createDataFrame(rows, [*SCORE_COLUMNS, "monetary", "segment"])
    )
    expected = [
        ("Champions", "Champions", 3, 30.0, 75.0),
        ("Champions", "Loyal", 1, 1.5, 25.0),
    ]
    assert_same_rows(actual, [*expected, ("Lost", "Lost", 1, 2.0, 100.0)])


def test_cohort_segment_mix(spark):
    rows = [(datetime(2025, 1, 15), "Lost", 2.0)] * 3 + [
        (datetime(2025, 1, 9), "Loyal", 9.5),
        (None, "Lost", None),
    ]
    customers_df = spark.createDataFrame(
        rows, "first_purchase timestamp_ntz, segment string, monetary double"
    )
    expected = [
        (JANUARY, "Lost", 3, 75.0, 6.0),
        (JANUARY, "Loyal", 1, 25.0, 9.5),
        (None, "Lost", 1, 100.0, 0.0),
    ]
    assert_same_rows(summaries.compute_cohort_segment_mix(customers_df), expected)


def test_outlier_accounts(spark):
    """Monetary has Q1 = 0.1 and Q3 = 0.3, so its IQR fences are exactly -0.5 and 0.9. Frequency has Q1 = Q3 = 2."""
    metrics = [
        (2, -0.51),
        (2, -0.5),
        (2, 0.1),
        (2, 0.2),
        (2, 0.2),
        (2, 0.2),
        (2, 0.3),
        (2, 0.9),
        (3, 9.11),
        (1, None),
    ]
    rows = [
        (f"c{i}", 1, frequency, monetary, "Lost")
        for i, (frequency, monetary) in enumerate(metrics)
    ]
    customers_df = spark.createDataFrame(
        rows, ["customer_id", "recency", "frequency", "monetary", "segment"]
    )
    expected = [
        ("c0", 2, -0.51, "Lost", "monetary", -5.1),
        ("c8", 3, 9.11, "Lost", "both", 91.1),
    ]
    assert_same_rows(
        value.outlier_accounts(customers_df),
        [*expected, ("c9", 1, None, "Lost", "frequency", None)],
    )


def test_recommendations_exclude_already_purchased_products(spark):
    segment_rows = [
        ("all", "A"),
        ("most", "A"),
        ("none", "A"),
        ("alone", "B"),
        (None, "A"),
    ]
    purchase_rows = [("all", product) for product in range(200)] + [
        ("alone", 7),
        ("alone", 7),
        (None, 500),
        ("none", None),
    ]
    purchase_rows += [
        ("most", product) for product in range(200) if product not in (0, 70, 199)
    ]
    segments_df = spark.createDataFrame(segment_rows, ["customer_id", "segment"])
    actual = recommend_products(
        segments_df,
        spark.createDataFrame(purchase_rows, ["customer_id", "product_id"]),
        count=2,
    )
    expected = [
        ("most", 1, "A", 0, 1),
        ("most", 2, "A", 70, 1),
        ("none", 1, "A", 1, 2),
        ("none", 2, "A", 2, 2),
    ]
    assert_same_rows(actual, expected)
