"""Test that a synthetic oversized amount neither fails queries nor affects other customers' metrics."""

from datetime import datetime

import pytest

from patronage.queries.index import all_queries
from patronage.schema import LEDGER_SCHEMA
from tests.compare import assert_same_rows

OVERSIZED_AMOUNT = 1e30


@pytest.fixture(scope="module")
def spoiled_folder(spark, odd_ledger, tmp_path_factory):
    folder = tmp_path_factory.mktemp("spoiled")
    ts = datetime(2025, 3, 3)
    outlier_df = spark.createDataFrame(
        [("typo", "t", ts, OVERSIZED_AMOUNT, ts), ("typo", "t", ts, 0.01, ts)],
        LEDGER_SCHEMA,
    )
    odd_ledger.union(outlier_df).coalesce(1).write.parquet(
        str(folder / "customer_transactions.parquet")
    )
    return str(folder)


@pytest.mark.parametrize(
    "name", ["calendar_metrics", "elapsed_metrics", "incremental_metrics"]
)
def test_oversized_amount_does_not_affect_other_customers(
    spark, odd_folder, spoiled_folder, name
):
    query = all_queries()[name]
    rows = query(spark, spoiled_folder).collect()
    assert [row.monetary for row in rows if row.customer_id == "typo"] == [
        OVERSIZED_AMOUNT
    ]
    assert_same_rows(
        [row for row in rows if row.customer_id != "typo"], query(spark, odd_folder)
    )


@pytest.mark.parametrize(
    "name, amount, share",
    [
        ("segment_distribution", "total_revenue", "pct_revenue"),
        ("segment_monthly_revenue", "revenue", "pct_of_month"),
        ("revenue_concentration", "revenue", "pct_revenue"),
        ("pareto_customers", "monetary", "running_pct"),
        ("outlier_accounts", "monetary", "pct_of_segment_revenue"),
        ("rf_grid", "total_revenue", None),
        ("cohort_retention", "revenue", None),
        ("monthly_segment_snapshots", "monetary", None),
        ("spend_model", "monetary", None),
    ],
)
def test_oversized_amount_is_included_in_aggregates(
    spark, spoiled_folder, name, amount, share
):
    max_row = max(
        all_queries()[name](spark, spoiled_folder).collect(),
        key=lambda row: row[amount] or 0,
    )
    assert max_row[amount] == OVERSIZED_AMOUNT and (not share or max_row[share] == 100)
