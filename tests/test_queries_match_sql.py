"""Test that each query with reference SQL returns the same columns, types and rows as that SQL."""

from importlib import import_module
from importlib.util import find_spec

import pyarrow.parquet as pq
import pytest

from patronage.queries.index import all_queries
from tests.compare import assert_matches_sql


def find_reference_sql(query):
    module_name = f"{query.__module__}_sql"
    return find_spec(module_name) and getattr(
        import_module(module_name), query.__name__.upper(), None
    )


QUERIES_WITH_SQL = {
    name: (query, find_reference_sql(query))
    for name, query in all_queries().items()
    if find_reference_sql(query)
}


@pytest.fixture(scope="module")
def empty_folder(tmp_path_factory, small_folder):
    folder = tmp_path_factory.mktemp("empty")
    empty_tables = [
        "customer_transactions",
        "stored_scores",
        "segment_rows",
        "segment_files",
        "segment_actions",
    ]
    for name in [*empty_tables, "saved_centroids"]:
        table = pq.read_table(f"{small_folder}/{name}.parquet")
        pq.write_table(
            table.slice(0, 0) if name in empty_tables else table,
            folder / f"{name}.parquet",
        )
    return str(folder)


def assert_query_matches_sql(name, spark, folder):
    query, sql = QUERIES_WITH_SQL[name]
    assert_matches_sql(query(spark, folder), folder, sql)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_realistic_tables(name, spark, small_folder):
    assert_query_matches_sql(name, spark, small_folder)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_tables(name, spark, odd_folder):
    assert_query_matches_sql(name, spark, odd_folder)


@pytest.mark.parametrize(
    "name",
    [
        "segment_by_rules",
        "segments_within_nation",
        "segment_monthly_revenue",
        "pareto_customers",
        "quantile_edges",
        "revenue_concentration",
        "apply_order_corrections",
        "segment_report",
    ],
)
def test_matches_sql_on_large_table_code_paths(name, spark, odd_folder, as_if_huge):
    assert_query_matches_sql(name, spark, odd_folder)


@pytest.mark.parametrize(
    "name",
    [
        "transaction_profile",
        "segment_by_rules",
        "rf_grid",
        "score_summary",
        "score_drift",
        "revenue_concentration",
        "segment_share_forecast",
        "segment_totals",
        "revenue_summary",
        "cluster_silhouette",
        "stream_segment_report",
    ],
)
def test_matches_sql_on_empty_tables(name, spark, empty_folder):
    assert_query_matches_sql(name, spark, empty_folder)
