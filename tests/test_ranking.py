"""Compare distributed ranking with Spark's single-task windows, and the scorers with NTILE and pandas."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from patronage.operators.quantiles import (
    approx_quantile_scores,
    compute_exact_edges,
    quantile_scores,
)
from patronage.operators.ranking import (
    with_running_totals,
    get_top_n_per_group,
    get_values_at_positions,
    with_global_row_number,
)
from patronage.operators.tiles import ntile_scores
from patronage.schema import METRIC_COLUMNS, SCORE_COLUMNS
from tests.compare import assert_same_rows

METRICS_SCHEMA = "customer_id string, recency bigint, frequency bigint, monetary double"


@pytest.fixture(scope="module")
def customers(spark):
    """Customer metrics with many ties, nulls, extreme values and heavily skewed group sizes."""
    rng = random.Random(3)
    amounts = [None, 0.0, 9.99, 9.99, 9.99, -1e300, 1e300, 5e-324]
    rows = [
        (
            f"C{i}" if i else None,
            rng.choice([None, -3, 0, 0, rng.randrange(900)]),
            rng.choice([1, 1, 1, 2, rng.randrange(50)]),
            rng.choice([*amounts, *[rng.uniform(-50, 500)] * 6]),
            (
                "alone"
                if i == 5
                else (
                    "few" if i < 4 else rng.choice(["big", "big", "big", "other", None])
                )
            ),
        )
        for i in range(1_003)
    ]
    return (
        spark.createDataFrame(rows, f"{METRICS_SCHEMA}, market string")
        .repartition(5)
        .cache()
    )


@pytest.fixture(params=["small", "huge"])
def any_size(request):
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


@pytest.fixture(scope="module")
def spread_out():
    rng = np.random.default_rng(5)
    columns = (
        rng.integers(-5, 400, 777),
        rng.integers(1, 40, 777),
        rng.lognormal(5, 2, 777).round(2) - 20,
    )
    return pd.DataFrame(
        {
            "customer_id": [f"C{i}" for i in range(777)],
            **dict(zip(METRIC_COLUMNS, columns)),
        }
    )


@pytest.mark.parametrize(("tiles", "by"), [(5, []), (7, ["market"])])
def test_ntile_scores_match_spark_ntile(customers, any_size, tiles, by):
    sort_keys = F.desc_nulls_first("recency"), "frequency", "monetary"
    ntile_cols = [
        F.ntile(tiles).over(Window.partitionBy(*by).orderBy(key, "customer_id"))
        for key in sort_keys
    ]
    assert_same_rows(
        ntile_scores(customers, tiles, by), customers.select("*", *ntile_cols)
    )


def test_ntile_scores_use_lowest_tiles_with_fewer_rows_than_tiles(spark):
    metrics_df = spark.createDataFrame(
        [("a", 1, 1, 1.0), ("b", 2, 1, 3.0), ("c", 3, 1, 2.0)], METRICS_SCHEMA
    )
    scores_df = ntile_scores(metrics_df).select("customer_id", *SCORE_COLUMNS)
    assert_same_rows(scores_df, [("a", 3, 1, 1), ("b", 2, 2, 3), ("c", 1, 3, 2)])


def test_global_row_number_matches_window_and_returns_sorted_rows(customers, any_size):
    order_by = [F.desc_nulls_last("monetary"), "customer_id"]
    expected = customers.withColumn(
        "sort_position", F.row_number().over(Window.orderBy(*order_by))
    ).orderBy(*order_by)
    assert with_global_row_number(customers, order_by).collect() == expected.collect()


@pytest.mark.parametrize("by", [[], ["market"]])
def test_running_totals_match_window_sum(customers, any_size, by):
    order_by = [F.desc("recency"), "customer_id"]
    window = Window.partitionBy(*by)
    expected = customers.select(
        "*",
        F.sum("frequency").over(window.orderBy(*order_by)),
        F.sum("frequency").over(window),
    )
    assert_same_rows(
        with_running_totals(customers, order_by, {"orders": F.col("frequency")}, by),
        expected,
    )


def test_values_at_positions_give_ties_the_same_rank(spark, any_size):
    values_df = spark.createDataFrame(
        [(None,), (-2.0,), (5.0,), (5.0,), (5.0,), (5.001,)], "value double"
    )
    positions = F.expr(
        "transform(sequence(0, rank_total), position -> struct(position))"
    )
    actual = get_values_at_positions(values_df, positions).select(
        "position", "value", "rank"
    )
    assert_same_rows(
        actual,
        [
            (0, None, 1),
            (1, -2.0, 2),
            (2, 5.0, 5),
            (3, 5.0, 5),
            (4, 5.0, 5),
            (5, 5.001, 6),
        ],
    )


def test_top_n_per_group_matches_window_row_number(customers):
    order_by = [F.desc("frequency"), "customer_id"]
    ranked_df = customers.withColumn(
        "place", F.row_number().over(Window.partitionBy("market").orderBy(*order_by))
    )
    assert_same_rows(
        get_top_n_per_group(customers, ["market"], order_by, 3, "place"),
        ranked_df.where("place <= 3"),
    )


@pytest.mark.parametrize("tiles", [3, 5])
def test_quantile_scores_match_pandas_qcut(spark, spread_out, any_size, tiles):
    expected = spread_out.copy()
    for metric, score in zip(METRIC_COLUMNS, SCORE_COLUMNS):
        bins = pd.qcut(spread_out[metric], tiles, labels=False)
        expected[score] = tiles - bins if metric == "recency" else bins + 1
    actual = quantile_scores(spark.createDataFrame(spread_out, METRICS_SCHEMA), tiles)
    assert_same_rows(actual, expected.itertuples(index=False))


def test_duplicate_edges_raise_with_metric_name_unless_allowed(spark, spread_out):
    tied_df = spark.createDataFrame(spread_out.assign(frequency=1), METRICS_SCHEMA)
    with pytest.raises(ValueError, match="equal quantile edges for frequency:"):
        quantile_scores(tied_df)
    assert quantile_scores(tied_df, allow_equal_edges=True).select(
        "f_score"
    ).distinct().collect() == [(1,)]


def test_amount_on_interpolated_edge_falls_in_lower_bin(spark):
    edges = compute_exact_edges(
        spark.createDataFrame([("a", 0, 0, 0.10), ("b", 5, 5, 1.15)], METRICS_SCHEMA)
    )
    assert edges.edges["monetary"] == [0.10, 0.31, 0.52, 0.73, 0.94, 1.15]
    new_df = spark.createDataFrame(
        [("on", 3, 3, 0.73), ("above", 9, 9, 0.74), ("below", -9, -9, -9.0)],
        METRICS_SCHEMA,
    )
    assert edges.score(new_df).select(*SCORE_COLUMNS).collect() == [
        (3, 3, 3),
        (1, 5, 4),
        (5, 1, 1),
    ]


def test_edges_from_empty_input_give_null_scores(spark):
    df = spark.createDataFrame([("a", 1, 1, 1.0)], METRICS_SCHEMA)
    assert compute_exact_edges(df.limit(0)).score(df).select(
        *SCORE_COLUMNS
    ).collect() == [(None, None, None)]


def test_approx_scores_are_monotonic_and_within_rank_error(spark):
    num_rows = 120_000
    metrics_df = spark.range(0, num_rows, 1, 6).selectExpr(
        "id AS customer_id",
        "id * 7919 % 120011 AS recency",
        "id AS frequency",
        "exp(sin(id) * 9) AS monetary",
    )
    scores_pdf = approx_quantile_scores(metrics_df).toPandas()
    for metric, score in zip(METRIC_COLUMNS, SCORE_COLUMNS):
        bins = (6 - scores_pdf[score] if metric == "recency" else scores_pdf[score])[
            scores_pdf[metric].argsort()
        ]
        assert bins.is_monotonic_increasing
        assert [(bins <= edge).mean() for edge in range(1, 5)] == pytest.approx(
            [0.2, 0.4, 0.6, 0.8], abs=0.0005
        )


@pytest.mark.parametrize(
    "scorer", [ntile_scores, quantile_scores, approx_quantile_scores]
)
def test_scorers_reject_single_tile(customers, scorer):
    with pytest.raises(ValueError, match="at least two tiles"):
        scorer(customers, 1)
