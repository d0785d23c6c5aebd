"""Test that sketches and samples stay within their documented error bounds."""

from collections import Counter

import numpy as np
import pytest

from patronage.operators.points import sample_points
from patronage.queries import ledger, reports, retailer, scoring
from patronage.schema import METRIC_COLUMNS, REPORT_INPUT_COLUMNS, SCORE_COLUMNS
from tests.compare import assert_same_rows


def test_monthly_estimates_are_within_five_percent(spark, folder):
    pdf = (
        retailer.ledger(spark, folder)
        .toPandas()
        .dropna(subset="purchase_date")
        .replace({"": None})
    )
    month_index = pdf.purchase_date.dt.year * 12 + pdf.purchase_date.dt.month
    profile = ledger.approx_monthly_profile(spark, folder).collect()
    assert len(profile) == month_index.nunique()
    for month_start, transactions, *estimates in profile:
        months_ago = month_start.year * 12 + month_start.month - month_index
        month_pdf = pdf[months_ago == 0]
        trailing_year_pdf = pdf[months_ago.between(0, 11)]
        exact = [
            month_pdf.customer_id.nunique(),
            month_pdf.order_id.nunique(),
            trailing_year_pdf.customer_id.nunique(),
        ]
        assert transactions == len(month_pdf) and estimates == pytest.approx(
            exact, rel=0.05, abs=2
        )


def test_approx_quantile_score_boundaries_are_within_rank_tolerance(spark, folder):
    scored = scoring.approx_quantile_scores(spark, folder)
    assert_same_rows(
        scored.select("customer_id", *METRIC_COLUMNS),
        scoring.elapsed_metrics(spark, folder).dropna(),
    )
    scored = scored.toPandas()
    tolerance = 0.001 * len(scored) + 1
    for metric, score in zip(METRIC_COLUMNS, SCORE_COLUMNS):
        values = scored[metric]
        bins = 6 - scored[score] if metric == "recency" else scored[score]
        for edge_index in range(1, 5):
            edge = values[bins <= edge_index].max()
            rank = edge_index / 5 * len(scored)
            assert (values[bins > edge_index] > edge).all()
            assert (values < edge).sum() <= rank + tolerance and (
                values <= edge
            ).sum() >= rank - tolerance


def test_stratified_sample_is_representative_of_population(spark, folder):
    population = reports.segment_points(spark, folder).toPandas().dropna()
    sample = reports.sample_segment_points(spark, folder).toPandas()
    assert Counter(map(tuple, sample[list(REPORT_INPUT_COLUMNS)].values)) <= Counter(
        map(tuple, population.values)
    )
    for segment, stratum in population.groupby("segment"):
        stratum_sample = sample[sample.segment == segment]
        assert sorted(stratum_sample.sample_no) == list(
            range(1, min(len(stratum), 500) + 1)
        )
        assert stratum_sample.weight.sum() == pytest.approx(len(stratum))
        for metric in METRIC_COLUMNS:
            sorted_values = np.sort(stratum_sample[metric]), np.sort(stratum[metric])
            ecdfs = [
                np.searchsorted(values, stratum[metric], "right") / len(values)
                for values in sorted_values
            ]
            assert np.abs(ecdfs[0] - ecdfs[1]).max() <= 0.12


def test_sampling_counts_duplicates_separately_regardless_of_partitioning(spark):
    def collect_sample(num_partitions):
        points = spark.range(0, 30_000, 1, num_partitions).selectExpr(
            "'Lost' AS segment",
            "double(if(id % 3 = 0, -1, id)) AS recency",
            "1D AS frequency",
            "1D AS monetary",
        )
        return sorted(sample_points(points, size=900).collect())

    sample = collect_sample(2)
    assert sample == collect_sample(7)
    assert sum(row.recency == -1 for row in sample) == pytest.approx(300, abs=50)
