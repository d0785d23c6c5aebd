from math import comb

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from patronage.clustering import quality
from patronage.clustering.cells import WeightedPoints
from patronage.clustering.estimates import estimate_silhouette
from patronage.clustering.features import standardize_metrics, standardize_scores
from patronage.clustering.kmeans import fit_kmeans, refine_centroids
from patronage.clustering.lloyd import fit_continuous
from patronage.clustering.model import Centroid, ClusterModel
from patronage.plans.clustering import fit_model, run_model_fit
from patronage.queries import clusters, retailer, steps
from patronage.queries.shared_sql import (
    ORDER_PURCHASES,
    calendar_metrics,
    rule_segments,
)
from patronage.schema import (
    FEATURE_COLUMNS,
    METRIC_COLUMNS,
    RANKED_LABELS,
    SCORE_TABLE_SCHEMA,
    SCORE_COLUMNS,
)
from tests import kmeans_laws as laws
from tests.compare import assert_matches_sql, assert_same_rows


@pytest.fixture(scope="module")
def stored(spark, folder):
    return retailer.stored_scores(spark, folder).toPandas().set_index("customer_id")


@pytest.fixture(scope="module")
def points(stored):
    return laws.standardized(stored[list(SCORE_COLUMNS)])


@pytest.fixture(scope="module")
def metric_points(stored):
    return laws.standardized(np.log1p(stored[list(METRIC_COLUMNS)].clip(lower=0))) * [
        -1,
        1,
        1,
    ]


def align_by_customer(df, stored):
    return df.toPandas().set_index("customer_id").loc[stored.index]


def extract_centroids(pdf):
    return pdf.sort_values("cluster")[list(FEATURE_COLUMNS)].to_numpy()


def test_segment_by_clusters_preserves_scores_and_meets_quality_bounds(
    spark, folder, stored, points
):
    segments = clusters.segment_by_clusters(spark, folder)
    assert_same_rows(
        segments.select(*SCORE_TABLE_SCHEMA.names),
        retailer.stored_scores(spark, folder),
    )
    assert_same_rows(
        segments.select("cluster", "segment").distinct(), enumerate(RANKED_LABELS)
    )
    laws.assert_good_segments(points, align_by_customer(segments, stored).segment)


def test_model_summary_matches_cluster_assignments(spark, folder, points):
    model = clusters.fit_kmeans(spark, folder).toPandas().sort_values("cluster")
    labels = laws.assert_converged(points, extract_centroids(model))
    laws.assert_good_segments(points, model.segment.to_numpy()[labels])
    assert list(model.customers) == list(np.bincount(labels))
    assert model.squared_error.sum() == pytest.approx(
        laws.squared_error(points, extract_centroids(model))
    )
    ranked = steps.rank_centroids(spark, folder).toPandas()
    assert (
        ranked.total.is_monotonic_decreasing
        and (extract_centroids(ranked) == extract_centroids(model)).all()
    )


def test_reloaded_model_produces_identical_assignments(spark, odd_folder, out):
    scores = retailer.stored_scores(spark, odd_folder)
    run_model_fit(scores, out)
    fitted = fit_model(scores)
    reloaded = ClusterModel.load(spark, out)
    assert reloaded == fitted
    assert reloaded.segment(scores).collect() == fitted.segment(scores).collect()


@pytest.mark.parametrize(
    "fit, standardize",
    [(fit_kmeans, standardize_scores), (fit_continuous, standardize_metrics)],
)
def test_fit_is_independent_of_row_order_and_partitioning(
    spark, odd_folder, request, fit, standardize
):
    scores = retailer.stored_scores(spark, odd_folder)
    single_task_fit = fit(standardize(scores))
    request.getfixturevalue("as_if_huge")
    assert fit(standardize(scores.repartition(7, "monetary"))) == single_task_fit


def test_refine_centroids_matches_lloyd_on_unaggregated_points(spark, folder, points):
    ids, initial = map(np.array, zip(*retailer.saved_centroids(spark, folder)))
    centroids = laws.run_lloyd(points, initial)
    labels = laws.pairwise_distances(points, centroids).argmin(axis=1)
    sizes = np.bincount(labels, minlength=len(ids))
    squared_errors = np.bincount(
        labels, ((points - centroids[labels]) ** 2).sum(axis=1), len(ids)
    )
    expected = np.column_stack(
        [
            ids,
            centroids,
            sizes,
            squared_errors,
            np.linalg.norm(centroids - initial, axis=1),
        ]
    )
    np.testing.assert_allclose(
        sorted(clusters.refine_centroids(spark, folder).collect()), expected, atol=1e-9
    )


def test_refine_centroids_does_not_collect_points_into_one_task(spark, monkeypatch):
    monkeypatch.setattr(
        "pyspark.sql.GroupedData.applyInPandas",
        lambda *_: pytest.fail("the cells were gathered"),
    )
    samples = np.random.default_rng(2).normal(size=(6_000, 3)) + np.repeat(
        [[-2], [2]], 3_000, axis=0
    )
    df = spark.createDataFrame(
        pd.DataFrame(samples, columns=FEATURE_COLUMNS).assign(weight=3)
    ).repartition(4)
    initial = [
        Centroid(2, (-1.0, 0.0, 0.0)),
        Centroid(5, (1.0, 0.0, 0.0)),
        Centroid(9, (90.0, 0.0, 0.0)),
    ]
    ids, centroids = zip(*refine_centroids(WeightedPoints(df, len(samples)), initial))
    assert ids == (2, 5, 9)
    np.testing.assert_allclose(
        centroids,
        laws.run_lloyd(samples, np.array([c.centre for c in initial])),
        rtol=0,
        atol=1e-12,
    )


def test_cluster_counts_are_compared_by_exact_silhouette(spark, folder, points):
    candidates = clusters.choose_cluster_count(spark, folder).toPandas()
    assert sorted(set(candidates.k)) == list(range(2, 9))
    for k, fit in candidates.groupby("k"):
        labels = laws.assert_converged(points, extract_centroids(fit))
        assert list(fit.squared_error) == pytest.approx(
            [laws.squared_error(points, extract_centroids(fit))] * k
        )
        assert fit.squared_error.max() <= 1.1 * laws.best_reference_inertia(points, k)
        assert list(fit.silhouette) == pytest.approx(
            [laws.silhouette_scores(points, labels).mean()] * k
        )
    assert (
        candidates.chosen == (candidates.silhouette == candidates.silhouette.max())
    ).all()


def test_infeasible_cluster_counts_are_skipped(spark):
    features = standardize_scores(
        spark.createDataFrame(
            [(1, 1, 1), (2, 1, 1), (5, 1, 1), (5, 1, 1)], list(SCORE_COLUMNS)
        )
    )
    assert features.select("f_z").distinct().collect() == [(0.0,)]
    assert {row.k for row in quality.compare_cluster_counts(features).collect()} == {
        2,
        3,
    }


def test_restarts_are_compared_by_adjusted_rand_index(spark, folder, points):
    def count_pairs(counts):
        return sum(comb(count, 2) for count in np.ravel(counts))

    runs = clusters.cluster_stability(spark, folder).toPandas()
    assert len(runs) == 100 and runs.squared_error.nunique() > 1
    assert set(runs.start_no[runs.best]) == {
        runs.sort_values(["squared_error", "start_no"]).start_no.iloc[0]
    }
    best_labels = laws.assert_converged(points, extract_centroids(runs[runs.best]))
    for _, fit in runs.groupby("start_no"):
        contingency = pd.crosstab(
            laws.assert_converged(points, extract_centroids(fit)), best_labels
        ).to_numpy()
        fit_pairs = count_pairs(contingency.sum(axis=1))
        best_pairs = count_pairs(contingency.sum(axis=0))
        expected_index = fit_pairs * best_pairs / comb(len(points), 2)
        assert list(fit.agreement) == pytest.approx(
            [
                (count_pairs(contingency) - expected_index)
                / ((fit_pairs + best_pairs) / 2 - expected_index)
            ]
            * 5
        )


def test_raw_metric_clustering_meets_quality_bounds(
    spark, folder, stored, metric_points
):
    segments = align_by_customer(clusters.cluster_raw_metrics(spark, folder), stored)
    np.testing.assert_allclose(
        segments[list(FEATURE_COLUMNS)], metric_points, atol=1e-11
    )
    laws.assert_good_segments(metric_points, segments.segment, slack=0.03, settled=0.99)


def test_high_cardinality_clustering_meets_quality_bounds(spark, large_folder):
    segments = clusters.cluster_raw_metrics(spark, large_folder).toPandas()
    assert len(segments[list(FEATURE_COLUMNS)].drop_duplicates()) > 30_000
    laws.assert_good_segments(
        segments[list(FEATURE_COLUMNS)].to_numpy(),
        segments.segment,
        slack=0.03,
        settled=0.99,
    )


def test_quantile_scores_and_models_are_computed_per_market(spark, folder):
    segments = clusters.clusters_per_market(spark, folder)
    metrics_sql = f"""(
        SELECT *, c_mktsegment AS market FROM {calendar_metrics(ORDER_PURCHASES, retailer.ORDERS_AS_OF)}
        LEFT JOIN customer ON c_custkey = customer_id WHERE customer_id IS NOT NULL)"""
    scores_sql = f"SELECT customer_id, market, r_score, f_score, m_score FROM {rule_segments(metrics_sql, within='market')}"
    assert_matches_sql(segments.drop("cluster", "segment"), folder, scores_sql)
    for _, market in segments.toPandas().groupby("market", dropna=False):
        if len(market[list(SCORE_COLUMNS)].drop_duplicates()) < 5:
            assert market[["cluster", "segment"]].isna().all(axis=None)
        else:
            laws.assert_good_segments(
                laws.standardized(market[list(SCORE_COLUMNS)]),
                market.segment,
                slack=0.1,
            )


def test_approx_metric_silhouette_is_within_tolerance(
    spark, folder, stored, metric_points
):
    labels = align_by_customer(
        clusters.assign_saved_centroids(spark, folder), stored
    ).cluster_id.to_numpy()
    exact_scores = laws.silhouette_scores(metric_points, labels)
    estimates = clusters.approx_metric_silhouette(spark, folder).collect()
    assert {row.cluster_id for row in estimates} == {None, *labels}
    for cluster, customer_count, silhouette in estimates:
        cluster_scores = (
            exact_scores if cluster is None else exact_scores[labels == cluster]
        )
        assert customer_count == len(cluster_scores) and silhouette == pytest.approx(
            cluster_scores.mean(), abs=0.01
        )


def test_silhouette_is_null_for_single_cluster(spark, odd_folder):
    features = (
        clusters.standardize_scores(spark, odd_folder)
        .limit(9)
        .withColumn("cluster", F.lit(3))
    )
    assert_same_rows(
        quality.silhouette(features), [(3, 9, None, 0), (None, 9, None, 0)]
    )
    assert_same_rows(estimate_silhouette(features), [(3, 9, None), (None, 9, None)])
    assert_same_rows(estimate_silhouette(features.limit(0)), [(None, 0, None)])


def test_high_cardinality_silhouette_is_exact_and_estimate_respects_max_error(spark):
    labels = np.repeat([0, 1, 2, 3], [9_000, 6_000, 1_999, 1])
    samples = (
        np.random.default_rng(4).normal(size=(len(labels), 3))
        * np.array([1, 0.02, 0.02, 1])[labels, None]
    )
    samples[labels == 2] += 0.03
    features = spark.createDataFrame(
        pd.DataFrame(samples, columns=FEATURE_COLUMNS).assign(cluster=labels)
    )
    exact_scores = laws.silhouette_scores(samples, labels)
    expected = {
        None: exact_scores.mean(),
        **{label: exact_scores[labels == label].mean() for label in range(4)},
    }
    for tolerance in (1e-9, 0.02, 0.002):
        result = (
            quality.silhouette(features)
            if tolerance < 1e-4
            else estimate_silhouette(features, max_error=tolerance)
        )
        assert dict(result.select("cluster", "silhouette").collect()) == pytest.approx(
            expected, abs=tolerance
        )
