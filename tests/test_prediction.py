"""Test models against simple baselines on held-out data, and evaluation metrics against pandas."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from patronage.functions.dates import purchased_by
from patronage.operators.rules import RULE_LABELS
from patronage.prediction.buying import (
    TrainTestPeriods,
    predict_repurchase,
    predict_spend,
    split_periods,
)
from patronage.prediction.evaluation import (
    evaluate_amounts,
    compute_label_accuracy,
    evaluate_probabilities,
)
from patronage.prediction.labels import predict_labels
from patronage.queries import prediction
from patronage.queries.reports_sql import number, trim_whitespace
from patronage.queries.retailer import QUARTER_AGO
from patronage.queries.shared_sql import AMOUNT, calendar_metrics, purchases_as_of
from patronage.schema import METRIC_COLUMNS
from tests.compare import assert_matches_sql, connect

CUSTOMER_SCHEMA = "customer_id string, recency long, frequency long, monetary double, repurchased boolean, later_spend double"
SEGMENT_LIST_SCHEMA = "customer_id string, segment string, recency string, frequency string, monetary string"


def period_sql(cutoff):
    return f"""
    SELECT known.*, coalesce(highest > 0, false) AS repurchased, greatest(round(spent, 2), 0)::DOUBLE AS later_spend
    FROM {calendar_metrics(purchases_as_of(cutoff), cutoff)} known
    LEFT JOIN (
        SELECT customer_id, max({AMOUNT}) AS highest, sum({AMOUNT}) AS spent FROM customer_transactions
        WHERE purchase_date::DATE - DATE '{cutoff}' BETWEEN 1 AND 90 GROUP BY customer_id) USING (customer_id)
    WHERE customer_id IS NOT NULL"""


def recency_band_baseline(folder, target_col, recency):
    """Return baseline predictions: the training period's mean target for each customer's recency band."""
    with connect(folder) as connection:
        train_pdf = connection.sql(period_sql(QUARTER_AGO - timedelta(days=90))).df()
    means = (
        train_pdf[target_col]
        .groupby(np.searchsorted([30, 90, 180], train_pdf.recency))
        .mean()
    )
    return (
        pd.Series(np.searchsorted([30, 90, 180], recency))
        .map(means)
        .fillna(train_pdf[target_col].mean())
    )


def area_under_roc(labels, scores):
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_repurchase_model_is_comparable_to_baseline_on_test_period(spark, folder):
    result = prediction.repurchase_model(spark, folder)
    expected_sql = f"SELECT * EXCLUDE (later_spend) FROM ({period_sql(QUARTER_AGO)})"
    assert_matches_sql(result.drop("probability"), folder, expected_sql)
    pdf = result.toPandas()
    labels = pdf.repurchased
    baseline = recency_band_baseline(folder, "repurchased", pdf.recency)
    brier = ((pdf.probability - labels) ** 2).mean()
    auc = area_under_roc(labels, pdf.probability)
    assert pdf.probability.between(0, 1).all()
    assert (
        brier <= ((baseline - labels) ** 2).mean() + 0.03
        and auc >= area_under_roc(labels, baseline) - 0.03
    )
    assert evaluate_probabilities(
        result, "repurchased", "probability"
    ).first() == pytest.approx((len(pdf), brier, auc))


def test_spend_targets_and_evaluation_metrics_match_reference(spark, folder):
    result = prediction.spend_model(spark, folder)
    expected_sql = f"SELECT * EXCLUDE (repurchased) FROM ({period_sql(QUARTER_AGO)})"
    assert_matches_sql(result.drop("predicted_spend"), folder, expected_sql)
    pdf = result.toPandas()
    actual = pdf.later_spend
    predicted = pdf.predicted_spend
    assert np.isfinite(predicted).all() and (predicted >= 0).all()
    mae = (actual - predicted).abs().mean()
    rank_correlation = actual.rank().corr(predicted.rank())
    expected = len(pdf), actual.sum(), predicted.sum(), mae, rank_correlation
    assert evaluate_amounts(
        result, "later_spend", "predicted_spend"
    ).first() == pytest.approx(expected)


def test_spend_model_is_comparable_to_baseline_on_test_period(spark, medium_folder):
    pdf = prediction.spend_model(spark, medium_folder).toPandas()
    ranks = pdf.later_spend.rank()
    baseline = recency_band_baseline(medium_folder, "later_spend", pdf.recency)
    assert ranks.corr(pdf.predicted_spend.rank()) >= ranks.corr(baseline.rank()) - 0.05
    assert 1 / 1.5 <= pdf.predicted_spend.sum() / pdf.later_spend.sum() <= 1.5


def test_spend_model_stays_near_baseline_with_outliers(spark, folder):
    pdf = prediction.spend_model(spark, folder).toPandas()
    ranks = pdf.later_spend.rank()
    baseline = recency_band_baseline(folder, "later_spend", pdf.recency)
    assert ranks.corr(pdf.predicted_spend.rank()) >= ranks.corr(baseline.rank()) - 0.2
    assert 1 / 1.5 <= pdf.predicted_spend.sum() / baseline.sum() <= 1.5


@pytest.mark.parametrize("later_spend", [7e7, 7e9])
def test_spend_model_is_robust_to_dominant_account(spark, later_spend):
    rows = [
        (f"C{i}", i % 400, 1 + i % 9, 20.0 + i % 70, i % 400 < 90, 9.0 * (i % 400 < 90))
        for i in range(2_000)
    ]
    customers = spark.createDataFrame(
        [*rows, ("walk-in", 0, 9_000_000, 5e8, True, later_spend)], CUSTOMER_SCHEMA
    )
    predictions = (
        predict_spend(TrainTestPeriods(customers, customers))
        .toPandas()
        .set_index("customer_id")
    )
    assert predictions.predicted_spend["walk-in"] == pytest.approx(
        later_spend, rel=0.05
    )
    other_customers = predictions.drop("walk-in")
    assert other_customers.predicted_spend.sum() == pytest.approx(
        other_customers.later_spend.sum(), rel=0.25
    )
    assert (
        area_under_roc(other_customers.later_spend > 0, other_customers.predicted_spend)
        > 0.95
    )


def test_rows_after_cutoff_do_not_leak_into_predictions(odd_ledger):
    def predict(purchases):
        predictions = predict_repurchase(split_periods(purchases, QUARTER_AGO))
        return dict(predictions.select("customer_id", "probability").collect())

    assert predict(odd_ledger) == pytest.approx(
        predict(odd_ledger.where(purchased_by(QUARTER_AGO))), abs=1e-9
    )


def test_models_fall_back_to_mean_with_uninformative_training_data(spark):
    customers = spark.createDataFrame(
        [("a", 1, 1, None, True, 4.0), ("b", 1, 1, None, False, 0.0)], CUSTOMER_SCHEMA
    )
    assert [
        row.probability
        for row in predict_repurchase(TrainTestPeriods(customers, customers)).collect()
    ] == [0.5, 0.5]
    assert [
        row.predicted_spend
        for row in predict_spend(TrainTestPeriods(customers, customers)).collect()
    ] == [2.0, 2.0]
    assert [
        row.predicted_spend
        for row in predict_spend(
            TrainTestPeriods(customers.limit(0), customers)
        ).collect()
    ] == [0, 0]


def test_label_model_is_comparable_to_nearest_centroid_baseline(spark, folder):
    result = prediction.segment_label_model(spark, folder)
    label_expr = f"[name FOR name IN {list(RULE_LABELS)} IF regexp_full_match({trim_whitespace('segment')}, name, 'i')][1]"
    metric_exprs = ", ".join(
        f"{number(metric)} AS {metric}" for metric in METRIC_COLUMNS
    )
    parsed_sql = (
        f"SELECT customer_id, {metric_exprs}, {label_expr} AS label FROM segment_rows"
    )
    expected_sql = (
        f"FROM ({parsed_sql}) WHERE recency + frequency + monetary IS NOT NULL"
    )
    assert_matches_sql(result.drop("predicted"), folder, expected_sql)

    pdf = result.toPandas()
    assert pdf.predicted.isin(RULE_LABELS).all()
    labelled = pdf.dropna(subset="label")
    features = np.log1p(labelled[list(METRIC_COLUMNS)].clip(lower=0))
    centroids = features.groupby(labelled.label).mean()
    baseline = centroids.index[
        np.linalg.norm(
            features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
        ).argmin(axis=1)
    ]
    is_correct = labelled.predicted == labelled.label
    assert is_correct.mean() >= (baseline == labelled.label).mean() - 0.1
    accuracy_by_label = {
        row.label: row.accuracy for row in compute_label_accuracy(result).collect()
    }
    assert accuracy_by_label == pytest.approx(
        {None: is_correct.mean(), **is_correct.groupby(labelled.label).mean()}
    )


def test_duplicate_rows_do_not_leak_labels(spark):
    unique_rows = [(f"C{i}", "Lost", str(i), "1", "1") for i in range(100)]
    duplicates = [
        ("X", "Champions", recency, "900", "90000")
        for recency in ("0", " 0.0", "-0") * 10
    ]
    predictions = predict_labels(
        spark.createDataFrame(unique_rows + duplicates, SEGMENT_LIST_SCHEMA)
    )
    assert predictions.select("predicted").distinct().collect() == [("Lost",)]


def test_predict_labels_handles_unlabelled_input(spark):
    assert (
        predict_labels(
            spark.createDataFrame([("a", "?", "1", "1", "1")], SEGMENT_LIST_SCHEMA)
        )
        .first()
        .predicted
        == "Potential"
    )
