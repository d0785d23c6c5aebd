"""Predictions from recency, frequency and spend. Each query logs its model's metrics on held-out data."""

import logging

from pyspark.sql import DataFrame, SparkSession

from patronage.prediction.buying import predict_repurchase, predict_spend, split_periods
from patronage.prediction.evaluation import (
    evaluate_amounts,
    compute_label_accuracy,
    evaluate_probabilities,
)
from patronage.prediction.labels import predict_labels
from patronage.queries import retailer
from patronage.support.small import log_table

log = logging.getLogger(__name__)


def repurchase_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each customer's repurchase probability for the last 90 days from prior data, alongside actuals."""
    predictions = predict_repurchase(
        split_periods(retailer.ledger(spark, sf_dir), retailer.QUARTER_AGO)
    )
    eval_metrics = evaluate_probabilities(predictions, "repurchased", "probability")
    log_table(log, "Repurchase model on the test period", eval_metrics)
    return predictions


def spend_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each customer's spend for the last 90 days from prior data, alongside actuals."""
    predictions = predict_spend(
        split_periods(retailer.ledger(spark, sf_dir), retailer.QUARTER_AGO)
    )
    log_table(
        log,
        "Spend model on the test period",
        evaluate_amounts(predictions, "later_spend", "predicted_spend"),
    )
    return predictions


def segment_label_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the manual label of each segment list row, to impute missing labels and flag suspect ones."""
    predictions = predict_labels(retailer.read_segment_list(spark, sf_dir))
    log_table(log, "Held-out accuracy per label", compute_label_accuracy(predictions))
    return predictions
