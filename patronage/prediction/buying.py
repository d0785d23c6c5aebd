"""Predict each customer's repurchase probability and future spend.

Models are trained at one cutoff date and tested one horizon later, so no data from after the
prediction date leaks into training. MLlib fits the models, and their coefficients are applied as
plain column expressions.
"""

import math
from collections.abc import Sequence
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from patronage.clustering.features import log_scale
from patronage.functions.money import money_sum, safe_divide, total_to_double
from patronage.operators.views import compute_metrics_and_outcomes
from patronage.schema import METRIC_COLUMNS

# Recency thresholds in days at which purchase behaviour tends to change: a month, a quarter and half a year.
RECENCY_THRESHOLDS = (30, 90, 180)
DORMANT_AFTER_DAYS = RECENCY_THRESHOLDS[-1]
# Spend above this multiple of the mean marks a key account: an outlier such as a shared account for walk-in sales.
KEY_ACCOUNT_SIZE = 100
# Maximum factor between the predicted total and what customers of the same recency spent in the training period.
MAX_TOTAL_DRIFT = 1.25
# Ridge penalty strength as a number of customers: it stabilises small datasets and barely affects large ones.
_PRIOR_CUSTOMERS = 2
_MIN_CUSTOMER_SIZE = 0.25


class TrainTestPeriods(NamedTuple):
    """Identified customers at two cutoffs, with their metrics and the outcomes `repurchased` and `later_spend`."""

    learning: DataFrame
    testing: DataFrame


def split_periods(
    purchases: DataFrame, cutoff: date, horizon_days: int = 90
) -> TrainTestPeriods:
    """Build the test period at `cutoff` and the training period one horizon earlier, in one ledger scan."""
    identified = purchases.filter(F.col("customer_id").isNotNull())
    periods = compute_metrics_and_outcomes(
        identified, [cutoff - timedelta(days=horizon_days), cutoff], horizon_days
    )
    later_spend = F.greatest(total_to_double(F.col("later_amount"), 2), F.lit(0.0))
    return TrainTestPeriods(
        *[customers.withColumn("later_spend", later_spend) for customers in periods]
    )


def predict_repurchase(periods: TrainTestPeriods) -> DataFrame:
    """Return the test period with each customer's repurchase `probability` from logistic regression."""
    examples = periods.learning.withColumns(
        {"label": F.col("repurchased").cast("double"), "size": F.lit(1.0)}
    )
    features = [*map(log_scale, METRIC_COLUMNS), *_recency_indicators()]
    log_odds, mean = _fit_linear_model(LogisticRegression(tol=1e-4), examples, features)
    probability = F.lit(mean) if log_odds is None else 1 / (1 + F.exp(-log_odds))
    return periods.testing.select(
        "customer_id", *METRIC_COLUMNS, "repurchased", probability.alias("probability")
    )


def predict_spend(periods: TrainTestPeriods) -> DataFrame:
    """Return the test period with each customer's `predicted_spend`.

    For regular customers, the prediction is `size` times a spend rate. The rate is fitted by least squares
    weighted by size, which has a closed form and preserves the training total. Key accounts are excluded so
    their volatility cannot skew the fit; their training-period spend is allocated pro rata instead.
    Finally, all predictions are rescaled uniformly if outliers have pushed the total beyond `MAX_TOTAL_DRIFT`.
    """
    train_df = _with_customer_size(periods.learning, KEY_ACCOUNT_SIZE)
    is_key_account = F.col("key_share").isNotNull()
    examples = train_df.filter(~is_key_account).withColumn(
        "label", F.col("later_spend") / F.col("size")
    )
    inverse_size = 1 / F.col("size")
    features = [
        inverse_size,
        *_recency_indicators(),
        *[indicator * inverse_size for indicator in _recency_indicators()[:-1]],
    ]
    rate, mean = _fit_linear_model(
        LinearRegression(solver="normal", weightCol="size"), examples, features
    )
    regular_spend = F.col("size") * F.greatest(
        F.lit(mean) if rate is None else rate, F.lit(0.0)
    )

    key_account_spend = (
        train_df.filter(is_key_account)
        .agg(money_sum("later_spend", empty=None))
        .first()[0]
    )
    test_df = _with_customer_size(
        periods.testing, math.inf if key_account_spend is None else KEY_ACCOUNT_SIZE
    )
    spend = F.when(
        is_key_account, F.col("key_share") * F.lit(key_account_spend)
    ).otherwise(regular_spend)
    predictions = test_df.select(
        "customer_id", *METRIC_COLUMNS, "later_spend", spend.alias("predicted_spend")
    )
    return _calibrate_predictions(predictions, periods.learning)


def _calibrate_predictions(predictions: DataFrame, train_df: DataFrame) -> DataFrame:
    """Rescale predictions to within `MAX_TOTAL_DRIFT` of the total implied by mean training spend per recency band."""

    def aggregate_by_band(customers: DataFrame, amount_col: str) -> list[Row]:
        bands = customers.groupBy(sum(_recency_indicators()).alias("band"))
        return bands.agg(
            F.count("*").alias("customers"), money_sum(amount_col).alias("total")
        ).collect()

    train_bands = aggregate_by_band(train_df, "later_spend")
    test_bands = aggregate_by_band(predictions, "predicted_spend")
    if not train_bands or not test_bands:
        return predictions
    band_means = {row.band: row.total / row.customers for row in train_bands}
    overall_mean = sum(row.total for row in train_bands) / sum(
        row.customers for row in train_bands
    )
    expected_total = math.fsum(
        row.customers * band_means.get(row.band, overall_mean) for row in test_bands
    )
    if not (total := math.fsum(row.total for row in test_bands)):
        return predictions.withColumn(
            "predicted_spend",
            F.lit(expected_total / sum(row.customers for row in test_bands)),
        )
    clipped_total = min(
        max(total, expected_total / MAX_TOTAL_DRIFT), expected_total * MAX_TOTAL_DRIFT
    )
    return predictions.withColumn(
        "predicted_spend", F.col("predicted_spend") * (clipped_total / total)
    )


def _recency_indicators() -> list[Column]:
    return [(F.col("recency") > days).cast("double") for days in RECENCY_THRESHOLDS]


def _with_customer_size(customers: DataFrame, key_account_size: float) -> DataFrame:
    """Add `size` and `key_share`, a key account's share of all key accounts' past spend (null for others).

    Size is past spend normalised by the mean of the period's regular customers, so it does not drift up as the
    ledger grows. Dormant customers get a constant size, as their past spend is a poor predictor of future spend.
    """
    customers = customers.withColumn("past", F.greatest("monetary", F.lit(0.0)))
    mean_spend = safe_divide(money_sum("past"), F.count("*")).alias("mean")
    is_dormant = F.col("recency") > DORMANT_AFTER_DAYS
    is_key_account = ~is_dormant & (
        F.col("past")
        > key_account_size * (customers.agg(mean_spend).first().mean or 1.0)
    )
    group_stats = (
        customers.groupBy(is_key_account.alias("is_key"))
        .agg(mean_spend, money_sum("past").alias("total"))
        .collect()
    )
    regular_mean = sum(row.mean for row in group_stats if not row.is_key) or 1.0
    key_account_total = sum(row.total for row in group_stats if row.is_key) or 1.0
    size = F.when(is_dormant, 1.0).otherwise(
        F.col("past") / regular_mean + _MIN_CUSTOMER_SIZE
    )
    return customers.withColumns(
        {
            "size": size,
            "key_share": F.when(is_key_account, F.col("past") / key_account_total),
        }
    )


def _fit_linear_model(
    estimator: Estimator, examples: DataFrame, candidates: Sequence[Column]
) -> tuple[Column | None, float]:
    """Fit a linear model of `label` and return its column expression and the `size`-weighted mean label.

    The expression is None if the label or all features are constant. Constant features are dropped, and
    the rest are clipped to their training range so that outliers cannot produce extreme predictions.
    """
    range_exprs = [
        F.array(F.min(value), F.max(value)) for value in (F.col("label"), *candidates)
    ]
    mean_label = safe_divide(F.sum(F.col("label") * F.col("size")), F.sum("size"))
    count, mean, (min_label, max_label), *ranges = examples.agg(
        F.count("*"), mean_label, *range_exprs
    ).first()
    non_constant = [
        (value, low, high)
        for value, (low, high) in zip(candidates, ranges)
        if low != high
    ]
    if min_label == max_label or not non_constant:
        return None, mean or 0.0
    features = [
        F.least(F.greatest(value, F.lit(low)), F.lit(high))
        for value, low, high in non_constant
    ]
    vectors = examples.select(
        "label", "size", array_to_vector(F.array(*features)).alias("features")
    )
    model = estimator.fit(vectors, {estimator.regParam: _PRIOR_CUSTOMERS / count})
    terms = [
        value * float(weight) for value, weight in zip(features, model.coefficients)
    ]
    return sum(terms, F.lit(model.intercept)), mean
