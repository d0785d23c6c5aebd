"""Predict manually assigned segment labels from the metrics with cross-fitted linear discriminant analysis.

The model needs only counts, sums and sums of products per label. A single aggregation therefore fits
the models for all folds, whereas an iterative algorithm would scan the data many times per fold.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.clustering.features import log_scale
from patronage.functions.text import equals_ignoring_case
from patronage.operators.reports import clean_labels, parse_metrics
from patronage.operators.rules import FALLBACK_SEGMENT, RULE_LABELS
from patronage.schema import METRIC_COLUMNS
from patronage.support.scratch import materialize

_RIDGE_PENALTY = 1e-6
_NUM_COEFFICIENTS = 1 + len(METRIC_COLUMNS)


def predict_labels(segments: DataFrame, num_folds: int = 10) -> DataFrame:
    """Return the standard `label`, if any, and the `predicted` label for each row with three parseable metrics.

    Each row is predicted by a model trained on the other folds. Folds are assigned by hashing the
    metrics, so duplicate rows share a fold and cannot leak their label.
    """
    label = F.coalesce(
        *[
            F.when(equals_ignoring_case(F.col("segment"), name), name)
            for name in RULE_LABELS
        ]
    )
    parsed = parse_metrics(clean_labels(segments)).select(
        "customer_id", *METRIC_COLUMNS, label.alias("label")
    )
    valid_df = materialize(parsed).dropna(subset=list(METRIC_COLUMNS))
    fold = F.pmod(F.xxhash64(*METRIC_COLUMNS), num_folds).cast("int")
    features_df = valid_df.withColumns(
        {"fold": fold, "terms": F.array(F.lit(1.0), *map(log_scale, METRIC_COLUMNS))}
    )
    terms = [F.col("terms")[i] for i in range(_NUM_COEFFICIENTS)]

    moments = np.zeros(
        (num_folds, len(RULE_LABELS), _NUM_COEFFICIENTS, _NUM_COEFFICIENTS)
    )
    products = F.array(*[F.sum(first * second) for first in terms for second in terms])
    for fold_id, name, sums in (
        features_df.dropna(subset="label")
        .groupBy("fold", "label")
        .agg(products)
        .collect()
    ):
        moments[fold_id, RULE_LABELS.index(name)] = np.reshape(
            sums, (_NUM_COEFFICIENTS, _NUM_COEFFICIENTS)
        )
    weights = np.array(
        [
            _fit_linear_discriminants(np.delete(moments, held_out, axis=0).sum(axis=0))
            for held_out in range(num_folds)
        ]
    )

    with_weights = features_df.withColumn(
        "weights", F.array(*[F.lit(model.ravel()) for model in weights])[F.col("fold")]
    )
    scores = [
        F.struct(
            sum(
                F.col("weights")[label_idx * _NUM_COEFFICIENTS + i] * term
                for i, term in enumerate(terms)
            ).alias("score"),
            F.lit(name).alias("label"),
        )
        for label_idx, name in enumerate(RULE_LABELS)
    ]
    return with_weights.select(
        *valid_df.columns, F.greatest(*scores)["label"].alias("predicted")
    )


def _fit_linear_discriminants(moments: Sequence[np.ndarray]) -> np.ndarray:
    """Return each label's intercept and feature weights. The top score is predicted; unseen labels rank last."""
    counts = np.array([label_moments[0, 0] for label_moments in moments])
    weights = np.zeros((len(RULE_LABELS), _NUM_COEFFICIENTS))
    if not counts.any():
        weights[RULE_LABELS.index(FALLBACK_SEGMENT), 0] = 1
        return weights
    means = {i: moments[i][0, 1:] / counts[i] for i in np.flatnonzero(counts)}
    scatter = sum(
        moments[i][1:, 1:] - counts[i] * np.outer(mean, mean)
        for i, mean in means.items()
    )
    precision = np.linalg.inv(
        scatter / counts.sum() + _RIDGE_PENALTY * np.eye(len(METRIC_COLUMNS))
    )
    weights[:, 0] = -np.inf
    for i, mean in means.items():
        weights[i] = [
            np.log(counts[i] / counts.sum()) - mean @ precision @ mean / 2,
            *(precision @ mean),
        ]
    return weights
