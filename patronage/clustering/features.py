"""Standardised features for clustering."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.money import deterministic_sum
from patronage.schema import FEATURE_COLUMNS, METRIC_COLUMNS, SCORE_COLUMNS


@dataclass(frozen=True)
class Scaling:
    """Means and population standard deviations of three input columns. A constant column has deviation 0."""

    means: Sequence[float]
    deviations: Sequence[float]

    @classmethod
    def fit(
        cls, customers: DataFrame, input_cols: Sequence[str] = SCORE_COLUMNS
    ) -> "Scaling":
        """Compute the column statistics in a single pass. The result is independent of partitioning."""
        moments = [
            F.struct(
                F.count(value).alias("count"),
                deterministic_sum(value).alias("total"),
                deterministic_sum(value * value).alias("squares"),
                (F.min(value) < F.max(value)).alias("varies"),
            )
            for value in (F.col(name).cast("double") for name in input_cols)
        ]
        means, deviations = [], []
        for count, total, sum_squares, has_variance in customers.agg(*moments).first():
            mean = Fraction(total) / count if count else Fraction(0)
            means.append(float(mean))
            deviations.append(
                math.sqrt(max(Fraction(sum_squares) / count - mean**2, 0))
                if has_variance
                else 0.0
            )
        return cls(means, deviations)

    def apply(
        self, customers: DataFrame, input_cols: Sequence[str] = SCORE_COLUMNS
    ) -> DataFrame:
        """Add the z-score columns `r_z`, `f_z` and `m_z`."""
        z_scores = [
            (F.col(name) - mean) / deviation if deviation else F.lit(0.0)
            for name, mean, deviation in zip(input_cols, self.means, self.deviations)
        ]
        return customers.withColumns(dict(zip(FEATURE_COLUMNS, z_scores)))


def standardize_scores(scores: DataFrame) -> DataFrame:
    """Add the three scores as features, scaled to mean 0 and population standard deviation 1 over the input."""
    return Scaling.fit(scores).apply(scores)


def standardize_metrics(metrics: DataFrame) -> DataFrame:
    """Add standardised features from the log-transformed RFM metrics, negating recency so that higher is better."""
    recency, frequency, monetary = map(log_scale, METRIC_COLUMNS)
    log_metrics = metrics.withColumns(
        dict(zip(FEATURE_COLUMNS, (-recency, frequency, monetary)))
    )
    return Scaling.fit(log_metrics, FEATURE_COLUMNS).apply(log_metrics, FEATURE_COLUMNS)


def standardize_points(points: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add features to weighted score points, standardised within each group of `group_cols`."""
    window = Window.partitionBy(*group_cols)
    weight = F.col("weight").cast("decimal(20, 0)")

    def standardize(score: Column) -> Column:
        count, total, sum_squares = (
            F.sum(term).over(window)
            for term in (weight, weight * score, weight * score * score)
        )
        denominator = F.sqrt(count * sum_squares - total * total)
        return F.when(
            denominator > 0, (count * score - total).cast("double") / denominator
        ).otherwise(0.0)

    return points.withColumns(
        {
            feature: standardize(F.col(score))
            for feature, score in zip(FEATURE_COLUMNS, SCORE_COLUMNS)
        }
    )


def log_scale(metric: str) -> Column:
    """Apply ln(1 + x) to compress a metric's long tail. Negative and null values are treated as 0."""
    return F.log1p(F.greatest(F.col(metric).cast("double"), F.lit(0.0)))
