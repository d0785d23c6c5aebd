"""Aggregation of customers into weighted points."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.schema import FEATURE_COLUMNS
from patronage.support.scratch import materialize


class WeightedPoints(NamedTuple):
    """A materialized table of distinct feature vectors, each with its customer count as `weight`."""

    points: DataFrame
    point_count: int


def aggregate_points(
    customers: DataFrame, group_cols: Sequence[str] = ()
) -> WeightedPoints:
    """Count customers by `group_cols` and standardised features. The aggregation is lossless for clustering."""
    points = materialize(
        customers.groupBy(*group_cols, *FEATURE_COLUMNS).agg(
            F.count("*").alias("weight")
        )
    )
    return WeightedPoints(points, points.count())


def require_points(weighted_points: WeightedPoints, k: int) -> None:
    """Raise ValueError if there are too few distinct points to form `k` clusters."""
    if weighted_points.point_count < k:
        raise ValueError(
            f"{k} clusters need at least {k} distinct points, but there are {weighted_points.point_count}"
        )
