"""Prepare data for a 3D scatter plot of the segments."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.operators.ranking import get_top_n_per_group
from patronage.operators.reports import parse_metrics
from patronage.schema import METRIC_COLUMNS, RANKED_LABELS, REPORT_INPUT_COLUMNS
from patronage.support.scratch import materialize

_FRACTION_BITS = 53


def get_segment_points(segments: DataFrame) -> DataFrame:
    """Return a point per row whose label exactly matches one of the five cluster segments. Unparseable numbers are null."""
    return parse_metrics(segments.filter(F.col("segment").isin(*RANKED_LABELS))).select(
        *REPORT_INPUT_COLUMNS
    )


def sample_points(points: DataFrame, size: int = 500, seed: int = 42) -> DataFrame:
    """Sample up to `size` points with no missing values per segment, uniformly and without replacement.

    `weight` is the number of points each sampled point represents. Each point gets a random exponential
    arrival time and the earliest are selected. Times for n duplicates are generated in sorted order, dividing
    each interval by the number of duplicates remaining, so at most `size` of them are generated. Random
    numbers are derived from a hash of the values, so the sample is independent of partitioning.
    """
    point_counts = materialize(
        points.groupBy(*REPORT_INPUT_COLUMNS).agg(F.count("*").alias("copies"))
    ).dropna()
    candidates = point_counts.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.least("copies", F.lit(size)) - 1))
    )
    random_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), *REPORT_INPUT_COLUMNS, "copy"), 64 - _FRACTION_BITS
    )
    interval = -F.log((random_bits + 1) / 2**_FRACTION_BITS) / (
        F.col("copies") - F.col("copy")
    )
    arrivals = candidates.withColumn(
        "wait",
        F.sum(interval).over(Window.partitionBy(*REPORT_INPUT_COLUMNS).orderBy("copy")),
    )
    sampled = get_top_n_per_group(
        arrivals, ["segment"], ["wait", *METRIC_COLUMNS], size, "sample_no"
    )

    segment_size = F.sum("copies")
    weights = point_counts.groupBy("segment").agg(
        (segment_size / F.least(segment_size, F.lit(size))).alias("weight")
    )
    return sampled.join(weights, "segment").select(
        "segment", "sample_no", *METRIC_COLUMNS, "weight"
    )
