"""Score customers by quantile binning. Equal values always share a score, so bins can differ in size."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.operators.ranking import get_values_at_positions
from patronage.operators.tiles import validate_tile_count
from patronage.schema import METRIC_COLUMNS, SCORE_COLUMNS
from patronage.support.scratch import materialize


@dataclass(frozen=True)
class ScoreEdges:
    """The `tiles + 1` bin edges for each metric, from minimum to maximum; empty if there are no customers.

    `customers_up_to` counts the customers at or below each edge. It is empty for approximate edges.
    """

    tiles: int
    edges: Mapping[str, Sequence[float]]
    customers_up_to: Mapping[str, Sequence[int]]

    def score(self, metrics: DataFrame) -> DataFrame:
        """Add the RFM scores. A value on an edge falls in the lower bin; scores are null if there are no edges."""
        return metrics.withColumns(
            {
                score: self._score(metric)
                for metric, score in zip(METRIC_COLUMNS, SCORE_COLUMNS)
            }
        )

    def require_distinct(self) -> None:
        """Raise `ValueError` if ties produce duplicate edges for a metric, resulting in a zero-width bin."""
        tied_metrics = [
            metric
            for metric in METRIC_COLUMNS
            if any(low == high for low, high in pairwise(self.edges[metric]))
        ]
        if tied_metrics:
            raise ValueError(
                f"equal quantile edges for {' and '.join(tied_metrics)}: use fewer than {self.tiles} tiles, or tile scores"
            )

    def customers_per_score(self, metric: str) -> list[int]:
        """Return customer counts in ascending score order for the data the edges were computed from."""
        bin_counts = [
            high - low for low, high in pairwise([0, *self.customers_up_to[metric][1:]])
        ]
        return bin_counts[::-1] if metric == "recency" else bin_counts

    def _score(self, metric: str) -> Column:
        if not self.edges[metric]:
            return F.lit(None).cast("int")
        bin_index = sum(
            (F.col(metric) > edge).cast("int") for edge in self.edges[metric][1:-1]
        )
        return self.tiles - bin_index if metric == "recency" else bin_index + 1


def quantile_scores(
    metrics: DataFrame, tiles: int = 5, allow_equal_edges: bool = False
) -> DataFrame:
    """Add the RFM scores using exact quantiles of `metrics`. A null metric gets a null score."""
    metrics = materialize(metrics)
    edges = compute_exact_edges(metrics, tiles)
    if not allow_equal_edges:
        edges.require_distinct()
    return edges.score(metrics)


def approx_quantile_scores(
    metrics: DataFrame, tiles: int = 5, rank_error: float = 0.0002
) -> DataFrame:
    """Add the RFM scores using approximate quantile edges, each within `rank_error` of its true rank.

    Edges are computed in a single pass by tree aggregation of sketches. Duplicate edges are allowed.
    """
    validate_tile_count(tiles)
    metrics = materialize(metrics)
    probabilities = [edge_no / tiles for edge_no in range(tiles + 1)]
    edges = dict(
        zip(
            METRIC_COLUMNS,
            metrics.approxQuantile(list(METRIC_COLUMNS), probabilities, rank_error),
        )
    )
    return ScoreEdges(tiles, edges, dict.fromkeys(METRIC_COLUMNS, ())).score(metrics)


def compute_exact_edges(metrics: DataFrame, tiles: int = 5) -> ScoreEdges:
    """Compute exact bin edges from customer metrics. The input is scanned twice, so it should be cheap to read."""
    validate_tile_count(tiles)
    edge_rows = compute_exact_quantiles(
        unpivot_metrics(metrics), [tiles], by=["metric"]
    ).collect()
    edge_rows.sort(key=lambda row: row.edge_no)

    def group_by_metric(column: str) -> dict[str, list]:
        return {
            metric: [row[column] for row in edge_rows if row.metric == metric]
            for metric in METRIC_COLUMNS
        }

    return ScoreEdges(
        tiles, group_by_metric("edge"), group_by_metric("customers_up_to")
    )


def quantile_edges(metrics: DataFrame, tile_counts: Sequence[int]) -> DataFrame:
    """Return the exact edges for each metric and tile count, with `repeated` flagging duplicates caused by ties."""
    edges = compute_exact_quantiles(
        unpivot_metrics(materialize(metrics.select(*METRIC_COLUMNS))),
        tile_counts,
        by=["metric"],
    )
    previous_edge = F.lag("edge").over(
        Window.partitionBy("metric", "tiles").orderBy("edge_no")
    )
    is_duplicate = F.col("edge").eqNullSafe(previous_edge).alias("repeated")
    return edges.select(
        "metric", "tiles", "edge_no", "edge", is_duplicate, "customers_up_to"
    )


def unpivot_metrics(customers: DataFrame, **extra_columns: Sequence[str]) -> DataFrame:
    """Unpivot to three (`metric`, `value`) rows per customer. Each `extra_columns` entry lists one column per metric."""
    entries = [
        F.struct(
            F.lit(metric).alias("metric"),
            F.col(metric).cast("double").alias("value"),
            *[
                F.col(columns[index]).alias(name)
                for name, columns in extra_columns.items()
            ],
        )
        for index, metric in enumerate(METRIC_COLUMNS)
    ]
    return customers.select(F.inline(F.array(*entries)))


def compute_exact_quantiles(
    df: DataFrame, tile_counts: Sequence[int], by: Sequence[str]
) -> DataFrame:
    """Compute exact quantiles of the non-null `value`s in each group, at any cardinality.

    Edge j of t is interpolated between the two values adjacent to position (n - 1) * j / t. The result has the
    grouping columns, `tiles`, `edge_no`, `edge` and `customers_up_to`. This avoids Spark's `percentile`,
    which collects all distinct values of a group in a single task.
    """
    positions = F.expr(f"""
        flatten(transform(array({", ".join(f"{tiles:d}" for tiles in tile_counts)}), tiles ->
            flatten(transform(sequence(0, tiles), edge_no ->
                transform(array(0, tiles - 1), lift -> named_struct(
                    'position', ((rank_total - 1) * edge_no + lift) div tiles,
                    'part', (rank_total - 1) * edge_no % tiles,
                    'tiles', tiles,
                    'edge_no', edge_no))))))""")
    adjacent_values = get_values_at_positions(
        df.filter(F.col("value").isNotNull()), positions, by
    )
    bounds = adjacent_values.groupBy(*by, "tiles", "edge_no", "part").agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.min("rank").alias("customers_up_to"),
    )
    return bounds.select(
        *by, "tiles", "edge_no", _interpolate().alias("edge"), "customers_up_to"
    )


def _interpolate() -> Column:
    """Interpolate linearly from `low` to `high` by `part / tiles`, using decimals so an edge can equal an amount exactly."""

    def interpolate_as(value_type: str, count_type: str) -> Column:
        low = F.col("low").try_cast(value_type)
        high = F.col("high").try_cast(value_type)
        return (
            low
            + (high - low)
            * F.col("part").cast(count_type)
            / F.col("tiles").cast(count_type)
        ).cast("double")

    interpolated = F.coalesce(
        interpolate_as("decimal(28, 10)", "decimal(7, 0)"),
        interpolate_as("double", "double"),
    )
    return F.when(F.col("low") == F.col("high"), F.col("low")).otherwise(interpolated)
