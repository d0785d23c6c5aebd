"""Equal-count tile scores, equivalent to SQL's NTILE but without a global sort.

Only the boundary (first) customer of each tile is computed. Tiles are then assigned by comparing each
customer's (metric, id) with those boundaries, which avoids a shuffle or self-join of the customer table.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.operators.ranking import get_values_at_positions
from patronage.schema import SCORE_COLUMNS
from patronage.support.joins import lookup
from patronage.support.scratch import materialize


class _RankingSpec(NamedTuple):
    """An output score column, with SQL expressions for its sort key (worst first) and its customer filter."""

    score: str
    value: str
    member: str

    def start(self, tile: int) -> tuple[str, str]:
        """Return the column names for the value and id of a tile's boundary customer."""
        return f"_{self.score}_{tile}_value", f"_{self.score}_{tile}_id"

    def tile(self, tiles: int) -> Column:
        """Return the highest tile whose lower boundary is at or below the current row."""
        cases = []
        for tile in range(tiles, 1, -1):
            value_col, id_col = self.start(tile)
            tiebreak_condition = f"{id_col} IS NULL OR customer_id >= {id_col}"
            cases.append(
                f"WHEN {self.value} > {value_col} OR {self.value} = {value_col} AND ({tiebreak_condition}) THEN {tile}"
            )
        return F.expr(f"CASE {' '.join(cases)} ELSE 1 END")


def ntile_scores(
    metrics: DataFrame, tiles: int = 5, by: Sequence[str] = ()
) -> DataFrame:
    """Add `r_score`, `f_score` and `m_score` from 1 (worst) to `tiles`, computed within each `by` group.

    Tiles are equal in size, with any remainder distributed over the lowest tiles. Null metrics rank
    worst, and ties are broken by `customer_id`, so equal values can fall in adjacent tiles.
    """
    return _with_tile_scores(metrics, _build_ranking_specs("", "true"), tiles, by)


def with_ntile_scores_per_view(
    metrics: DataFrame, views: Sequence[str], tiles: int = 5
) -> DataFrame:
    """Add `<view>_r_score` etc. to `compute_metrics_per_view` output, with boundaries based on each view's customers."""
    specs = [
        spec
        for view in views
        for spec in _build_ranking_specs(f"{view}_", f"{view}_present")
    ]
    return _with_tile_scores(metrics, specs, tiles, by=())


def validate_tile_count(tiles: int) -> None:
    """Raise ValueError if there are fewer than two tiles, the minimum needed to distinguish customers."""
    if tiles < 2:
        raise ValueError(f"scores need at least two tiles, not {tiles}")


def _build_ranking_specs(prefix: str, filter_expr: str) -> list[_RankingSpec]:
    sort_exprs = (f"-{prefix}recency", f"{prefix}frequency", f"{prefix}monetary")
    return [
        _RankingSpec(
            prefix + score,
            f"coalesce(double({sort_expr}), double('-infinity'))",
            filter_expr,
        )
        for score, sort_expr in zip(SCORE_COLUMNS, sort_exprs)
    ]


def _with_tile_scores(
    customers_df: DataFrame,
    specs: Sequence[_RankingSpec],
    tiles: int,
    by: Sequence[str],
) -> DataFrame:
    validate_tile_count(tiles)
    customers_df = materialize(customers_df)
    boundaries_df = _compute_tile_boundaries(customers_df, specs, tiles, by)
    if by:
        with_boundaries_df = lookup(customers_df, boundaries_df, by, "left")
    else:
        with_boundaries_df = customers_df.withColumns(
            {
                name: F.lit(value)
                for name, value in boundaries_df.first().asDict().items()
            }
        )
    score_exprs = {spec.score: spec.tile(tiles) for spec in specs}
    return with_boundaries_df.withColumns(score_exprs).drop(
        *boundaries_df.columns[len(by) :]
    )


def _compute_tile_boundaries(
    customers_df: DataFrame,
    specs: Sequence[_RankingSpec],
    tiles: int,
    by: Sequence[str],
) -> DataFrame:
    """Return one row per group with each spec's `start` columns for tiles 2 and up; null for an empty tile."""
    stack_args = ", ".join(
        f"{i}, {spec.value}, {spec.member}" for i, spec in enumerate(specs)
    )
    stack_expr = F.expr(
        f"stack({len(specs)}, {stack_args}) AS (ranking, value, member)"
    )
    unpivoted_df = customers_df.select(*by, "customer_id", stack_expr).filter("member")
    positions = F.expr(f"""
        transform(sequence(2, {tiles}), tile -> named_struct(
            'position', (tile - 1) * (rank_total div {tiles}) + least(tile - 1, rank_total % {tiles}),
            'tile', tile))""")
    boundaries_df = get_values_at_positions(
        unpivoted_df, positions, by=[*by, "ranking"], tiebreak="customer_id"
    )
    pivot_exprs = [
        F.expr(
            f"max({source_col}) FILTER (WHERE ranking = {i} AND tile = {tile}) AS {output_col}"
        )
        for i, spec in enumerate(specs)
        for tile in range(2, tiles + 1)
        for source_col, output_col in zip(("value", "customer_id"), spec.start(tile))
    ]
    return boundaries_df.groupBy(*by).agg(*pivot_exprs)
