"""Connected components of a graph, computed by iterative contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.support.joins import lookup
from patronage.support.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node of a two-column edge table.

    The root is the smallest node in its component. Each iteration attaches every node to its smallest
    neighbour, if that neighbour is smaller, and contracts each resulting tree to its root. Every two
    iterations at least halve the number of nodes that still have edges. Neighbours are reduced by partial
    aggregation and high-degree nodes are salted, so no task processes a whole component. Intermediate
    results are materialized in the shared scratch directory.
    """
    edges = _normalize_edges(edges.toDF("node", "root"))
    roots = edges.limit(0)
    while not edges.isEmpty():
        parents = _compress_paths(
            edges.groupBy("node").agg(F.min("root").alias("root"))
        )
        roots = materialize(
            _replace_with_parents(roots, "root", parents)
            .drop("moved")
            .unionByName(parents)
        )
        edges = _normalize_edges(
            _replace_with_parents(
                _replace_with_parents(edges, "node", parents), "root", parents
            )
        )
    return roots


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Orient each edge from the larger node to the smaller, dropping self-loops and duplicates."""
    oriented = edges.select(
        F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")
    )
    return materialize(oriented.filter(F.col("node") != F.col("root")).distinct())


def _replace_with_parents(
    edges: DataFrame, column: str, parents: DataFrame
) -> DataFrame:
    """Replace each node in `column` with its parent, if it has one, and flag those rows as `moved`."""
    keyed = edges.select(
        F.struct("node", "root").alias("edge"), F.col(column).alias("node")
    )
    joined = lookup(keyed, parents, ["node"], "left")
    endpoints = [
        F.coalesce("root", "node").alias(c) if c == column else f"edge.{c}"
        for c in ("node", "root")
    ]
    return joined.select(*endpoints, F.col("root").isNotNull().alias("moved"))


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Point each node of a forest at its root by pointer jumping. Each pass halves the depth."""
    while True:
        parents = materialize(parents)
        grandparents = _replace_with_parents(parents, "root", parents)
        if grandparents.filter("moved").isEmpty():
            return parents
        parents = grandparents.drop("moved")
