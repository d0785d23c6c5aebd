"""Exact top-k inner-product search with MaxScore (Turtle and Flood, 1995).

Each dimension is treated as a term whose posting list holds that component of every vector in a shard.
Each (query block, shard) pair is searched in one task, and the per-shard results are merged.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.support.scratch import materialize

_INITIAL_RANGE_SIZE = 256
_RANGE_GROWTH_FACTOR = 8
_TERMS_PER_PROBE = 8


def top_k_search(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    scale: int = 256,
    shard_components: int = 500_000,
    block_components: int = 500_000,
) -> DataFrame:
    """Return the top `k` vectors for each query as query_id, rank (1-based), vec_id and score.

    Both inputs need the columns vec_id and embedding; other columns are ignored. Each component x is
    quantized to floor(scale * x), and the score is the exact integer inner product. Ties are broken by the
    smaller id, and a query never matches a vector with the same id.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are deduplicated
    by id, keeping the lexicographically greatest quantized vector. Shorter vectors are zero-padded.
    Raises ValueError if the components are large enough for a score to overflow 64 bits.

    Each task holds about `shard_components` vector components and `block_components` query components.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, query_count, query_dim, query_max_abs = _quantize(queries, scale)
    vectors, vector_count, vector_dim, vector_max_abs = _quantize(vectors, scale)
    dim = max(query_dim, vector_dim, 1)
    if max(query_max_abs, 1) * max(vector_max_abs, 1) * dim >= 2**62:
        raise ValueError("the scores would not fit into 64 bits; lower the scale")
    num_shards = 1 + vector_count * dim // shard_components
    num_blocks = 1 + query_count * dim // block_components

    def replicate_and_group(
        df: DataFrame,
        hash_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ):
        replicated = df.withColumn(
            hash_col, F.pmod(F.xxhash64("vec_id"), F.lit(num_buckets))
        ).withColumn(
            replica_col,
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_replicas - 1))),
        )
        return replicated.repartition(
            min(2 * num_shards * num_blocks, 100_000), "shard", "block"
        ).groupBy("shard", "block")

    cogrouped = replicate_and_group(
        queries, "block", num_blocks, "shard", num_shards
    ).cogroup(replicate_and_group(vectors, "shard", num_shards, "block", num_blocks))
    schema = "query_id long, vec_id long, score long"
    candidates = cogrouped.applyInArrow(
        lambda query_block, shard: _search_shard(query_block, shard, dim, k), schema
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class PostingLists:
    """Inverted index of one shard: per-term posting lists in id order, plus the bounds that MaxScore needs."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids)
        self.ids = ids[order]
        self.postings = np.ascontiguousarray(vectors[order].T)
        self.lowest = vectors.min(axis=0)
        self.highest = vectors.max(axis=0)
        self.longest = np.linalg.norm(vectors.astype(float), axis=1).max()
        self.postings_read = 0

    def search(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top `k` vectors in descending score order.

        Terms are sorted by their maximum score contribution. The lowest are non-essential as long as their
        combined upper bound does not exceed the current k-th score. Vectors are scanned in ascending id
        order, so a later vector must strictly exceed that score to enter the top k.
        """
        max_scores = np.maximum(query * self.lowest, query * self.highest)
        terms = np.flatnonzero(query)
        terms = terms[np.argsort(max_scores[terms])]
        weights = query[terms]
        norm_bounds = (
            np.sqrt(np.cumsum(weights.astype(float) ** 2)) * self.longest * (1 + 1e-9)
        )
        upper_bounds = np.append(
            0,
            np.minimum(
                np.cumsum(np.maximum(max_scores[terms], 0)),
                norm_bounds.astype(np.int64) + 1,
            ),
        )
        top_rows, top_scores = np.zeros((2, 0), np.int64)
        for start, end in _growing_ranges(len(self.ids)):
            threshold = top_scores[-1] if len(top_rows) == k else np.iinfo(np.int64).min
            num_nonessential = max(
                int(np.searchsorted(upper_bounds, threshold, "right")) - 1, 0
            )
            essential = self.postings[terms[num_nonessential:], start:end]
            self.postings_read += essential.size
            rows = np.flatnonzero(self.ids[start:end] != query_id)
            rows, scores = (
                rows + start,
                np.einsum("t,tv->v", weights[num_nonessential:], essential)[rows],
            )
            while True:
                competitive = scores + upper_bounds[num_nonessential] > threshold
                rows = rows[competitive]
                scores = scores[competitive]
                if not num_nonessential or not len(rows):
                    break
                probe = slice(
                    max(num_nonessential - _TERMS_PER_PROBE, 0), num_nonessential
                )
                probed = self.postings[terms[probe, None], rows]
                self.postings_read += probed.size
                scores = scores + weights[probe] @ probed
                num_nonessential = probe.start
            rows = np.append(top_rows, rows)
            scores = np.append(top_scores, scores)
            order = np.argsort(-scores, kind="stable")[:k]
            top_rows, top_scores = rows[order], scores[order]
        return self.ids[top_rows], top_scores


def _growing_ranges(count: int) -> Iterator[tuple[int, int]]:
    """Yield geometrically growing (start, end) ranges, starting small while the threshold still rises quickly."""
    start, end = 0, _INITIAL_RANGE_SIZE
    while start < count:
        yield start, min(end, count)
        start, end = end, end * _RANGE_GROWTH_FACTOR


def _quantize(df: DataFrame, scale: int) -> tuple[DataFrame, int, int, float]:
    """Return the valid rows as materialized integer vectors, with their count, max dimension and max absolute value."""

    def is_finite(component: Column) -> Column:
        return F.coalesce(F.abs(component) < float("inf"), F.lit(False))

    vector = F.col("embedding").cast("array<double>")
    quantized = materialize(
        df.filter(F.col("vec_id").isNotNull() & F.forall(vector, is_finite))
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(
            F.max(
                F.transform(vector, lambda component: F.floor(component * scale))
            ).alias("vector")
        )
    )
    max_abs = F.greatest(
        F.array_max("vector").cast("double"), -F.array_min("vector").cast("double")
    )
    stats = quantized.agg(F.count("*"), F.max(F.size("vector")), F.max(max_abs)).first()
    return quantized, *[stat or 0 for stat in stats]


def _to_matrix(table: pa.Table, dim: int) -> np.ndarray:
    vectors = table["vector"].combine_chunks()
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _search_shard(queries: pa.Table, vectors: pa.Table, dim: int, k: int) -> pa.Table:
    results = [np.zeros((3, 0), np.int64)]
    if len(vectors):
        index = PostingLists(vectors["vec_id"].to_numpy(), _to_matrix(vectors, dim))
        for query_id, query in zip(
            queries["vec_id"].to_numpy(), _to_matrix(queries, dim)
        ):
            ids, scores = index.search(query_id, query, k)
            results.append(np.array([np.full(len(ids), query_id), ids, scores]))
    return pa.table(
        list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "score"]
    )
