"""The token-group matrix: groups of similar sets, each with the union of its members' tokens.

A set's overlap with a group's union is an upper bound on its overlap with any member, so most groups are
pruned. See Li, Yu and Koudas, "LES3: Learning-based Exact Set Similarity Search" (2021). The matrix has
two levels: families of any size, which are matched by a join on tokens, and groups of bounded size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.shingles import Similarity
from patronage.support.joins import lookup
from patronage.support.scratch import materialize

SETS_PER_GROUP = 512
TOKENS_PER_GROUP = 250_000
_COLUMNS_PER_PRODUCT = 8_192


@dataclass(frozen=True)
class TokenGroups:
    """Materialized tables of families and their groups. A group is keyed by (family, part)."""

    families: DataFrame
    groups: DataFrame
    similarity: Similarity

    @classmethod
    def build(
        cls, sets: DataFrame, similarity: Similarity, connected: Column | bool = False
    ) -> "TokenGroups":
        """Split each family from `find_candidate_sets` into groups small enough for a single task.

        Members of a family that is already `connected` are compared only with other families.
        """
        groups_needed = F.greatest(
            F.count("*") / SETS_PER_GROUP, F.sum(F.size("tokens")) / TOKENS_PER_GROUP
        )
        families = materialize(
            sets.groupBy("family").agg(
                F.ceil(groups_needed).alias("parts"),
                F.bool_and(F.lit(connected)).alias("connected"),
                F.sum("size").alias("weight"),
                F.min("size").alias("smallest"),
                F.max("size").alias("largest"),
            )
        )
        members = (
            lookup(sets, families, ["family"])
            .groupBy(
                "family",
                "connected",
                F.pmod(F.xxhash64("doc_id"), "parts").alias("part"),
            )
            .agg(
                F.collect_list(
                    F.struct("doc_id", "size", "copies", "tokens", "prefix")
                ).alias("members")
            )
        )
        prefixes = F.transform(
            "members",
            lambda member: F.slice(member["tokens"], 1, member["prefix"].cast("int")),
        )
        union_cols = {
            "tokens": F.sort_array(F.array_distinct(F.flatten("members.tokens"))),
            "probes": F.array_distinct(F.flatten(prefixes)),
        }
        return cls(families, materialize(members.withColumns(union_cols)), similarity)

    def links(self, first_only: bool = False) -> DataFrame:
        """Return a materialized edge list (doc_id, linked_to, links) that summarizes the similarity graph.

        The edges form the same connected components as the full graph, and a set's `links` sum to the
        number of documents it is similar to. Each pair of groups therefore emits at most one row per member.

        With `first_only`, a group is compared only with itself and the first group of its family, and
        different families are compared only through their first groups.
        """
        self_paired_groups = self.groups.filter(
            (F.size("members") > 1) & ~F.col("connected")
        )
        pair_keys = self._within_families(first_only).union(
            self._across_families(first_only)
        )
        pairs = self._load(pair_keys).union(
            self_paired_groups.select(
                "members", F.struct("members", "tokens"), F.lit(True)
            )
        )
        edges = pairs.mapInArrow(
            partial(_compare_group_pairs, self.similarity),
            "doc_id long, linked_to long, links long",
        )
        return materialize(
            edges.groupBy("doc_id", "linked_to").agg(F.sum("links").alias("links"))
        )

    def _within_families(self, first_only: bool) -> DataFrame:
        """Return the keys that pair each group with the earlier groups of its family."""
        split_families = self.families.filter(
            (F.col("parts") > 1) & ~F.col("connected")
        )
        later_groups = split_families.select(
            "family", F.explode(F.sequence(F.lit(1), F.col("parts") - 1)).alias("part")
        )
        earlier_part = _explode_part_ids(F.col("part"), first_only)
        return later_groups.select(
            F.col("family").alias("query_family"),
            earlier_part.alias("query_part"),
            "family",
            "part",
        )

    def _across_families(self, first_only: bool) -> DataFrame:
        """Return the keys of cross-family group pairs whose families pass the prefix and size filters."""

        def build_token_index(tokens_col: str, family_alias: str) -> DataFrame:
            postings = self.groups.select(
                F.explode(tokens_col).alias("token"),
                F.col("family").alias(family_alias),
            )
            return postings.repartition("token").distinct()

        def select_family_stats(family_alias: str) -> DataFrame:
            stats = F.struct("weight", "family", "parts", "smallest", "largest")
            return self.families.select(
                F.col("family").alias(family_alias),
                stats.alias(f"about_{family_alias}"),
            )

        token_matches = build_token_index("probes", "a").join(
            build_token_index("tokens", "b"), "token"
        )
        family_pairs = (
            token_matches.filter(F.col("a") < F.col("b")).select("a", "b").distinct()
        )
        family_pairs = family_pairs.join(select_family_stats("a"), "a").join(
            select_family_stats("b"), "b"
        )
        smaller_family = F.least("about_a", "about_b")
        larger_family = F.greatest("about_a", "about_b")
        percent = self.similarity.percent
        candidate_pairs = family_pairs.filter(
            (100 * smaller_family["largest"] >= percent * larger_family["smallest"])
            & (100 * larger_family["largest"] >= percent * smaller_family["smallest"])
        )
        return candidate_pairs.withColumn(
            "query_part", _explode_part_ids(smaller_family["parts"], first_only)
        ).select(
            smaller_family["family"].alias("query_family"),
            "query_part",
            larger_family["family"].alias("family"),
            _explode_part_ids(larger_family["parts"], first_only).alias("part"),
        )

    def _load(self, pair_keys: DataFrame) -> DataFrame:
        """Join each pair of keys to its groups. Only the query group, the smaller side, is shuffled once per pair.

        These are plain joins, so adaptive query execution can split the skewed partitions that arise when
        one group is paired with many others.
        """
        queries = self.groups.select("family", "part", "members").toDF(
            "query_family", "query_part", "queries"
        )
        groups = self.groups.select(
            "family", "part", F.struct("members", "tokens").alias("group")
        )
        pairs = pair_keys.join(queries, ["query_family", "query_part"]).join(
            groups, ["family", "part"]
        )
        return pairs.select("queries", "group", F.lit(False).alias("same"))


def _explode_part_ids(num_parts: Column, first_only: bool) -> Column:
    return (
        F.lit(0).cast("long")
        if first_only
        else F.explode(F.sequence(F.lit(0), num_parts - 1))
    )


class _GroupMembers:
    """The members of a group, with their tokens as sparse (row, column) coordinates over a token union."""

    def __init__(self, members: pa.StructArray, token_union: np.ndarray):
        self.ids, self.sizes, self.copies = (
            members.field(name).to_numpy() for name in ("doc_id", "size", "copies")
        )
        token_lists = members.field("tokens")
        tokens = token_lists.flatten().to_numpy()
        columns = np.minimum(np.searchsorted(token_union, tokens), len(token_union) - 1)
        in_union = token_union[columns] == tokens
        self.rows = token_lists.value_parent_indices().to_numpy()[in_union]
        self.columns = columns[in_union]

    def dense(self, start: int, end: int) -> np.ndarray:
        """Return columns [start, end) as a dense binary matrix."""
        matrix = np.zeros((len(self.ids), end - start), np.float32)
        in_range = (self.columns >= start) & (self.columns < end)
        matrix[self.rows[in_range], self.columns[in_range] - start] = 1
        return matrix


def _compare_group_pairs(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(batch["queries"], batch["group"], batch["same"].to_pylist())
        edge_arrays = [
            edges for pair in pairs for edges in _compare_group_pair(similarity, *pair)
        ]
        if edge_arrays:
            columns = np.concatenate(edge_arrays, axis=1)
            yield pa.record_batch(
                list(columns.compress(columns[2] > 0, axis=1)),
                ["doc_id", "linked_to", "links"],
            )


def _compare_group_pair(
    similarity: Similarity,
    query_members: pa.ListScalar,
    group: pa.StructScalar,
    is_self_pair: bool,
) -> list[np.ndarray]:
    token_union = group["tokens"].values.to_numpy()
    queries = _GroupMembers(query_members.values, token_union)
    overlap_bounds = np.bincount(queries.rows, minlength=len(queries.ids))
    candidates = np.flatnonzero(overlap_bounds >= similarity.min_overlap(queries.sizes))
    if not len(candidates):
        return []
    members = (
        queries if is_self_pair else _GroupMembers(group["members"].values, token_union)
    )
    overlaps = np.zeros((len(candidates), len(members.ids)))
    for start in range(0, len(token_union), _COLUMNS_PER_PRODUCT):
        end = min(start + _COLUMNS_PER_PRODUCT, len(token_union))
        overlaps += queries.dense(start, end)[candidates] @ members.dense(start, end).T
    ids = queries.ids[candidates]
    union_sizes = queries.sizes[candidates, None] + members.sizes - overlaps
    is_similar = (100 * overlaps >= similarity.percent * union_sizes) & (
        ids[:, None] != members.ids
    )
    query_roots, member_roots = _min_connected_ids(
        is_similar | (ids[:, None] == members.ids), ids, members.ids
    )
    edges = [np.array([ids, query_roots, is_similar @ members.copies])]
    return (
        edges
        if is_self_pair
        else [
            *edges,
            np.array(
                [members.ids, member_roots, queries.copies[candidates] @ is_similar]
            ),
        ]
    )


def _min_connected_ids(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Label each node on both sides of a bipartite graph with the smallest id in its connected component."""
    while True:
        right = np.minimum(right, np.where(adjacency, left[:, None], right).min(axis=0))
        new_left = np.minimum(
            left, np.where(adjacency, right, left[:, None]).min(axis=1)
        )
        if np.array_equal(new_left, left):
            return left, right
        left = new_left
