"""Exact Jaccard similarity join of documents on word shingles, using a token-group matrix.

Text is split on ASCII whitespace, and A-Z is lowercased. Documents with identical shingle sets are compared
only once. No step samples or caps the data, or enumerates the pairs within a group of duplicates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.blocks import limit_arrow_batch_size, text_bytes
from patronage.llm.cliques import find_cliques
from patronage.llm.components import connected_components
from patronage.llm.corpus import filter_by_ids, exclude_ids
from patronage.llm.shingles import (
    Similarity,
    summarize_shingle_sets,
    find_candidate_sets,
)
from patronage.llm.token_groups import SETS_PER_GROUP, TokenGroups
from patronage.support.joins import lookup
from patronage.support.scratch import materialize


def find_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), count_links: bool = True
) -> DataFrame:
    """Cluster near-duplicates and return (doc_id, n_shingles, component_id, n_links) for each document.

    Similar documents are linked. `component_id` is the smallest id in the connected component, and `n_links`
    is the number of other documents similar to this one. In a large cluster of near-duplicates, links among
    members close to the centre are counted without comparing them; the rest are compared in blocks.
    If `count_links` is False, `n_links` is omitted, and members of such a cluster are not compared with each
    other once they are connected.

    A text shorter than the shingle size forms one shingle. Null, empty and blank texts have no shingles or
    links. Rows with a null id are dropped, duplicate ids are reduced to the row with the maximum text, and
    other columns are ignored.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts = _deduplicate_by_id(
        docs.select(F.col("doc_id").cast("long"), "text").filter(
            F.col("doc_id").isNotNull()
        )
    )
    texts = texts.withColumn("text", text_bytes())
    summaries = materialize(summarize_shingle_sets(texts, similarity))
    distinct = materialize(
        summaries.filter(F.col("size") > 0)
        .groupBy("digest", "size", "examined")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    )
    candidates = materialize(
        find_candidate_sets(texts, distinct, similarity, sieve=True).select(
            "doc_id", "size", "copies"
        )
    )
    shingle_sets = materialize(
        find_candidate_sets(
            lookup(texts, candidates, ["doc_id"], "left_semi"), candidates, similarity
        )
    )
    links = _find_links(shingle_sets, similarity, count_links)

    roots = connected_components(links.select("doc_id", "linked_to")).toDF(
        "doc_id", "root"
    )
    link_counts = links.groupBy("doc_id").agg(F.sum("links").alias("links"))
    components_by_digest = (
        distinct.join(link_counts.join(roots, "doc_id", "left"), "doc_id", "left")
        .filter((F.col("copies") > 1) | F.col("links").isNotNull())
        .select(
            "digest",
            F.coalesce("root", "doc_id").alias("root"),
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"),
        )
    )
    result = lookup(summaries, components_by_digest, ["digest"], "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("root", "doc_id").alias("component_id"),
        F.coalesce("links", F.lit(0)).alias("n_links"),
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each component found by `find_near_duplicates`.

    Rows with a null id or no words match nothing and are kept.
    """
    components = find_near_duplicates(docs, similarity, count_links=False)
    return exclude_ids(
        _deduplicate_by_id(docs),
        components.filter(F.col("doc_id") != F.col("component_id")),
    )


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the row with the maximum text for each id. Only rows with duplicate ids are shuffled."""
    id_counts = docs.select("doc_id").dropna().groupBy("doc_id").count()
    duplicate_ids = materialize(id_counts.filter(F.col("count") > 1))
    if duplicate_ids.isEmpty():
        return docs
    duplicates = filter_by_ids(docs, duplicate_ids).select(
        "doc_id", F.struct("*").alias("row")
    )
    deduped = duplicates.groupBy("doc_id").agg(
        F.max_by("row", F.struct("row.text", F.to_json("row"))).alias("row")
    )
    return exclude_ids(docs, duplicate_ids).union(deduped.select("row.*"))


def _find_links(
    shingle_sets: DataFrame, similarity: Similarity, count_links: bool
) -> DataFrame:
    """Return links that span every component, in the schema of `TokenGroups.links`.

    With `count_links`, the link counts also sum to the exact totals. Families with too many sets for one
    group are initially connected through their first group. This identifies the large components, within
    which most comparisons can be skipped.
    """
    oversized = materialize(
        shingle_sets.groupBy("family").count().filter(F.col("count") > SETS_PER_GROUP)
    )
    if oversized.isEmpty():
        return TokenGroups.build(shingle_sets, similarity).links()
    seed_links = TokenGroups.build(
        lookup(shingle_sets, oversized, ["family"], "left_semi"), similarity
    ).links(first_only=True)
    roots = connected_components(seed_links.select("doc_id", "linked_to")).toDF(
        "doc_id", "root"
    )
    large_components = (
        roots.groupBy("root").count().filter(F.col("count") >= SETS_PER_GROUP)
    )
    members = lookup(roots, large_components, ["root"], "left_semi")
    if not count_links:
        return seed_links.union(
            _find_cross_component_links(members, shingle_sets, similarity)
        )
    cliques = find_cliques(
        lookup(shingle_sets, members, ["doc_id"], "left"), similarity
    )
    remaining_links = _find_cross_component_links(
        cliques.drop("links"), shingle_sets, similarity
    )
    return remaining_links.unionByName(cliques.withColumnRenamed("root", "linked_to"))


def _find_cross_component_links(
    roots: DataFrame, shingle_sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return all links except those between sets that share a root in `roots` (doc_id, root)."""
    regrouped = lookup(shingle_sets, roots, ["doc_id"], "left").withColumn(
        "family", F.coalesce("root", "family")
    )
    return TokenGroups.build(
        regrouped, similarity, connected=F.col("root").isNotNull()
    ).links()
