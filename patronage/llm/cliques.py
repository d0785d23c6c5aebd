"""Detection of near-duplicate cliques without pairwise comparisons.

A component's centre is the set of tokens that occur in a majority of its members. Any two members share
at least the centre tokens that both contain, so members close to the centre are provably all similar to
each other and form a clique. This takes a single pass, regardless of the clique's size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.shingles import Similarity
from patronage.support.joins import lookup
from patronage.support.scratch import materialize


def find_cliques(token_sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Find the sets from `find_candidate_sets` that are close to a component's centre.

    The input `root` identifies a set's component, if known. A set with a null `root` is tested against the
    centre that contains its `family` token. Returns a materialized DataFrame (doc_id, root, links), where
    `root` is the smallest id in the clique and `links` counts the documents in the clique's other sets.
    """
    centre_tokens = materialize(
        _majority_tokens(token_sets.filter(F.col("root").isNotNull()))
    )
    centres = centre_tokens.groupBy("root").agg(F.collect_list("token").alias("centre"))
    fallback_roots = centre_tokens.groupBy(F.col("token").alias("family")).agg(
        F.min("root").alias("home")
    )
    assigned = lookup(token_sets, fallback_roots, ["family"], "left").withColumn(
        "root", F.coalesce("root", "home")
    )

    # Two sets are similar if (100 + percent) * overlap >= percent * (sum of their sizes).
    # Each set must satisfy its half of that inequality.
    overlap_bound = F.size("centre").cast("long") - 2 * F.size(
        F.array_except("centre", "tokens")
    )
    is_close = (
        100 + similarity.percent
    ) * overlap_bound >= 2 * similarity.percent * F.col("size")
    members = materialize(
        lookup(assigned, centres, ["root"])
        .filter(is_close)
        .select("doc_id", "root", "copies")
    )
    totals = members.groupBy("root").agg(
        F.min("doc_id").alias("smallest"), F.sum("copies").alias("documents")
    )
    link_count = (F.col("documents") - F.col("copies")).alias("links")
    return materialize(
        lookup(members, totals, ["root"]).select(
            "doc_id", F.col("smallest").alias("root"), link_count
        )
    )


def _majority_tokens(token_sets: DataFrame) -> DataFrame:
    """Return the tokens that occur in more than half of each root's sets.

    The number of such tokens per root is less than twice its average set size.
    """
    member_counts = token_sets.groupBy("root").agg(F.count("*").alias("members"))
    token_counts = (
        token_sets.select("root", F.explode("tokens").alias("token"))
        .groupBy("root", "token")
        .count()
    )
    return (
        lookup(token_counts, member_counts, ["root"])
        .filter(2 * F.col("count") > F.col("members"))
        .select("root", "token")
    )
