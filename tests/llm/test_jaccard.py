import random
from itertools import combinations

import pytest

from patronage.llm.cliques import find_cliques
from patronage.llm.components import connected_components
from patronage.llm.jaccard import drop_near_duplicates, find_near_duplicates
from patronage.llm.shingles import Similarity
from patronage.llm.token_groups import SETS_PER_GROUP, TokenGroups
from patronage.support.small import create_small_df
from tests.compare import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)


def find_component_roots(nodes, edges):
    roots = {node: node for node in nodes}
    for a, b in edges:
        min_root, max_root = sorted((roots[a], roots[b]))
        if min_root != max_root:
            roots = {
                node: min_root if root == max_root else root
                for node, root in roots.items()
            }
    return roots


def brute_force_clusters(rows, similarity):
    shingle_sets = {}
    for doc_id, text in rows:
        tokens = (text or "").encode().lower().split()
        starts = range(max(len(tokens) - similarity.width, 0) + 1 if tokens else 0)
        shingle_sets[doc_id] = {
            tuple(tokens[start : start + similarity.width]) for start in starts
        }
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(shingle_sets.items(), 2)
        if left and 100 * len(left & right) >= similarity.percent * len(left | right)
    ]
    roots = find_component_roots(shingle_sets, edges)
    return [
        (doc_id, len(s), roots[doc_id], sum(doc_id in edge for edge in edges))
        for doc_id, s in shingle_sets.items()
    ]


def make_near_duplicate_corpus():
    """Build rows with near-duplicate clusters around the threshold, a chain, exact duplicates and a shared passage."""
    rng = random.Random(5)
    passage = generate_text(45, "passage")
    texts = []
    for cluster_id, cluster_size in enumerate([120, 12, 5, 3, 2, 2]):
        for _ in range(cluster_size):
            tokens = words(70 + 20 * cluster_id, cluster_id)
            for _ in range(rng.randint(0, 3)):
                tokens[rng.randrange(len(tokens))] = rng.choice(
                    ["one", "two", str(rng.random())]
                )
            texts.append(" ".join(tokens))
    texts += [
        " ".join(words(400, "chain")[start : start + 60]) for start in range(0, 300, 5)
    ]
    texts += [
        f"{passage} {generate_text(rng.choice([1, 4, 6, 30, 200]), seed)}"
        for seed in range(70)
    ]
    texts += [" ".join(words(14, "edge")[:length]) for length in (14, 12, 11, 9)]
    texts += [
        "Two Words",
        "two\twords ",
        "words two",
        "ÉA",
        "éa",
        "a " * 8,
        "a " * 5,
        "a " * 4,
        None,
        "",
    ]
    return list(zip(rng.sample(range(-5_000, 5_000), len(texts)), texts))


@pytest.fixture
def tiny_groups(monkeypatch, as_if_huge):
    monkeypatch.setattr("patronage.llm.token_groups.SETS_PER_GROUP", 9)
    monkeypatch.setattr("patronage.llm.jaccard.SETS_PER_GROUP", 9)
    monkeypatch.setattr("patronage.llm.token_groups._COLUMNS_PER_PRODUCT", 50)
    monkeypatch.setattr("patronage.llm.shingles.TOKENS_PER_BUCKET", 3_000)
    monkeypatch.setattr("patronage.llm.shingles.FREQUENT_IN_BLOCK", 4)


@pytest.mark.parametrize("similarity", [Similarity(), Similarity(width=2, percent=50)])
def test_links_and_components_match_brute_force(spark, similarity):
    rows = make_near_duplicate_corpus()
    assert_same_rows(
        find_near_duplicates(documents(spark, rows), similarity),
        brute_force_clusters(rows, similarity),
    )


@pytest.mark.parametrize("count_links", [True, False])
def test_split_groups_and_salted_joins_preserve_all_links(
    spark, tiny_groups, count_links
):
    rows = make_near_duplicate_corpus()
    expected = [
        row[: 3 + count_links] for row in brute_force_clusters(rows, Similarity())
    ]
    assert_same_rows(
        find_near_duplicates(documents(spark, rows), count_links=count_links), expected
    )


def test_clique_contains_exactly_the_sets_near_its_centre(spark):
    centre = list(range(90))
    # Sets 2 and 3 are missing different tokens and meet the Jaccard threshold exactly: intersection 80, union 100.
    tokens_by_doc = {
        1: centre,
        2: centre[5:],
        3: centre[:-5],
        4: centre[:40] + centre[46:],
        5: centre,
    }
    rows = [
        (n, 102 if n == 5 else 90, n, ids, ids[0], None if n == 2 else 7)
        for n, ids in tokens_by_doc.items()
    ]
    schema = "doc_id long, size long, copies long, tokens array<long>, family long, root long"
    sets_df = spark.createDataFrame(rows, schema)
    assert_same_rows(
        find_cliques(sets_df, Similarity()), [(1, 1, 5), (2, 1, 4), (3, 1, 3)]
    )


def test_counts_links_of_large_near_duplicate_cluster_in_one_pass(spark, monkeypatch):
    tokens = words(200, "form letter")
    n_docs = 6_000
    load_counts = []
    rows = [
        (n, " ".join([*tokens[: n % 200], f"number{n}", *tokens[n % 200 + 1 :]]))
        for n in range(n_docs)
    ]
    original_load = TokenGroups._load
    monkeypatch.setattr(
        TokenGroups,
        "_load",
        lambda obj, df: load_counts.append(df.count()) or original_load(obj, df),
    )
    actual_df = (
        find_near_duplicates(documents(spark, rows))
        .groupBy("component_id", "n_links")
        .count()
    )
    assert_same_rows(actual_df, [(0, n_docs - 1, n_docs)])
    assert load_counts[-1] <= 2 * n_docs / SETS_PER_GROUP


def test_deduplicates_edge_case_rows_to_one_per_cluster(spark):
    extra_rows = [
        (9100, dict(EDGE_CASE_ROWS)[9004] + " the end"),
        (9101, "THE same row twice"),
        (9102, ""),
        (9002, None),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS + extra_rows))
    )
    assert_same_rows(
        deduplicated_df,
        with_conflicting_columns(documents(spark, [*set(EDGE_CASE_ROWS), (9102, "")])),
    )


def test_handles_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(3).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *[(200, leaf) for leaf in range(100, 130)],
        (7, 7),
        (300, 300),
    ]
    expected = find_component_roots({node for edge in edges for node in edge}, edges)
    actual_df = connected_components(create_small_df(spark, edges, "a long, b long"))
    assert_same_rows(
        actual_df, [(node, root) for node, root in expected.items() if node != root]
    )
