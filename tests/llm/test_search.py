import numpy as np
import pytest

from patronage.llm.search import PostingLists, top_k_search
from patronage.support.small import create_small_df
from tests.compare import assert_same_rows
from tests.llm.samples import with_conflicting_columns


def embeddings(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "vec_id long, embedding array<float>")
    )


def best(ids, vectors, query_id, query, k):
    ranked = sorted(
        (-int(vector @ query), int(vec_id))
        for vec_id, vector in zip(ids, vectors)
        if vec_id != query_id
    )
    return [(vec_id, -neg_score) for neg_score, vec_id in ranked[:k]]


@pytest.mark.parametrize(
    "spread, density", [(100, 1.0), (2, 1.0), (100, 0.1), (100, 0.0)]
)
def test_maxscore_matches_brute_force_search(spread, density):
    rng = np.random.default_rng(spread)
    vectors = rng.integers(-spread, spread, (3_000, 24)) * (
        rng.random((3_000, 24)) < density
    )
    ids = rng.permutation(3_000)
    index = PostingLists(ids, vectors)
    for query_id, query in zip(ids[:20], vectors):
        assert list(zip(*index.search(query_id, query, 5))) == best(
            ids, vectors, query_id, query, 5
        )


def test_search_handles_negative_top_scores():
    vectors = np.random.default_rng(0).integers(1, 50, (1_000, 8))
    ids, query = np.arange(1_000), -np.arange(1, 9)
    assert list(zip(*PostingLists(ids, vectors).search(-1, query, 5))) == best(
        ids, vectors, -1, query, 5
    )


def test_search_prunes_most_postings():
    vectors = np.random.default_rng(1).normal(size=(20_000, 64))
    vectors = np.floor(
        256 * vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    ).astype(np.int64)
    index = PostingLists(np.arange(len(vectors)), vectors)
    index.search(-1, vectors[0], 1)
    assert index.postings_read < vectors.size / 2


def test_results_are_merged_across_shards_and_query_blocks(spark):
    vectors = np.random.default_rng(2).normal(size=(300, 6)).astype(np.float32)
    vectors[100:200] = vectors[0]
    df = embeddings(spark, enumerate(vectors.tolist()))
    quantized = np.floor(256 * vectors.astype(float))
    expected = [
        (query_id, rank, *hit)
        for query_id in range(0, 300, 10)
        for rank, hit in enumerate(
            best(range(300), quantized, query_id, quantized[query_id], 4), 1
        )
    ]
    actual = top_k_search(
        df.filter("vec_id % 10 = 0"), df, k=4, shard_components=500, block_components=70
    )
    assert_same_rows(actual, expected)


def test_search_handles_edge_case_vectors(spark):
    valid = [(0, [1.0, -0.001]), (1, [0.5]), (1, [0.5]), (2, []), (3, [0.0, 1.0, 9.0])]
    invalid = [
        (4, None),
        (5, [1.0, None]),
        (6, [float("nan"), 1.0]),
        (7, [float("-inf"), 1.0]),
        (None, [1.0, 1.0]),
    ]
    df = embeddings(spark, valid + invalid)
    actual = top_k_search(df.filter("vec_id IN (0, 4, 5, 6, 7) OR vec_id IS NULL"), df)
    assert_same_rows(actual, [(0, 1, 1, 256 * 128), (0, 2, 2, 0), (0, 3, 3, -256)])


def test_search_handles_empty_tables_and_raises_on_overflow(spark):
    empty_df, single_row_df, overflow_df = (
        embeddings(spark, rows) for rows in ([], [(0, [1.0])], [(1, [1e30])])
    )
    assert (
        top_k_search(single_row_df, empty_df).collect()
        == top_k_search(empty_df, single_row_df).collect()
        == []
    )
    with pytest.raises(ValueError, match="64 bits"):
        top_k_search(single_row_df, overflow_df)
