import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from patronage.llm.blocks import ALPHANUMERIC, find, ngram_hashes, iter_text_blocks

texts_strategy = st.lists(
    st.text("aAbé\0 \t\n\v\x1c ", max_size=40).map(str.encode), max_size=8
)


@settings(deadline=None, database=None)
@given(texts_strategy, st.integers(1, 60))
def test_words_match_whitespace_split_without_hash_collisions(texts, max_bytes):
    tokens, hashes = [], []
    for block in iter_text_blocks(
        pa.array([b"cut off", *texts], pa.binary())[1:], max_bytes
    ):
        words = block.words()
        assert len(block) == 1 or len(block.data) <= max_bytes
        assert words.counts.tolist() == [
            len(text.split()) for text in texts[block.rows]
        ]
        tokens += [
            block.data[start : start + length].lower()
            for start, length in zip(words.starts, words.lengths)
        ]
        hashes += words.hashes().tolist()
    assert tokens == [word for text in texts for word in text.lower().split()]
    assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))


def test_ngram_hashes_respect_word_order_and_text_boundaries():
    words = next(iter_text_blocks(pa.array([b"a b", b"b a b", b"b"]))).words()
    first_ab, first_b, ba, second_ab, second_b, third_b = ngram_hashes(
        words.hashes(), words.remaining(), 2
    )
    assert first_ab == second_ab != ba and first_b == second_b == third_b != first_ab


def test_prefix_hash_matches_hash_of_identical_word():
    words = next(iter_text_blocks(pa.array([b"Clowning,clown!"]))).words(ALPHANUMERIC)
    assert words.hashes(5)[0] == words.hashes()[1] != words.hashes()[0]


def test_find_returns_matching_indices():
    assert [
        part.tolist()
        for part in find(np.array([7, -3, 7 + 2**20, 9]), np.array([-3, 7]))
    ] == [[0, 1], [1, 0]]
    assert not len(find(np.array([1]), np.zeros(0, np.int64))[0])
