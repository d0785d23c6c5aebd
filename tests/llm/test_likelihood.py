import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from patronage.llm.blocks import iter_text_blocks
from patronage.llm.lattice import Lattice, PieceModel
from patronage.llm.likelihood import score_likelihood
from patronage.llm.queries import PIECES
from patronage.llm.tokens import tokenizer_path
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)

WEIGHTS = {
    b" ": 4,
    b"a": 5,
    b"b": 3,
    b"ab": 6,
    b" a": 2,
    b" aba": 7,
    b"bab": 2,
    "é".encode(): 3,
    b"": 1,
}
# The 248 other bytes that can occur in a word get the minimum weight.
TOTAL = sum(WEIGHTS.values()) + 248
MODEL = PieceModel.from_weights(WEIGHTS | {b"a b": 50})


def enumerate_segmentations(data):
    if not data:
        yield [], 1.0
    for end in range(1, len(data) + 1):
        if weight := WEIGHTS.get(data[:end], end == 1):
            yield from (
                ([data[:end], *rest], weight / TOTAL * prob)
                for rest, prob in enumerate_segmentations(data[end:])
            )


def probability(word):
    return sum(prob for _, prob in enumerate_segmentations(b" " + word))


def build_lattice(words):
    return Lattice(MODEL, next(iter_text_blocks(pa.array(words))))


def test_forward_algorithm_sums_over_all_segmentations():
    words = [b"a", b"abab", b"ababababa", "béz".encode(), b"\xff"]
    assert build_lattice(words).log_likelihoods() == pytest.approx(
        [math.log(probability(word)) for word in words]
    )


def test_long_word_does_not_underflow():
    assert build_lattice([b"z" * 5_000]).log_likelihoods() == pytest.approx(
        [math.log(4) - 5_001 * math.log(TOTAL)]
    )


def test_expected_piece_counts_match_brute_force():
    word_counts = {b"abab": 3, b"bab": 1, b"a": 2}
    expected = Counter()
    for word, count in word_counts.items():
        for pieces, prob in enumerate_segmentations(b" " + word):
            for piece in pieces:
                expected[piece] += count * prob / probability(word)
    actual = build_lattice(list(word_counts)).expected_uses(
        np.array(list(word_counts.values()))
    )
    assert actual[actual > 0] == pytest.approx(
        [expected[piece] for piece in sorted(expected, key=lambda p: (len(p), p))]
    )


def test_text_probability_is_product_of_word_and_eos_probabilities(spark):
    df = score_likelihood(
        documents(spark, [(1, "ABab\n a  abab"), (2, None)]),
        MODEL,
        adapt_passes=0,
        common_words=1,
    )
    expected = {1: probability(b"abab") ** 2 * probability(b"a") / TOTAL, 2: 1 / TOTAL}
    assert {row.doc_id: 10**row.score for row in df.collect()} == pytest.approx(
        expected, rel=1e-9, abs=0
    )


@pytest.mark.parametrize("common_words", [0, 50])
def test_token_counts_and_base_scores_for_edge_case_rows(
    spark, as_if_huge, common_words
):
    rows = [(i, generate_text(i, i).title()) for i in range(40)] + EDGE_CASE_ROWS
    tokenized = [
        (doc_id, [*(text or "").encode().lower().split(), "end"])
        for doc_id, text in rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized
        if doc_id is None or doc_id % 4
        for token in tokens
    )
    total = counts.total()
    docs = with_conflicting_columns(documents(spark, rows))
    actual = score_likelihood(
        docs, MODEL, F.col("doc_id") % 4 == 0, common_words=common_words
    ).collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in actual:
        tokens = dict(tokenized)[row.doc_id]
        expected_base_score = math.fsum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        assert row.held_out == (row.doc_id is not None and row.doc_id % 4 == 0)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(tokens),
            sum(map(counts.__contains__, tokens)),
            total,
        )
        assert (
            row.base_score == pytest.approx(expected_base_score, rel=1e-10)
            and -math.inf < row.score < 0
        )


def test_adaptation_improves_held_out_scores_without_data_leakage(spark):
    model = PieceModel.load(tokenizer_path(PIECES))
    rows = [(i, generate_text(300, i)) for i in range(60)]

    def score(input_rows, passes):
        scored_df = score_likelihood(
            documents(spark, input_rows), model, F.col("doc_id") >= 50, passes
        )
        return dict(scored_df.select("doc_id", "score").collect())

    baseline = score(rows, 0)
    adapted = score(rows, 1)
    with_noise = score([*rows, (60, rows[0][1][::-1])], 1)
    assert all(adapted[i] > baseline[i] for i in range(50, 60))
    assert with_noise.pop(60) < 1.3 * adapted[0] and with_noise == pytest.approx(
        adapted
    )


def test_handles_empty_input_and_empty_training_set(spark):
    assert score_likelihood(documents(spark, []), MODEL).collect() == []
    assert score_likelihood(documents(spark, [(1, "a b")]), MODEL, F.lit(True)).first()[
        :6
    ] == (1, True, 3, 0, 0, 0)
