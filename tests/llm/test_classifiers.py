"""Tests for the quality and toxicity classifiers. All low-quality text and insults are synthetic."""

import math
import random

import numpy as np
import pytest

from patronage.llm.corpus import sample_labelled_docs
from patronage.llm.ordinal import SparseMatrix, fit_ordinal
from patronage.llm.quality import (
    FtrlParams,
    drop_low_quality,
    fit_quality,
    score_quality,
)
from patronage.llm.toxicity import fit_toxicity, score_toxicity
from patronage.support.small import create_small_df
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)


def labels(spark, rows, label_col):
    return create_small_df(spark, rows, f"doc_id long, {label_col} int")


def make_quality_text(doc_id):
    tokens = words(30 + doc_id % 90, doc_id)
    spam = [
        " | ".join(tokens),
        "!! ".join(tokens).upper(),
        " ".join(word for word in tokens[:5] for _ in range(20)),
    ]
    return spam[doc_id // 4 % 3] if doc_id % 4 == 0 else " ".join(tokens)


def make_toxicity_text(doc_id):
    rng = random.Random(doc_id)
    insults = [
        rng.choice(["blorf", "znark"]) + suffix
        for suffix in words([0, 2, 6, 18][doc_id % 4], -doc_id)
    ]
    return " ".join(rng.sample(words(80, doc_id) + insults, 80 + len(insults)))


@pytest.fixture(scope="module")
def quality_corpus(spark):
    docs = documents(
        spark, [(doc_id, make_quality_text(doc_id)) for doc_id in range(400)]
    )
    return docs, labels(
        spark, [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(300)], "quality"
    )


@pytest.fixture(scope="module")
def quality_model(quality_corpus):
    return fit_quality(*quality_corpus)


@pytest.fixture(scope="module")
def graded_docs(spark):
    return documents(
        spark, [(doc_id, make_toxicity_text(doc_id)) for doc_id in range(400)]
    )


@pytest.fixture(scope="module")
def toxicity_model(spark, graded_docs):
    return fit_toxicity(
        graded_docs,
        labels(spark, [(doc_id, doc_id % 4) for doc_id in range(300)], "toxic"),
    )


def test_ftrl_matches_published_update_rule():
    ftrl = FtrlParams(alpha=0.5, beta=1, l1=0.1, l2=0.2)
    state = np.zeros((2, 3))
    z = n = 0
    for value, label in [(2.0, 1), (1.0, 1), (3.0, 0)]:
        ftrl.learn(state, np.array([1]), np.array([value]), label)
        weight = (
            0
            if abs(z) <= 0.1
            else -(z - math.copysign(0.1, z)) / ((1 + math.sqrt(n)) / 0.5 + 0.2)
        )
        gradient = (1 / (1 + math.exp(-weight * value)) - label) * value
        z = z + gradient - (math.sqrt(n + gradient**2) - math.sqrt(n)) / 0.5 * weight
        n = n + gradient**2
    assert state == pytest.approx(np.array([[0, z, 0], [0, n, 0]]))


def test_quality_model_classifies_unlabelled_documents(quality_corpus, quality_model):
    rows = (
        score_quality(quality_corpus[0], quality_model)
        .filter("doc_id >= 300")
        .collect()
    )
    assert len(rows) == 100 and all(
        row.predicted == (row.doc_id % 4 > 0) for row in rows
    )


def test_sharded_training_is_independent_of_partitioning(quality_corpus, monkeypatch):
    monkeypatch.setattr("patronage.llm.quality.ROWS_PER_SHARD", 100)
    docs, labels_df = quality_corpus
    model = fit_quality(docs, labels_df)
    assert np.array_equal(
        model.weights,
        fit_quality(docs.union(docs).coalesce(1), labels_df.union(labels_df)).weights,
    )
    assert {row.doc_id for row in drop_low_quality(docs, model).collect()} == {
        n for n in range(400) if n % 4
    }


def test_quality_scoring_includes_end_of_long_text(spark, quality_model):
    prefix = generate_text(2_000, "start")
    docs = documents(
        spark, [(1, prefix), (2, prefix + " | ".join(words(20_000, "end")))]
    )
    assert [row.doc_id for row in drop_low_quality(docs, quality_model).collect()] == [
        1
    ]


def test_quality_scoring_handles_edge_cases(spark, quality_model):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    scored_df = score_quality(docs, quality_model)
    rows = scored_df.select("doc_id", "score", "predicted", "row").collect()
    scores = {row.doc_id: row.score for row in rows}
    assert (
        scored_df.columns
        == docs.columns
        == drop_low_quality(docs, quality_model).columns
    )
    assert (
        len(rows) == len(EDGE_CASE_ROWS)
        and scores[9001] == scores[9002] == scores[9003]
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) and row.row == "own"
        for row in rows
    )


def test_sampling_respects_limit_and_skips_invalid_labels(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    labels_df = labels(
        spark,
        [(9001, 1), (9002, None), (9006, 0), (9006, 1), (None, 1), (404, 1), (9003, 0)],
        "quality",
    )
    actual = (
        sample_labelled_docs(docs, labels_df, "quality", 10)
        .select("label", "text")
        .collect()
    )
    assert sorted(map(tuple, actual)) == [
        (0, b" \t\r\n"),
        (1, b""),
        (1, b"the same row twice"),
    ]
    assert sample_labelled_docs(docs, labels_df, "quality", 2).count() == 2


def test_models_default_to_high_quality_and_non_toxic_without_labels(spark):
    empty_df = documents(spark, [])
    single_doc_df = documents(spark, [(1, "some text")])
    quality = fit_quality(empty_df, labels(spark, [], "quality"))
    toxicity = fit_toxicity(empty_df, labels(spark, [], "toxic"), split_flag_into=3)
    row = score_toxicity(score_quality(single_doc_df, quality), toxicity).first()
    assert (
        row.score,
        row.predicted,
        row.severity,
        row.grade,
        row.p_toxic,
        row.toxic,
    ) == (0.5, 1, 0, 0, 0, False)
    assert score_toxicity(score_quality(empty_df, quality), toxicity).collect() == []


def test_ordinal_regression_recovers_weights_and_thresholds():
    rng = np.random.default_rng(1)
    values = rng.uniform(0, 3, (6_000, 2))
    grades = np.searchsorted(
        [2.0, 4.0, 7.0], values @ [2.0, 0.5] + rng.logistic(size=len(values))
    )
    features = SparseMatrix(
        *np.indices(values.shape).reshape(2, -1), values.ravel(), values.shape
    )
    weights, thresholds = fit_ordinal(features, grades, l1=0)
    assert weights == pytest.approx(
        [2.0, 0.5], abs=0.12
    ) and thresholds == pytest.approx([2, 4, 7], abs=0.3)


def test_toxicity_model_predicts_severity_of_unlabelled_documents(
    graded_docs, toxicity_model
):
    rows = score_toxicity(graded_docs, toxicity_model).filter("doc_id >= 300").collect()
    assert all(row.toxic == (row.doc_id % 4 > 0) == (row.p_toxic > 0.5) for row in rows)
    assert np.mean([row.grade == row.doc_id % 4 for row in rows]) >= 0.9
    assert np.mean([abs(row.severity - row.doc_id % 4) for row in rows]) < 0.2


def test_splits_binary_labels_into_grades_by_insult_frequency(spark, graded_docs):
    flags = labels(
        spark, [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(300)], "toxic"
    )
    scored_df = score_toxicity(
        graded_docs, fit_toxicity(graded_docs, flags, split_flag_into=3)
    ).filter("doc_id >= 300")
    mean_severity = dict(
        scored_df.groupBy(scored_df.doc_id % 4).avg("severity").collect()
    )
    assert [round(mean_severity[grade]) for grade in range(4)] == [0, 1, 2, 3]


def test_detects_every_term_in_large_toxic_lexicon(spark):
    # The insults are synthetic strings of random letters.
    rng = random.Random(0)
    insults = ["".join(rng.choices("bcdfghjqxz", k=9)) for _ in range(600)]
    texts = [
        f"{generate_text(10, 'calm')} {word}"
        for word in insults * 4 + words(7_200, "clean")
    ]
    flags = labels(
        spark,
        [(doc_id, int(doc_id < 4 * len(insults))) for doc_id in range(len(texts))],
        "toxic",
    )
    model = fit_toxicity(documents(spark, enumerate(texts)), flags)
    test_df = documents(
        spark,
        enumerate(
            f"{word} {generate_text(10, word)}"
            for word in insults + words(50, "unseen")
        ),
    )
    assert {
        row.doc_id for row in score_toxicity(test_df, model).collect() if row.toxic
    } == set(range(len(insults)))


def test_toxicity_scoring_handles_edge_cases(spark, toxicity_model):
    toxic_suffix_row = (1, generate_text(3_000, "calm") + " BLORFKA, znarklo!" * 30)
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, toxic_suffix_row])
    )
    scored_df = score_toxicity(docs, toxicity_model)
    rows = scored_df.select("doc_id", "toxic", "severity").collect()
    assert scored_df.columns == docs.columns and len(rows) == len(EDGE_CASE_ROWS) + 1
    assert [row.doc_id for row in rows if row.toxic] == [1] and all(
        0 <= row.severity <= 3 for row in rows
    )
