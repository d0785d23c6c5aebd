"""Tests for the built-in queries and the pipeline on the realistic corpus, plus synthetic pipeline edge cases."""

import html
import re
import zlib
from pathlib import Path

import pytest

import corpus_pipeline
from patronage.llm import queries, queries_sql
from patronage.sources.tables import load_table
from patronage.support.scratch import materialize, get_checkpoint_dir
from tests.compare import assert_matches_sql, connect
from tests.llm.samples import EDGE_CASE_ROWS, documents, with_conflicting_columns


def fetch_rows(folder, sql):
    with connect(folder) as connection:
        return connection.sql(sql).fetchall()


@pytest.mark.parametrize("name", ["near_duplicates", "nearest_vectors"])
def test_query_matches_reference_sql(spark, medium_folder, name):
    assert_matches_sql(
        getattr(queries, name)(spark, medium_folder),
        medium_folder,
        getattr(queries_sql, name.upper()),
    )


def test_quality_classifier_accuracy_on_held_out_labels(spark, medium_folder):
    rows = queries.quality_scores(spark, medium_folder).collect()
    labels = dict(fetch_rows(medium_folder, "SELECT doc_id, quality FROM labels"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    correct = [
        row.predicted == labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert sum(correct) >= 0.97 * len(correct) > 0


def test_toxicity_precision_and_recall_on_held_out_labels(spark, large_folder):
    labels = dict(fetch_rows(large_folder, "SELECT doc_id, toxic FROM labels"))
    held_out = queries.toxicity_grades(spark, large_folder).filter("held_out").collect()
    rows = [row for row in held_out if row.doc_id in labels]
    flagged = {row.doc_id for row in rows if row.toxic}
    toxic = {row.doc_id for row in rows if labels[row.doc_id]}
    assert len(flagged & toxic) >= max(0.88 * len(toxic), 0.97 * len(flagged)) > 0


def test_extracted_text_matches_article_elements(spark, medium_folder):
    expected = {}
    for page_id, page in fetch_rows(medium_folder, "SELECT page_id, html FROM pages"):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        expected[page_id] = "\n\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
    assert (
        dict(
            queries.page_articles(spark, medium_folder)
            .select("page_id", "text")
            .collect()
        )
        == expected
    )


def test_contamination_flags_only_documents_containing_benchmark_items(
    spark, medium_folder
):
    sql = "SELECT DISTINCT doc_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    expected = fetch_rows(medium_folder, sql)
    actual = (
        queries.benchmark_contamination(spark, medium_folder)
        .filter("contaminated")
        .select("doc_id")
        .collect()
    )
    assert expected and sorted(actual) == sorted(expected)


def test_all_pii_is_replaced_and_texts_without_pii_are_unchanged(spark, medium_folder):
    texts = dict(fetch_rows(medium_folder, "SELECT doc_id, text FROM documents"))
    pii_pattern = re.compile(
        r"\S+@[\w.]+\w|\d{16}|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+|AKIA\w{16}|=\W*\w{12,}"
    )
    for row in queries.pseudonymized_documents(spark, medium_folder).collect():
        values = pii_pattern.findall(texts[row.doc_id])
        assert not any(value in row.text for value in values) and (
            row.text != texts[row.doc_id]
        ) == bool(values)


def test_packed_pieces_and_shards_have_equal_token_counts(spark, small_folder):
    pieces = queries.packed_pieces(spark, small_folder).collect()
    shards = queries.training_order(spark, small_folder)
    total_tokens = sum({row.doc_id: row.doc_tokens for row in pieces}.values())
    assert shards.selectExpr("sum(n_tokens)", "count(*)").first() == (
        total_tokens,
        -(-total_tokens // 1024),
    )
    assert sum(row.length for row in pieces) == total_tokens


def test_language_model_holds_out_one_seventh_of_documents(spark, small_folder):
    rows = queries.document_likelihood(spark, small_folder).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 7 == 2) for row in rows
    )
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }


def test_each_stage_processes_previous_stage_output(spark, small_folder):
    corpus = load_table(spark, small_folder, "documents").select("doc_id", "text")
    high_quality = fetch_rows(
        small_folder,
        "SELECT text FROM documents JOIN labels USING (doc_id) WHERE quality = 1 ORDER BY 1",
    )
    unseen_texts = [
        " ".join(text.split()[::-1]) for (text,) in high_quality if len(text) > 2_000
    ]
    benchmark_text = fetch_rows(small_folder, "SELECT max(text) FROM benchmark")[0][0]
    injected_rows = [
        (8001, "!! ".join(unseen_texts[0].upper().split())),
        (8002, unseen_texts[0]),
        (8003, unseen_texts[0] + " again"),
        (8004, f"{unseen_texts[5]} {benchmark_text}"),
        (8005, f"{unseen_texts[10]} made.up@example.org"),
    ]
    docs = with_conflicting_columns(
        corpus.union(documents(spark, injected_rows + EDGE_CASE_ROWS))
    )
    expected_dtypes, stage_outputs = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, small_folder))
        stage_outputs[name] = dict(
            docs.filter("doc_id BETWEEN 8001 AND 8005")
            .select("doc_id", "text")
            .collect()
        )
        assert docs.dtypes == expected_dtypes
    assert [sorted(texts) for texts in stage_outputs.values()] == [
        [8002, 8003, 8004, 8005],
        [8002, 8004, 8005],
        [8002, 8005],
        [8002, 8005],
    ]
    assert (
        "made.up" in stage_outputs["decontamination"][8005]
        and "made.up" not in stage_outputs["pii"][8005]
    )
    packed = corpus_pipeline.pack(spark, docs, small_folder)
    assert set(packed.select("doc_id").collect()) == set(
        docs.select("doc_id").collect()
    )


def test_pipeline_retains_only_stage_output_tables(spark, small_folder):
    def list_temp_tables():
        return set(Path(get_checkpoint_dir(spark)).glob("temporary-*/*"))

    before = list_temp_tables()
    pieces = corpus_pipeline.run(spark, small_folder)
    assert sorted(
        path.name.split("-")[0] for path in list_temp_tables() - before
    ) == sorted(dict(corpus_pipeline.STAGES))
    assert pieces.count() > 0


def test_pipeline_handles_empty_tables(spark, small_folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        load_table(spark, small_folder, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
