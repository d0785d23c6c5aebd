"""Tests for benchmark decontamination. All questions are synthetic."""

import re

import pytest

from patronage.llm.decontamination import (
    ENTRIES_PER_ROW,
    drop_contaminated,
    find_leaks,
    flag_contamination,
)
from patronage.support.scratch import materialize
from patronage.support.small import create_small_df
from tests.compare import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)

QUESTION = (
    "{0} walks {4} to school and {1} walks {5} to the same school. If {2} leaves at {6} and waits for {1}, "
    "how much farther than {1} does {3} walk?"
)
ORIGINAL = QUESTION.format("Tom", "Mary", "Tom", "Tom", "5 km", "3.5 km", "8")
PASSAGE = generate_text(60, "passage")
ITEMS = [
    (1, ORIGINAL),
    (1, ORIGINAL),
    (2, PASSAGE),
    (3, "name the bluest moon"),
    (4, "2, 3, 5, 7, 11, 13, 17"),
]
EDGE_CASE_ITEMS = [(5, None), (6, ""), (7, "the same")]
TEXTS = {
    "copy": ORIGINAL,
    "new_values": QUESTION.format(
        "Zoë", "Ali", "Zoë", "Zoë", "twelve miles", "1,200 miles", "7"
    ),
    "shouted": "!! ".join(ORIGINAL.upper().split()),
    "lower_case": ORIGINAL.lower().replace(" ", "\n"),
    "excerpt": " ".join(PASSAGE.split()[20:35]),
    "edited": " ".join(
        word if i % 10 else "an insertion" for i, word in enumerate(PASSAGE.split())
    ),
    "short_item": "name the bluest moon",
    "same_numbers": "2 3 5 7 11 13 17",
    "both": f"{ORIGINAL} {PASSAGE}",
    "inconsistent": QUESTION.format("Ann", "Bob", "Cem", "Dee", "4 kg", "2 hours", "9"),
    "other_numbers": "1, 4, 9, 16, 25, 36, 49",
    "phrase": " ".join(PASSAGE.split()[20:29]),
    "shuffled": " ".join(sorted(PASSAGE.split())),
}
IDS = {name: doc_id for doc_id, name in enumerate(TEXTS)}


def benchmark(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "item_id long, text string")
    )


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [
        (IDS[name], f"{generate_text(40, name)} {text} {generate_text(40, text)}")
        for name, text in TEXTS.items()
    ]
    return documents(spark, rows)


@pytest.fixture(scope="module")
def flags(spark, corpus):
    return {
        row.doc_id: row
        for row in flag_contamination(
            corpus, benchmark(spark, ITEMS + EDGE_CASE_ITEMS)
        ).collect()
    }


@pytest.mark.parametrize(
    "name, item, coverage",
    [
        ("copy", 1, 1),
        ("shouted", 1, 1),
        ("lower_case", 1, 1),
        ("excerpt", 2, 0.25),
        ("edited", 2, 0.9),
        ("short_item", 3, 1),
        ("same_numbers", 4, 1),
    ],
)
def test_flags_copies_of_benchmark_items(flags, name, item, coverage):
    assert flags[IDS[name]] == (IDS[name], True, 1, item, coverage, 0)


def test_flags_question_with_substituted_numbers_names_and_units(flags):
    assert flags[IDS["new_values"]][1:] == (True, 1, 1, 1, 11)


def test_value_heavy_questions_match_with_full_coverage(spark):
    templates = [
        "{0} runs {1} km in {2} minutes. How many km does {0} run in {3} minutes?",
        "add {4} and {4} to {4}",
        "{4} is the list of {0}",
    ]
    old, new = (" ".join(map(str, range(start, start + 40))) for start in (100, 200))
    items = [
        (item_id, template.format("Tom", 5, 20, 60, old))
        for item_id, template in enumerate(templates)
    ]
    copies = [template.format("Ali", 8, 30, 90, new) for template in templates]
    texts = [
        *copies,
        *[f"{generate_text(40, 1)} {text} {generate_text(40, 2)}" for text in copies],
        f"{new} " * 5_000,
    ]
    leaks = find_leaks(documents(spark, enumerate(texts)), benchmark(spark, items))
    assert_same_rows(
        leaks.select("doc_id", "item_id", "coverage"),
        [(doc_id, doc_id % 3, 1.0) for doc_id in range(6)],
    )


def test_detects_leak_despite_one_inconsistent_substitution(spark):
    templates = [
        "Tom keeps 3 red apples in a basket on the kitchen table and later buys {} green apples at the market "
        "near the old station. How many apples does he have when he gets home?",
        "a pond holds 3 frogs and then {} more jump in from the bank",
    ]
    items = benchmark(
        spark,
        [(item_id, template.format(3)) for item_id, template in enumerate(templates)],
    )
    docs = documents(
        spark,
        [(doc_id, template.format(4)) for doc_id, template in enumerate(templates)],
    )
    assert_same_rows(
        find_leaks(docs, items).select("doc_id", "item_id", "matched_tokens"),
        [(0, 0, 34), (1, 1, 13)],
    )


def test_breaks_coverage_ties_by_lowest_item_id(flags):
    assert flags[IDS["both"]][1:4] == (True, 2, 1)


@pytest.mark.parametrize(
    "name", ["inconsistent", "other_numbers", "phrase", "shuffled"]
)
def test_does_not_flag_superficially_similar_texts(flags, name):
    assert flags[IDS[name]] == (IDS[name], False, 0, None, 0, 0)


def test_results_are_unchanged_when_benchmark_is_too_large_to_broadcast(
    spark, corpus, flags, as_if_huge
):
    assert_same_rows(
        flag_contamination(corpus, benchmark(spark, ITEMS)), flags.values()
    )


def test_matches_all_items_sharing_a_frequent_instruction(spark):
    instruction = generate_text(20, "instruction")
    n_items = 3 * ENTRIES_PER_ROW
    items = [
        (item_id, f"{instruction} {generate_text(20, f'item {item_id}')}")
        for item_id in range(n_items)
    ]
    leaks = find_leaks(
        documents(spark, [(1, items[7][1]), (2, PASSAGE)]), benchmark(spark, items)
    ).collect()
    assert sorted((row.doc_id, row.item_id) for row in leaks) == [
        (1, item_id) for item_id in range(n_items)
    ]
    assert [row.item_id for row in leaks if row.coverage == 1] == [7]


def test_keeps_edge_case_rows_and_drops_long_text_with_trailing_leak(spark):
    contaminated = [
        (1, generate_text(200_000, "long") + " " + ORIGINAL),
        (2, PASSAGE),
        (2, PASSAGE),
    ]
    clean_df = drop_contaminated(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS + contaminated)),
        benchmark(spark, ITEMS),
    )
    assert_same_rows(
        clean_df, with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    )


def test_handles_empty_inputs(spark, corpus):
    assert (
        flag_contamination(documents(spark, []), benchmark(spark, ITEMS)).collect()
        == []
    )
    assert drop_contaminated(corpus, benchmark(spark, [])).count() == len(TEXTS)


def test_no_python_runs_on_executors(spark, corpus, capsys, monkeypatch):
    def explain_and_materialize(df):
        df.explain()
        return materialize(df)

    monkeypatch.setattr(
        "patronage.llm.decontamination.materialize", explain_and_materialize
    )
    find_leaks(corpus, benchmark(spark, ITEMS)).explain()
    plans = capsys.readouterr().out
    assert "regexp_extract_all" in plans and not re.search(
        "Python|Arrow|Pandas|NestedLoop|RDD", plans
    )
