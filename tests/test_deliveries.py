"""Test file ingestion against a reference CSV parser. All files, including malformed ones, are synthetic."""

import random
from collections import Counter

import pytest

from patronage.functions.text import WHITE_SPACE
from patronage.operators.deliveries import read_branch_lists, read_shop_exports
from patronage.plans.deliveries import run_export_load, run_list_validation
from patronage.schema import DELIVERY_SCHEMA
from patronage.sources.stored import CommitLog
from tests.compare import assert_same_rows
from tests.odd_tables import BRANCH_HEADER, SHOP_HEADER
from tests.stops import stopped_before_marking


def parse_csv(text, padded):
    """Parse CSV text character by character and return its records, or None if the quoting is invalid."""
    records, record, pos = [], [], 0
    text += "\n"

    def newline_length(offset):
        return next(
            (
                len(newline)
                for newline in ("\n", "\r\n")
                if text.startswith(newline, offset)
            ),
            0,
        )

    while pos < len(text):
        if not record and newline_length(pos):
            pos += newline_length(pos)
            continue
        while padded and text[pos] in WHITE_SPACE and not newline_length(pos):
            pos += 1
        field = ""
        if text[pos] == '"':
            while text[pos] == '"':
                closing_quote = text.find('"', pos + 1)
                if closing_quote < 0:
                    return None
                field = field + text[pos:closing_quote]
                pos = closing_quote + 1
            field = field[1:]
        else:
            while text[pos] not in ',"' and not newline_length(pos):
                field, pos = field + text[pos], pos + 1
        record.append(field)
        if newline_length(pos):
            records.append(record)
            record = []
        elif text[pos] != ",":
            return None
        pos += newline_length(pos) or 1
    return records


def generate_csv_bodies(row_template, count=600):
    rng = random.Random(4)
    values = [
        "a",
        "",
        " b",
        "c ",
        '"d"',
        '""',
        '"e,""f"""',
        '"g\r\nh"',
        '"\n\n"',
        "i\rj",
    ]
    noise = ['"', ",", " ", "\n", "\r", "\r\n", "\xa0", '""']
    for _ in range(count):
        body = ""
        for _ in range(rng.randrange(4)):
            body += row_template.format(*rng.choices(values, k=2)) + rng.choice(
                ["\n", "\r\n"]
            )
        offset = rng.randrange(len(body) + 1)
        yield rng.choice(
            [body, body[:offset], body[:offset] + rng.choice(noise) + body[offset:]]
        )


def make_deliveries_df(spark, contents):
    return spark.createDataFrame(
        [(i, f"file{i}.csv", text) for i, text in enumerate(contents)], DELIVERY_SCHEMA
    )


def test_read_shop_exports_matches_reference_parser(spark):
    contents = [
        f"purchase_date,order_value,customer_id,order_id\n{body}"
        for body in generate_csv_bodies(",,{},{}")
    ]
    expected = [
        (file_id, record_no, record[2] or None, record[3] or None, None, None)
        for file_id, text in enumerate(contents)
        for record_no, record in enumerate(parse_csv(text, padded=False) or [])
        if len(record) == 4 and record[:2] == ["", ""]
    ]
    assert len(expected) > 300
    assert_same_rows(
        read_shop_exports(make_deliveries_df(spark, contents)).purchases, expected
    )


def test_read_branch_lists_matches_reference_parser(spark):
    contents = [
        f"{BRANCH_HEADER}\n{body}" for body in generate_csv_bodies("{},1,2, {}")
    ]
    statuses, counts = [], Counter()
    for file_id, text in enumerate(contents):
        records = parse_csv(text, padded=True)
        well_formed = records is not None and all(
            len(record) == 4 for record in records
        )
        statuses.append(
            (
                file_id,
                "malformed" if not well_formed else "ok" if records[1:] else "no_data",
            )
        )
        counts.update(
            (file_id, record[0].strip(WHITE_SPACE))
            for record in (records[1:] if well_formed else [])
        )
    result = read_branch_lists(make_deliveries_df(spark, contents))
    assert_same_rows(result.verdicts.select("file_id", "status"), statuses)
    assert_same_rows(
        result.sums.select("file_id", "segment", "customers"),
        [(*key, n) for key, n in counts.items()],
    )


def test_large_file_preserves_record_numbers(spark):
    text = SHOP_HEADER + "".join(
        f'\n"C1",W1,,{record_no}' for record_no in range(1, 50_001)
    )
    purchases = read_shop_exports(make_deliveries_df(spark, [text])).purchases
    assert purchases.filter("record_no = order_value").count() == 50_000


@pytest.fixture
def exports(spark):
    mixed = f"{SHOP_HEADER}\nC1,W1,2024-01-01,1\nC1,W1\nC1,W1,2023-02-29,1\nC1,W1,,free\nC1,W1,,2"
    return make_deliveries_df(
        spark,
        [
            mixed,
            None,
            "customer_id\nC1",
            '"open',
            SHOP_HEADER,
            f"{SHOP_HEADER}\nC2,W2,,3",
        ],
    )


def test_load_quarantines_and_counts_rejected_records(exports, out):
    loaded = run_export_load(exports, out)
    assert_same_rows(
        loaded.quarantine.drop("file_name"),
        [
            (0, 2, "field_count", "C1,W1"),
            (0, 3, "bad_date", "C1,W1,2023-02-29,1"),
            (0, 4, "bad_amount", "C1,W1,,free"),
            (1, None, "unreadable", None),
            (2, 1, "missing_column", "C1"),
            (3, None, "malformed", None),
        ],
    )
    assert_same_rows(
        loaded.files.select("file_id", "accepted", "rejected"),
        [(0, 2, 3), (1, 0, 0), (2, 0, 1), (3, 0, 0), (4, 0, 0), (5, 1, 0)],
    )


def test_load_is_idempotent_across_failures_and_reruns(exports, out):
    run_export_load(exports.filter("file_id < 2"), out)
    with stopped_before_marking("load"):
        run_export_load(exports, out)
    run_export_load(exports, out)
    loaded = run_export_load(exports, out)
    assert_same_rows(
        loaded.purchases.select("file_id", "record_no"), [(0, 1), (0, 5), (5, 1)]
    )
    assert (loaded.files.count(), loaded.quarantine.count()) == (6, 6)


def test_rejected_lists_are_stored_with_status_and_content(spark, out):
    run_list_validation(
        make_deliveries_df(spark, [f"{BRANCH_HEADER}\nLost,1,2,3", "segment\nLost"]),
        out,
    )
    rejected = CommitLog(spark, out).read_latest("refused")
    assert rejected.collect() == [
        (1, "file1.csv", "missing_column", "recency", "segment\nLost")
    ]
