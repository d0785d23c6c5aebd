"""Tests for reading and writing CSV files. All test data, including malformed input, is synthetic."""

import random
from datetime import datetime

import pytest

from patronage.functions.spellings import ParseOptions
from patronage.operators.deliveries import read_branch_lists, read_shop_exports
from patronage.operators.reports import SUM_COLUMNS, aggregate_by_label
from patronage.schema import DELIVERY_SCHEMA, PURCHASE_SCHEMA
from patronage.sources import csv_files
from patronage.sources.csv_lines import InvalidCsvError
from patronage.sources.segment_file import read_segments
from tests.compare import assert_same_rows
from tests.odd_tables import BRANCH_HEADER, BRANCH_LISTS, BYTE_ORDER_MARK, SHOP_HEADER


def write_text_file(tmp_path, text, name="file.csv"):
    (tmp_path / name).write_bytes(text.encode())
    return str(tmp_path / name)


def test_csv_round_trip_preserves_arbitrary_strings(spark, out):
    rng = random.Random(2)
    tokens = ["a", " ", "\t", '"', ",", "\n", "\r\n", "\r", "\\", "#", "ñ", "\xa0", "'"]
    values = [
        None,
        "",
        "NA",
        "null",
        *["".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(3_000)],
    ]
    df = spark.createDataFrame(
        zip(values, reversed(values)), "first string, last string"
    )
    csv_files.write_csv(df, out)
    assert_same_rows(csv_files.read_csv(spark, out, df.schema), df)


def test_write_csv_only_overwrites_previous_exports(spark, tmp_path):
    unrelated_file = write_text_file(tmp_path, "keep me", "notes.txt")
    for path in (unrelated_file, str(tmp_path)):
        with pytest.raises(ValueError, match="not an earlier export"):
            csv_files.write_csv(spark.range(1), path)
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_read_transactions_resolves_columns_by_name(spark, tmp_path):
    text = "order_value,note,purchase_date,order_id,customer_id\r\n"
    text += "1.5,x,2024-01-02T03:04:05,007, C1\r\n,,2024-01-02,,\r\n"
    assert csv_files.read_transactions(
        spark, write_text_file(tmp_path, BYTE_ORDER_MARK + text)
    ).collect() == [
        (" C1", "007", datetime(2024, 1, 2, 3, 4, 5), 1.5),
        (None, None, datetime(2024, 1, 2), None),
    ]


def test_missing_column_or_invalid_value_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="has no column purchase_date"):
        csv_files.read_transactions(
            spark, write_text_file(tmp_path, "customer_id,order_id,order_value\n")
        )
    with pytest.raises(Exception, match="order_value is not a double: free"):
        csv_files.read_transactions(
            spark, write_text_file(tmp_path, f"{SHOP_HEADER}\nC1,W1,,free\n")
        ).collect()


@pytest.mark.parametrize("customer", ['"C,1"', '"C\r\n\n1"'])
def test_large_file_is_splittable_even_with_multiline_records(
    spark, tmp_path, small_splits, customer
):
    path = write_text_file(
        tmp_path, SHOP_HEADER + f"\n{customer},W1,2024-01-01,1" * 200
    )
    purchases = csv_files.read_csv(spark, path, PURCHASE_SCHEMA)
    assert purchases.rdd.getNumPartitions() > 1
    assert purchases.groupBy("customer_id").count().collect() == [
        (customer.strip('"'), 200)
    ]


@pytest.mark.parametrize("other_part", ["A,W,2025-01-01,1", '"A\nB",W,2025-01-01,1'])
@pytest.mark.parametrize(
    "text, status",
    [
        (
            f'{SHOP_HEADER}\nA,W,2025-01-01,1\n"B,W,2025-01-01,1'
            + "\nC,W,2025-01-01,1" * 1_000,
            "malformed",
        ),
        (f'{SHOP_HEADER}\nA,12" pipe,2025-01-01,1\n', "malformed"),
        (f"{SHOP_HEADER}\nA,W,2025-01-01,1,204.50\n", "malformed"),
        (f'{SHOP_HEADER}\n"A,W",2025-01-01,1\n', "malformed"),
        ("customer_id,order_id,purchase_date\nA,W,2025-01-01\n", "missing_column"),
    ],
    ids=[
        "unclosed quote",
        "stray quote",
        "long record",
        "short record",
        "missing column",
    ],
)
def test_invalid_part_file_raises_with_file_name(
    spark, tmp_path, text, status, other_part
):
    write_text_file(tmp_path, f"{SHOP_HEADER}\n{other_part}\n", "a-sound.csv")
    write_text_file(tmp_path, text, "damaged.csv")
    with pytest.raises(InvalidCsvError, match=f"damaged.csv: {status}"):
        csv_files.read_transactions(spark, str(tmp_path))


def test_custom_date_formats_and_null_values_are_opt_in(spark, tmp_path):
    text = f'{SHOP_HEADER}\nNA,null,02/03/2026,N/A\nB,W,26/02/2026,"NA"\nC,W,9.3.2025 02:30,1\nD,W,NA,2\n'
    options = ParseOptions(
        ["MM/dd/yyyy", "dd/MM/yyyy", "d.M.yyyy HH:mm"], ["NA", "N/A", "null"]
    )
    expected = [
        ("NA", "null", datetime(2026, 2, 3), None),
        ("B", "W", datetime(2026, 2, 26), None),
    ]
    expected += [("C", "W", datetime(2025, 3, 9, 2, 30), 1.0), ("D", "W", None, 2.0)]
    assert_same_rows(
        csv_files.read_transactions(spark, write_text_file(tmp_path, text), options),
        expected,
    )
    with pytest.raises(
        Exception, match="file.csv: purchase_date is not a timestamp_ntz: 02/03/2026"
    ):
        csv_files.read_transactions(spark, str(tmp_path)).collect()

    bad_rows = "".join(
        f"E,W,{day},1\n"
        for day in (
            "02/30/2026",
            "2/3/2026",
            "01/01/0000",
            "02/03/2026 ",
            "02/03/20261",
        )
    )
    files = spark.createDataFrame([(1, "shop.csv", text + bad_rows)], DELIVERY_SCHEMA)
    assert_same_rows(
        read_shop_exports(files, options).purchases.select(*PURCHASE_SCHEMA.names),
        expected,
    )
    assert read_shop_exports(files).purchases.isEmpty()


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.fixture(scope="module")
def delivered(spark):
    files = spark.createDataFrame(
        [(i, "list", text) for i, text in enumerate(BRANCH_LISTS)], DELIVERY_SCHEMA
    )
    result = read_branch_lists(files)
    return {
        row.file_id: row for row in result.verdicts.collect()
    }, result.sums.collect()


@pytest.mark.parametrize(
    "no",
    [i for i, text in enumerate(BRANCH_LISTS) if BYTE_ORDER_MARK not in (text or "")],
)
def test_read_segments_matches_read_branch_lists(spark, tmp_path, delivered, no):
    validation = delivered[0][no]
    text = BRANCH_LISTS[no]
    path = (
        str(tmp_path / "absent.csv")
        if text is None
        else write_text_file(tmp_path, text)
    )
    if validation.status == "ok":
        expected = [
            [row[name] for name in ("segment", *SUM_COLUMNS)]
            for row in delivered[1]
            if row.file_id == no
        ]
        assert_same_rows(aggregate_by_label(read_segments(spark, path)), expected)
    else:
        with pytest.raises(
            InvalidCsvError, match=validation.missing_column
        ) as exc_info:
            read_segments(spark, path)
        assert exc_info.value.status == validation.status


def test_quote_state_is_tracked_across_file_splits(spark, tmp_path, small_splits):
    text = BRANCH_HEADER + '\n"a\n \n""b""\nc",1,2,3' * 300
    segments = read_segments(spark, write_text_file(tmp_path, text))
    assert segments.groupBy("segment").count().collect() == [('a\n \n"b"\nc', 300)]
    with pytest.raises(InvalidCsvError, match="malformed"):
        read_segments(
            spark, write_text_file(tmp_path, text + '\nLost,1,2,"3', "cut.csv")
        )


def test_each_part_file_uses_its_own_header(spark, tmp_path, small_splits):
    write_text_file(
        tmp_path, BRANCH_HEADER + "\nLost,1,2,3" * 300 + f"\n{BRANCH_HEADER}", "one.csv"
    )
    write_text_file(
        tmp_path, "segment,monetary,frequency,recency\nLost,3,2,1\n", "two.csv"
    )
    df = read_segments(spark, str(tmp_path))
    assert_same_rows(
        df.groupBy(*df.columns).count(),
        [("Lost", "1", "2", "3", 301), (*df.columns, 1)],
    )
