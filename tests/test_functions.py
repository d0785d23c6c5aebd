import random
import sys
from datetime import date, datetime
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from patronage.functions import dates, money, text


def evaluate_column(spark, rows, schema, column):
    return [
        row[0] for row in spark.createDataFrame(rows, schema).select(column).collect()
    ]


@pytest.mark.parametrize(
    ("half_even", "mode"), [(False, ROUND_HALF_UP), (True, ROUND_HALF_EVEN)]
)
@pytest.mark.parametrize("places", [1, 2])
def test_rounded_ratio_matches_exact_decimal_rounding(spark, half_even, mode, places):
    rng = random.Random(1)
    pairs = [
        (Decimal(num) / 100, Decimal(denom))
        for num in range(-130, 131, 5)
        for denom in (-4, 1, 2, 3)
    ]
    pairs += [
        (
            Decimal(rng.randrange(-(10**16), 10**16)) / 100,
            Decimal(rng.randrange(1, 10**9)),
        )
        for _ in range(50)
    ]
    pairs += [
        (Decimal(tie * 10**9 + offset), Decimal(10**12))
        for tie in (125, 250, -250)
        for offset in (-1, 0, 1)
    ]
    ratio = money.rounded_ratio(F.col("top"), F.col("bottom"), places, half_even)
    actual = evaluate_column(
        spark, pairs, "top decimal(30, 2), bottom decimal(30, 2)", ratio
    )
    assert actual == [
        float((num / denom).quantize(Decimal(10) ** -places, mode))
        for num, denom in pairs
    ]


def test_division_by_zero_returns_null(spark):
    one, zero = F.lit(1), F.lit(0)
    assert spark.range(1).select(
        money.rounded_ratio(one, zero, 1), money.percent(one, zero)
    ).first() == (None, None)


@pytest.mark.parametrize(
    ("amounts", "total"),
    [
        ([0.1, 0.2, -0.3], "0"),
        ([1.005, 9_999.99, 10_000.01, 1e20], "100000000000000020001.005"),
        ([None, float("nan"), float("inf"), 2.5], "2.5"),
        ([None, float("-inf")], None),
    ],
)
def test_sums_are_exact_and_skip_non_finite_values(spark, amounts, total):
    actual = evaluate_column(
        spark,
        [(amount,) for amount in amounts],
        "amount double",
        money.exact_sum("amount", empty=None),
    )
    assert actual == [total and Decimal(total)]


def test_deterministic_sum_is_independent_of_partitioning(spark):
    def compute_sum(num_partitions):
        return (
            spark.range(0, 20_000, 1, num_partitions)
            .agg(money.deterministic_sum(F.sin("id") * 7))
            .first()[0]
        )

    assert compute_sum(1) == compute_sum(3) == compute_sum(8)
    assert compute_sum(1) == pytest.approx(
        spark.range(20_000).agg(F.sum(F.sin("id") * 7)).first()[0], abs=1e-10
    )


def test_calendar_days_count_date_boundaries_and_elapsed_days_count_full_days(spark):
    expected = {
        "2026-02-25 18:00:00": [1, 0],
        "2026-02-25 00:00:00": [1, 1],
        "2026-02-26 06:00:00": [0, -1],
        "2026-02-28 00:00:00": [-2, -2],
        "2025-07-01 00:30:00": [240, 239],
        None: [None, None],
    }
    timestamp = F.col("time").cast("timestamp_ntz")
    as_of = date(2026, 2, 26)
    day_counts = F.array(
        dates.calendar_days(timestamp, as_of), dates.elapsed_days(timestamp, as_of)
    )
    assert evaluate_column(
        spark, [(ts,) for ts in expected], "time string", day_counts
    ) == list(expected.values())


def test_elapsed_days_uses_as_of_time_of_day(spark):
    days = dates.elapsed_days(
        F.col("time").cast("timestamp_ntz"), datetime(2026, 2, 26, 12)
    )
    assert evaluate_column(
        spark, [("2026-02-25 12:00:00",), ("2026-02-25 12:00:01",)], "time string", days
    ) == [1, 0]


def test_month_ends_handles_year_boundaries_and_leap_years():
    actual = dates.month_ends(date(2023, 12, 5), date(2024, 2, 1))
    assert actual == [date(2023, 12, 31), date(2024, 1, 31), date(2024, 2, 29)]
    assert dates.month_ends(date(2024, 2, 1), date(2024, 1, 1)) == []


def test_parse_number_is_strict(spark):
    valid = {
        "12": 12,
        " \t\xa0-1.5": -1.5,
        "+.5": 0.5,
        "5.": 5,
        "1E3": 1000,
        "2e-2": 0.02,
    }
    invalid = [
        None,
        "",
        " ",
        "12 ",
        "12\n",
        "1d",
        "1f",
        "0x1",
        "NaN",
        "Infinity",
        "1e999",
        "1,2",
        ".",
        "٣",
        "1e",
    ]
    rows = [(value,) for value in [*valid, *invalid]]
    actual = evaluate_column(
        spark, rows, "value string", text.parse_number(F.col("value"))
    )
    assert actual == [*valid.values(), *[None] * len(invalid)]


def test_whitespace_matches_unicode_definition():
    separators = set("\x1c\x1d\x1e\x1f")
    assert (
        set(text.WHITE_SPACE)
        == set(filter(str.isspace, map(chr, range(sys.maxunicode)))) - separators
    )


@pytest.mark.parametrize(
    ("wanted", "equal", "different"),
    [
        (
            "At Risk",
            ["AT RISK", "at ri\N{LATIN SMALL LETTER LONG S}\N{KELVIN SIGN}"],
            ["At Rısk", "AT RİSK"],
        ),
        ("At Risk", ["at risk"], ["At  Risk", " At Risk"]),
        ("Straße", ["STRAẞE"], ["STRASSE"]),
        ("οδός", ["ΟΔΌΣ", "οδόσ"], ["οδος"]),
        ("1.*", ["1.*"], ["12"]),
    ],
)
def test_equals_ignoring_case_uses_simple_case_folding(spark, wanted, equal, different):
    rows = [(label,) for label in equal + different]
    actual = evaluate_column(
        spark, rows, "label string", text.equals_ignoring_case(F.col("label"), wanted)
    )
    assert actual == [True] * len(equal) + [False] * len(different)
