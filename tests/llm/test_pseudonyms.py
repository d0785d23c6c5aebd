"""All numbers, addresses, keys and passwords in this module are synthetic test data."""

import re
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from patronage.llm.feistel import Permutation
from patronage.llm.formats import FormatPreservingCipher, iban_remainder, luhn_checksum
from patronage.llm.pseudonyms import pseudonymize, reidentify, replace_pii
from tests.compare import assert_same_rows
from tests.llm.samples import EDGE_CASE_ROWS, documents, with_conflicting_columns

KEY = b"test key"
VALUES = [
    ("card", "4111111111111111"),
    ("card", "4111 1111 1111 1112"),
    ("card", "3782-822463-10005"),
    ("iban", "GB82 WEST 1234 5698 7654 32"),
    ("iban", "DE89370400440532013000"),
    ("social_security", "123-45-6789"),
    ("phone", "+1 (017) 555-0113"),
    ("phone", "415-555-0100"),
    ("phone", "+44 20 7946 0958"),
    ("ip_address", "192.0.2.17"),
    ("date", "1987-02-28"),
    ("date", "03/04/1999"),
    ("date", "25/12/2001"),
    ("date", "24.12.2001"),
    ("email", "Éa.lo_34@mail7.example.com"),
    ("access_key", "AKIA" + "EXAMPLE0" * 2),
    ("password", "password=00aa11bb22cc33dd"),
]


def replaced(text, key=KEY, step=1):
    return replace_pii(text, FormatPreservingCipher(key, step))[0]


def shape(text):
    return [
        char.isupper() if char.isalpha() else char.isdigit() or char for char in text
    ]


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_permutation_is_bijective(size):
    permutation = Permutation(KEY, size)
    permuted = [permutation.forward(number) for number in range(size)]
    assert (
        sorted(permuted)
        == [permutation.backward(value) for value in permuted]
        == list(range(size))
    )
    with pytest.raises(ValueError):
        permutation.forward(size)


def test_cipher_has_no_fixed_points_or_collisions():
    encrypted = [
        FormatPreservingCipher(KEY).number("digits", number, 100)
        for number in range(100)
    ]
    assert sorted(encrypted) == list(range(100)) and all(
        value != number for number, value in enumerate(encrypted)
    )


@pytest.mark.parametrize("kind, value", VALUES)
def test_replace_pii_preserves_format_and_is_reversible(kind, value):
    text = f"über {value}%%% and {value}."
    result, spans = replace_pii(text, FormatPreservingCipher(KEY))
    first, second = (result[start:end] for _, start, end in spans)
    assert [span[0] for span in spans] == [kind, kind] and first == second != value
    assert (
        shape(result) == shape(text)
        and result != replaced(text, b"other key")
        and replaced(result, step=-1) == text
    )


@pytest.mark.parametrize("length", [257, 600, 20_001])
def test_long_secret_is_fully_replaced(length):
    # Synthetic token, not a real credential.
    text = f"token = {('eyJh0.bGc-9' * length)[: length - 1]}x, and more"
    result, spans = replace_pii(text, FormatPreservingCipher(KEY))
    assert spans == [("password", 0, 8 + length)]
    assert all(
        result[start : start + 12] != text[start : start + 12]
        for start in range(8, length - 3)
    )
    assert (
        shape(result) == shape(text)
        and result.endswith(", and more")
        and replaced(result, step=-1) == text
    )


def test_card_number_inside_invalid_iban_is_replaced():
    card = "4111 1111 1111 1111"
    assert (
        replaced(f"order AB12 {card} paid")
        == f"order AB12 {replaced(card)} paid"
        != f"order AB12 {card} paid"
    )


def test_checksums_and_dates_stay_valid():
    for key in (bytes([number]) for number in range(30)):
        assert (
            luhn_checksum(replaced("4111111111111111", key))
            == 0
            != luhn_checksum(replaced("4111111111111112", key))
        )
        assert iban_remainder(replaced("GB82 WEST 1234 5698 7654 32", key)) == 1
        assert 1900 <= date.fromisoformat(replaced("2000-02-29", key)).year < 2100
        assert re.fullmatch(
            r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", replaced("123-45-6789", key)
        )


def test_pseudonyms_are_consistent_across_formats():
    assert replaced("4111 1111 1111 1111").replace(" ", "") == replaced(
        "4111111111111111"
    )
    assert replaced("+14155550100")[2:] == re.sub(r"\D", "", replaced("(415) 555-0100"))
    assert replaced("Kalo@Example.org").lower() == replaced("kalo@example.org")
    formats = {
        "2001-03-05": "%Y-%m-%d",
        "March 5, 2001": "%B %d, %Y",
        "5.3.2001": "%d.%m.%Y",
        "3/5/2001": "%m/%d/%Y",
    }
    assert (
        len(
            {
                datetime.strptime(replaced(text), date_format)
                for text, date_format in formats.items()
            }
        )
        == 1
    )


def test_adjacent_values_are_replaced_independently():
    values = [
        "+1 (826) 555-0181",
        "198.51.100.204",
        "4111111111111111",
        "5555555555554444",
        "10.0.0.1",
        "a.1@b.org",
    ]
    assert replaced(" ".join(values)) == " ".join(map(replaced, values))


def test_values_that_fail_validation_are_unchanged():
    text = """Version 2.0. 1.2.3.4.5 256.1.1.1 2023-02-30 1492-10-12 000-12-3456 1700000000000 3.1415926535897932
        DE00370400440532013000 12345678901234567890 a secret: happiness, +1 2, me@home, 1990-2000"""
    assert replace_pii(text, FormatPreservingCipher(KEY)) == (text, [])


def test_pseudonymize_is_consistent_across_documents_and_reversible(spark):
    docs = documents(
        spark,
        [(doc_id, f"🙂 {value} end") for doc_id, (_, value) in enumerate(VALUES * 2)],
    )
    result = pseudonymize(docs, KEY)
    rows = result.orderBy("doc_id").collect()
    assert [row.text for row in rows] == [
        f"🙂 {replaced(value)} end" for _, value in VALUES * 2
    ]
    assert [tuple(*row.pii_spans) for row in rows] == [
        (kind, 2, 2 + len(value)) for kind, value in VALUES * 2
    ]
    assert_same_rows(reidentify(result.drop("pii_spans"), KEY), docs)


def test_edge_case_rows_are_unchanged(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    assert_same_rows(pseudonymize(docs, KEY, spans=None), docs)
    assert [row.pii_spans for row in pseudonymize(docs, KEY).collect()] == [[]] * len(
        EDGE_CASE_ROWS
    )
    assert pseudonymize(documents(spark, []), KEY).collect() == []


def test_long_text_is_fully_scanned_and_n_chars_is_updated(spark):
    docs = documents(spark, [(1, "word " * 400_000 + "May 1, 2001")]).withColumn(
        "n_chars", F.length("text")
    )
    row = pseudonymize(docs, KEY).first()
    assert (
        row.text == "word " * 400_000 + replaced("May 1, 2001")
        and row.n_chars == len(row.text) > 2_000_011
    )
