"""Strict RFC 4180 validation and parsing of CSV text stored in a column.

Spark's CSV reader applies one schema to all files and tolerates invalid quoting, whereas each input
file has its own header and must be rejected if malformed. All patterns are possessive, so they
run in linear time and constant stack space on input of any length.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.text import strip

_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",\n]*+'
_PADDING_PATTERN = r"[\p{IsWhite_Space}&&[^\n]]*+"
_RECORD_PATTERN = r'(?:[^"\r\n]++|\r(?!\n|\z)|"[^"]*+")++'


def quote_count(text: Column) -> Column:
    """Count the double quotes in the text."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit('"')))


def field_count(record: Column) -> Column:
    """Count the fields in a correctly quoted record."""
    outside_quotes = F.when(
        record.contains('"'), F.regexp_replace(record, '"[^"]*+"', "")
    ).otherwise(record)
    return (
        F.octet_length(outside_quotes)
        - F.octet_length(F.replace(outside_quotes, F.lit(",")))
        + 1
    )


def split_records(text: Column) -> Column:
    """Split a correctly quoted file into records, dropping line terminators and empty lines."""
    return F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0)


@dataclass(frozen=True)
class CsvColumns:
    """The columns to extract from CSV files that each have their own header.

    Header names must match exactly, and the first occurrence of a duplicate name is used. Set `hand_kept`
    for manually maintained files: whitespace may precede a quoted field, header names are trimmed and
    lowercased, and the last occurrence of a duplicate is used.
    """

    names: Sequence[str]
    hand_kept: bool = False

    def is_well_quoted(self, text: Column) -> Column:
        """Check that every quote in a file or record opens a field, closes one or is escaped by doubling."""
        return ~text.contains('"') | text.rlike(
            rf"\A{self._field}(?:(?:,|\r?\n){self._field})*+\r?\z"
        )

    def may_be_header(self, record: Column) -> Column:
        """Check that the record contains every column name, a necessary condition for a valid header."""
        checks = [
            (
                record.rlike(rf"(?iu)\Q{name}\E")
                if self.hand_kept
                else record.contains(name)
            )
            for name in self.names
        ]
        return reduce(and_, checks)

    def with_layout(self, files: DataFrame, header: Column) -> DataFrame:
        """Parse the header and add its field count (`width`), column indices (`slots`) and first `missing_column`."""
        names = F.lit(list(self.names))
        with_header = files.withColumn("titles", self._fields(header))
        with_indices = with_header.withColumns(
            {"width": F.size("titles"), "slots": F.transform(names, self._slot)}
        )
        first_missing = F.get(
            F.filter(names, lambda _, i: F.get("slots", i).isNull()), 0
        )
        return with_indices.withColumn("missing_column", first_missing).drop("titles")

    def with_values(self, records: DataFrame) -> DataFrame:
        """Parse `record` into the named string columns using its file's layout. Unquoted empty fields become null.

        `ragged` flags records whose field count differs from the header's.
        """
        with_fields = records.withColumn("fields", self._fields(F.col("record")))
        values = {
            name: F.expr(_unquote(f"get(fields, slots[{i}])"))
            for i, name in enumerate(self.names)
        }
        is_ragged = F.col("record").isNotNull() & (F.size("fields") != F.col("width"))
        return with_fields.withColumns({**values, "ragged": is_ragged}).drop(
            "fields", "slots", "width"
        )

    @property
    def _field(self) -> str:
        return f"{_PADDING_PATTERN if self.hand_kept else ''}({_FIELD_PATTERN})"

    def _fields(self, record: Column) -> Column:
        matches = F.regexp_extract_all(
            F.concat(record, F.lit(",")), F.lit(f"{self._field},"), 1
        )
        return F.when(record.contains('"'), matches).otherwise(F.split(record, ","))

    def _slot(self, name: Column) -> Column:
        headers = F.expr(f"transform(titles, title -> {_unquote('title')})")
        if self.hand_kept:
            return F.array_max(
                F.transform(
                    headers, lambda header, i: F.when(F.lower(strip(header)) == name, i)
                )
            )
        return F.array_min(
            F.transform(headers, lambda header, i: F.when(header == name, i))
        )


def _unquote(field: str) -> str:
    """Build SQL to unquote a field. A SQL string needs one JVM call, whereas a `Column` needs dozens per field."""
    unescaped = f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""CASE WHEN startswith({field}, '"') THEN {unescaped} WHEN {field} != '' THEN {field} END"""
