"""Opt-in reader options for locale-specific date formats and null markers."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from patronage.functions.dates import timestamp_literal


@dataclass(frozen=True)
class ParseOptions:
    """Spark datetime patterns to try in order on non-ISO dates, and strings to treat as null.

    Both apply to dates and numbers only, so a customer named NA is not treated as null.
    """

    date_formats: Sequence[str] = ()
    missing_texts: Sequence[str] = ()

    def present(self, text: Column) -> Column:
        """Replace empty strings and null markers with null."""
        return F.when(~text.isin("", *self.missing_texts), text)

    def local_time(self, text: Column) -> Column:
        """Parse the text as `timestamp_ntz` with the first format that yields a valid date; null if none does."""
        return F.coalesce(
            *[_parse(text, pattern) for pattern in self.date_formats],
            F.lit(None).cast("timestamp_ntz"),
        )


STRICT_PARSING = ParseOptions()


def _parse(text: Column, pattern: str) -> Column:
    """Parse via UTC, which has no DST gaps, because only timezone-aware parsing has a variant that does not raise."""
    instant = F.try_to_timestamp(F.concat(text, F.lit(" Z")), F.lit(f"{pattern} X"))
    timestamp = F.timestamp_add(
        "MICROSECOND", F.unix_micros(instant), timestamp_literal(date(1970, 1, 1))
    )
    return F.when(F.year(timestamp).between(1, 9999), timestamp)
