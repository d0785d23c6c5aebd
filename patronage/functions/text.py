"""Normalization and parsing of manually entered labels and numbers."""

import math
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_NUMBER_PATTERN = (
    r"\A\p{IsWhite_Space}*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
)
_ACCENTED_LATIN = range(0xC0, 0x180)
_END_OF_CASED_PLANES = 0x20000


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's `trim` removes only spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null. Columns of other types pass through unchanged."""
    return F.when(text.cast("string") != "", text)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number, allowing leading whitespace; null if the text is invalid."""
    number = F.coalesce(text.try_cast("double"), strip(text).try_cast("double"))
    return F.when(text.rlike(_NUMBER_PATTERN) & (F.abs(number) < math.inf), number)


def equals_ignoring_case(text: Column, target: str) -> Column:
    """Test for equality using simple Unicode case folding, which is locale-independent."""
    folded = _simple_casefold(target)
    variants = "".join(
        letter
        for letter in _casefoldable_letters()
        if _simple_casefold(letter) in folded
    )
    return F.translate(text, variants, _simple_casefold(variants)) == folded


def normalize_text(text: Column) -> Column:
    """Trim and lowercase the text, and remove accents from Latin letters."""
    accented = "".join(map(chr, _ACCENTED_LATIN))
    unaccented = "".join(unicodedata.normalize("NFD", letter)[0] for letter in accented)
    return F.lower(
        F.translate(F.regexp_replace(strip(text), r"\p{Mn}", ""), accented, unaccented)
    )


def _simple_casefold(text: str) -> str:
    """Case-fold each letter to exactly one letter, so that a sharp s does not become 'ss'."""
    return "".join(
        next(
            form
            for form in (letter.casefold(), letter.lower(), letter)
            if len(form) == 1
        )
        for letter in text
    )


@cache
def _casefoldable_letters() -> str:
    return "".join(
        letter
        for letter in map(chr, range(_END_OF_CASED_PLANES))
        if letter.casefold() != letter
    )
