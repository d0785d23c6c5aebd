"""PII formats: detection patterns, validation and format-preserving pseudonymization."""

import math
import re
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from itertools import pairwise

from patronage.llm.feistel import Permutation

FIRST_DAY = date(1900, 1, 1).toordinal()
LAST_DAY = date(2099, 12, 31).toordinal()
MONTHS = "January February March April May June July August September October November December".split()
# Valid IP address octet values, keyed by number of digits.
_OCTETS = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# Maximum characters of a secret to permute as one number, since the cost is quadratic in the length.
_SECRET_CHUNK_SIZE = 256


@dataclass(frozen=True)
class FormatPreservingCipher:
    """Shifts a value by `step` positions along a keyed cycle over all values of its format.

    As a result, no value maps to itself, and negating `step` decrypts.
    """

    key: bytes
    step: int = 1

    def number(
        self,
        tweak: str,
        value: int,
        size: int,
        is_valid: Callable[[int], bool] = lambda _: True,
    ) -> int:
        """Return the next valid number in the cycle over `range(size)`. `value` itself must be valid."""
        permutation = Permutation(self.key, size, tweak)
        position = permutation.forward(value)
        while True:
            position = (position + self.step) % size
            if is_valid(value := permutation.backward(position)):
                return value

    def choices(self, tweak: str, values: list, domains: list) -> list:
        """Permute `values` jointly as one mixed-radix number, keeping each within its own domain."""
        encoded = 0
        for value, domain in zip(values, domains):
            encoded = encoded * len(domain) + domain.index(value)
        encoded = self.number(tweak, encoded, math.prod(map(len, domains)))
        decoded = []
        for domain in reversed(domains):
            encoded, index = divmod(encoded, len(domain))
            decoded.append(domain[index])
        return decoded[::-1]

    def characters(self, tweak: str, text: str) -> str:
        """Replace letters and digits with characters of the same Unicode category, preserving punctuation."""
        return "".join(
            self.choices(
                tweak, list(text), [_alphabet(character) for character in text]
            )
        )


def _alphabet(character: str) -> str:
    """Return the characters of the same Unicode category in the same block of 128 code points."""
    if not character.isalnum():
        return character
    category = unicodedata.category(character)
    start = ord(character) // 128 * 128
    return "".join(
        other
        for other in map(chr, range(start, start + 128))
        if unicodedata.category(other) == category
    )


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _replace_digits(value: str, digits: str) -> str:
    replacements = iter(digits)
    return re.sub("[0-9]", lambda _: next(replacements), value)


def luhn_checksum(digits: str) -> int:
    """Return the Luhn checksum, which is 0 for a valid card number."""
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(digits[::-1])
        )
        % 10
    )


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for a valid IBAN."""
    compact = iban.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
    )


def _pseudonymize_email(value: str, cipher: FormatPreservingCipher) -> str:
    """Permute the mailbox and domain separately, so addresses that share a domain still do afterwards."""
    mailbox, _, host = value.partition("@")
    domain, _, tld = host.rpartition(".")
    return f"{cipher.characters('mailbox', mailbox)}@{cipher.characters('domain', domain)}.{tld}"


def _pseudonymize_card(value: str, cipher: FormatPreservingCipher) -> str | None:
    """Pseudonymize a card number, preserving its first digit and Luhn checksum.

    16-digit numbers are accepted even with an invalid checksum, which could be caused by a typo.
    """
    digits = _extract_digits(value)
    checksum = luhn_checksum(digits)
    if len(digits) != 16 and (checksum or digits[0] not in "23456"):
        return None
    payload = digits[0] + cipher.characters("card", digits[1:-1])
    return _replace_digits(
        value, f"{payload}{(checksum - luhn_checksum(payload + '0')) % 10}"
    )


def _pseudonymize_iban(value: str, cipher: FormatPreservingCipher) -> str | None:
    if iban_remainder(value) != 1:
        return None
    account = _replace_digits(
        value[4:], cipher.characters("iban", _extract_digits(value[4:]))
    )
    return f"{value[:2]}{98 - iban_remainder(value[:2] + '00' + account):02d}{account}"


def _pseudonymize_phone(value: str, cipher: FormatPreservingCipher) -> str:
    """Permute all but the country code: a leading 1 in North American numbers, otherwise the first three digits."""
    digits = _extract_digits(value)
    is_north_american = not value.startswith("+") or (
        digits[0] == "1" and len(digits) == 11
    )
    prefix_length = len(digits) - 10 if is_north_american else 3
    return _replace_digits(
        value,
        digits[:prefix_length] + cipher.characters("phone", digits[prefix_length:]),
    )


def _pseudonymize_ssn(value: str, cipher: FormatPreservingCipher) -> str | None:
    def is_valid(ssn: int) -> bool:
        area = ssn // 10**6
        group = ssn // 10**4 % 100
        serial = ssn % 10**4
        return 0 < area < 900 and area != 666 and group > 0 and serial > 0

    ssn = int(_extract_digits(value))
    return (
        _replace_digits(value, f"{cipher.number('ssn', ssn, 10**9, is_valid):09d}")
        if is_valid(ssn)
        else None
    )


def _pseudonymize_ip_address(value: str, cipher: FormatPreservingCipher) -> str | None:
    fields = value.split(".")
    octets = [int(field) for field in fields]
    if max(octets) > 255:
        return None
    octets = cipher.choices(
        "ip", octets, [_OCTETS[len(str(octet))] for octet in octets]
    )
    return ".".join(
        str(octet).zfill(len(field)) for octet, field in zip(octets, fields)
    )


def _pseudonymize_date(value: str, cipher: FormatPreservingCipher) -> str | None:
    """Pseudonymize a date, preserving its format.

    Slash-separated dates are parsed month-first unless the first field exceeds 12. If such a date is
    day-first, the new day also exceeds 12, so it parses the same way.
    """
    parts = re.split(r"(\W+)", value)
    first, second, _ = fields = parts[::2]
    has_slashes = parts[1] == "/"
    order = "ymd" if first.isdigit() and len(first) == 4 else "dmy"
    if first in MONTHS or (has_slashes and order == "dmy" and int(first) <= 12):
        order = "mdy"
    raw = dict(zip(order, fields))
    named_month = raw["m"] in MONTHS
    try:
        day = date(
            int(raw["y"]),
            MONTHS.index(raw["m"]) + 1 if named_month else int(raw["m"]),
            int(raw["d"]),
        ).toordinal()
    except ValueError:
        return None
    if not FIRST_DAY <= day <= LAST_DAY:
        return None

    def is_valid(offset: int) -> bool:
        return (
            not (has_slashes and order == "dmy")
            or date.fromordinal(FIRST_DAY + offset).day > 12
        )

    new_date = date.fromordinal(
        FIRST_DAY
        + cipher.number("date", day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, is_valid)
    )
    width = 1 if named_month else min(len(first), len(second), 2)
    month = MONTHS[new_date.month - 1] if named_month else f"{new_date.month:0{width}d}"
    parts[::2] = map(
        {"y": str(new_date.year), "m": month, "d": f"{new_date.day:0{width}d}"}.get,
        order,
    )
    return "".join(parts)


def _pseudonymize_access_key(value: str, cipher: FormatPreservingCipher) -> str:
    return value[:4] + cipher.characters("access_key", value[4:])


def _pseudonymize_password(value: str, cipher: FormatPreservingCipher) -> str | None:
    """Pseudonymize the secret in a key-value pair. A letters-only value after a colon is skipped as prose.

    Long secrets are split into evenly sized chunks, so none is short enough to guess. Each chunk uses its
    own permutation.
    """
    prefix, secret = re.fullmatch(r"""(.*?[=:] ?["']?)(.*)""", value).groups()
    if secret.isalpha() and prefix.rstrip().endswith(":"):
        return None
    num_chunks = math.ceil(len(secret) / _SECRET_CHUNK_SIZE)
    bounds = pairwise(
        len(secret) * index // num_chunks for index in range(num_chunks + 1)
    )
    return prefix + "".join(
        cipher.characters(f"password{start or ''}", secret[start:end])
        for start, end in bounds
    )


def _with_boundaries(pattern: str) -> str:
    """Wrap `pattern` in ASCII-mode lookarounds so it cannot start inside a word or number, or precede more digits."""
    return rf"(?a:(?<![A-Za-z\d])(?<!\d\.)(?:{pattern})(?!\.?\d))"


_MONTH_PATTERN = f"(?:{'|'.join(MONTHS)})"

# Maps each PII type to its regex and its pseudonymizer, which returns None if the value fails validation.
# When two patterns match at the same position, the earlier entry takes precedence.
FORMATS: dict[str, tuple[str, Callable[[str, FormatPreservingCipher], str | None]]] = {
    "email": (
        r"(?<!\w)\w[\w.+-]{0,63}@(?:[\w-]{1,63}\.){1,6}[^\W\d_]{2,24}",
        _pseudonymize_email,
    ),
    "access_key": (
        r"\b(?:A[KS]IA[A-Z0-9]{16}|gh[opsu]_[A-Za-z0-9]{36})\b",
        _pseudonymize_access_key,
    ),
    "password": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? ?[=:] ?["']?[^\s"']{6,}[^\W_]""",
        _pseudonymize_password,
    ),
    "iban": (
        _with_boundaries(
            r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: \d{1,3})?)"
        ),
        _pseudonymize_iban,
    ),
    "card": (
        _with_boundaries(
            r"\d{13,19}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}"
        ),
        _pseudonymize_card,
    ),
    "ip_address": (
        _with_boundaries(r"\d{1,3}(?:\.\d{1,3}){3}"),
        _pseudonymize_ip_address,
    ),
    "social_security": (_with_boundaries(r"\d{3}-\d\d-\d{4}"), _pseudonymize_ssn),
    "phone": (
        _with_boundaries(
            r"(?:\+1[ .-]?|1[.-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+[1-9](?:\)?[ .-]?\(?\d){7,14}"
        ),
        _pseudonymize_phone,
    ),
    "date": (
        _with_boundaries(
            r"\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d\d?/\d\d?/\d{4}|\d\d?\.\d\d?\.\d{4}"
            rf"|{_MONTH_PATTERN} \d\d?, \d{{4}}|\d\d? {_MONTH_PATTERN} \d{{4}}"
        ),
        _pseudonymize_date,
    ),
}
