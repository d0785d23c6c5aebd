"""Format-preserving pseudonymization of personally identifiable information (PII).

Each validated value is replaced using a keyed Feistel permutation over its format. For a given key, a value
maps to the same pseudonym across documents and runs, without a shuffle or a mapping table.
"""

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from patronage.llm.formats import FORMATS, FormatPreservingCipher

_PII_PATTERN = re.compile(
    "|".join(f"(?P<{kind}>{pattern})" for kind, (pattern, _) in FORMATS.items())
)
# Prefilter: every supported PII value either contains one of these bytes or is an access key.
_PII_MARKER_BYTES = b"0123456789@=:_"


def pseudonymize(
    docs: DataFrame, key: bytes, spans: str | None = "pii_spans"
) -> DataFrame:
    """Replace PII throughout each row's `text` with format-preserving pseudonyms.

    Supports card numbers, IBANs, social security numbers, phone numbers, IPv4 addresses, dates from
    1900 to 2099, email addresses, access keys and passwords. Checksums and calendar dates stay valid.

    The column named by `spans` lists the (kind, start, end) of each pseudonym as code point offsets into
    the new text, overwriting any existing column of that name. If present, `n_chars` is adjusted when the
    text length changes, as it can for dates. Other columns, duplicate rows and null texts are preserved.
    """
    return _apply_cipher(docs, FormatPreservingCipher(key), spans)


def reidentify(docs: DataFrame, key: bytes) -> DataFrame:
    """Reverse `pseudonymize` using the same key. Zero padding in dates may not round-trip."""
    return _apply_cipher(docs, FormatPreservingCipher(key, step=-1), None)


def replace_pii(
    text: str, cipher: FormatPreservingCipher
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the text with PII replaced, and the (kind, start, end) span of each replacement.

    If a match fails validation, the search resumes one character after its start, as a valid value may
    begin inside it.
    """
    parts = []
    spans = []
    read_pos = 0
    write_pos = 0
    search_pos = 0
    while match := _PII_PATTERN.search(text, max(search_pos, read_pos)):
        search_pos = match.start() + 1
        if pseudonym := FORMATS[match.lastgroup][1](match[0], cipher):
            start = write_pos + match.start() - read_pos
            parts += [text[read_pos : match.start()], pseudonym]
            read_pos = match.end()
            write_pos = start + len(pseudonym)
            spans.append((match.lastgroup, start, write_pos))
    return "".join([*parts, text[read_pos:]]), spans


def _apply_cipher(
    docs: DataFrame, cipher: FormatPreservingCipher, spans: str | None
) -> DataFrame:
    if not cipher.key:
        raise ValueError("pseudonyms need a key")
    old_text = F.col("text.old")
    edit = F.col("text.edit")
    new_text = F.coalesce(edit["text"].cast("string"), old_text)
    columns = {"text": new_text}
    if "n_chars" in docs.columns:
        length_delta = F.when(edit["text"].isNull(), 0).otherwise(
            F.length(new_text) - F.length(old_text)
        )
        columns["n_chars"] = F.col("n_chars") + length_delta
    if spans:
        columns[spans] = edit["spans"]
    text = F.col("text").cast("string")
    return docs.withColumn(
        "text",
        F.struct(text.alias("old"), _replace_pii_column(text, cipher).alias("edit")),
    ).withColumns(columns)


def _replace_pii_column(text: Column, cipher: FormatPreservingCipher) -> Column:
    """Return a struct of the new text and its spans. Unchanged text is null to avoid sending it back to the JVM."""
    schema = StructType.fromDDL(
        "text binary, spans array<struct<kind: string, start: long, end: long>>"
    )

    def replace_in_text(raw: bytes | None) -> tuple[bytes | None, list]:
        if not raw or (
            len(raw.translate(None, _PII_MARKER_BYTES)) == len(raw)
            and b"AKIA" not in raw
            and b"ASIA" not in raw
        ):
            return None, []
        new_text, spans = replace_pii(raw.decode(errors="surrogateescape"), cipher)
        return new_text.encode(errors="surrogateescape") if spans else None, spans

    def replace_in_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [replace_in_text(raw.as_py()) for raw in texts], to_arrow_type(schema)
        )

    return F.arrow_udf(replace_in_batch, schema)(text.cast("binary"))
