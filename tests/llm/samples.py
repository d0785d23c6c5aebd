"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.support.small import create_small_df

SYLLABLES = "ka lo mi nu pe ra si to vu wa é ü".split()
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    score predicted severity grade toxic p_toxic pii_spans held_out label draw row key word tokens start size
    count digest bucket family host cohort partition rank vector shard ids _salt _right_doc_id odd.name
""".split()


def words(count: int, seed: object) -> list[str]:
    """Generate synthetic words deterministically from the seed."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(word_count: int, seed: object) -> str:
    """Generate a text with the given number of words."""
    return " ".join(words(word_count, seed))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with three partitions."""
    return create_small_df(spark, rows, "doc_id long, text string").repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in CONFLICTING_COLUMN_NAMES."""
    return df.withColumns({name: F.lit("own") for name in CONFLICTING_COLUMN_NAMES})


# Nulls, empty, blank and very long texts, a very long word, and a duplicate row.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n"),
    (9004, generate_text(450_000, "long")),
    (9005, "x" * 30_000),
    (9006, "the same row twice"),
    (9006, "the same row twice"),
    (None, "a row without an id"),
    (-9007, "Ünï cödé \x00 日本語 🙂"),
]
