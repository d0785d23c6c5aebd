"""Strict reader for segment files of any size, used as input to the report."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from patronage.functions.csv_text import CsvColumns
from patronage.schema import REPORT_INPUT_COLUMNS
from patronage.sources.csv_lines import read_records


def read_segments(
    spark: SparkSession, path: str, extra: Sequence[str] = ()
) -> DataFrame:
    """Validate a segment file or directory of part files and return the label, metric and `extra` columns as strings.

    The same rules apply as for submitted branch files: header names are trimmed and lowercased, may appear
    in any order, and the last occurrence of a duplicate name is used. An invalid file raises `InvalidCsvError`.
    """
    columns = CsvColumns([*REPORT_INPUT_COLUMNS, *extra], hand_kept=True)
    return read_records(spark, path, columns, allow_empty=False).drop("file")
