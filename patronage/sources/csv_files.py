"""Read and write UTF-8 CSV files with headers, with lossless round trips.

A path is either a single file or a directory of part files, each with its own header.
"""

from collections.abc import Sequence
from fnmatch import fnmatchcase

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from patronage.functions.csv_text import CsvColumns
from patronage.functions.spellings import STRICT_PARSING, ParseOptions
from patronage.schema import (
    PURCHASE_SCHEMA,
    SCORE_FILE_SCHEMA,
    SCORE_TABLE_SCHEMA,
    SEGMENT_FILE_SCHEMA,
)
from patronage.sources.csv_lines import read_records
from patronage.sources.stages import MARKER_PREFIX
from patronage.support import filesystem

MAX_ROWS_PER_PART = 1_000_000

_CSV_OPTIONS = {"header": True, "escape": '"', "encoding": "UTF-8"}
# A non-empty `nullValue` lets the reader distinguish a quoted empty string from a null.
_NULL_SENTINEL = "\0absent\0"


def write_csv(df: DataFrame, path: str, folders: Sequence[str] = ()) -> None:
    """Write a CSV export, partitioned by the columns in `folders`.

    Overwrites a previous export at `path`. Raises `ValueError` if the path contains anything else.
    """
    _validate_overwrite_path(df.sparkSession, path, folders)
    writer = df.write.mode("overwrite").options(
        **_CSV_OPTIONS,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        maxRecordsPerFile=MAX_ROWS_PER_PART,
        partitionOverwriteMode="static",
    )
    writer.partitionBy(*folders).csv(path)


def create_export_reader(spark: SparkSession) -> DataFrameReader:
    """Configure Spark's built-in reader for partitioned `write_csv` exports. It performs no validation."""
    return spark.read.options(**_CSV_OPTIONS, nullValue=_NULL_SENTINEL, multiLine=True)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    parse_options: ParseOptions = STRICT_PARSING,
) -> DataFrame:
    """Read the columns of `schema` by name.

    Invalid quoting, a wrong field count or a missing column raises `InvalidCsvError` eagerly. A value that
    cannot be cast to its column type fails the job that evaluates it. Both errors include the file path.
    """
    raw_records = read_records(spark, path, CsvColumns(schema.names))
    return raw_records.select(*[_cast_field(field, parse_options) for field in schema])


def read_transactions(
    spark: SparkSession, path: str, parse_options: ParseOptions = STRICT_PARSING
) -> DataFrame:
    """Read purchase transactions from CSV."""
    return read_csv(spark, path, PURCHASE_SCHEMA, parse_options)


def read_scores(
    spark: SparkSession, path: str, null_values: Sequence[str] = ()
) -> DataFrame:
    """Read each customer's metrics and three scores from a score file or a segment file."""
    return read_csv(
        spark, path, SCORE_TABLE_SCHEMA, ParseOptions(missing_texts=null_values)
    )


def write_scores(scores: DataFrame, path: str) -> None:
    """Write the `SCORE_FILE_SCHEMA` columns as CSV."""
    write_csv(scores.select(*SCORE_FILE_SCHEMA.names), path)


def write_segments(segments: DataFrame, path: str) -> None:
    """Write the `SEGMENT_FILE_SCHEMA` columns as CSV."""
    write_csv(segments.select(*SEGMENT_FILE_SCHEMA.names), path)


def _validate_overwrite_path(
    spark: SparkSession, path: str, folders: Sequence[str]
) -> None:
    export_patterns = [
        "part-*.csv",
        "_SUCCESS",
        f"{MARKER_PREFIX}*",
        "_temporary",
        *[f"{name}=*" for name in folders[:1]],
    ]
    for name in filesystem.list_entry_names(spark, path):
        if not any(fnmatchcase(name, pattern) for pattern in export_patterns):
            raise ValueError(
                f"{path} is not an earlier export and will not be replaced: it holds {name}"
            )


def _cast_field(field: StructField, parse_options: ParseOptions) -> Column:
    raw_value = F.col(field.name)
    if field.dataType == StringType():
        return raw_value
    parse_attempts = [raw_value.try_cast(field.dataType)]
    if field.dataType == TimestampNTZType():
        parse_attempts.append(parse_options.local_time(raw_value))
    cast_error = F.raise_error(
        F.concat(
            "file",
            F.lit(f": {field.name} is not a {field.dataType.simpleString()}: "),
            raw_value,
        )
    )
    return F.when(
        parse_options.present(raw_value).isNotNull(),
        F.coalesce(*parse_attempts, cast_error),
    ).alias(field.name)
