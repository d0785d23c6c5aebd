"""Strict CSV reader that applies the same validation rules to files of any size.

Files are read as text lines, so even a single large file is split across all tasks. A first pass validates quoting
and counts delimiters without splitting fields, so a malformed file is rejected before any of its rows are used.

Numbered lines are materialized only when their order matters. A running quote count then determines
whether a line starts inside a quoted field, so no task has to scan a file from the beginning.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from patronage.functions.csv_text import CsvColumns, field_count, quote_count
from patronage.operators.ranking import with_running_totals
from patronage.support.joins import lookup
from patronage.support.scratch import materialize


class InvalidCsvError(ValueError):
    """Raised when a CSV file fails validation. `status` is unreadable, malformed, no_data or missing_column."""

    def __init__(self, path: str, status: str, detail: str):
        super().__init__(f"{path}: {status}: {detail}")
        self.status = status


def read_records(
    spark: SparkSession, path: str, columns: CsvColumns, allow_empty: bool = True
) -> DataFrame:
    """Return each data record's source `file` and requested columns as strings. Each file has its own header.

    Raises `InvalidCsvError` with the file path if a file has a stray or unclosed quote, has a record whose
    field count differs from the header's, or is missing a required column.
    """
    try:
        text_df = spark.read.text(path, lineSep="\n")
    except AnalysisException as error:
        raise InvalidCsvError(path, "unreadable", error.getCondition()) from error
    lines = text_df.select(
        "value", "_metadata.file_path", "_metadata.file_block_start"
    ).toDF("line", "file", "block")
    numbered_lines = lines.withColumn("number", F.monotonically_increasing_id())
    file_profiles = _profile_files(
        _lines_to_records(numbered_lines),
        columns,
        columns.may_be_header(F.col("record")),
    )
    summary = _summarize_file_profiles(file_profiles)
    records = _lines_to_records(lines)
    is_header = F.col("record") == F.col("header")
    if summary.irregular or (summary.unclear and not summary.ragged):
        # Input splits depend on the executors available at the time, so materialize to keep line numbers stable.
        numbered_lines = materialize(numbered_lines)
        records = _mark_headers(
            _lines_to_records(
                _join_quoted_lines(numbered_lines, columns)
                if summary.irregular
                else numbered_lines
            )
        )
        file_profiles = _profile_files(
            records, columns, is_header := F.col("is_header")
        )
        summary = _summarize_file_profiles(file_profiles)
    if summary.ragged:
        raise InvalidCsvError(
            summary.ragged,
            "malformed",
            "some records do not have as many fields as the header",
        )
    if summary.records is None or not (summary.records or allow_empty):
        raise InvalidCsvError(
            path,
            "no_data",
            "there is no header" if summary.records is None else "there is no record",
        )
    if summary.lacking:
        raise InvalidCsvError(
            summary.lacking.file,
            "missing_column",
            f"it has no column {summary.lacking.missing_column}",
        )
    return columns.with_values(
        _with_layout(records, file_profiles, summary).filter(~is_header)
    ).select("file", *columns.names)


def _lines_to_records(lines: DataFrame) -> DataFrame:
    record = F.expr(r"if(endswith(line, '\r'), left(line, length(line) - 1), line)")
    return (
        lines.filter(~F.col("line").isin("", "\r"))
        .withColumn("record", record)
        .drop("line")
    )


def _profile_files(
    records: DataFrame, columns: CsvColumns, is_header_candidate: Column
) -> DataFrame:
    """Return each file's header, column layout and validation flags.

    The header is flagged `unclear` unless the first record is the only header candidate. The first aggregation
    uses strings only as grouping keys, not as aggregated values, so it remains a hash aggregation.
    """
    record = F.col("record")
    record_groups = records.groupBy(
        "file",
        "block",
        F.when(is_header_candidate, record).alias("header"),
        field_count(record).alias("fields"),
        columns.is_well_quoted(record).alias("regular"),
    ).agg(F.min("number").alias("number"), F.count("*").alias("rows"))
    header = F.min_by("header", _line_position())
    file_profiles = record_groups.groupBy("file").agg(
        header.alias("header"),
        (F.sum("rows") - 1).alias("records"),
        (~F.bool_and("regular")).alias("irregular"),
        (F.min("fields") < F.max("fields")).alias("uneven"),
        (
            header.isNull()
            | (F.sum(F.when(F.col("header").isNotNull(), F.col("rows"))) > 1)
        ).alias("unclear"),
    )
    return columns.with_layout(file_profiles, F.col("header"))


def _summarize_file_profiles(file_profiles: DataFrame) -> Row:
    layout = F.struct("header", "width", "slots")
    return file_profiles.agg(
        F.when(F.min("header") == F.max("header"), F.min(layout)).alias(
            "common_layout"
        ),
        F.sum("records").alias("records"),
        F.bool_or("irregular").alias("irregular"),
        F.bool_or("unclear").alias("unclear"),
        F.min(F.when(F.col("uneven"), F.col("file"))).alias("ragged"),
        F.min(
            F.when(
                F.col("missing_column").isNotNull(), F.struct("file", "missing_column")
            )
        ).alias("lacking"),
    ).first()


def _with_layout(
    records: DataFrame, file_profiles: DataFrame, summary: Row
) -> DataFrame:
    """Add each file's column layout to its records, skipping the join if all files share the same header."""
    if summary.common_layout:
        return records.withColumns(
            {
                name: F.lit(value)
                for name, value in summary.common_layout.asDict().items()
            }
        )
    return lookup(records, file_profiles, ["file"])


def _line_position() -> Column:
    return F.struct("block", "number")


def _mark_headers(records: DataFrame) -> DataFrame:
    header_positions = records.groupBy("file").agg(
        F.min(_line_position()).alias("first")
    )
    return lookup(records, header_positions, ["file"]).withColumn(
        "is_header", _line_position() == F.col("first")
    )


def _join_quoted_lines(lines: DataFrame, columns: CsvColumns) -> DataFrame:
    """Reassemble multiline records. A line with an odd number of quotes opens or closes a quoted field.

    Each line is first validated with the enclosing quotes implied by the surrounding lines, so a stray
    quote is rejected before it can merge the rest of the file into a single record.
    """
    quote_parity = quote_count(F.col("line")) % 2
    lines_with_totals = materialize(
        with_running_totals(
            lines, ["block", "number"], {"flips": quote_parity}, by=["file"]
        )
    )
    starts_in_quotes = (F.col("flips") - quote_parity) % 2 == 1
    ends_in_quotes = F.col("flips") % 2 == 1
    balanced_line = F.concat(
        _quote_if(starts_in_quotes), F.col("line"), _quote_if(ends_in_quotes)
    )
    malformed_lines = lines_with_totals.filter(
        ~columns.is_well_quoted(balanced_line) | (F.col("flips_total") % 2 == 1)
    )
    if first_malformed := malformed_lines.select("file").first():
        raise InvalidCsvError(
            first_malformed.file, "malformed", "a stray or unclosed quote"
        )

    lines_by_record = lines_with_totals.filter(
        starts_in_quotes | ends_in_quotes
    ).groupBy("file", F.ceil(F.col("flips") / 2))
    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "number", "line")))
    multiline_records = lines_by_record.agg(
        F.min(_line_position()).alias("place"),
        F.array_join(sorted_lines["line"], "\n").alias("line"),
    )
    single_line_records = lines_with_totals.filter(
        ~starts_in_quotes & ~ends_in_quotes
    ).select(*lines.columns)
    return single_line_records.unionByName(
        multiline_records.select("line", "file", "place.*")
    )


def _quote_if(condition: Column) -> Column:
    return F.when(condition, '"').otherwise("")
