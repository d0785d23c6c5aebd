"""Parse delivered CSV files from a table with one row per file, using each file's own header.

The task that reads a file only validates it and splits it into records. The records are then repartitioned
in blocks, so the expensive field parsing stays balanced even when file sizes are skewed.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.csv_text import CsvColumns, split_records
from patronage.functions.spellings import STRICT_PARSING, ParseOptions
from patronage.functions.text import null_if_empty
from patronage.operators.reports import SUM_COLUMNS, aggregate_by_label
from patronage.schema import PURCHASE_SCHEMA, REPORT_INPUT_COLUMNS
from patronage.support.joins import lookup, shuffle_partitions
from patronage.support.scratch import materialize

STATUS_OK = "ok"
SHOP_COLUMNS = CsvColumns(PURCHASE_SCHEMA.names)
SEGMENT_COLUMNS = CsvColumns(REPORT_INPUT_COLUMNS, hand_kept=True)

_RECORDS_PER_BLOCK = 1_000
_BYTE_ORDER_MARK = r"\A\x{FEFF}"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"
_AMOUNT_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"


class ShopExports(NamedTuple):
    """Parsed shop exports: typed purchases, quarantined rows with rejection reasons, and per-file counts."""

    purchases: DataFrame
    quarantine: DataFrame
    files: DataFrame


class BranchLists(NamedTuple):
    """Parsed branch segment lists: per-file validation results and per-label totals for accepted files."""

    verdicts: DataFrame
    sums: DataFrame

    def refused(self, files: DataFrame) -> DataFrame:
        """Return the validation results of rejected files, joined with their CSV text from `files`."""
        rejected = self.verdicts.filter(F.col("status") != STATUS_OK).drop("records")
        return lookup(
            files.select("file_id", "csv_text"), rejected, ["file_id"]
        ).select(*rejected.columns, "csv_text")


def read_shop_exports(
    files: DataFrame, parse_options: ParseOptions = STRICT_PARSING
) -> ShopExports:
    """Parse shop exports into typed purchases. Values are not trimmed, and empty fields become null.

    Header names must match exactly; for duplicates, the first is used. A file that is unreadable, has
    malformed quoting or lacks a column is rejected entirely. A record is rejected for a wrong field count,
    an invalid date or an amount that is not a plain decimal number, unless `parse_options` allows it.
    """
    without_bom = files.withColumn(
        "csv_text", F.regexp_replace("csv_text", _BYTE_ORDER_MARK, "")
    )
    records = _parse_records(without_bom, SHOP_COLUMNS)
    normalized = records.withColumns(
        {name: null_if_empty(F.col(name)) for name in PURCHASE_SCHEMA.names}
    )
    date = parse_options.present(F.col("purchase_date"))
    amount = parse_options.present(F.col("order_value"))
    iso_date = F.when(date.rlike(_DATE_PATTERN), date.try_cast("timestamp_ntz"))
    typed = normalized.withColumns(
        {
            "parsed_date": F.coalesce(iso_date, parse_options.local_time(date)),
            "parsed_amount": F.when(
                amount.rlike(_AMOUNT_PATTERN), amount.try_cast("double")
            ),
            "status": F.coalesce(
                "damage",
                F.when(F.col("missing_column").isNotNull(), "missing_column"),
                F.lit(STATUS_OK),
            ),
        }
    )
    reason = (
        F.when(F.col("status") != STATUS_OK, F.col("status"))
        .when(F.col("ragged"), "field_count")
        .when(date.isNotNull() & F.col("parsed_date").isNull(), "bad_date")
        .when(amount.isNotNull() & F.col("parsed_amount").isNull(), "bad_amount")
    )
    validated = typed.withColumns(
        {
            "reason": reason,
            "purchase_date": F.col("parsed_date"),
            "order_value": F.col("parsed_amount"),
        }
    )
    rejected_record = F.when(F.col("reason").isNotNull(), F.col("record")).alias(
        "record"
    )
    results = materialize(
        validated.select(
            "file_id",
            "file_name",
            "status",
            "record_no",
            *PURCHASE_SCHEMA.names,
            "reason",
            rejected_record,
        )
    )

    is_accepted = F.col("reason").isNull() & F.col("record_no").isNotNull()
    is_rejected = F.col("reason").isNotNull() & F.col("record_no").isNotNull()
    return ShopExports(
        purchases=results.filter(is_accepted).select(
            "file_id", "record_no", *PURCHASE_SCHEMA.names
        ),
        quarantine=results.dropna(subset="reason").select(
            "file_id", "file_name", "record_no", "reason", "record"
        ),
        files=results.groupBy("file_id", "file_name", "status").agg(
            F.count_if(is_accepted).alias("accepted"),
            F.count_if(is_rejected).alias("rejected"),
        ),
    )


def read_branch_lists(files: DataFrame) -> BranchLists:
    """Validate segment lists using the report's rules, and aggregate the accepted ones by file and label.

    Header names are trimmed and lower-cased; for duplicates, the last is used. Status precedence is
    unreadable, malformed, no_data, missing_column, then ok.
    """
    records = _parse_records(files, SEGMENT_COLUMNS)
    records = records.withColumn("has_data", F.col("record_no").isNotNull())
    sums = aggregate_by_label(
        records,
        by=["file_id", "file_name", "damage", "missing_column", "has_data", "ragged"],
    )
    status = (
        F.when(F.col("damage").isNotNull(), F.col("damage"))
        .when(F.bool_or("ragged").over(Window.partitionBy("file_id")), "malformed")
        .when(~F.col("has_data"), "no_data")
        .when(F.col("missing_column").isNotNull(), "missing_column")
        .otherwise(STATUS_OK)
    )
    validated = materialize(sums.withColumn("status", status))

    is_accepted = F.col("status") == STATUS_OK
    missing_column = F.when(
        F.col("status") == "missing_column", F.col("missing_column")
    ).alias("missing_column")
    return BranchLists(
        verdicts=validated.groupBy(
            "file_id", "file_name", "status", missing_column
        ).agg(F.sum(F.when(is_accepted, F.col("customers"))).alias("records")),
        sums=validated.filter(is_accepted).select(
            "file_id", "file_name", "segment", *SUM_COLUMNS
        ),
    )


def _parse_records(files: DataFrame, columns: CsvColumns) -> DataFrame:
    """Parse one row per data record, with file-level errors in `damage`. Files without records get a null `record_no`."""
    text = F.col("csv_text")
    file_error = F.when(text.isNull(), "unreadable").when(
        ~columns.is_well_quoted(text), "malformed"
    )
    validated = files.withColumn("damage", file_error)
    with_records = validated.withColumn(
        "records", F.when(F.col("damage").isNull(), split_records(text))
    )
    with_layout = columns.with_layout(with_records, F.get("records", 0))

    data_records = F.posexplode_outer(
        F.slice("records", 2, F.array_size("records"))
    ).alias("index", "record")
    records = with_layout.select(
        "file_id",
        "file_name",
        "damage",
        "width",
        "slots",
        "missing_column",
        data_records,
    )
    block_id = F.floor(F.col("index") / _RECORDS_PER_BLOCK)
    repartitioned = records.repartition(
        shuffle_partitions(files.sparkSession), "file_id", block_id
    )
    return columns.with_values(repartitioned).withColumn(
        "record_no", (F.col("index") + 1).cast("long")
    )
