"""DuckDB SQL equivalents of the `patronage.queries.deliveries` queries."""

from patronage.queries.reports_sql import (
    INLINE_WHITESPACE_PATTERN,
    clean_segment_rows,
    report,
    trim_whitespace,
)
from patronage.queries.retailer import SHOP_SPELLINGS
from patronage.schema import PURCHASE_SCHEMA, REPORT_INPUT_COLUMNS


def _parse_csv_sql(files: str, padding: str) -> str:
    """Build SQL that parses CSV files into numbered records (header = 0), each with its fields and the file's header."""
    field_pattern = f'{padding}("(?:[^"]|"")*"|[^",]*),'
    return rf"""(
    SELECT file_id, row_number() OVER file - 1 AS record_no, fields, first(fields) OVER file AS header,
           bool_and(regexp_full_match(line || ',', '({field_pattern})+')) OVER (PARTITION BY file_id) AS well_quoted
    FROM (
        SELECT *, [CASE WHEN part[1] = '"' THEN replace(part[2:-2], '""', '"') ELSE part END
                   FOR part IN regexp_extract_all(line || ',', '{field_pattern}', 1)] AS fields
        FROM (
            SELECT file_id, generate_subscripts(lines, 1) AS line_no, regexp_replace(unnest(lines), '\r$', '') AS line
            FROM (SELECT file_id, regexp_extract_all(csv_text, '("[^"]*"?|[^"\n])+') AS lines FROM {files})))
    WHERE line <> '' WINDOW file AS (PARTITION BY file_id ORDER BY line_no))"""


_SHOP_FILES = r"(SELECT file_id, regexp_replace(csv_text, '^\x{FEFF}', '') AS csv_text FROM transaction_files)"
_SHOP_RECORDS = _parse_csv_sql(_SHOP_FILES, padding="")
_SHOP_FIELDS = ", ".join(
    f"nullif(fields[list_position(header, '{name}')], '') AS {name}"
    for name in PURCHASE_SCHEMA.names
)
_BRANCH_RECORDS = f"""(
    SELECT * REPLACE ([lower({trim_whitespace("title")}) FOR title IN header] AS header)
    FROM {_parse_csv_sql("segment_files", f"{INLINE_WHITESPACE_PATTERN}*")})"""
_BRANCH_FIELDS = ", ".join(
    f"fields[-list_position(list_reverse(header), '{name}')] AS {name}"
    for name in REPORT_INPUT_COLUMNS
)
_RAW_SHOP_ROWS = f"""(
    SELECT file_id, record_no, {_SHOP_FIELDS} FROM {_SHOP_RECORDS}
    WHERE well_quoted AND list_has_all(header, {PURCHASE_SCHEMA.names}) AND record_no > 0 AND len(fields) = len(header))"""
_NULL_MARKERS = tuple(SHOP_SPELLINGS.missing_texts)
_NORMALIZED_SHOP_ROWS = rf"""(
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(purchase_date, '\d\d/\d\d/\d\d\d\d')
             THEN coalesce(try_strptime(purchase_date, ['%m/%d/%Y', '%d/%m/%Y'])::VARCHAR, purchase_date)
             WHEN purchase_date NOT IN {_NULL_MARKERS} THEN purchase_date END AS purchase_date,
        CASE WHEN order_value NOT IN {_NULL_MARKERS} THEN order_value END AS order_value)
    FROM {_RAW_SHOP_ROWS})"""


def _valid_purchases_sql(source: str) -> str:
    return rf"""
SELECT * REPLACE (try_cast(purchase_date AS TIMESTAMP) AS purchase_date, try_cast(order_value AS DOUBLE) AS order_value)
FROM {source}
WHERE (order_value IS NULL OR regexp_full_match(order_value, '-?\d+(\.\d+)?'))
  AND (purchase_date IS NULL
       OR regexp_full_match(purchase_date, '\d\d\d\d-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
          AND year(try_cast(purchase_date AS TIMESTAMP)) > 0)"""


def union_ledger_and_exports(local_spellings: bool) -> str:
    """Build SQL that unions the ledger's purchases with the valid records from the shop exports."""
    columns = ", ".join(PURCHASE_SCHEMA.names)
    source = _NORMALIZED_SHOP_ROWS if local_spellings else _RAW_SHOP_ROWS
    return f"(SELECT {columns} FROM customer_transactions UNION ALL SELECT {columns} FROM ({_valid_purchases_sql(source)}))"


LOAD_TRANSACTION_FILES = _valid_purchases_sql(_RAW_SHOP_ROWS)

VALIDATE_SEGMENT_FILES = f"""
SELECT file_id, status, CASE status WHEN 'missing_column' THEN absent END AS missing_column,
       CASE status WHEN 'ok' THEN records END AS records
FROM (
    SELECT *, [name FOR name IN {list(REPORT_INPUT_COLUMNS)} IF NOT list_contains(header, name)][1] AS absent,
           CASE WHEN csv_text IS NULL THEN 'unreadable' WHEN NOT is_regular THEN 'malformed'
                WHEN coalesce(records, 0) = 0 THEN 'no_data' WHEN absent IS NOT NULL THEN 'missing_column'
                ELSE 'ok' END AS status
    FROM segment_files
    LEFT JOIN (
        SELECT file_id, header, bool_and(well_quoted AND len(fields) = len(header)) AS is_regular,
               max(record_no) AS records
        FROM {_BRANCH_RECORDS} GROUP BY file_id, header) USING (file_id))"""

ACCEPTED_BRANCH_ROWS = clean_segment_rows(
    f"""(
    SELECT file_id, {_BRANCH_FIELDS} FROM {_BRANCH_RECORDS}
    WHERE record_no > 0 AND file_id IN (SELECT file_id FROM ({VALIDATE_SEGMENT_FILES}) WHERE status = 'ok'))"""
)

SEGMENT_FILE_REPORTS = report(ACCEPTED_BRANCH_ROWS, within="file_id")
