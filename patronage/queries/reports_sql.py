"""DuckDB SQL equivalents of the queries in `patronage.queries.reports`, excluding those that use randomness."""

from patronage.queries.shared_sql import RANKED_LABELS

INLINE_WHITESPACE_PATTERN = r"[\t\v\f\r\x{85}\p{Z}]"
_WHITESPACE_PATTERN = rf"(?:\n|{INLINE_WHITESPACE_PATTERN})"


def trim_whitespace(expr: str) -> str:
    """Build SQL that trims leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def number(expr: str) -> str:
    """Build SQL that parses a string as a finite double, returning null if it is invalid."""
    parsed = rf"try_cast(regexp_extract({expr}, '^{_WHITESPACE_PATTERN}*([-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?)$', 1) AS DOUBLE)"
    return f"CASE WHEN isfinite({parsed}) THEN {parsed} END"


def clean_segment_rows(relation: str) -> str:
    """Build SQL that trims labels and parses metrics, defaulting missing or invalid metrics to 0."""
    return f"""(
    SELECT * REPLACE (
        coalesce({trim_whitespace("segment")}, '') AS segment, coalesce({number("recency")}, 0) AS recency,
        coalesce({number("frequency")}, 0) AS frequency, coalesce({number("monetary")}, 0) AS monetary)
    FROM {relation})"""


def report(relation: str, within: str = "") -> str:
    """Build SQL for the segment report over cleaned rows, optionally partitioned by the `within` column."""
    group_key, partition_clause = (
        (f"{within},", f"PARTITION BY {within}") if within else ("", "")
    )
    return f"""
SELECT {group_key} segment, count(*) AS customers, 100 * count(*) / sum(count(*)) OVER ({partition_clause}) AS pct_customers,
       {REVENUE}::DOUBLE AS total_revenue,
       100 * {REVENUE} / nullif(sum({REVENUE}) OVER ({partition_clause}), 0) AS pct_revenue,
       avg(recency) AS avg_recency, avg(frequency) AS avg_frequency, {REVENUE} / count(*) AS avg_monetary,
       coalesce(any_value(report_action), chr(8212)) AS action,
       row_number() OVER ({partition_clause} ORDER BY {PRIORITY_ORDER})::INT AS sort_position
FROM {relation} LEFT JOIN segment_actions USING (segment) GROUP BY {group_key} segment"""


REVENUE = "sum(monetary::VARCHAR::DECIMAL(38, 10))"
PRIORITY_ORDER = f"list_position({RANKED_LABELS}, segment) NULLS LAST, segment"
SEGMENT_LIST = clean_segment_rows("segment_rows")

SEGMENT_REPORT = report(SEGMENT_LIST)

SEGMENT_REPORT_FILTERED = report(
    f"(FROM {SEGMENT_LIST} WHERE regexp_full_match(segment, 'At Risk', 'i'))"
)

SEGMENT_TOTALS = f"""
SELECT count(*) AS customers, count(DISTINCT segment) AS segments, coalesce({REVENUE}, 0)::DOUBLE AS total_revenue
FROM {SEGMENT_LIST}"""

REVENUE_SUMMARY = f"""
SELECT *, 100 * revenue / nullif(max(revenue) FILTER (is_total) OVER (), 0) AS pct_revenue,
       row_number() OVER (ORDER BY is_total, {PRIORITY_ORDER})::INT AS sort_position
FROM (
    SELECT segment, false AS is_total, {REVENUE}::DOUBLE AS revenue FROM {SEGMENT_LIST} GROUP BY segment
    UNION ALL SELECT 'TOTAL', true, {REVENUE}::DOUBLE FROM {SEGMENT_LIST} HAVING count(*) > 0)"""

SEGMENT_POINTS = f"""
SELECT segment, {number("recency")} AS recency, {number("frequency")} AS frequency, {number("monetary")} AS monetary
FROM segment_rows WHERE list_contains({RANKED_LABELS}, segment)"""
