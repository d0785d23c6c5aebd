"""DuckDB SQL equivalents of the queries in `patronage.queries.ledger`, excluding approximate queries."""

from patronage.queries.deliveries_sql import union_ledger_and_exports
from patronage.queries.reports_sql import trim_whitespace
from patronage.queries.retailer import AS_OF, YEAR_END
from patronage.queries.shared_sql import (
    AMOUNT,
    CALENDAR_METRICS,
    QUANTILE_SCORES,
    RECOMMENDED_ACTION,
    RULE_SEGMENTS,
    calendar_metrics,
    purchases_as_of,
    rule_segments,
    segments_as_of,
)


def _segment_diff_sql(
    left_prefix: str, left_segments: str, right_prefix: str, right_segments: str
) -> str:
    return f"""
SELECT b.customer_id, a.monetary AS {left_prefix}_monetary, b.monetary AS {right_prefix}_monetary,
       a.segment AS {left_prefix}_segment, b.segment AS {right_prefix}_segment
FROM {left_segments} a RIGHT JOIN {right_segments} b ON a.customer_id IS NOT DISTINCT FROM b.customer_id
WHERE a.monetary IS DISTINCT FROM b.monetary OR a.segment IS DISTINCT FROM b.segment"""


def _corrected_metrics_sql(purchases: str) -> str:
    return f"""
WITH winners AS (
    FROM order_corrections WHERE change_kind IN ('cancel', 'replace')
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1),
corrected AS (
    SELECT customer_id, order_id, purchase_date, order_value FROM {purchases} ANTI JOIN winners USING (order_id)
    UNION ALL SELECT customer_id, order_id, purchase_date, order_value FROM winners WHERE change_kind = 'replace')
SELECT metrics.customer_id, transactions, recency, frequency, monetary
FROM {calendar_metrics("corrected", AS_OF)} metrics
JOIN (SELECT customer_id, count(*) AS transactions FROM corrected GROUP BY customer_id) counts
  ON metrics.customer_id IS NOT DISTINCT FROM counts.customer_id"""


DISTINCT_PURCHASES = (
    "(SELECT DISTINCT * EXCLUDE (loaded_at) FROM customer_transactions)"
)
_LOADED_BY_YEAR_END = (
    f"(FROM {purchases_as_of(YEAR_END)} WHERE loaded_at::DATE <= DATE '{YEAR_END}')"
)

TRANSACTION_PROFILE = """
SELECT count(*) AS transactions, count(DISTINCT nullif(customer_id, '')) AS customers FROM customer_transactions"""

TRANSACTION_QUALITY = f"""
SELECT date_trunc('month', loaded_at)::DATE AS load_month, count(*) AS transactions,
       count(*) - count(customer_id) AS null_customers,
       count(*) - count(order_id) AS null_orders,
       count(*) - count(purchase_date) AS null_dates,
       count(*) FILTER (isfinite(order_value) IS NOT TRUE) AS bad_amounts,
       count(*) FILTER (isfinite(order_value) AND order_value < 0) AS refunds,
       count(*) FILTER (purchase_date::DATE > DATE '{AS_OF}') AS future_rows,
       count(*) FILTER (loaded_at > purchase_date + INTERVAL 48 HOURS) AS late_rows,
       count(*) FILTER (copy_no > 1) AS repeated_rows,
       count(*) FILTER (order_id IS NOT NULL AND order_customers > 1) AS shared_order_rows
FROM (
    SELECT *, count(DISTINCT customer_id) OVER (PARTITION BY order_id) AS order_customers,
           row_number() OVER (PARTITION BY customer_id, order_id, purchase_date, order_value ORDER BY loaded_at)
               AS copy_no
    FROM customer_transactions)
GROUP BY load_month"""

CUSTOMER_ID_VARIANTS = f"""
SELECT customer_id,
       first(customer_id) OVER (
           PARTITION BY lower(strip_accents({trim_whitespace("customer_id")}))
           ORDER BY count(*) DESC, customer_id) AS likely_id,
       count(*) AS transactions, round(coalesce(sum({AMOUNT}), 0), 2)::DOUBLE AS monetary
FROM customer_transactions GROUP BY customer_id QUALIFY customer_id <> likely_id"""

REPEATED_ROW_IMPACT = _segment_diff_sql(
    "raw",
    RULE_SEGMENTS,
    "clean",
    rule_segments(calendar_metrics(DISTINCT_PURCHASES, AS_OF)),
)

LATE_ROW_RESTATEMENT = _segment_diff_sql(
    "reported",
    rule_segments(calendar_metrics(_LOADED_BY_YEAR_END, YEAR_END)),
    "restated",
    segments_as_of(YEAR_END),
)

INCREMENTAL_METRICS = f"""
SELECT metrics.*, last_loaded_at
FROM {CALENDAR_METRICS} metrics
JOIN (SELECT customer_id, max(loaded_at) AS last_loaded_at FROM customer_transactions GROUP BY customer_id) loads
  ON metrics.customer_id IS NOT DISTINCT FROM loads.customer_id"""

APPLY_ORDER_CORRECTIONS = _corrected_metrics_sql("customer_transactions")

_RECONCILED_METRICS = _corrected_metrics_sql(
    f"(SELECT DISTINCT * FROM {union_ledger_and_exports(local_spellings=False)})"
)

SOURCES_TO_SEGMENTS = f"""
SELECT customers.*, {RECOMMENDED_ACTION} AS recommended_action
FROM {rule_segments(f"({_RECONCILED_METRICS})")} customers LEFT JOIN segment_actions USING (segment)"""

UPSERT_STORED_SCORES = f"""
WITH fresh AS (SELECT * EXCLUDE (rfm_score, rf_score) FROM {QUANTILE_SCORES})
SELECT *, 'inserted' AS outcome FROM fresh ANTI JOIN stored_scores USING (customer_id)
UNION ALL SELECT *, 'updated' FROM (FROM fresh EXCEPT FROM stored_scores) SEMI JOIN stored_scores USING (customer_id)
UNION ALL SELECT *, 'unchanged' FROM (FROM fresh INTERSECT FROM stored_scores)
UNION ALL SELECT *, 'kept' FROM stored_scores ANTI JOIN fresh USING (customer_id)"""
