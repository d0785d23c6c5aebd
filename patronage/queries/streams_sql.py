"""DuckDB SQL equivalents of the `patronage.queries.streams` queries whose final results do not depend on batching."""

from patronage.queries.clusters_sql import SAVED_MODEL_ASSIGNMENTS
from patronage.queries.deliveries_sql import ACCEPTED_BRANCH_ROWS
from patronage.queries.ledger_sql import DISTINCT_PURCHASES
from patronage.queries.reports_sql import report
from patronage.queries.retailer import AS_OF
from patronage.queries.shared_sql import (
    AMOUNT,
    CALENDAR_METRICS,
    FROZEN_SCORES,
    RECOMMENDED_ACTION,
    RULE_SEGMENT,
    purchases_as_of,
)

STREAM_CUSTOMER_METRICS = f"""
SELECT metrics.customer_id, last_purchase, recency, frequency, monetary
FROM {CALENDAR_METRICS} metrics
JOIN (SELECT customer_id, max(purchase_date) AS last_purchase FROM customer_transactions GROUP BY customer_id) times
  ON metrics.customer_id IS NOT DISTINCT FROM times.customer_id"""

STREAM_CUSTOMER_SEGMENTS = f"""
SELECT customer_id, r_score, f_score, m_score, segment, {RECOMMENDED_ACTION} AS recommended_action
FROM (SELECT *, {RULE_SEGMENT} AS segment FROM {FROZEN_SCORES}) LEFT JOIN segment_actions USING (segment)"""

STREAM_LAPSE_ALERTS = f"""
SELECT customer_id, day AS last_purchase_day, day + 91 AS alert_day,
       lead(day) OVER (PARTITION BY customer_id ORDER BY day) AS returned_day
FROM (SELECT DISTINCT customer_id, purchase_date::DATE AS day FROM {purchases_as_of(AS_OF)} WHERE customer_id <> '')
QUALIFY coalesce(returned_day, DATE '{AS_OF}') - day > 90"""

STREAM_DEDUP_TRANSACTIONS = f"SELECT * FROM {DISTINCT_PURCHASES}"

STREAM_DAILY_PROFILE = f"""
SELECT purchase_date::DATE AS purchase_day, count(*) AS transactions,
       count(DISTINCT nullif(customer_id, '')) AS customers, round(coalesce(sum({AMOUNT}), 0), 2)::DOUBLE AS revenue,
       count(*) FILTER (loaded_at > purchase_date + INTERVAL 48 HOURS) AS late_rows
FROM customer_transactions WHERE purchase_date IS NOT NULL GROUP BY purchase_day"""

STREAM_SEGMENT_REPORT = report(f"""(
    FROM {ACCEPTED_BRANCH_ROWS} JOIN (SELECT file_id, file_name FROM segment_files) USING (file_id)
    QUALIFY file_id = max(file_id) OVER (PARTITION BY file_name))""")

STREAM_CLUSTER_ASSIGNMENT = (
    f"SELECT customer_id, cluster_id, distance, segment FROM {SAVED_MODEL_ASSIGNMENTS}"
)
