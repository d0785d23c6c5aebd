"""DuckDB SQL equivalents of the `patronage.queries.steps` queries that do not use random initialization."""

from patronage.queries import shared_sql as shared
from patronage.queries.clusters_sql import SAVED_MODEL_ASSIGNMENTS, FEATURES, silhouette
from patronage.queries.reports_sql import (
    PRIORITY_ORDER,
    SEGMENT_REPORT,
    number,
    trim_whitespace,
)

_METRICS = ("recency", "frequency", "monetary")
_TOTAL_SCORE_EXPR = "r_score + f_score + m_score AS rfm_score"
_RF_CODE_EXPR = "r_score::VARCHAR || f_score::VARCHAR AS rf_score"
_CLEAN_LABEL_EXPR = f"coalesce({trim_whitespace('segment')}, '') AS segment"

READ_TRANSACTIONS = "SELECT customer_id, order_id, purchase_date, order_value FROM customer_transactions"

SCAN_TRANSACTIONS = f"SELECT * FROM {shared.ORDER_PURCHASES}"

READ_SCORES = "SELECT * FROM stored_scores"

READ_SEGMENTS = f"SELECT {_CLEAN_LABEL_EXPR}, {', '.join(f'{number(name)} AS {name}' for name in _METRICS)} FROM segment_rows"

WRITE_SCORES = f"SELECT *, {_TOTAL_SCORE_EXPR}, {_RF_CODE_EXPR} FROM stored_scores"

WRITE_SEGMENTS = f"""
SELECT customer_id, recency, frequency, monetary, r_score, f_score, m_score, {_TOTAL_SCORE_EXPR}, {_RF_CODE_EXPR},
       cluster_id::INT AS cluster, segment, action_en, action_es
FROM {SAVED_MODEL_ASSIGNMENTS} LEFT JOIN segment_actions USING (segment)"""

NTILE_SCORES = f"SELECT * EXCLUDE (rfm_score, segment) FROM {shared.RULE_SEGMENTS}"

QUANTILE_SCORES = (
    f"SELECT * EXCLUDE (rfm_score, rf_score) FROM {shared.QUANTILE_SCORES}"
)

TOTAL_SCORE = f"SELECT *, {_TOTAL_SCORE_EXPR} FROM stored_scores"

RF_CODE = f"SELECT *, {_RF_CODE_EXPR} FROM stored_scores"

ORDER_CUSTOMERS = f"""
SELECT *, row_number() OVER (ORDER BY rfm_score DESC, customer_id) AS sort_position FROM ({TOTAL_SCORE})"""

RULE_SEGMENTS = f"SELECT *, {shared.RULE_SEGMENT} AS segment FROM stored_scores"

RULE_ACTIONS = f"""
SELECT customer_id, segment, {shared.RECOMMENDED_ACTION} AS recommended_action
FROM ({RULE_SEGMENTS}) LEFT JOIN segment_actions USING (segment)"""

LOCALIZED_ACTIONS = f"""
SELECT customer_id, segment, action_en, action_es FROM ({RULE_SEGMENTS}) LEFT JOIN segment_actions USING (segment)"""

SHARE_OF_TOTAL = f"""
SELECT segment, revenue::DOUBLE AS total_revenue, 100 * revenue / nullif(sum(revenue) OVER (), 0) AS pct_revenue
FROM (SELECT segment, sum({shared.MONETARY_DECIMAL}) AS revenue FROM ({RULE_SEGMENTS}) GROUP BY segment)"""

ORDER_SEGMENTS = f"""
SELECT segment, count(*) AS customers, row_number() OVER (ORDER BY {PRIORITY_ORDER})::INT AS sort_position
FROM ({RULE_SEGMENTS}) GROUP BY segment"""

LABEL_CLUSTERS = f"""
SELECT customer_id, r_score, f_score, m_score, cluster_id AS cluster, distance, segment FROM {SAVED_MODEL_ASSIGNMENTS}"""

ASSIGN_CLUSTERS = f"SELECT * EXCLUDE (segment) FROM ({LABEL_CLUSTERS})"

SILHOUETTE = silhouette(
    f"(SELECT *, {shared.RULE_SEGMENT} AS segment FROM {FEATURES})", "segment"
)

FILTER_SEGMENT = f"""
FROM (SELECT * REPLACE ({_CLEAN_LABEL_EXPR}) FROM segment_rows) WHERE regexp_full_match(segment, 'lost', 'i')"""

COERCE_METRICS = f"""
SELECT * REPLACE ({", ".join(f"coalesce({number(name)}, 0) AS {name}" for name in _METRICS)}) FROM segment_rows"""

SEGMENT_STATS = f"""
SELECT segment, customers, total_revenue, avg_recency, avg_frequency, avg_monetary FROM ({SEGMENT_REPORT})"""

REPORT_ACTIONS = f"SELECT segment, customers, action FROM ({SEGMENT_REPORT})"
