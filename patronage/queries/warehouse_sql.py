"""DuckDB SQL equivalents of the `patronage.queries.warehouse` queries."""

from patronage.queries import shared_sql as shared
from patronage.queries.retailer import AS_OF, EVENTS_AS_OF, ORDERS_AS_OF
from patronage.queries.shared_sql import (
    AMOUNT,
    MONETARY_DECIMAL,
    RULE_SEGMENTS,
    calendar_metrics,
    rounded_ratio,
    rule_segments,
)


def _segment_distribution_sql(segments: str) -> str:
    return f"""
SELECT segment, count(*) AS customers,
       {rounded_ratio("100 * count(*)", "sum(count(*)) OVER ()", 1)} AS pct_customers,
       {rounded_ratio("sum(recency)", "count(recency)", 1)} AS avg_recency_days,
       {rounded_ratio("sum(frequency)", "count(frequency)", 1)} AS avg_frequency,
       {rounded_ratio("sum(cents)", "count(cents)", 2)} AS avg_monetary,
       sum(cents)::DOUBLE AS total_revenue,
       {rounded_ratio("100 * sum(cents)", "sum(sum(cents)) OVER ()", 1)} AS pct_revenue,
       row_number() OVER (ORDER BY sum(cents) DESC NULLS LAST, segment)::INT AS sort_position
FROM (SELECT *, {MONETARY_DECIMAL} AS cents FROM {segments}) GROUP BY segment"""


_ORDER_METRICS = calendar_metrics(shared.ORDER_PURCHASES, ORDERS_AS_OF)
_PURCHASE_EVENTS = """(
    SELECT user_id AS customer_id, event_id AS order_id, ts AS purchase_date, value AS order_value
    FROM events WHERE event_type = 'purchase')"""
_TRAILING_YEAR_PURCHASES = f"(SELECT * FROM customer_transactions WHERE DATE '{AS_OF}' - purchase_date::DATE BETWEEN 0 AND 364)"
_METRICS_WITH_NATION = f"""(
    SELECT customer_id, n_name AS nation, recency, frequency, monetary
    FROM {_ORDER_METRICS} LEFT JOIN customer ON c_custkey = customer_id LEFT JOIN nation ON n_nationkey = c_nationkey
    WHERE customer_id IS NOT NULL)"""
_RULE_MATCH_CONDITION = """r_score BETWEEN coalesce(r_min, r_score) AND coalesce(r_max, r_score)
    AND f_score BETWEEN coalesce(f_min, f_score) AND coalesce(f_max, f_score)
    AND m_score BETWEEN coalesce(m_min, m_score) AND coalesce(m_max, m_score)"""

CALENDAR_METRICS = f"SELECT * FROM {shared.CALENDAR_METRICS}"

SEGMENT_BY_RULES = f"""
SELECT customers.*, {shared.RECOMMENDED_ACTION} AS recommended_action,
       row_number() OVER (ORDER BY rfm_score DESC, customer_id NULLS FIRST) AS sort_position
FROM {RULE_SEGMENTS} customers LEFT JOIN segment_actions USING (segment)"""

SEGMENT_DISTRIBUTION = _segment_distribution_sql(RULE_SEGMENTS)

ORDERS_SEGMENT_DISTRIBUTION = _segment_distribution_sql(rule_segments(_ORDER_METRICS))

OUTLIER_ACCOUNTS = f"""
WITH customers AS (SELECT *, sum({MONETARY_DECIMAL}) OVER (PARTITION BY segment) AS revenue FROM {RULE_SEGMENTS}),
measured AS (FROM {shared.unpivot_metrics("customers")} WHERE metric <> 'recency' AND value IS NOT NULL),
quartiles AS (
    SELECT metric, [sorted[step // 4 + 1] * (4 - step % 4) + coalesce(sorted[step // 4 + 2], 0) * (step % 4)
                    FOR step IN [len(sorted) - 1, 3 * (len(sorted) - 1)]] AS fourfold
    FROM (SELECT metric, list(value ORDER BY value) AS sorted FROM measured GROUP BY metric))
SELECT customer_id, frequency, monetary, segment, CASE count(*) WHEN 2 THEN 'both' ELSE min(metric) END AS reason,
       100 * monetary / nullif(revenue, 0)::DOUBLE AS pct_of_segment_revenue
FROM measured JOIN quartiles USING (metric)
WHERE 4 * value NOT BETWEEN 4 * fourfold[1] - 3 * fourfold[2] AND 4 * fourfold[2] - 3 * fourfold[1]
GROUP BY customer_id, frequency, monetary, segment, revenue"""

RECOMMEND_PRODUCTS = f"""
WITH customers AS (SELECT customer_id, segment FROM {rule_segments(_ORDER_METRICS)} WHERE customer_id IS NOT NULL),
bought AS (
    SELECT DISTINCT customer_id, segment, l_partkey AS product_id
    FROM customers JOIN orders ON o_custkey = customer_id JOIN lineitem ON l_orderkey = o_orderkey
    WHERE l_partkey IS NOT NULL),
favourites AS (SELECT segment, product_id, count(*) AS segment_buyers FROM bought GROUP BY ALL)
SELECT customer_id,
       row_number() OVER (PARTITION BY customer_id ORDER BY segment_buyers DESC, product_id)::INT AS sort_position,
       segment, product_id, segment_buyers
FROM customers JOIN favourites USING (segment) ANTI JOIN bought USING (customer_id, product_id)
QUALIFY sort_position <= 5"""

TRAILING_YEAR_SEGMENTS = f"SELECT * EXCLUDE (rfm_score) FROM {rule_segments(calendar_metrics(_TRAILING_YEAR_PURCHASES, AS_OF))}"

EVENT_PURCHASE_SEGMENTS = f"""
SELECT buyers.customer_id, recency, recency - (latest::TIME > TIME '00:00:00')::INT AS elapsed_recency,
       frequency, monetary, r_score, f_score, m_score, segment
FROM {rule_segments(calendar_metrics(_PURCHASE_EVENTS, EVENTS_AS_OF))} buyers
JOIN (SELECT customer_id, max(purchase_date) AS latest FROM {_PURCHASE_EVENTS} GROUP BY customer_id) times
  ON buyers.customer_id IS NOT DISTINCT FROM times.customer_id"""

SEGMENTS_WITHIN_NATION = f"SELECT * EXCLUDE (rfm_score) FROM {rule_segments(_METRICS_WITH_NATION, within='nation')}"

CUSTOM_RULE_SEGMENTS = f"""
SELECT customer_id, r_score, f_score, m_score, min(rule_id) AS rule_id,
       coalesce(arg_min(segment, rule_id), 'Potential') AS segment, count(rule_id)::INT AS matching_rules
FROM stored_scores LEFT JOIN segment_rules ON {_RULE_MATCH_CONDITION}
GROUP BY customer_id, r_score, f_score, m_score"""

RULE_COVERAGE = f"""
WITH deciders AS (
    SELECT min(rule_id) AS rule_id
    FROM (FROM range(1, 6) r(r_score), range(1, 6) f(f_score), range(1, 6) m(m_score))
    JOIN segment_rules ON {_RULE_MATCH_CONDITION} GROUP BY r_score, f_score, m_score)
SELECT rule_id, segment, (SELECT count(*) FROM stored_scores WHERE {_RULE_MATCH_CONDITION}) AS matched_customers,
       (SELECT count(*) FROM ({CUSTOM_RULE_SEGMENTS}) WHERE rule_id = rules.rule_id) AS decided_customers,
       (SELECT count(*) FROM deciders WHERE rule_id = rules.rule_id) AS decided_triples
FROM segment_rules rules"""

RF_GRID = f"""
SELECT (10 * r_score + f_score)::VARCHAR AS rf_score, r_score, f_score, count(segment) AS customers,
       coalesce(sum({MONETARY_DECIMAL}), 0)::DOUBLE AS total_revenue, avg({MONETARY_DECIMAL}) AS avg_monetary
FROM (SELECT (range // 5 + 1)::INT AS r_score, (range % 5 + 1)::INT AS f_score FROM range(25))
LEFT JOIN {RULE_SEGMENTS} USING (r_score, f_score)
GROUP BY r_score, f_score"""

PARETO_CUSTOMERS = f"""
SELECT customer_id, sort_position, monetary, segment, 100 * running / total AS running_pct
FROM (
    SELECT *, row_number() OVER richest AS sort_position, sum({MONETARY_DECIMAL}) OVER richest AS running,
           sum({MONETARY_DECIMAL}) OVER () AS total
    FROM {RULE_SEGMENTS} WHERE customer_id IS NOT NULL AND monetary > 0
    WINDOW richest AS (ORDER BY monetary DESC, customer_id))
WHERE 5 * (running - {MONETARY_DECIMAL}) < 4 * total"""

TOP_CUSTOMERS_PER_SEGMENT = f"""
SELECT segment, row_number() OVER best::INT AS sort_position, customer_id, recency, frequency, monetary, rfm_score
FROM {RULE_SEGMENTS} WHERE customer_id IS NOT NULL
WINDOW best AS (PARTITION BY segment ORDER BY rfm_score DESC, monetary DESC NULLS LAST, customer_id)
QUALIFY sort_position <= 10"""

CAMPAIGN_LISTS = f"""
SELECT * FROM (
    SELECT customer_id, unnest(['en', 'es']) AS language, segment, unnest([action_en, action_es]) AS action
    FROM {RULE_SEGMENTS} JOIN segment_actions USING (segment))
WHERE customer_id IS NOT NULL AND action IS NOT NULL"""

SEGMENT_MONTHLY_REVENUE = f"""
SELECT * REPLACE (revenue::DOUBLE AS revenue),
       100 * revenue / nullif(sum(revenue) OVER (PARTITION BY purchase_month), 0) AS pct_of_month
FROM (
    SELECT segment, date_trunc('month', purchase_date)::DATE AS purchase_month, count(*) AS transactions,
           count(DISTINCT ledger.customer_id) AS buyers, count(DISTINCT order_id) AS order_count,
           round(coalesce(sum({AMOUNT}), 0), 2) AS revenue
    FROM customer_transactions ledger
    JOIN {RULE_SEGMENTS} customers ON ledger.customer_id IS NOT DISTINCT FROM customers.customer_id
    GROUP BY ALL)"""

COHORT_SEGMENT_MIX = f"""
SELECT cohort_month, segment, count(*) AS customers,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY cohort_month) AS pct_of_cohort,
       coalesce(sum({MONETARY_DECIMAL}), 0)::DOUBLE AS total_revenue
FROM {RULE_SEGMENTS} customers
JOIN (
    SELECT customer_id, date_trunc('month', min(purchase_date))::DATE AS cohort_month
    FROM customer_transactions GROUP BY customer_id) cohorts
  ON customers.customer_id IS NOT DISTINCT FROM cohorts.customer_id
GROUP BY cohort_month, segment"""
