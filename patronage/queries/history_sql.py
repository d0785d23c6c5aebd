"""DuckDB SQL equivalents of the queries in `patronage.queries.history`."""

from patronage.functions.dates import month_ends
from patronage.operators.retention import RETURN_HORIZON_DAYS
from patronage.queries.retailer import AS_OF, QUARTER_AGO, SNAPSHOT_MONTHS, YEAR_AGO
from patronage.queries.shared_sql import (
    AMOUNT,
    MONETARY_DECIMAL,
    RANKED_LABELS,
    purchases_as_of,
    segments_as_of,
)

MONTHLY_SEGMENT_SNAPSHOTS = "\nUNION ALL ".join(
    f"SELECT DATE '{month_end}' AS snapshot_date, * EXCLUDE (rfm_score) FROM {segments_as_of(month_end)}"
    for month_end in month_ends(*SNAPSHOT_MONTHS)
)

SEGMENT_SPELLS = f"""
SELECT customer_id, valid_from, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to,
       segment, valid_to IS NULL AS is_current, snapshots
FROM (
    SELECT customer_id, segment, min(snapshot_date) AS valid_from, count(*)::INT AS snapshots
    FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY snapshot_date)
                - row_number() OVER (PARTITION BY customer_id, segment ORDER BY snapshot_date) AS stay
        FROM ({MONTHLY_SEGMENT_SNAPSHOTS}))
    GROUP BY customer_id, segment, stay)"""

SEGMENT_MIGRATION = f"""
SELECT earlier.segment AS from_segment, later.segment AS to_segment, count(*) AS customers,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY earlier.segment) AS pct_of_from,
       sum(coalesce(later.{MONETARY_DECIMAL}, 0) - coalesce(earlier.{MONETARY_DECIMAL}, 0))::DOUBLE AS revenue_change
FROM {segments_as_of(AS_OF)} later
LEFT JOIN {segments_as_of(QUARTER_AGO)} earlier ON later.customer_id IS NOT DISTINCT FROM earlier.customer_id
GROUP BY earlier.segment, later.segment"""

SEGMENT_SHARE_FORECAST = f"""
WITH RECURSIVE moves AS ({SEGMENT_MIGRATION}),
names AS (SELECT unnest(list_append({RANKED_LABELS}, 'New Customers')) AS segment),
chances AS (
    SELECT from_segment, to_segment, pct_of_from / 100 AS chance FROM moves
    UNION ALL SELECT segment, segment, (NOT EXISTS (FROM moves WHERE from_segment = segment))::INT FROM names),
steps AS (
    SELECT 0 AS step_no, segment, coalesce(sum(customers), 0)::DOUBLE AS expected_customers
    FROM names LEFT JOIN moves ON to_segment = segment GROUP BY segment
    UNION ALL
    SELECT step_no + 1, to_segment, sum(expected_customers * chance)
    FROM steps JOIN chances ON from_segment = segment WHERE step_no < 8 GROUP BY step_no, to_segment)
SELECT *, 100 * expected_customers / nullif(sum(expected_customers) OVER (PARTITION BY step_no), 0) AS pct_customers
FROM steps"""

WINBACK_TARGETS = f"""
SELECT customer_id, earlier.segment AS past_segment, later.segment, later.recency, later.monetary,
       row_number() OVER (ORDER BY later.monetary DESC NULLS LAST, customer_id) AS sort_position
FROM {segments_as_of(YEAR_AGO)} earlier JOIN {segments_as_of(AS_OF)} later USING (customer_id)
WHERE earlier.segment IN ('Champions', 'Loyal') AND later.r_score <= 2"""

SEGMENT_BACKTEST = f"""
WITH later AS (
    SELECT customer_id, max({AMOUNT}) > 0 AS bought, sum({AMOUNT}) AS spent
    FROM customer_transactions
    WHERE purchase_date::DATE > DATE '{QUARTER_AGO}' AND purchase_date::DATE <= DATE '{AS_OF}' GROUP BY customer_id),
counts AS (
    SELECT segment, count(*) AS customers, count(*) FILTER (bought) AS repurchasers,
           round(coalesce(sum(spent), 0), 2)::DOUBLE AS later_revenue
    FROM {segments_as_of(QUARTER_AGO)} LEFT JOIN later USING (customer_id) WHERE customer_id IS NOT NULL GROUP BY segment)
SELECT segment, customers, repurchasers, 100 * repurchasers / customers AS pct_repurchasers, later_revenue,
       repurchasers / customers / nullif(sum(repurchasers) OVER () / sum(customers) OVER (), 0) AS lift
FROM counts"""

COHORT_RETENTION = f"""
WITH dated AS (
    SELECT *, date_trunc('month', min(purchase_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM {purchases_as_of(AS_OF)} WHERE customer_id <> '')
SELECT cohort_month, date_diff('month', cohort_month, purchase_date)::INT AS months_later,
       count(DISTINCT customer_id) AS customers, round(coalesce(sum({AMOUNT}), 0), 2)::DOUBLE AS revenue,
       100 * customers / won AS pct_of_cohort
FROM dated
JOIN (SELECT cohort_month, count(DISTINCT customer_id) AS won FROM dated GROUP BY cohort_month) USING (cohort_month)
GROUP BY cohort_month, months_later, won"""

RETURN_CURVE = f"""
WITH pauses AS (
    SELECT lead(day) OVER (PARTITION BY customer_id ORDER BY day) AS next_day,
           coalesce(next_day, DATE '{AS_OF}') - day AS span
    FROM (SELECT DISTINCT customer_id, purchase_date::DATE AS day FROM {purchases_as_of(AS_OF)} WHERE customer_id <> '')),
spans AS (SELECT span, count(*) AS pauses, count(next_day) AS ended FROM pauses GROUP BY span),
hazards AS (SELECT *, ended / (SELECT sum(pauses) FROM spans WHERE span >= own.span) AS hazard FROM spans own)
SELECT days, coalesce(sum(ended) FILTER (span <= days), 0)::BIGINT AS returns,
       coalesce(sum(pauses) FILTER (span > days), 0)::BIGINT AS longer_pauses,
       100 - 100 * coalesce(product(1 - hazard) FILTER (span <= days), 1) AS pct_returned
FROM (SELECT *, unnest({list(RETURN_HORIZON_DAYS)}) AS days FROM hazards) GROUP BY days"""
