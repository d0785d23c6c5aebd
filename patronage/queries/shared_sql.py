"""Shared DuckDB SQL builders. Each function returns a composable subquery or expression."""

from datetime import date

from patronage.queries.retailer import AS_OF, BASELINE_DAY

RANKED_LABELS = "['Champions', 'Loyal', 'At Risk', 'Potential', 'Lost']"
AMOUNT = (
    "CASE WHEN isfinite(order_value) THEN order_value::VARCHAR::DECIMAL(38, 10) END"
)
MONETARY_DECIMAL = "monetary::VARCHAR::DECIMAL(38, 2)"
RULE_SEGMENT = """CASE
    WHEN least(r_score, f_score, m_score) >= 4 THEN 'Champions'
    WHEN least(f_score, m_score) >= 4 THEN 'Loyal'
    WHEN r_score >= 4 AND f_score <= 2 THEN 'New Customers'
    WHEN r_score <= 2 AND least(f_score, m_score) >= 3 THEN 'At Risk'
    WHEN greatest(r_score, f_score) <= 2 THEN 'Lost'
    ELSE 'Potential' END"""
RECOMMENDED_ACTION = """coalesce(
    recommended_action, (SELECT recommended_action FROM segment_actions WHERE segment = 'Potential'))"""
ORDER_PURCHASES = """(
    SELECT o_custkey AS customer_id, o_orderkey AS order_id, o_orderdate AS purchase_date, o_totalprice AS order_value
    FROM orders)"""


def rounded_ratio(
    numerator: str, denominator: str, decimals: int, half_even: bool = False
) -> str:
    """Build SQL for a ratio rounded using integer arithmetic. Inputs must have at most two decimal places."""
    dividend = f"abs(({numerator}) * 100)::HUGEINT * {10**decimals}"
    divisor = f"nullif(abs(({denominator}) * 100)::HUGEINT, 0)"
    tie_adjustment = (
        f"- (2 * {dividend} % (4 * {divisor}) = {divisor})::INT" if half_even else ""
    )
    sign = f"sign({numerator}) * sign({denominator})"
    return f"({sign} * ((2 * {dividend} + {divisor}) // (2 * {divisor}) {tie_adjustment}))::DOUBLE / {10**decimals}"


def purchases_as_of(as_of: date) -> str:
    """Build SQL that selects ledger rows with a purchase date on or before `as_of`."""
    return f"(SELECT * FROM customer_transactions WHERE purchase_date::DATE <= DATE '{as_of}')"


def calendar_metrics(purchases: str, as_of: date) -> str:
    """Build SQL for RFM metrics per customer, with recency in calendar days."""
    return f"""(
    SELECT customer_id,
           date_diff('day', max(purchase_date)::DATE, DATE '{as_of}') AS recency,
           count(DISTINCT order_id) AS frequency,
           round(sum({AMOUNT}), 2)::DOUBLE AS monetary
    FROM {purchases} GROUP BY customer_id)"""


def elapsed_metrics(purchases: str, as_of: date) -> str:
    """Build SQL for RFM metrics per identified customer, with recency in full elapsed days."""
    return f"""(
    SELECT customer_id, recency, frequency,
           CASE WHEN abs(spend) * 1000 % 20 = 5 THEN trunc(spend, 2) ELSE round(spend, 2) END::DOUBLE AS monetary
    FROM (
        SELECT customer_id,
               floor((epoch_us(TIMESTAMP '{as_of}') - epoch_us(max(purchase_date))) / 86400e6)::BIGINT AS recency,
               count(DISTINCT nullif(order_id::VARCHAR, '')) AS frequency,
               coalesce(sum({AMOUNT}), 0) AS spend
        FROM {purchases} WHERE customer_id::VARCHAR <> '' GROUP BY customer_id))"""


def rule_segments(metrics: str, within: str = "") -> str:
    """Build SQL that adds ntile scores, their total and the rule-based segment to `metrics`."""
    partition_clause = f"PARTITION BY {within}" if within else ""
    return f"""(
    SELECT *, r_score + f_score + m_score AS rfm_score, {RULE_SEGMENT} AS segment
    FROM (
        SELECT *,
               ntile(5) OVER ({partition_clause} ORDER BY recency DESC NULLS FIRST, customer_id NULLS FIRST)::INT AS r_score,
               ntile(5) OVER ({partition_clause} ORDER BY frequency NULLS FIRST, customer_id NULLS FIRST)::INT AS f_score,
               ntile(5) OVER ({partition_clause} ORDER BY monetary NULLS FIRST, customer_id NULLS FIRST)::INT AS m_score
        FROM {metrics}))"""


def segments_as_of(as_of: date) -> str:
    """Build SQL for a snapshot of rule-based segments at `as_of`, using purchases on or before that date."""
    return rule_segments(calendar_metrics(purchases_as_of(as_of), as_of))


def unpivot_metrics(customers: str) -> str:
    """Build SQL that unpivots the RFM metrics into `metric` and `value` columns, three rows per customer."""
    return f"""(
    SELECT *, unnest(['recency', 'frequency', 'monetary']) AS metric,
           unnest([recency::DECIMAL(38, 2), frequency::DECIMAL(38, 2), {MONETARY_DECIMAL}]) AS value
    FROM {customers})"""


def edges(metrics: str, num_bins: int = 5) -> str:
    """Build SQL for interpolated bin edges per metric. `scaled_edge` is the edge times `num_bins` to keep it exact."""
    return f"""(
    SELECT metric, {num_bins} AS tiles, edge_no::INT AS edge_no,
           sorted[step // {num_bins} + 1] * ({num_bins} - step % {num_bins})
               + coalesce(sorted[step // {num_bins} + 2], 0) * (step % {num_bins}) AS scaled_edge
    FROM (
        SELECT *, (len(sorted) - 1) * edge_no AS step
        FROM (
            SELECT metric, list(value ORDER BY value) AS sorted, unnest(range({num_bins + 1})) AS edge_no
            FROM {unpivot_metrics(metrics)} WHERE recency IS NOT NULL GROUP BY metric)))"""


def quantile_scores(metrics: str, baseline: str | None = None) -> str:
    """Build SQL that scores customers with non-null recency using bin edges from `baseline` (default: `metrics`)."""
    return f"""(
    SELECT *, r_score + f_score + m_score AS rfm_score, r_score::VARCHAR || f_score::VARCHAR AS rf_score
    FROM (
        SELECT customer_id, recency, frequency, monetary,
               (5 - sum((scaled_edge < value * 5)::INT) FILTER (metric = 'recency'))::INT AS r_score,
               (1 + sum((scaled_edge < value * 5)::INT) FILTER (metric = 'frequency'))::INT AS f_score,
               (1 + sum((scaled_edge < value * 5)::INT) FILTER (metric = 'monetary'))::INT AS m_score
        FROM {unpivot_metrics(metrics)}
        LEFT JOIN (SELECT * FROM {edges(baseline or metrics)} WHERE edge_no BETWEEN 1 AND 4) USING (metric)
        WHERE recency IS NOT NULL GROUP BY ALL))"""


CALENDAR_METRICS = calendar_metrics("customer_transactions", AS_OF)
ELAPSED_METRICS = elapsed_metrics("customer_transactions", AS_OF)
BASELINE_METRICS = elapsed_metrics(
    f"(SELECT * FROM customer_transactions WHERE purchase_date < TIMESTAMP '{BASELINE_DAY}')",
    BASELINE_DAY,
)
RULE_SEGMENTS = rule_segments(CALENDAR_METRICS)
QUANTILE_SCORES = quantile_scores(ELAPSED_METRICS)
FROZEN_SCORES = quantile_scores(ELAPSED_METRICS, BASELINE_METRICS)
