"""DuckDB SQL equivalents of the queries in `patronage.queries.scoring`."""

from patronage.queries import shared_sql as shared
from patronage.queries.deliveries_sql import union_ledger_and_exports
from patronage.queries.retailer import AS_OF, ORDERS_AS_OF
from patronage.queries.shared_sql import (
    MONETARY_DECIMAL,
    FROZEN_SCORES,
    QUANTILE_SCORES,
    unpivot_metrics,
    quantile_scores,
    rounded_ratio,
)


def _unpivot_scores_sql(scores: str) -> str:
    return f"""(
    SELECT customer_id, metric, value::DOUBLE AS value,
           CASE metric WHEN 'recency' THEN r_score WHEN 'frequency' THEN f_score ELSE m_score END AS score
    FROM {unpivot_metrics(scores)})"""


def _summary_statistics_sql(score: str) -> str:
    return f"""unnest([
    count({score}), {rounded_ratio(f"sum({score})", f"count({score})", 2, half_even=True)},
    round_even(stddev_samp({score}), 2), min({score}), quantile_cont({score}, 0.25), quantile_cont({score}, 0.5),
    quantile_cont({score}, 0.75), max({score})]::DOUBLE[]) AS {score}"""


_ORDER_LINES = """(
    SELECT o_custkey AS customer_id, l_orderkey AS order_id, o_orderdate AS purchase_date,
           l_extendedprice AS order_value
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey)"""

ELAPSED_METRICS = f"SELECT * FROM {shared.ELAPSED_METRICS}"

SCORE_CUSTOMERS = f"SELECT * FROM {QUANTILE_SCORES}"

SCORE_WITH_SHOP_EXPORTS = f"""
SELECT * FROM {quantile_scores(shared.elapsed_metrics(union_ledger_and_exports(local_spellings=True), AS_OF))}"""

ORDER_LINE_SCORES = f"SELECT * FROM {quantile_scores(shared.elapsed_metrics(_ORDER_LINES, ORDERS_AS_OF))}"

QUANTILE_EDGES = f"""
SELECT metric, tiles, edge_no, scaled_edge / tiles AS edge,
       scaled_edge IS NOT DISTINCT FROM lag(scaled_edge) OVER (PARTITION BY metric, tiles ORDER BY edge_no) AS repeated,
       count(*) FILTER (value * tiles <= scaled_edge) AS customers_up_to
FROM ({" UNION ALL ".join(shared.edges(shared.ELAPSED_METRICS, num_bins) for num_bins in (5, 10, 100))})
JOIN {unpivot_metrics(shared.ELAPSED_METRICS)} USING (metric)
WHERE recency IS NOT NULL GROUP BY metric, tiles, edge_no, scaled_edge"""

SCORE_SUMMARY = f"""
SELECT unnest(['count', 'mean', 'std', 'min', '25%', '50%', '75%', 'max']) AS statistic,
       {", ".join(map(_summary_statistics_sql, ("r_score", "f_score", "m_score", "rfm_score")))}
FROM {QUANTILE_SCORES}"""

TOP_CUSTOMERS = f"""
SELECT row_number() OVER (ORDER BY rfm_score DESC, customer_id)::INT AS sort_position,
       customer_id, recency, frequency, monetary, rfm_score
FROM {QUANTILE_SCORES} QUALIFY sort_position <= 5"""

SCORE_RANGES = f"""
SELECT metric, score, count(*) AS customers,
       min(value) AS min_value, median(value) AS median_value, max(value) AS max_value
FROM {_unpivot_scores_sql(QUANTILE_SCORES)} GROUP BY metric, score"""

SCORER_AGREEMENT = f"""
SELECT metric, tiles.score AS tile_score, quantiles.score AS quantile_score, count(*) AS customers,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY metric) AS pct_customers
FROM {_unpivot_scores_sql(shared.RULE_SEGMENTS)} tiles JOIN {_unpivot_scores_sql(QUANTILE_SCORES)} quantiles USING (customer_id, metric)
GROUP BY metric, tile_score, quantile_score"""

REVENUE_CONCENTRATION = f"""
WITH ranked AS (
    SELECT monetary, row_number() OVER richest AS customers, sum({MONETARY_DECIMAL}) OVER richest AS revenue,
           count(*) OVER () AS everyone, sum({MONETARY_DECIMAL}) OVER () AS total
    FROM {shared.ELAPSED_METRICS} WINDOW richest AS (ORDER BY monetary DESC, customer_id))
SELECT range::INT AS top_percent, customers, revenue::DOUBLE AS revenue, monetary AS min_monetary,
       100 * revenue / nullif(total, 0) AS pct_revenue
FROM ranked JOIN range(1, 101) ON customers = (everyone * range + 99) // 100"""

FROZEN_EDGE_SCORES = f"SELECT * EXCLUDE (rfm_score, rf_score) FROM {FROZEN_SCORES}"

SCORE_DRIFT = f"""
WITH counts AS (
    SELECT metric, score, count(*) FILTER (period = 'baseline') AS baseline_customers,
           count(*) FILTER (period = 'current') AS current_customers
    FROM (
        SELECT metric, score, 'baseline' AS period FROM {_unpivot_scores_sql(quantile_scores(shared.BASELINE_METRICS))}
        UNION ALL SELECT metric, score, 'current' FROM {_unpivot_scores_sql(FROZEN_SCORES)}
        UNION ALL SELECT unnest(['recency', 'frequency', 'monetary']), range::INT, NULL FROM range(1, 6))
    WHERE EXISTS (FROM {shared.BASELINE_METRICS}) GROUP BY metric, score),
shares AS (
    SELECT *, (baseline_customers + 0.5) / (sum(baseline_customers) OVER (PARTITION BY metric) + 2.5) AS p,
           (current_customers + 0.5) / (sum(current_customers) OVER (PARTITION BY metric) + 2.5) AS q
    FROM counts)
SELECT * EXCLUDE (p, q), (q - p) * ln(q / p) AS drift, sum(drift) OVER (PARTITION BY metric) AS metric_drift
FROM shares"""
