"""DuckDB SQL equivalents of the `patronage.queries.clusters` queries that use no random initialisation."""

from patronage.queries.shared_sql import (
    MONETARY_DECIMAL,
    RANKED_LABELS,
    RULE_SEGMENT,
    rounded_ratio,
)


def _z_score_sql(score: str) -> str:
    return f"coalesce(({score} - avg({score}) OVER ()) / nullif(stddev_pop({score}) OVER (), 0), 0)"


def silhouette(customers: str, label: str) -> str:
    """Build SQL for the exact silhouette score per `label` and overall, from customers with standardised features."""
    return f"""
WITH cells AS (SELECT {label}, [r_z, f_z, m_z] AS point, count(*) AS weight FROM {customers} GROUP BY ALL),
to_cluster AS (
    SELECT own.*, own.{label} = other.{label} AS is_own,
           sum(other.weight * list_distance(own.point, other.point)) AS total, sum(other.weight) AS members
    FROM cells own, cells other GROUP BY own.{label}, own.point, own.weight, other.{label}),
means AS (
    SELECT {label}, point, weight, min(total / nullif(members - 1, 0)) FILTER (is_own) AS a,
           min(total / members) FILTER (NOT is_own) AS b
    FROM to_cluster GROUP BY ALL),
widths AS (
    SELECT *, CASE WHEN b IS NOT NULL THEN coalesce((b - a) / nullif(greatest(a, b), 0), 0) END AS width FROM means)
SELECT {label}, coalesce(sum(weight), 0)::BIGINT AS customers, sum(weight * width) / sum(weight) AS silhouette,
       coalesce(sum(weight) FILTER (width < 0), 0)::BIGINT AS misplaced
FROM widths GROUP BY ROLLUP ({label})"""


FEATURES = f"""(
    SELECT *, {_z_score_sql("r_score")} AS r_z, {_z_score_sql("f_score")} AS f_z, {_z_score_sql("m_score")} AS m_z
    FROM stored_scores)"""

SAVED_MODEL_ASSIGNMENTS = f"""(
    SELECT own.*, cluster_id, segment,
           list_distance([own.r_z, own.f_z, own.m_z], [centre.r_z, centre.f_z, centre.m_z]) AS distance
    FROM {FEATURES} own, (
        SELECT *, {RANKED_LABELS}[row_number() OVER (ORDER BY r_z + f_z + m_z DESC, cluster_id)] AS segment
        FROM saved_centroids) centre
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY distance, cluster_id) = 1)"""

STANDARDIZE_SCORES = f"SELECT customer_id, r_z, f_z, m_z FROM {FEATURES}"

ASSIGN_SAVED_CENTROIDS = f"""
SELECT customer_id, cluster_id, distance, segment, action_en, action_es
FROM {SAVED_MODEL_ASSIGNMENTS} LEFT JOIN segment_actions USING (segment)"""

CLUSTER_SUMMARY = f"""
WITH sums AS (
    SELECT segment, count(*) AS customers, sum(recency) AS days, sum(frequency) AS orders, sum({MONETARY_DECIMAL}) AS spend,
           ({rounded_ratio(f"sum({MONETARY_DECIMAL})", "1", 1, half_even=True)})::DECIMAL(38, 1) AS revenue
    FROM {SAVED_MODEL_ASSIGNMENTS} WHERE segment IS NOT NULL GROUP BY segment)
SELECT segment, customers,
       {rounded_ratio("100 * customers", "sum(customers) OVER ()", 1, half_even=True)} AS pct_customers,
       {rounded_ratio("days", "customers", 1, half_even=True)} AS avg_recency,
       {rounded_ratio("orders", "customers", 1, half_even=True)} AS avg_frequency,
       {rounded_ratio("spend", "customers", 1, half_even=True)} AS avg_monetary,
       revenue::DOUBLE AS total_revenue,
       {rounded_ratio("100 * revenue", "sum(revenue) OVER ()", 1, half_even=True)} AS pct_revenue,
       row_number() OVER (ORDER BY segment)::INT AS sort_position
FROM sums"""

RULE_CLUSTER_CROSSTAB = f"""
SELECT rule_segment, segment AS cluster_segment, count(*) AS customers, sum({MONETARY_DECIMAL})::DOUBLE AS revenue,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY rule_segment) AS pct_of_rule_segment
FROM (SELECT *, {RULE_SEGMENT} AS rule_segment FROM {SAVED_MODEL_ASSIGNMENTS}) GROUP BY rule_segment, segment"""

CLUSTER_SILHOUETTE = silhouette(SAVED_MODEL_ASSIGNMENTS, "cluster_id")
