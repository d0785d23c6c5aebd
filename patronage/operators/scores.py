"""Combine, rank and summarize RFM scores, independently of the scoring method."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.money import (
    money_sum,
    percent,
    safe_divide,
    round_to_double,
    rounded_ratio,
)
from patronage.operators.quantiles import (
    ScoreEdges,
    compute_exact_quantiles,
    unpivot_metrics,
)
from patronage.operators.ranking import with_global_row_number
from patronage.schema import METRIC_COLUMNS, SCORE_COLUMNS
from patronage.support.small import create_small_df

STATISTICS = ("count", "mean", "std", "min", "25%", "50%", "75%", "max")


def total_score(scores: DataFrame) -> DataFrame:
    """Add `rfm_score`, the sum of the three scores."""
    return scores.withColumn(
        "rfm_score", F.col("r_score") + F.col("f_score") + F.col("m_score")
    )


def rf_code(scores: DataFrame) -> DataFrame:
    """Add `rf_score`, the recency and frequency scores concatenated as a string."""
    return scores.withColumn(
        "rf_score",
        F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string")),
    )


def order_customers(scores: DataFrame) -> DataFrame:
    """Sort all customers by total score descending, then by id, and number them in `sort_position`."""
    return with_global_row_number(scores, [F.desc("rfm_score"), "customer_id"])


def top_customers(scores: DataFrame, n: int = 5) -> DataFrame:
    """Return the top `n` customers by total score, breaking ties by lowest id."""
    sort_keys = [F.desc("rfm_score"), "customer_id"]
    row_number = F.row_number().over(Window.orderBy(*sort_keys)).alias("sort_position")
    return (
        scores.orderBy(*sort_keys)
        .limit(n)
        .select(row_number, "customer_id", *METRIC_COLUMNS, "rfm_score")
    )


def score_summary(scores: DataFrame) -> DataFrame:
    """Compute `STATISTICS` for each score and the total score, rounded half-even to two decimal places.

    The statistics are derived from customer counts per score triple, a table of at most `tiles**3` rows.
    """
    score_cols = [*SCORE_COLUMNS, "rfm_score"]
    triple_counts_df = scores.groupBy(*score_cols).agg(F.count("*").alias("weight"))
    stats_df = triple_counts_df.agg(
        *[_describe(F.col(name), F.col("weight")).alias(name) for name in score_cols]
    )
    labelled_df = stats_df.withColumn("statistic", F.lit(list(STATISTICS)))
    return labelled_df.select(F.inline(F.arrays_zip("statistic", *score_cols)))


def compute_score_ranges(scores: DataFrame) -> DataFrame:
    """Return the customer count and the minimum, median and maximum metric value per metric and score."""
    quantiles_df = compute_exact_quantiles(
        unpivot_metrics(scores, score=SCORE_COLUMNS), [2], by=["metric", "score"]
    )
    return quantiles_df.groupBy("metric", "score").agg(
        F.max("customers_up_to").alias("customers"),
        F.min("edge").alias("min_value"),
        F.max(F.when(F.col("edge_no") == 1, F.col("edge"))).alias("median_value"),
        F.max("edge").alias("max_value"),
    )


def rf_grid(scores: DataFrame, tiles: int = 5) -> DataFrame:
    """Return the customer count and spend for every recency and frequency score pair, including empty cells."""
    score_values = range(1, tiles + 1)
    grid_df = create_small_df(
        scores.sparkSession,
        [(r, f) for r in score_values for f in score_values],
        "r_score int, f_score int",
    )
    customers_df = scores.select(
        "r_score", "f_score", "monetary", F.lit(True).alias("member")
    )
    grouped = customers_df.unionByName(grid_df, allowMissingColumns=True).groupBy(
        "r_score", "f_score"
    )
    summary_df = grouped.agg(
        F.count("member").alias("customers"),
        money_sum("monetary").alias("total_revenue"),
        safe_divide(money_sum("monetary"), F.count("monetary")).alias("avg_monetary"),
    )
    return rf_code(summary_df).select("rf_score", *summary_df.columns)


def compute_scorer_agreement(
    tile_scores_df: DataFrame, quantile_scores_df: DataFrame
) -> DataFrame:
    """Count the customers present in both inputs by metric, tile score and quantile score."""
    rename_map = {score: f"tile_{score}" for score in SCORE_COLUMNS}
    joined_df = quantile_scores_df.join(
        tile_scores_df.select("customer_id", *SCORE_COLUMNS).withColumnsRenamed(
            rename_map
        ),
        "customer_id",
    )
    score_pairs_df = unpivot_metrics(
        joined_df, tile_score=list(rename_map.values()), quantile_score=SCORE_COLUMNS
    )
    counts_df = score_pairs_df.groupBy("metric", "tile_score", "quantile_score").agg(
        F.count("*").alias("customers")
    )
    total_customers = F.sum("customers").over(Window.partitionBy("metric"))
    return counts_df.withColumn(
        "pct_customers", percent(F.col("customers"), total_customers)
    )


def score_drift(metrics_df: DataFrame, baseline: ScoreEdges) -> DataFrame:
    """Compute each metric's population stability index (PSI) between the baseline and current customers.

    Additive smoothing of 0.5 per score keeps the drift finite for scores with no customers. An empty
    baseline produces no rows.
    """
    baseline_rows = [
        (metric, score, customer_count)
        for metric in METRIC_COLUMNS
        for score, customer_count in enumerate(
            baseline.customers_per_score(metric), start=1
        )
    ]
    current_grouped = unpivot_metrics(
        baseline.score(metrics_df), score=SCORE_COLUMNS
    ).groupBy("metric", "score")
    counts_df = create_small_df(
        metrics_df.sparkSession,
        baseline_rows,
        "metric string, score int, baseline_customers bigint",
    ).join(
        current_grouped.agg(F.count("*").alias("current_customers")),
        ["metric", "score"],
        "left",
    )
    metric_window = Window.partitionBy("metric")

    def compute_smoothed_share(count_col: str) -> Column:
        return (F.col(count_col) + 0.5) / (
            F.sum(count_col).over(metric_window) + 0.5 * baseline.tiles
        )

    baseline_share = compute_smoothed_share("baseline_customers")
    current_share = compute_smoothed_share("current_customers")
    drift_df = counts_df.fillna({"current_customers": 0}).withColumn(
        "drift",
        (current_share - baseline_share) * F.log(current_share / baseline_share),
    )
    return drift_df.withColumn("metric_drift", F.sum("drift").over(metric_window))


def _describe(value: Column, weight: Column) -> Column:
    decimal_weight = weight.cast("decimal(20, 0)")
    count = F.coalesce(F.sum(F.when(value.isNotNull(), decimal_weight)), F.lit(0))
    total = F.sum(decimal_weight * value)
    sum_of_squares = F.sum(decimal_weight * value * value)
    stddev = F.sqrt(
        safe_divide(count * sum_of_squares - total * total, count * (count - 1))
    )
    quartiles = F.percentile(value, [0.0, 0.25, 0.5, 0.75, 1.0], weight)
    return F.array(
        count.cast("double"),
        rounded_ratio(total, count, 2, half_even=True),
        round_to_double(stddev, half_even=True),
        *[quartiles[i] for i in range(5)],
    )
