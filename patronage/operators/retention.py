"""Cohort retention and repeat purchase curves, which provide context for interpreting recency."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.dates import month_start, purchased_by
from patronage.functions.money import (
    merge_totals,
    percent,
    sum_amounts,
    total_to_double,
)
from patronage.operators.metrics import is_known_customer

RETURN_HORIZON_DAYS = (7, 14, 30, 60, 90, 120, 180, 270, 365)


def cohort_retention(purchases_df: DataFrame, as_of: date) -> DataFrame:
    """Return the number of active known customers and their revenue per first-purchase month and `months_later`.

    Rows are pre-aggregated by customer and month, so each window partition holds one row per month.
    """
    filtered_df = purchases_df.filter(
        is_known_customer() & purchased_by(as_of)
    ).withColumn("month", month_start("purchase_date"))
    monthly_spend_df = filtered_df.groupBy("customer_id", "month").agg(
        sum_amounts("order_value").alias("spend")
    )
    cohorts_df = monthly_spend_df.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
    )
    cohort_age = (
        F.months_between("month", "cohort_month").cast("int").alias("months_later")
    )
    retention_df = cohorts_df.groupBy("cohort_month", cohort_age).agg(
        F.count("*").alias("customers"),
        total_to_double(merge_totals("spend"), 2).alias("revenue"),
    )
    cohort_size = F.max("customers").over(Window.partitionBy("cohort_month"))
    return retention_df.withColumn(
        "pct_of_cohort", percent(F.col("customers"), cohort_size)
    )


def compute_return_curve(
    purchases_df: DataFrame,
    as_of: date,
    horizon_days: Sequence[int] = RETURN_HORIZON_DAYS,
) -> DataFrame:
    """Estimate the probability that a purchase day is followed by another within each horizon of `days`.

    This helps choose an inactivity threshold for alerts. Inter-purchase intervals still open on the
    as-of date are right-censored (Kaplan and Meier, 1958). Each window covers either one customer's
    distinct purchase days or the distinct interval lengths in the histogram.
    """
    filtered_df = purchases_df.filter(is_known_customer() & purchased_by(as_of))
    purchase_days_df = filtered_df.select(
        "customer_id", F.to_date("purchase_date").alias("day")
    ).distinct()
    intervals_df = purchase_days_df.withColumn(
        "next_day", F.lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    )
    histogram_df = intervals_df.groupBy(
        F.datediff(F.coalesce("next_day", F.lit(as_of)), "day").alias("length")
    ).agg(F.count("*").alias("pauses"), F.count("next_day").alias("returns"))
    hazard = F.col("returns") / F.sum("pauses").over(Window.orderBy(F.desc("length")))
    horizons_df = histogram_df.withColumn("hazard", hazard).withColumn(
        "days", F.explode(F.lit(list(horizon_days)))
    )
    within_horizon = F.col("length") <= F.col("days")
    return horizons_df.groupBy("days").agg(
        F.sum(F.when(within_horizon, F.col("returns")).otherwise(0)).alias("returns"),
        F.sum(F.when(within_horizon, 0).otherwise(F.col("pauses"))).alias(
            "longer_pauses"
        ),
        (
            100
            * (1 - F.product(F.when(within_horizon, 1 - F.col("hazard")).otherwise(1)))
        ).alias("pct_returned"),
    )
