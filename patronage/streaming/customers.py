"""Live customer metrics, segments and lapse alerts from a stream of purchases."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from patronage.operators.actions import add_rule_actions, filter_standard_entries
from patronage.operators.metrics import (
    as_calendar_metrics,
    as_elapsed_metrics,
    drop_null_recency,
    is_known_customer,
    nullify_empty_order_ids,
)
from patronage.operators.quantiles import ScoreEdges
from patronage.operators.rules import rule_segments
from patronage.schema import PURCHASE_SCHEMA
from patronage.sources.stored import KeyedTable
from patronage.streaming.runner import start_foreach_batch, start_upserts, table_folder
from patronage.streaming.totals import update_customer_totals


def start_customer_totals(
    purchases: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain running totals per customer, storing the last purchase time because recency would go stale."""
    return _start_upserts_from_totals(
        purchases, output, lambda totals_df: totals_df, every
    )


def start_customer_segments(
    purchases: DataFrame,
    output: str,
    edges: ScoreEdges,
    as_of: date,
    catalog: DataFrame | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain scores (from fixed bin edges), rule segments and actions for known customers with a dated purchase."""
    catalog = filter_standard_entries(purchases.sparkSession, catalog)
    valid_df = nullify_empty_order_ids(purchases).filter(is_known_customer())

    def assign_segments(totals_df: DataFrame) -> DataFrame:
        scores_df = edges.score(drop_null_recency(as_elapsed_metrics(totals_df, as_of)))
        return add_rule_actions(rule_segments(scores_df), catalog)

    return _start_upserts_from_totals(valid_df, output, assign_segments, every)


def start_lapse_alerts(
    purchases: DataFrame, output: str, quiet_days: int = 90, every: str | None = None
) -> StreamingQuery:
    """Maintain an alert for every gap longer than `quiet_days` after a known customer's purchase day.

    The state is each customer's set of purchase days, so its size is bounded by the date range rather
    than the row count. When a customer changes, all their alerts are rewritten, which covers opening,
    closing, updating and retracting them. The alert following the last purchase is stored in advance,
    so it becomes due without a timer or further input.
    """
    valid_df = purchases.filter(
        is_known_customer() & F.col("purchase_date").isNotNull()
    )
    days_df = valid_df.groupBy("customer_id").agg(
        F.sort_array(F.collect_set(F.to_date("purchase_date"))).alias("days")
    )

    def build_gap(day: Column, index: Column) -> Column:
        return F.struct(
            day.alias("last_purchase_day"),
            F.date_add(day, quiet_days + 1).alias("alert_day"),
            F.get("days", index + 1).alias("returned_day"),
        )

    def is_lapse(gap: Column) -> Column:
        return gap.returned_day.isNull() | (gap.returned_day >= gap.alert_day)

    alerts = F.filter(F.transform("days", build_gap), is_lapse)
    return start_upserts(
        days_df.select("customer_id", alerts.alias("alerts")),
        output,
        ["customer_id"],
        every,
    )


def read_customers(spark: SparkSession, output: str) -> DataFrame:
    """Read the output of any job in this module, with one row per customer."""
    return KeyedTable(spark, table_folder(output), ["customer_id"]).read()


def read_customer_metrics(spark: SparkSession, output: str, as_of: date) -> DataFrame:
    """Read the output of `start_customer_totals` as calendar metrics as of a date, including `last_purchase`."""
    totals_df = read_customers(spark, output).withColumn(
        "latest", F.col("last_purchase")
    )
    return as_calendar_metrics(totals_df, as_of).withColumnRenamed(
        "latest", "last_purchase"
    )


def read_lapse_alerts(spark: SparkSession, output: str, as_of: date) -> DataFrame:
    """Read the alerts due by `as_of`. An alert stays open, with a null `returned_day`, until the customer returns."""
    alerts_df = (
        read_customers(spark, output)
        .select("customer_id", F.inline("alerts"))
        .filter(F.col("alert_day") <= as_of)
    )
    return alerts_df.withColumn(
        "returned_day", F.when(F.col("returned_day") <= as_of, F.col("returned_day"))
    )


def _start_upserts_from_totals(
    purchases: DataFrame,
    output: str,
    transform: Callable[[DataFrame], DataFrame],
    every: str | None,
) -> StreamingQuery:
    """For each micro-batch, apply `transform` to its customers' running totals and upsert the result."""
    table = KeyedTable(purchases.sparkSession, table_folder(output), ["customer_id"])

    def upsert_batch(batch_df: DataFrame, tag: str) -> None:
        table.upsert(
            transform(update_customer_totals(batch_df, f"{output}/totals", tag)), tag
        )

    return start_foreach_batch(
        purchases.select(*PURCHASE_SCHEMA.names), output, upsert_batch, every
    )
