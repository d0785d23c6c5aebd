"""Compute recency, frequency and monetary (RFM) metrics per customer from purchases.

There are two conventions. *Calendar* metrics count calendar days, group purchases with a null customer
id as one customer and round half away from zero. *Elapsed* metrics count whole 24-hour periods,
ignore null and empty ids and round half to even. Both round amounts to cents.

Orders are always deduplicated by (customer, order) before aggregating by customer, so even a hot
key with a third of the ledger is distributed across all tasks. A ledger bucketed by
`customer_id` needs no shuffle.
"""

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.dates import calendar_days, elapsed_days
from patronage.functions.money import sum_amounts, total_to_double
from patronage.functions.text import null_if_empty
from patronage.support.scratch import materialize

TOTAL_COLUMNS = ("last_purchase", "frequency", "spend")


def transaction_profile(purchases: DataFrame) -> DataFrame:
    """Return one row with the row count and the number of distinct non-null, non-empty customer ids."""
    return purchases.agg(
        F.count("*").alias("transactions"),
        F.count_distinct(null_if_empty(F.col("customer_id"))).alias("customers"),
    )


def calendar_metrics(
    purchases: DataFrame, as_of: date | None = None, **extra: Column
) -> DataFrame:
    """Compute calendar metrics and any `extra` aggregates per customer as of a date (default: today)."""
    return as_calendar_metrics(
        purchase_totals(purchases, **extra), as_of or date.today()
    )


def elapsed_metrics(purchases: DataFrame, as_of: date | datetime) -> DataFrame:
    """Compute elapsed metrics per known customer as of a date or timestamp."""
    return as_elapsed_metrics(
        purchase_totals(nullify_empty_order_ids(purchases)), as_of
    )


def calendar_and_elapsed_metrics(
    purchases: DataFrame, as_of: date
) -> tuple[DataFrame, DataFrame]:
    """Compute calendar and elapsed metrics in a single pass over the purchases."""
    has_empty_order = F.count("order_id") > F.count(null_if_empty(F.col("order_id")))
    totals = materialize(
        purchase_totals(purchases, empty_orders=has_empty_order.cast("long"))
    )
    elapsed_totals = totals.withColumn(
        "frequency", F.col("frequency") - F.col("empty_orders")
    )
    calendar = as_calendar_metrics(totals, as_of)
    elapsed = as_elapsed_metrics(elapsed_totals, as_of)
    return calendar.drop("empty_orders"), elapsed.drop("empty_orders")


def is_known_customer() -> Column:
    """Return whether `customer_id` is neither null nor empty."""
    return F.col("customer_id").cast("string") != ""


def nullify_empty_order_ids(purchases: DataFrame) -> DataFrame:
    """Replace empty order ids with null so they are not counted as orders."""
    return purchases.withColumn("order_id", null_if_empty(F.col("order_id")))


def drop_null_recency(metrics: DataFrame) -> DataFrame:
    """Drop customers with null recency, since they cannot be scored by quantiles."""
    return metrics.filter(F.col("recency").isNotNull())


def purchase_totals(purchases: DataFrame, **extra: Column) -> DataFrame:
    """Compute the last purchase date, distinct order count, exact spend and any `extra` aggregates per customer."""
    return purchases.groupBy("customer_id").agg(
        *_total_aggregates(F.count_distinct("order_id"), extra)
    )


def additive_totals(
    purchases: DataFrame, new_orders: DataFrame, **extra: Column
) -> DataFrame:
    """Compute totals per customer, counting only `new_orders` (one row per order) towards frequency.

    Distinct counts cannot be summed across batches. Counting each order only in the batch where it
    first appears makes the count additive.
    """
    combined = purchases.drop("order_id").unionByName(
        new_orders, allowMissingColumns=True
    )
    return combined.groupBy("customer_id").agg(
        *_total_aggregates(F.count("order_id"), extra)
    )


def order_keys(purchases: DataFrame) -> DataFrame:
    """Select the (customer, order) key of every row with a non-null order id."""
    return purchases.filter(F.col("order_id").isNotNull()).select(
        "customer_id", "order_id"
    )


def as_calendar_metrics(totals: DataFrame, as_of: date | Column) -> DataFrame:
    """Convert each row's totals to calendar metrics."""
    return _replace_totals(
        totals,
        calendar_days(F.col("last_purchase"), as_of),
        total_to_double(F.col("spend"), 2),
    )


def as_elapsed_metrics(totals: DataFrame, as_of: date | datetime) -> DataFrame:
    """Filter to known customers and convert their totals to elapsed metrics."""
    monetary = F.coalesce(
        total_to_double(F.col("spend"), 2, half_even=True), F.lit(0.0)
    )
    return _replace_totals(
        totals.filter(is_known_customer()),
        elapsed_days(F.col("last_purchase"), as_of),
        monetary,
    )


def _total_aggregates(order_count: Column, extra: Mapping[str, Column]) -> list[Column]:
    totals = dict(
        zip(
            TOTAL_COLUMNS,
            (
                F.max("purchase_date"),
                order_count,
                sum_amounts("order_value", empty=None),
            ),
        )
    )
    return [aggregate.alias(name) for name, aggregate in {**totals, **extra}.items()]


def _replace_totals(totals: DataFrame, recency: Column, monetary: Column) -> DataFrame:
    passthrough_columns = [name for name in totals.columns if name not in TOTAL_COLUMNS]
    return totals.select(
        *passthrough_columns,
        recency.alias("recency"),
        "frequency",
        monetary.alias("monetary")
    )
