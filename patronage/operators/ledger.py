"""Audit, profile and correct the purchase ledger before scoring."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.dates import is_late_arriving, month_start, purchased_by
from patronage.functions.money import is_finite, money_sum
from patronage.functions.text import normalize_text, null_if_empty
from patronage.schema import PURCHASE_SCHEMA
from patronage.support.joins import lookup
from patronage.support.scratch import materialize

CHANGE_KINDS = ("cancel", "replace")
_SKETCH_SHARDS = 256


def transaction_quality(ledger: DataFrame, as_of: date) -> DataFrame:
    """Count rows per load month for each data quality issue that distorts scores.

    A repeated row is any duplicate of a purchase after the first one loaded. A shared order has multiple
    customers. The ledger is scanned once and aggregated by purchase and load month, so heavily duplicated
    rows are combined before the shuffle, and both windows hold only one row per load month.
    """
    row_count = F.col("rows")
    purchases = ledger.groupBy(
        *PURCHASE_SCHEMA.names, month_start("loaded_at").alias("load_month")
    ).agg(F.count("*").alias("rows"), F.count_if(is_late_arriving()).alias("late_rows"))
    first_month = F.min("load_month").over(Window.partitionBy(*PURCHASE_SCHEMA.names))
    issue_conditions = {
        "null_customers": F.col("customer_id").isNull(),
        "null_orders": F.col("order_id").isNull(),
        "null_dates": F.col("purchase_date").isNull(),
        "bad_amounts": ~is_finite("order_value"),
        "refunds": is_finite("order_value") & (F.col("order_value") < 0),
        "future_rows": ~purchased_by(as_of),
    }
    counts = {
        "transactions": row_count,
        **{
            name: F.when(condition, row_count).otherwise(0)
            for name, condition in issue_conditions.items()
        },
        "late_rows": F.col("late_rows"),
        "repeated_rows": row_count
        - F.col("load_month").eqNullSafe(F.col("first_month")).cast("long"),
    }
    orders = (
        purchases.withColumn("first_month", first_month)
        .groupBy("order_id", "load_month")
        .agg(
            *[F.sum(count).alias(name) for name, count in counts.items()],
            F.min("customer_id").alias("low"),
            F.max("customer_id").alias("high"),
        )
    )
    order_window = Window.partitionBy("order_id")
    is_shared = F.col("order_id").isNotNull() & (
        F.min("low").over(order_window) != F.max("high").over(order_window)
    )
    flagged = orders.withColumn(
        "shared_order_rows", F.when(is_shared, F.col("transactions")).otherwise(0)
    )
    return flagged.groupBy("load_month").agg(
        *[F.sum(name).alias(name) for name in [*counts, "shared_order_rows"]]
    )


def find_customer_id_variants(purchases: DataFrame) -> DataFrame:
    """Find ids that differ from a more frequent id only in case, padding or accents, splitting a customer's history.

    `likely_id` is the canonical id: the one with the most rows, with ties broken by lowest id. `transactions`
    and `monetary` are what the variant would add if merged into it.
    """
    by_customer = purchases.dropna(subset="customer_id").groupBy("customer_id")
    totals = by_customer.agg(
        F.count("*").alias("transactions"),
        money_sum("order_value", 2).alias("monetary"),
    )
    normalized = materialize(
        totals.withColumn("spelling", normalize_text(F.col("customer_id")))
    )
    canonical_id = F.min_by(
        "customer_id", F.struct(-F.col("transactions"), "customer_id")
    ).alias("likely_id")
    collisions = (
        normalized.groupBy("spelling")
        .agg(canonical_id, F.count("*").alias("ids"))
        .filter(F.col("ids") > 1)
    )
    variants = lookup(normalized, collisions, ["spelling"]).filter(
        F.col("customer_id") != F.col("likely_id")
    )
    return variants.select("customer_id", "likely_id", "transactions", "monetary")


def approx_monthly_profile(
    purchases: DataFrame, trailing_months: int = 12, precision: int = 14
) -> DataFrame:
    """Count rows and estimate distinct customers, orders and trailing-period customers per purchase month.

    A single pass builds HyperLogLog sketches with 2**precision registers. They are merged per shard, then
    per month, then over the trailing months. At the default precision the standard error is 0.8%.
    """

    def build_sketch(column: str) -> Column:
        return F.hll_sketch_agg(null_if_empty(F.col(column).cast("string")), precision)

    dated = purchases.filter(F.col("purchase_date").isNotNull())
    sharded = dated.withColumns(
        {
            "month": month_start("purchase_date"),
            "shard": F.spark_partition_id() % _SKETCH_SHARDS,
        }
    )
    sketches = sharded.groupBy("month", "shard").agg(
        F.count("*").alias("rows"),
        build_sketch("customer_id").alias("buyers"),
        build_sketch("order_id").alias("orders"),
    )
    monthly = sketches.groupBy("month").agg(
        F.sum("rows").alias("transactions"),
        F.hll_union_agg("buyers").alias("buyers"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("customers"),
        F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("order_count"),
    )
    exploded = monthly.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(trailing_months - 1)))
    )
    monthly_columns = ("transactions", "customers", "order_count")
    merged = exploded.groupBy(F.add_months("month", "age").alias("purchase_month")).agg(
        *[
            F.max(F.when(F.col("age") == 0, F.col(name))).alias(name)
            for name in monthly_columns
        ],
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("trailing_customers"),
    )
    return merged.filter(F.col("transactions").isNotNull())


def is_supported_change() -> Column:
    """Return whether a correction has a supported `change_kind`."""
    return F.coalesce(F.col("change_kind").isin(*CHANGE_KINDS), F.lit(False))


def get_latest_changes(corrections: DataFrame) -> DataFrame:
    """Return the latest supported correction for each order, breaking ties by highest `change_id`."""
    change = F.struct(
        "changed_at",
        "change_id",
        "change_kind",
        "customer_id",
        "purchase_date",
        "order_value",
    )
    latest = (
        corrections.filter(is_supported_change())
        .groupBy("order_id")
        .agg(F.max(change).alias("change"))
    )
    return latest.select("order_id", "change.*")
