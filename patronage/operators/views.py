"""Compute calendar metrics for multiple dates or ledger views without a separate scan for each."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.dates import calendar_days, purchased_by, purchased_within
from patronage.functions.money import (
    build_total,
    is_finite,
    combine_amount_sums,
    merge_totals,
    oversized,
    split_amount,
    total_to_double,
)
from patronage.operators.metrics import TOTAL_COLUMNS, as_calendar_metrics
from patronage.schema import METRIC_COLUMNS
from patronage.support.joins import has_hot_key, shuffle_partitions
from patronage.support.scratch import materialize

ROWS_PER_TASK = 250_000


@dataclass(frozen=True)
class LedgerView:
    """A ledger view defined by a row filter (`includes`), an as-of date and an amount multiplier (`copies`)."""

    includes: Column
    as_of: date
    copies: Column | int = 1

    @classmethod
    def on(cls, as_of: date) -> "LedgerView":
        """Create a point-in-time view of the purchases made on or before `as_of`."""
        return cls(purchased_by(as_of), as_of)


def compute_metrics_per_view(
    purchases: DataFrame, views: Mapping[str, LedgerView]
) -> DataFrame:
    """Return one row per customer with a set of metric columns for each view.

    Each view adds `<view>_recency`, `<view>_frequency` and `<view>_monetary`, the exact total
    `<view>_spend`, and `<view>_present`, which indicates whether the customer has any rows in the view.
    `purchases` is first scanned for size and skew, so it should be cheap to read.
    """
    order_aggs, customer_aggs = [], []
    for name, view in views.items():
        present_col = f"{name}_present"
        last_purchase_col = f"{name}_last"
        order_aggs += [
            F.bool_or(F.coalesce(view.includes, F.lit(False))).alias(present_col),
            F.max(F.when(view.includes, F.col("purchase_date"))).alias(
                last_purchase_col
            ),
            *[
                F.sum(F.when(view.includes, part * view.copies)).alias(alias)
                for alias, part in _parts(name).items()
            ],
        ]
        spend = _spend(name)
        customer_aggs += [
            F.bool_or(present_col).alias(present_col),
            calendar_days(F.max(last_purchase_col), view.as_of).alias(
                f"{name}_recency"
            ),
            F.count(F.when(F.col(present_col), F.col("order_id"))).alias(
                f"{name}_frequency"
            ),
            total_to_double(spend, 2).alias(f"{name}_monetary"),
            spend.alias(f"{name}_spend"),
        ]
    non_skewed_df, skewed_df = (
        df.groupBy("customer_id", "order_id")
        .agg(*order_aggs)
        .groupBy("customer_id")
        .agg(*customer_aggs)
        for df in _split_skewed_customers(purchases)
    )
    return non_skewed_df.unionByName(skewed_df)


def compute_metrics_and_outcomes(
    purchases: DataFrame, cutoffs: Sequence[date], horizon_days: int
) -> list[DataFrame]:
    """Return one DataFrame per cutoff date with each customer's metrics and subsequent outcomes.

    `repurchased` indicates whether a purchase with a positive amount followed within the horizon.
    `later_amount` is the exact total over the horizon, including refunds.
    """
    views, cutoff_structs = {}, []
    for i, cutoff in enumerate(cutoffs):
        in_horizon = purchased_within(
            cutoff + timedelta(days=1), cutoff + timedelta(days=horizon_days)
        )
        views[f"known{i}"] = LedgerView.on(cutoff)
        views[f"later{i}"] = LedgerView(in_horizon, cutoff)
        views[f"bought{i}"] = LedgerView(
            in_horizon & is_finite("order_value") & (F.col("order_value") > 0), cutoff
        )
        horizon_spend = F.col(f"later{i}_spend")
        cutoff_struct = F.struct(
            *[F.col(f"known{i}_{metric}").alias(metric) for metric in METRIC_COLUMNS],
            F.col(f"bought{i}_present").alias("repurchased"),
            build_total(
                F.coalesce(horizon_spend["exact"], F.lit(0)), horizon_spend["oversized"]
            ).alias("later_amount"),
        )
        cutoff_structs.append(
            F.when(F.col(f"known{i}_present"), cutoff_struct).alias(f"cutoff{i}")
        )
    in_range_df = purchases.filter(
        purchased_by(max(cutoffs) + timedelta(days=horizon_days))
    )
    customers_df = materialize(
        compute_metrics_per_view(in_range_df, views).select(
            "customer_id", *cutoff_structs
        )
    )
    return [
        customers_df.dropna(subset=name).select("customer_id", f"{name}.*")
        for name in customers_df.columns[1:]
    ]


def compute_snapshot_metrics(purchases: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Compute end-of-day metrics for each of `dates`, with one row per `snapshot_date` and customer.

    The ledger is scanned once. Each purchase is assigned to the first snapshot that includes it and carried
    forward by a running sum per customer, so adding dates does not widen the shuffled rows.
    """
    dates = sorted(set(dates))
    first_snapshot_index = F.coalesce(
        *[F.when(purchased_by(day), index) for index, day in enumerate(dates)]
    )
    indexed_df = purchases.filter(purchased_by(dates[-1])).withColumn(
        "step", first_snapshot_index
    )
    orders_df = indexed_df.groupBy("customer_id", "order_id", "step").agg(
        F.max("purchase_date").alias("last_purchase"),
        *[F.sum(part).alias(alias) for alias, part in _parts("step").items()],
    )
    is_new_order = F.col("step") == F.min("step").over(
        Window.partitionBy("customer_id", "order_id")
    )
    grouped = orders_df.withColumn(
        "order_id", F.when(is_new_order, F.col("order_id"))
    ).groupBy("customer_id", "step")
    increments_df = grouped.agg(
        F.max("last_purchase").alias("last_purchase"),
        F.count("order_id").alias("frequency"),
        _spend("step").alias("spend"),
    )

    customer_window = Window.partitionBy("customer_id").orderBy("step")
    cumulative_df = increments_df.select(
        "customer_id",
        F.max("last_purchase").over(customer_window).alias("last_purchase"),
        F.sum("frequency").over(customer_window).alias("frequency"),
        merge_totals("spend", customer_window).alias("spend"),
        F.sequence(
            "step", F.lead("step", 1, len(dates)).over(customer_window) - 1
        ).alias("steps"),
    )
    snapshots_df = cumulative_df.withColumn("step", F.explode("steps"))
    snapshots_df = snapshots_df.select(
        F.lit(dates)[F.col("step")].alias("snapshot_date"),
        "customer_id",
        *TOTAL_COLUMNS,
    )
    return as_calendar_metrics(snapshots_df, F.col("snapshot_date"))


def _split_skewed_customers(purchases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split purchases into non-skewed rows, repartitioned by customer, and rows with a hot customer key.

    A task holds aggregation state for every order it processes, and there are nearly as many orders as rows,
    so the partition count scales with the ledger size. A hot key would fill a partition on its own, so its rows
    are left to be shuffled by order. Hot key detection only affects load balancing, never the result.
    """
    row_count = purchases.count()
    num_partitions = max(
        shuffle_partitions(purchases.sparkSession), math.ceil(row_count / ROWS_PER_TASK)
    )
    is_hot_key = has_hot_key(
        purchases, ["customer_id"], min_rows=row_count / num_partitions
    )
    return purchases.filter(~is_hot_key).repartition(
        num_partitions, "customer_id"
    ), purchases.filter(is_hot_key)


def _parts(prefix: str) -> dict[str, Column]:
    """Return the separately summed components of `order_value`, keyed by prefixed column name."""
    cents, remainder = split_amount("order_value")
    return {
        f"{prefix}_cents": cents,
        f"{prefix}_rest": remainder,
        f"{prefix}_oversized": oversized("order_value"),
    }


def _spend(prefix: str) -> Column:
    cents_sum, remainder_sum, oversized_sum = map(F.sum, _parts(prefix))
    return build_total(combine_amount_sums(cents_sum, remainder_sum), oversized_sum)
