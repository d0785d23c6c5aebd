"""Exact row numbers, running totals and order statistics without sorting a whole group in one task.

A window over all customers, or over one country's customers, runs in a single task. Here each
group is split into ordered partitions. A small table of partition totals provides the offset of
each partition, so row-level windows only run within a partition.
"""

import json
import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.support.joins import lookup, shuffle_partitions
from patronage.support.scratch import checkpoint, materialize

MAX_ROWS_PER_SORT = 100_000
_BUCKETS_PER_LOG_UNIT = 128
_TOP_SHARDS = 256
_ROW_NUMBER_BITS = 33

Order = Sequence[Column | str]


def with_global_row_number(
    df: DataFrame, order_by: Order, output_col: str = "sort_position"
) -> DataFrame:
    """Return the rows globally sorted and numbered from 1, using a single range shuffle."""
    sorted_df = checkpoint(df.orderBy(*order_by))
    partition_sizes = dict(sorted_df.groupBy(F.spark_partition_id()).count().collect())
    offsets = list(
        accumulate(
            (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
            initial=1,
        )
    )
    # monotonically_increasing_id stores the partition id in the upper bits and the row index in the lower bits.
    partition_id = F.shiftright(output_col, _ROW_NUMBER_BITS).cast("int")
    row_index = F.col(output_col).bitwiseAND(2**_ROW_NUMBER_BITS - 1)
    indexed_df = sorted_df.withColumn(output_col, F.monotonically_increasing_id())
    return indexed_df.withColumn(
        output_col,
        F.from_json(F.lit(json.dumps(offsets)), "array<bigint>")[partition_id]
        + row_index,
    )


def with_running_totals(
    df: DataFrame,
    order_by: Order,
    amounts: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add running totals within each `by` group. `order_by` must define an ordering with no ties.

    For each amount, `<name>` is the cumulative sum including the current row, and `<name>_total` is the group
    total. The range partitions are checkpointed because Spark resamples their boundaries on every evaluation.
    """
    num_partitions = shuffle_partitions(df.sparkSession)
    partitioned_df = df.withColumns(dict(amounts)).repartitionByRange(
        num_partitions, *by, *order_by
    )
    partitioned_df = checkpoint(
        partitioned_df.withColumn("_range", F.spark_partition_id())
    )
    partition_cols = [*by, "_range"]
    local_totals_df = _with_partition_running_totals(
        partitioned_df.repartitionById(num_partitions, "_range"),
        partition_cols,
        order_by,
        amounts,
    )
    return _add_offsets(
        local_totals_df,
        _compute_partition_offsets(partitioned_df, partition_cols, amounts),
        partition_cols,
        amounts,
    )


def get_values_at_positions(
    df: DataFrame,
    positions: Column,
    by: Sequence[str] = (),
    tiebreak: str | None = None,
    amounts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return the values at the given positions of each group, ordered by the numeric `value` column.

    `positions` is an array of structs with a zero-based `position` field, computed from the group size
    `rank_total`. Nulls sort first. Ties are broken by the unique column `tiebreak`; without one, equal
    values are aggregated into one row that covers several positions.

    The result has one row per requested position that exists: the group keys, the struct's fields, `value`,
    the tiebreak column, `rank` (the cumulative row count, including any aggregated ties), `rank_total`,
    and each of `amounts` summed as in `with_running_totals`.

    A log-scale histogram identifies the buckets that contain the positions, and only the rows in
    those buckets are shuffled. If ties make such a bucket too large for one task, it is range
    partitioned. `df` is scanned twice, so it should be cheap to read.
    """
    amounts = {"rank": F.lit(1), **(amounts or {})}
    order_by = ["value", tiebreak] if tiebreak else ["value"]
    partition_cols = [*by, "_bucket"]
    df = df.withColumns({"_bucket": _log_bucket(F.col("value")), **amounts}).select(
        *partition_cols, *order_by, *amounts
    )

    bucket_positions = _filter_positions_in_range(
        positions, F.col("_rank_before"), F.col("_rank_own")
    )
    buckets_df = materialize(
        _compute_partition_offsets(df, partition_cols, amounts)
        .withColumn("_wanted", bucket_positions)
        .filter(F.size("_wanted") > 0)
    )

    candidates_df = lookup(df, buckets_df, partition_cols, "left_semi")
    if not tiebreak:
        candidates_df = candidates_df.groupBy(*partition_cols, "value").agg(
            *[F.sum(name).alias(name) for name in amounts]
        )
    candidates_df = candidates_df.withColumn("_width", F.col("rank"))
    if buckets_df.filter(F.col("_rank_own") > MAX_ROWS_PER_SORT).isEmpty():
        candidates_df = _with_partition_running_totals(
            candidates_df, partition_cols, order_by, amounts
        )
    else:
        candidates_df = with_running_totals(
            candidates_df,
            order_by,
            {name: F.col(name) for name in amounts},
            by=partition_cols,
        )
        candidates_df = candidates_df.drop(*[f"{name}_total" for name in amounts])

    matched_positions = F.inline(
        _filter_positions_in_range(
            F.col("_wanted"), F.col("rank") - F.col("_width"), F.col("_width")
        )
    )
    total_cols = [f"{name}_total" for name in amounts]
    return _add_offsets(candidates_df, buckets_df, partition_cols, amounts).select(
        *by, matched_positions, *order_by, *amounts, *total_cols
    )


def get_top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: Order, n: int, output_col: str
) -> DataFrame:
    """Return the top `n` rows of each group, numbered from 1 in `output_col`.

    The top rows are selected per shard first, so the final window processes a bounded number of rows.
    """

    def select_top_n(candidates_df: DataFrame, *group_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*group_cols).orderBy(*order_by)
        )
        return candidates_df.withColumn(output_col, row_number).filter(
            F.col(output_col) <= n
        )

    sharded_df = df.withColumn("_shard", F.spark_partition_id() % _TOP_SHARDS)
    return select_top_n(select_top_n(sharded_df, *by, "_shard").drop("_shard"), *by)


def _log_bucket(value: Column) -> Column:
    """Return a log-scale bucket index that is non-decreasing in `value`. All doubles fit in 182,000 buckets."""
    value = F.nanvl(value.cast("double"), F.lit(math.inf))
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)


def _filter_positions_in_range(
    positions: Column, start: Column, width: Column
) -> Column:
    return F.filter(
        positions,
        lambda item: (item["position"] >= start) & (item["position"] < start + width),
    )


def _compute_partition_offsets(
    df: DataFrame, partition_cols: Sequence[str], amounts: Mapping[str, Column]
) -> DataFrame:
    """Return one row per partition with each amount summed over that partition, the preceding ones and the group."""
    *by, index_col = partition_cols
    group_window = Window.partitionBy(*by).orderBy(index_col)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums_df = df.groupBy(*partition_cols).agg(
        *[F.sum(name).alias(f"_{name}_own") for name in amounts]
    )
    return sums_df.select(
        "*",
        *[
            F.coalesce(F.sum(f"_{name}_own").over(preceding_window), F.lit(0)).alias(
                f"_{name}_before"
            )
            for name in amounts
        ],
        *[
            F.sum(f"_{name}_own").over(full_window).alias(f"{name}_total")
            for name in amounts
        ],
    )


def _with_partition_running_totals(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_by: Order,
    amounts: Mapping[str, Column],
) -> DataFrame:
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.withColumns({name: F.sum(name).over(running_window) for name in amounts})


def _add_offsets(
    df: DataFrame,
    offsets_df: DataFrame,
    partition_cols: Sequence[str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    adjusted_totals = {name: F.col(name) + F.col(f"_{name}_before") for name in amounts}
    temp_cols = [
        f"_{name}_{suffix}" for name in amounts for suffix in ("own", "before")
    ]
    return (
        lookup(df, offsets_df, partition_cols)
        .withColumns(adjusted_totals)
        .drop(partition_cols[-1], *temp_cols)
    )
