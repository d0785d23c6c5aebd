"""Running customer totals, persisted in tables between micro-batches.

A state store would need one lookup per order. Instead, each batch is joined against previously seen orders.
These are bucketed, so they are read without a shuffle, and a high-volume customer's orders span all buckets.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.money import (
    build_total,
    combine_amount_sums,
    oversized,
    split_amount,
)
from patronage.operators.metrics import TOTAL_COLUMNS, additive_totals, order_keys
from patronage.sources.key_sets import read_keys, unknown_keys, write_keys
from patronage.sources.stored import Commit, KeyedTable
from patronage.support.scratch import materialize

COMPACT_AFTER = 16


def update_customer_totals(batch_df: DataFrame, folder: str, tag: str) -> DataFrame:
    """Merge a batch of purchases into the totals in `folder` and return the updated totals for its customers.

    The totals are the last purchase, exact order count and spend. New orders and updated sums are
    each committed under the batch's `tag`, so a retried batch resumes after its last completed step.
    """
    table = KeyedTable(
        batch_df.sparkSession, f"{folder}/sums", ["customer_id"], COMPACT_AFTER
    )
    if not _find_batch_commit(table, tag):
        batch_totals_df = _aggregate_batch(
            batch_df, _store_new_orders(batch_df, f"{folder}/orders", tag)
        )
        table.upsert(
            (
                _merge_totals(table, batch_totals_df)
                if table.latest()
                else batch_totals_df
            ),
            tag,
        )
    spend = build_total(
        combine_amount_sums(F.col("cents"), F.col("rest")), F.col("oversized")
    )
    return (
        table.read_part("rows", [_find_batch_commit(table, tag)])
        .withColumn("spend", spend)
        .select("customer_id", *TOTAL_COLUMNS)
    )


def _store_new_orders(batch_df: DataFrame, folder: str, tag: str) -> DataFrame:
    """Store previously unseen orders and return one row for each, with its composite key as the `order_id`."""
    spark = batch_df.sparkSession
    orders_table = KeyedTable(spark, folder, ["key"])
    if not _find_batch_commit(orders_table, tag):
        if len(key_paths := _key_set_paths(orders_table.live())) > COMPACT_AFTER:
            orders_table.replace(
                partial(write_keys, read_keys(spark, key_paths)), "compacted"
            )
            key_paths = _key_set_paths(orders_table.live())
        with unknown_keys(
            order_keys(batch_df).select(_order_key()).distinct(), key_paths
        ) as new_keys_df:
            orders_table.commit(
                tag,
                rows=partial(
                    write_keys, new_keys_df, like=key_paths[0] if key_paths else None
                ),
            )
    customer_id = _customer_id_from_key().cast(batch_df.schema["customer_id"].dataType)
    new_keys_df = read_keys(
        spark, _key_set_paths([_find_batch_commit(orders_table, tag)])
    )
    return new_keys_df.select(
        customer_id.alias("customer_id"), F.col("key").alias("order_id")
    )


def _order_key() -> Column:
    """Build a composite key from both IDs, a colon and the customer ID's byte length (omitted if that ID is null)."""
    return F.concat_ws(
        "", "customer_id", "order_id", F.lit(":"), F.octet_length("customer_id")
    ).alias("key")


def _customer_id_from_key() -> Column:
    byte_length = F.substring_index("key", ":", -1).try_cast("int")
    return F.substring(F.col("key").cast("binary"), 1, byte_length).cast("string")


def _aggregate_batch(batch_df: DataFrame, new_orders_df: DataFrame) -> DataFrame:
    """Aggregate a batch per customer. Spend components stay separate until the end because combining them rounds."""
    cents, remainder = map(F.sum, split_amount("order_value"))
    totals_df = additive_totals(
        batch_df,
        new_orders_df,
        cents=cents,
        rest=remainder,
        oversized=F.sum(oversized("order_value")),
    )
    return totals_df.drop("spend")


def _merge_totals(table: KeyedTable, batch_totals_df: DataFrame) -> DataFrame:
    batch_totals_df = materialize(batch_totals_df)
    by_customer = batch_totals_df.unionByName(table.read(only=batch_totals_df)).groupBy(
        "customer_id"
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in ("frequency", "cents", "rest", "oversized")
    ]
    return by_customer.agg(F.max("last_purchase").alias("last_purchase"), *sum_exprs)


def _find_batch_commit(table: KeyedTable, tag: str) -> Commit | None:
    """Return the earliest commit with a batch's tag, or None. A later compaction may reuse the same tag."""
    return min(table.newest_first(tag), default=None)


def _key_set_paths(commits: Sequence[Commit]) -> list[str]:
    return [f"{commit.folder}/rows" for commit in commits]
