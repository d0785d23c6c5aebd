"""Null-safe joins with support for skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.support.scratch import materialize, stored_bytes

MAX_BROADCAST_BYTES = 10 * 1024 * 1024
MAX_HOT_KEYS = 1_000
MIN_HOT_ROWS = 5_000
_SAMPLE_FRACTION = 0.01


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping one copy of each key column."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    joined_df = left_df.join(
        right_df.withColumnsRenamed(right_aliases), conditions, how
    )
    if how in ("right", "full"):
        joined_df = joined_df.withColumns(
            {key: F.coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined_df.drop(*right_aliases.values())


def lookup(
    facts: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed `facts` to a lookup table with one row per key.

    The lookup table is materialized to measure its size. A small one is broadcast to avoid shuffling
    the facts; a larger one uses a salted join. `how` is inner, left, left_semi or left_anti.
    """
    table = materialize(table)
    if stored_bytes(table) <= MAX_BROADCAST_BYTES:
        return join_null_safe(facts, F.broadcast(table), keys, how)
    return salted_join(facts, table, keys, how)


def salted_join(
    facts: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a shuffle join, salting hot keys to spread their rows across all partitions.

    Hot keys are detected by sampling the facts, and only their rows in `table` are replicated.
    Sampling affects load balancing, never the result; an undetected key accounts for at most about 0.1%
    of the facts. The salt comes from the row's input partition ID, which also separates identical rows
    and is stable across task retries.
    """
    num_salts = F.when(
        has_hot_key(facts, keys), shuffle_partitions(facts.sparkSession)
    ).otherwise(1)
    return join_null_safe(
        facts.withColumn("_salt", F.spark_partition_id() % num_salts),
        table.withColumn("_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))),
        [*keys, "_salt"],
        how,
    ).drop("_salt")


def has_hot_key(facts: DataFrame, keys: Sequence[str], min_rows: float = 0) -> Column:
    """Return a predicate for the most frequent sampled keys with an estimated count >= max(min_rows, MIN_HOT_ROWS)."""
    key_hash = F.xxhash64(*keys)
    sample_counts_df = (
        facts.select(key_hash.alias("key"))
        .sample(_SAMPLE_FRACTION, seed=0)
        .groupBy("key")
        .count()
    )
    hot_keys_df = sample_counts_df.filter(
        F.col("count") >= max(min_rows, MIN_HOT_ROWS) * _SAMPLE_FRACTION
    ).orderBy(F.desc("count"))
    return key_hash.isin([row.key for row in hot_keys_df.take(MAX_HOT_KEYS)])
