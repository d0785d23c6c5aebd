"""Persisted sets of string keys, bucketed and sorted so that joins never shuffle them."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from patronage.support import filesystem
from patronage.support.joins import shuffle_partitions


def write_keys(keys: DataFrame, path: str, like: str | None = None) -> None:
    """Write a DataFrame with a single `key` column to a new directory as a bucketed table.

    Uses one bucket per shuffle partition, or the bucket count of the key set at `like` so both can be queried together.
    """
    num_buckets = (
        _resolve_bucketed_path(keys.sparkSession, like)[1]
        if like
        else shuffle_partitions(keys.sparkSession)
    )
    writer = (
        keys.repartition(num_buckets, "key")
        .write.bucketBy(num_buckets, "key")
        .sortBy("key")
    )
    with _temp_table_name(keys.sparkSession) as table_name:
        writer.saveAsTable(table_name, "parquet", path=f"{path}/buckets-{num_buckets}")


def read_keys(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the key sets at `paths` into a single DataFrame."""
    return spark.read.schema("key string").parquet(
        *[f"{path}/buckets-*" for path in paths]
    )


@contextmanager
def unknown_keys(keys: DataFrame, paths: Sequence[str]) -> Iterator[DataFrame]:
    """Anti-join `keys` against the stored key sets. The result must be computed inside the `with` block."""
    spark = keys.sparkSession
    with ExitStack() as stack:
        for path in paths:
            table_name, (bucketed_path, num_buckets) = stack.enter_context(
                _temp_table_name(spark)
            ), _resolve_bucketed_path(spark, path)
            location = bucketed_path.replace("\\", "\\\\").replace("'", "\\'")
            bucket_spec = (
                f"CLUSTERED BY (key) SORTED BY (key) INTO {num_buckets} BUCKETS"
            )
            spark.sql(
                f"CREATE TABLE {table_name} (key string) USING parquet {bucket_spec} LOCATION '{location}'"
            )
            keys = keys.join(spark.table(table_name), "key", "left_anti")
        yield keys


def _resolve_bucketed_path(spark: SparkSession, path: str) -> tuple[str, int]:
    (bucketed_path,) = filesystem.glob_paths(spark, f"{path}/buckets-*")
    return bucketed_path, int(bucketed_path.rpartition("-")[2])


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark stores bucketing metadata only in its catalog. The tables are external, so dropping them keeps the files.
    """
    table_name = f"patronage_keys_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
