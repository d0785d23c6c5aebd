"""Streaming sources backed by directories of Parquet files."""

import math
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from patronage.support import filesystem
from patronage.support.scratch import scratch_path

MAX_BATCH_BYTES = 64 * 1024**3
_FILES_PER_BATCH = 4
# Each row group is read by one task, so large row groups would limit parallelism in batches with few files.
_ROW_GROUP_BYTES = 8 * 1024**2


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, max_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory, oldest first, in micro-batches of at most `max_bytes`."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", max_bytes)
        .parquet(path)
    )


def replay_table(df: DataFrame, schema: StructType, num_batches: int = 3) -> DataFrame:
    """Replay a table as a stream of about `num_batches` micro-batches, or more if `MAX_BATCH_BYTES` requires it.

    Rows are written to a landing directory without a shuffle. File modification times are set in filename
    order so that every replay preserves the table's row order.
    """
    spark = df.sparkSession
    landing_path = scratch_path(spark, "landing")
    rows_per_file = math.ceil(df.count() / (num_batches * _FILES_PER_BATCH))
    writer = df.to(schema).write.option("parquet.block.size", _ROW_GROUP_BYTES)
    writer.option("maxRecordsPerFile", rows_per_file).parquet(landing_path)
    files = filesystem.glob_paths(spark, f"{landing_path}/*.parquet")
    now_ms = int(time.time() * 1000)
    for age_ms, file in enumerate(reversed(files)):
        filesystem.set_modification_time(spark, file, now_ms - age_ms)
    return _read_stream_in_batches(spark, landing_path, schema, len(files), num_batches)


def replay_files(
    spark: SparkSession, path: str, schema: StructType, num_batches: int = 3
) -> DataFrame:
    """Replay the Parquet table at `path` as a stream, with no ordering guarantee.

    Reads the files in place, falling back to `replay_table` if there are too few for the batches or a column needs a cast.
    """
    df = spark.read.parquet(path)
    num_files = len(df.inputFiles())
    source_types = {field.name: field.dataType for field in df.schema}
    if num_files < num_batches * _FILES_PER_BATCH or any(
        source_types.get(field.name) != field.dataType for field in schema
    ):
        return replay_table(df, schema, num_batches)
    return _read_stream_in_batches(spark, path, schema, num_files, num_batches)


def _read_stream_in_batches(
    spark: SparkSession, path: str, schema: StructType, num_files: int, num_batches: int
) -> DataFrame:
    num_batches = max(
        num_batches, filesystem.size_in_bytes(spark, path) / MAX_BATCH_BYTES
    )
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", math.ceil(num_files / num_batches))
        .parquet(path)
    )
