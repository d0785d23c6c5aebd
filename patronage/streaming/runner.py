"""Start streaming queries with a checkpoint, a trigger and the same state store provider at any scale."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from patronage.sources.file_streams import replay_table
from patronage.sources.stored import KeyedTable
from patronage.support.scratch import scratch_scope

StartedQueries = StreamingQuery | Sequence[StreamingQuery]

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


def table_folder(output: str) -> str:
    """Return the path of a streaming job's result table within its output folder."""
    return f"{output}/table"


def start_foreach_batch(
    stream_df: DataFrame,
    output: str,
    process_batch: Callable[[DataFrame, str], None],
    every: str | None = None,
) -> StreamingQuery:
    """Call `process_batch` with each micro-batch's changed rows and a tag that is stable across retries.

    `every` is the trigger interval, such as "5 minutes". If omitted, the query processes all
    available data and stops.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            process_batch(batch_df, f"batch-{batch_id}")

    return _start_query(
        stream_df.sparkSession,
        stream_df.writeStream.outputMode("update").foreachBatch(run_batch),
        output,
        every,
    )


def start_upserts(
    stream_df: DataFrame, output: str, keys: Sequence[str], every: str | None = None
) -> StreamingQuery:
    """Upsert each micro-batch's changed rows into a keyed table. Rows hold full values, so retries are idempotent."""
    return start_foreach_batch(
        stream_df,
        output,
        KeyedTable(stream_df.sparkSession, table_folder(output), keys).upsert,
        every,
    )


def start_appends(
    stream_df: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Append each micro-batch to a Parquet table exactly once."""
    writer = stream_df.writeStream.format("parquet").option(
        "path", table_folder(output)
    )
    return _start_query(stream_df.sparkSession, writer, output, every)


def finish(started_queries: StartedQueries) -> None:
    """Wait for a job's queries to terminate. If one fails, stop the others and raise its error."""
    queries = (
        [started_queries]
        if isinstance(started_queries, StreamingQuery)
        else started_queries
    )
    running = list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()


def run_on_table(
    df: DataFrame,
    schema: StructType,
    start_job: Callable[..., StartedQueries],
    *args: object,
) -> None:
    """Replay a stored table through a streaming job in several batches. `args` are passed after the stream."""
    finish(start_job(replay_table(df, schema), *args))


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, output: str, every: str | None
) -> StreamingQuery:
    """Start the query, defaulting to RocksDB with changelog checkpointing because state is never evicted."""
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _with_default_settings(spark, _ROCKSDB_SETTINGS):
        return writer.option("checkpointLocation", f"{output}/checkpoint").start()


@contextmanager
def _with_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings not already set on the session. Queries started in the block retain them."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
