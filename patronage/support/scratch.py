"""Persist intermediate results to shared storage so they are computed once and survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager, suppress
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from patronage.support import filesystem

_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_process_folders: dict[str, str] = {}
_cleanups = ExitStack()
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    Only a local session may leave the setting out. It then gets a temporary folder that is
    removed when the process ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="patronage-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path on shared storage."""
    return f"{_scope.get() or _process_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def _process_folder(spark: SparkSession) -> str:
    """Get or create this process's scratch folder under the checkpoint directory."""
    parent = get_checkpoint_dir(spark)
    if parent not in _process_folders:
        _process_folders[parent] = _cleanups.enter_context(
            filesystem.temporary_folder(spark, parent)
        )
    return _process_folders[parent]


@atexit.register
def _remove_process_folders() -> None:
    """Delete this process's scratch folders. If the JVM has already exited, storage is unreachable and they remain."""
    with suppress(Py4JError, ConnectionError):
        _cleanups.close()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate tables that this thread created within the block.

    DataFrames are lazy, so results must be written or collected inside the block. Intermediate tables
    created outside any scope are kept until the process exits.
    """
    with filesystem.temporary_folder(spark, get_checkpoint_dir(spark)) as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to truncate its lineage, preserving its partitions and their order."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to scratch storage as Parquet and read it back, unless it is already materialized.

    Unlike a checkpoint, the result has a known size and supports column pruning on later reads.
    """
    if df in _materialized_paths:
        return df
    path = scratch_path(df.sparkSession, "table")
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        path
    )
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def stored_bytes(materialized_df: DataFrame) -> int:
    """Return the on-disk size in bytes of a DataFrame returned by `materialize`."""
    return filesystem.size_in_bytes(
        materialized_df.sparkSession, _materialized_paths[materialized_df]
    )
