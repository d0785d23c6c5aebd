"""Completion markers that distinguish complete output from output partially written or deleted by an interrupted job.

The marker is created last, inside the output directory. Its name includes a hash of the directory size and
of the configuration that produced the output, so a change to either invalidates it.
"""

import hashlib

from pyspark.sql import SparkSession

from patronage.support import filesystem

MARKER_PREFIX = "_FINISHED"


def mark_finished(spark: SparkSession, path: str, config_fingerprint: str = "") -> None:
    """Write a completion marker for the directory in its current state."""
    filesystem.create_marker(spark, _marker_path(spark, path, config_fingerprint))


def is_finished(spark: SparkSession, path: str, config_fingerprint: str = "") -> bool:
    """Return whether the directory has a completion marker matching its current size and `config_fingerprint`."""
    return filesystem.exists(spark, path) and filesystem.exists(
        spark, _marker_path(spark, path, config_fingerprint)
    )


def _marker_path(spark: SparkSession, path: str, config_fingerprint: str) -> str:
    digest = hashlib.sha256(
        f"{filesystem.size_in_bytes(spark, path)} {config_fingerprint}".encode()
    ).hexdigest()
    return f"{path}/{MARKER_PREFIX}-{digest}"
