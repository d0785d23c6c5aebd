"""Run independent Spark actions concurrently so the cluster does not idle between their stages."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 4


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> Iterator[Any]:
    """Run the actions in a thread pool and yield their results in order, cancelling pending actions on failure.

    The actions inherit the caller's job group and scratch scope.
    """
    pool = ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS)
    try:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        yield from (future.result() for future in futures)
    finally:
        pool.shutdown(cancel_futures=True)
