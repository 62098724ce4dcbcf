"""Concurrent execution of Spark jobs, to keep the cluster busy during a job's final tasks and commit."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Action = Callable[[], object]


def run_concurrently(spark: SparkSession, *actions: Action) -> list:
    """Run independent Spark actions concurrently and return their results. Failures propagate after all finish."""
    if len(actions) == 1:
        return [actions[0]()]
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
