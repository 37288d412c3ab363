"""Helpers for creating a Spark session and running independent jobs concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def build_session(
    app_name: str, settings: dict[str, str] | None = None
) -> SparkSession:
    """Return a session with adaptive query execution, which the skew-safe operators rely on.

    The master, memory, shuffle partitions and `spark.checkpoint.dir` are left to the deployment.
    """
    defaults = {
        # Recording each column expression's Python call site makes planning several times slower.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # A single job generates more classes than fit in the default 100-entry codegen cache.
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map=defaults | (settings or {})).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_target_parallelism(spark: SparkSession) -> int:
    """Return the task count needed to use all cores, capped at the shuffle partition count."""
    return min(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark))


def run_in_parallel(spark: SparkSession, *tasks: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently and return the results in submission order.

    Each task can use cores that others leave idle between stages. Every task inherits the
    caller's job group and scratch scope, and all tasks finish before any exception is raised.
    """
    with ThreadPoolExecutor(max(len(tasks), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(task))
            for task in tasks
        ]
        return [future.result() for future in futures]
