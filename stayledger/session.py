"""SparkSession configuration and helpers for running independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from operator import call
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Performance tuning only. Results depend on neither these settings nor the session time zone.
DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Use RocksDB because per-booking streaming state outgrows the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A replay generates more classes than the default codegen cache holds, and every batch reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_MAX_CONCURRENT_ACTIONS = 8


def session_builder(app_name: str = "stayledger") -> SparkSession.Builder:
    """Return a builder with the recommended settings; master and resources are left to the caller or spark-submit."""
    return SparkSession.builder.appName(app_name).config(map=DEFAULT_SPARK_CONF)


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run an action on each item in a thread pool, so that jobs on small tables don't leave the cluster idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Any]) -> list[Any]:
    """Run independent zero-argument callables with ``map_concurrently``, and return their results in order."""
    return map_concurrently(spark, call, tasks)
