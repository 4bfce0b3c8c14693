"""Limit the peak disk usage of a multi-step job to that of its largest step."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import copy_context

from pyspark.sql import DataFrame, SparkSession

from stayledger.llm.batches import limit_arrow_batches
from stayledger.sources.scratch import materialise, scratch_scope

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def run_with_cleanup(
    spark: SparkSession, pipeline: Callable[[], DataFrame]
) -> DataFrame:
    """Run a pipeline that materialises intermediate tables, keeping only its final result.

    Each step writes a table to the shared directory, so its shuffle files are released as soon as the write finishes.
    The intermediate tables are deleted once the result is materialised.
    """
    limit_arrow_batches(spark)
    outer_context = copy_context()
    original_conf = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with scratch_scope(spark):
            return outer_context.run(materialise, pipeline())
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_conf)
