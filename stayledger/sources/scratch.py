"""Materialise intermediate DataFrames in the cluster's shared directory.

Writing an intermediate result truncates its lineage, makes it resilient to executor loss, and gives downstream
joins accurate size statistics.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from stayledger.sources.files import ManagedFolder, Location

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_scratch_scope: ContextVar[ManagedFolder | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> Location:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="stayledger-"))
        checkpoint_dir = spark.sparkContext.getCheckpointDir()
    return Location(spark, checkpoint_dir)


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> Location:
    """Return ``output_dir`` if given, otherwise a new path in the shared directory that is deleted on exit."""
    if output_dir is not None:
        return Location(spark, str(output_dir))
    return (
        _get_process_temp_folder(get_shared_folder(spark)).location
        / f"output-{uuid4().hex}"
    )


@cache
def _get_process_temp_folder(shared: Location) -> ManagedFolder:
    folder = ManagedFolder(shared)
    folder.delete_on_exit()
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all data materialised inside the ``with`` block when the block exits."""
    folder = ManagedFolder(get_shared_folder(spark))
    token = _scratch_scope.set(folder)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        folder.delete()


def materialise(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back. The files last until the scratch scope, or the process, exits."""
    folder = (
        _scratch_scope.get()
        or _get_process_temp_folder(get_shared_folder(rows.sparkSession))
    ).location / uuid4().hex
    rows.write.parquet(folder.path)
    return folder.spark.read.schema(rows.schema).parquet(folder.path)
