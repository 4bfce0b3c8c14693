"""Helpers for running vectorised code over Arrow batches that are bounded by byte size as well as row count."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from stayledger.llm.ragged import run_start_mask, lengths_to_offsets

_ARROW_BATCH_BYTES = 8_000_000


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size, since the JVM and the Python worker each hold several copies of a batch."""
    if spark._jconf.arrowMaxBytesPerBatch() > _ARROW_BATCH_BYTES:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", _ARROW_BATCH_BYTES)


def split_by_size(values: pa.Array, limit: int) -> Iterator[slice]:
    """Split strings or lists into slices of similar total length, each exceeding ``limit`` by at most its last value.

    Structs are measured by their first field.
    """
    if pa.types.is_struct(values.type):
        values = values.field(0)
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    offsets = lengths_to_offsets(lengths.fill_null(0).to_numpy())
    total = int(offsets[-1]) + 1
    slice_starts = np.flatnonzero(
        run_start_mask(offsets[:-1] * -(-total // limit) // total)
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([*slice_starts.tolist(), len(values)])
    )


def map_in_batches(
    kernel: Callable[[pa.Array], pa.Array],
    column: Column | str,
    result_type: str,
    limit: int,
) -> Column:
    """Apply a kernel to a column as an Arrow UDF, in slices of about ``limit`` bytes or list elements."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for row_slice in split_by_size(values, limit):
                yield kernel(values[row_slice])

    limit_arrow_batches(SparkSession.active())
    # Mark the UDF nondeterministic, or the optimiser may duplicate the call in every expression that uses its result.
    return F.arrow_udf(apply, result_type).asNondeterministic()(column)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key_col: str, content_col: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Regroup key-sorted batches into batches of about ``limit`` content bytes, keeping each key's rows together."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        for row_slice in split_by_size(batch[content_col], limit):
            rows = batch[row_slice]
            if buffered:
                same_key_count = int(
                    (
                        rows[key_col].to_numpy() == buffered[-1][key_col][-1].as_py()
                    ).sum()
                )
                if same_key_count < len(rows):
                    yield pa.concat_batches([*buffered, rows[:same_key_count]])
                    buffered, rows = [], rows[same_key_count:]
            buffered.append(rows)
    if buffered:
        yield pa.concat_batches(buffered)
