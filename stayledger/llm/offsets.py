"""Compute running offsets within arbitrarily large groups, in a deterministic pseudorandom order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayledger.operators.skew import get_shuffle_partitions


def with_offsets(
    df: DataFrame, group_col: str, key_col: str, amount_col: str, *tie_breaks: str
) -> DataFrame:
    """Add ``offset``, the exclusive prefix sum of ``amount_col`` within each group, ordered by the hash of ``key_col``.

    The leading hash bits split each group into several slices per shuffle partition, so a window holds at most one
    slice's rows or one row per slice. The number of slices does not affect the result. ``group_col`` must not be
    null, and the input is scanned twice.
    """
    slice_bits = get_shuffle_partitions(df).bit_length() + 2
    sliced_df = df.withColumn(
        "_slice", F.shiftright(F.xxhash64(key_col), 64 - slice_bits)
    )
    group_window = Window.partitionBy(group_col).orderBy("_slice")
    slice_offsets_df = (
        sliced_df.groupBy(group_col, "_slice")
        .agg(F.sum(amount_col).alias("total"))
        .select(
            group_col,
            "_slice",
            (F.sum("total").over(group_window) - F.col("total")).alias("_base"),
        )
    )
    slice_window = (
        Window.partitionBy(group_col, "_slice")
        .orderBy(F.xxhash64(key_col), key_col, *tie_breaks)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        sliced_df.withColumn(
            "_within", F.sum(amount_col).over(slice_window) - F.col(amount_col)
        )
        .join(slice_offsets_df, [group_col, "_slice"])
        .select(*df.columns, (F.col("_base") + F.col("_within")).alias("offset"))
    )
