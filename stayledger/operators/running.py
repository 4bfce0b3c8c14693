"""Running aggregates and row numbers that scale to groups of any size.

A window function processes each group in a single task. This module range-partitions large groups into slices,
applies the window per slice, and combines the result with a prefix aggregate of the preceding slices, joined
from a table with one row per slice.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from stayledger.operators.skew import SAMPLES_PER_SHARE, can_broadcast, share_sample
from stayledger.sources.scratch import materialise

SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class RunningAggregate:
    """Defines how to aggregate a value over a window or a whole slice, and how to merge two partial results."""

    value: Column
    gather: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    needs_order: bool = False

    def of_slice(self, order: Column) -> Column:
        if self.needs_order:
            return F.max_by(self.value, F.when(self.value.isNotNull(), order))
        return self.gather(self.value)


def running_sum(value: Column) -> RunningAggregate:
    """Return a running sum of the non-null values, which is null if there are none."""
    return RunningAggregate(value, F.sum, lambda acc, x: F.coalesce(acc + x, acc, x))


def running_count() -> RunningAggregate:
    return running_sum(F.lit(1))


def running_max(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, F.greatest)


def last_non_null(value: Column) -> RunningAggregate:
    """Return a running aggregate that forward-fills the latest non-null value."""
    return RunningAggregate(
        value,
        lambda column: F.last(column, ignorenulls=True),
        lambda acc, x: F.coalesce(x, acc),
        needs_order=True,
    )


class RangeSlices:
    """Range-partitions a table's large groups into slices, using boundaries from a bounded sample.

    ``key`` is a non-null grouping column, or None for a single group. ``order`` must be unique within a group.
    The boundaries are also valid for any subset of the input, so prefer sampling a plain scan.
    An input small enough to broadcast cannot overload a task, so it is neither sampled nor split.

    Unsplit groups are in slice 0. Other slices are numbered from 1, consecutively within each group.
    ``first_slices`` holds each split group's first slice number; ``most_per_group`` is the maximum slices per group.
    """

    def __init__(self, rows: DataFrame, key: str | None, order: Sequence[str]):
        self._keys = [key] if key else []
        self._order = list(order)
        self._position_type = rows.select(*self._keys, *order).schema.toNullable()
        self._starts: list[tuple] = []
        self.first_slices: list[int] = []
        self.most_per_group = 1
        for *group_key, boundaries in (
            [] if can_broadcast(rows) else self._sampled_cuts(rows)
        ):
            self.first_slices.append(len(self._starts) + 1)
            self.most_per_group = max(self.most_per_group, len(boundaries) + 1)
            # Nulls sort first, so null order values form the lower bound of the group's first slice.
            self._starts += [
                (*group_key, *boundary)
                for boundary in [[None] * len(order), *boundaries]
            ]

    def _sampled_cuts(self, rows: DataFrame) -> list[Row]:
        """Return the large groups in sorted order, each with its slice boundaries."""
        sorted_sample = F.sort_array(F.collect_list(F.struct(*self._order)))
        boundaries = F.filter(
            sorted_sample, lambda _, index: (index + 1) % SAMPLES_PER_SHARE == 0
        )
        groups = share_sample(rows).groupBy(*self._keys).agg(boundaries.alias("cuts"))
        return sorted(groups.where(F.size("cuts") > 0).collect())

    @property
    def any_cut(self) -> bool:
        return bool(self._starts)

    def is_cut(self) -> Column:
        """Return whether the row belongs to a group that is split into slices."""
        if not self._keys:
            return F.lit(self.any_cut)
        return F.col(self._keys[0]).isin(
            [self._starts[first_slice - 1][0] for first_slice in self.first_slices]
        )

    def locate(
        self, rows: DataFrame, output_column: str, order: Sequence[str]
    ) -> DataFrame:
        """Add the number of the slice in each row's group whose range contains the row's ``order`` values.

        Runs a binary search over the slice boundaries with one projection per level, so it benefits from codegen.
        """
        position = F.struct(*self._keys, *order).cast(self._position_type)
        result = rows.withColumns(
            {"_position": F.when(self.is_cut(), position), output_column: F.lit(0)}
        )
        for level in reversed(range(len(self._starts).bit_length())):
            pivots = self._as_literal(self._starts[(1 << level) - 1 :: 2 << level])
            at_or_after_pivot = (
                F.get(pivots, F.col(output_column)) <= F.col("_position")
            ).eqNullSafe(True)
            result = result.withColumn(
                output_column, 2 * F.col(output_column) + at_or_after_pivot.cast("int")
            )
        # The explode blocks predicate pushdown, which would inline the levels and double the filter's size with each.
        return result.select(
            *rows.columns, F.explode(F.array(output_column)).alias(output_column)
        )

    def _as_literal(self, positions: list[tuple]) -> Column:
        records = [
            dict(zip(self._position_type.names, position, strict=True))
            for position in positions
        ]
        return F.from_json(
            F.lit(json.dumps(records, default=str)), ArrayType(self._position_type)
        )

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add the slice column if missing. Assigning it up front lets several ``running`` calls share one shuffle."""
        return (
            rows
            if SLICE_COLUMN in rows.columns
            else self.locate(rows, SLICE_COLUMN, self._order)
        )

    def running(
        self, rows: DataFrame, *, before: bool = False, **aggregates: RunningAggregate
    ) -> DataFrame:
        """Add each running aggregate per group, excluding the current row if ``before`` is set."""
        sliced = self.assign(rows)
        slice_window = Window.partitionBy(*self._keys, SLICE_COLUMN).orderBy(
            *self._order
        )
        slice_window = slice_window.rowsBetween(
            Window.unboundedPreceding, -1 if before else Window.currentRow
        )
        result = sliced.withColumns(
            {
                name: agg.gather(agg.value).over(slice_window)
                for name, agg in aggregates.items()
            }
        )
        if self.any_cut:
            # Safe to broadcast: one row per slice, and at most a few slices per shuffle partition.
            prefix_aggregates = F.broadcast(self._carried(sliced, aggregates))
            result = result.join(prefix_aggregates, SLICE_COLUMN, "left").withColumns(
                {
                    name: agg.combine(F.col(f"_carried_{name}"), F.col(name))
                    for name, agg in aggregates.items()
                }
            )
        return result.select(*rows.columns, *aggregates)

    def _carried(
        self, sliced: DataFrame, aggregates: dict[str, RunningAggregate]
    ) -> DataFrame:
        """Compute each slice's prefix aggregates over all preceding slices in its group."""
        sort_key = F.struct(*self._order)
        slice_aggregates = (
            sliced.where(self.is_cut())
            .groupBy(*self._keys, SLICE_COLUMN)
            .agg(
                *(
                    agg.of_slice(sort_key).alias(name)
                    for name, agg in aggregates.items()
                )
            )
        )
        # A dummy partition key for the single-group case avoids Spark's unpartitioned window warning on these few rows.
        partition_keys = self._keys or [F.col(SLICE_COLUMN) > 0]
        prefix_window = (
            Window.partitionBy(*partition_keys)
            .orderBy(SLICE_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return slice_aggregates.select(
            SLICE_COLUMN,
            *(
                agg.gather(F.col(name)).over(prefix_window).alias(f"_carried_{name}")
                for name, agg in aggregates.items()
            ),
        )


def with_row_number(
    rows: DataFrame,
    output_column: str,
    order: Sequence[str],
    *,
    after: int = 0,
    only: Column | None = None,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add consecutive row numbers in ``order``, starting at ``after + 1``, regardless of partitioning.

    Rows that fail ``only`` get null and consume no number. ``like`` is a superset of the rows that is cheaper to sample.
    """
    is_included = F.lit(True) if only is None else only
    slices = RangeSlices(rows if like is None else like, None, order)
    ranked = slices.running(rows, _rank=running_sum(is_included.cast("int")))
    return ranked.withColumn(
        output_column, F.when(is_included, F.col("_rank") + after)
    ).drop("_rank")


def with_monotonic_id(
    rows: DataFrame, output_column: str, order: Sequence[str]
) -> DataFrame:
    """Deduplicate the rows and add an ID that increases with ``order``, in a single shuffle.

    The IDs have gaps that depend on how Spark partitions the sort, so materialise the result before reusing it.
    """
    with_ids = rows.orderBy(*order).withColumn(
        output_column, F.monotonically_increasing_id()
    )
    # The sort has already co-located duplicates, so this aggregation needs no extra shuffle.
    return with_ids.groupBy(*rows.columns).agg(
        F.min(output_column).alias(output_column)
    )


def top_n_per_group(
    rows: DataFrame, key: str, order: Sequence[str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based row number in ``place``.

    Up to the window group limit threshold, Spark keeps only each task's top rows before shuffling by group.
    Above it, a single task would receive the whole group, so the rows are numbered in slices instead.
    """
    if n <= int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = rows.withColumn(
            "place", F.row_number().over(Window.partitionBy(key).orderBy(*order))
        )
    else:
        materialised = materialise(rows)
        ranked = RangeSlices(materialised, key, order).running(
            materialised, place=running_count()
        )
    return ranked.where(F.col("place") <= n).withColumn(
        "place", F.col("place").cast("int")
    )
