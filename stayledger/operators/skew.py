"""Skew-aware joins that stay balanced when a hot key accounts for a large fraction of the rows.

The house account, the walk-in guest and the shared staff login are all hot keys. Aggregations handle them
through partial aggregation before the shuffle; joins use ``lookup_join``.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping
from itertools import pairwise
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.functions.rules import any_of
from stayledger.schema import LONG

# A share is 1 / (2 * shuffle partitions) of a table's rows. A key with at least one share of the rows is hot.
# Samples contain this many rows per share, so their size depends on the cluster, not the data volume.
SAMPLES_PER_SHARE = 32
_SHARES_PER_PARTITION = 2

# Rooms and room types take a few dozen kilobytes. Up to this size they are broadcast regardless of session config.
INVENTORY_BROADCAST_BYTES = 4 << 20
# Prefiltering by a broadcast key set pays off once a table's key column is this many times larger than the set.
_MIN_PREFILTER_RATIO = 4
# Maximum number of key ranges to push down to a scan.
_MAX_PUSHDOWN_RANGES = 8

# Caches counts and sampled statistics while their DataFrame is still referenced, so each is computed once.
_stats_cache: WeakKeyDictionary[DataFrame, dict[tuple, Any]] = WeakKeyDictionary()


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the initial number of shuffle partitions, before adaptive coalescing."""
    conf = rows.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))


def share_sample(rows: DataFrame) -> DataFrame:
    """Return a bounded sample for planning partitioning. The sample never affects query results."""
    sample_size = (
        SAMPLES_PER_SHARE * _SHARES_PER_PARTITION * get_shuffle_partitions(rows)
    )
    return rows.sample(
        sample_size / max(_get_cached_stat(rows, type(rows).count), sample_size), seed=0
    )


def estimate_size_bytes(table: DataFrame) -> int:
    """Estimate a table's size from file sizes without running a job. It must have no more rows than its inputs.

    Spark estimates a join's size as the product of its sides, so the estimate is capped at the sum of the inputs.
    """
    plan = table._jdf.queryExecution().optimizedPlan()
    scans = plan.collectLeaves()
    input_bytes = sum(
        int(scans.apply(index).stats().sizeInBytes()) for index in range(scans.size())
    )
    return min(int(plan.stats().sizeInBytes()), input_bytes)


def can_broadcast(table: DataFrame, small_bytes: int = 0) -> bool:
    """Return whether a table fits within the larger of the session's broadcast threshold and ``small_bytes``."""
    return estimate_size_bytes(table) <= max(
        table.sparkSession._jconf.autoBroadcastJoinThreshold(), small_bytes
    )


def prefilter_by_keys(rows: DataFrame, filter_df: DataFrame, key: str) -> DataFrame:
    """Filter rows to the keys in ``filter_df`` during the scan if that key set is small; otherwise keep all rows.

    This avoids shuffling a large table when a small batch is joined to it. For a numeric key, range predicates are
    also pushed down so that the scan skips the row groups and pages outside them.
    """
    keys = filter_df.select(key)
    if _MIN_PREFILTER_RATIO * estimate_size_bytes(keys) >= estimate_size_bytes(
        rows.select(key)
    ):
        return rows
    if keys.schema[key].dataType == LONG and not can_broadcast(rows):
        rows = rows.where(
            any_of(
                F.col(key).between(*bounds)
                for bounds in _get_cached_stat(filter_df, _compute_key_ranges, key)
            )
        )
    return (
        rows.join(F.broadcast(keys), key, "left_semi") if can_broadcast(keys) else rows
    )


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    *,
    spread_by: str,
    like: DataFrame | None = None,
    small_bytes: int = 0,
) -> DataFrame:
    """Join rows to a lookup table that has one row per key.

    A small table is broadcast. Otherwise each hot key's rows are salted by hashing ``spread_by``, a column that
    distinguishes them, and the matching lookup row is replicated for each salt. Hot keys are detected by sampling
    ``rows``, or ``like`` if given, a superset of the rows that is cheaper to scan.
    """
    if can_broadcast(table, small_bytes):
        return rows.join(F.broadcast(table), key, how)
    like = rows if like is None else like
    table = prefilter_by_keys(table, like, key)
    # An input small enough to broadcast cannot overload a task, so skip salting.
    if can_broadcast(like):
        return rows.join(table, key, how)
    if how in ("left_semi", "left_anti") and table.columns != [key]:
        # Without the hint, Spark would use the compressed size of the key column alone and broadcast millions of keys.
        table = table.hint("shuffle_hash")
    hot_key_shares = _get_cached_stat(like, _find_hot_keys, key)
    if not hot_key_shares:
        return rows.join(table, key, how)
    num_salts = _salt_count(F.col(key), hot_key_shares)
    salted = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), num_salts).cast("int")
    )
    replicated = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def flag_key_exists(
    rows: DataFrame, table: DataFrame, key: str, flag_column: str, **join_options: Any
) -> DataFrame:
    """Flag whether each row's key exists in the table. Null keys never match. Options are passed to ``lookup_join``."""
    joined = lookup_join(
        rows,
        table.select(key, F.lit(True).alias(flag_column)),
        key,
        "left",
        **join_options,
    )
    return joined.withColumn(flag_column, F.col(flag_column).isNotNull())


def _get_cached_stat(rows: DataFrame, stat_fn: Callable[..., Any], *args: str) -> Any:
    cached_stats = _stats_cache.setdefault(rows, {})
    if (stat_fn, *args) not in cached_stats:
        cached_stats[stat_fn, *args] = stat_fn(rows, *args)
    return cached_stats[stat_fn, *args]


def _compute_key_ranges(rows: DataFrame, key: str) -> list[tuple[int, int]]:
    """Return a few ranges that cover all values of a numeric key while excluding the widest gaps between them.

    Most batches contain the house account's ID along with the newest IDs, so a single range would prune nothing.
    Values are grouped into eight log-scale buckets per power of two, so at most about a thousand rows are collected.
    """
    bucket = F.floor(8 * F.signum(key) * F.log2(F.abs(F.col(key).cast("double")) + 1))
    bucket_ranges = sorted(
        row[1:]
        for row in rows.dropna(subset=key)
        .groupBy(bucket)
        .agg(F.min(key), F.max(key))
        .collect()
    )
    widest_gaps = sorted(
        range(1, len(bucket_ranges)),
        key=lambda i: bucket_ranges[i - 1][1] - bucket_ranges[i][0],
    )[: _MAX_PUSHDOWN_RANGES - 1]
    split_points = sorted({0, *widest_gaps, len(bucket_ranges)})
    return [
        (bucket_ranges[start][0], bucket_ranges[end - 1][1])
        for start, end in pairwise(split_points)
    ]


def _find_hot_keys(rows: DataFrame, key: str) -> dict[Any, int]:
    """Map each key with at least one share of the rows, including null, to its number of shares."""
    key_counts = share_sample(rows).groupBy(key).count()
    hot_keys = key_counts.where(F.col("count") >= SAMPLES_PER_SHARE).collect()
    return {
        value: sample_count // SAMPLES_PER_SHARE for value, sample_count in hot_keys
    }


def _salt_count(key: Column, hot_key_shares: Mapping[Any, int]) -> Column:
    """Return the number of salts for a key: four to eight per share, to distribute it evenly across partitions.

    Rounding to a power of two keeps the expression short regardless of the number of hot keys.
    """
    keys_by_salt_count = defaultdict(list)
    for value, num_shares in hot_key_shares.items():
        keys_by_salt_count[4 << num_shares.bit_length()].append(value)
    num_salts = F.lit(1)
    for count, values in keys_by_salt_count.items():
        key_matches = key.isin([value for value in values if value is not None])
        if None in values:
            key_matches |= key.isNull()
        num_salts = F.when(key_matches, count).otherwise(num_salts)
    return num_salts
