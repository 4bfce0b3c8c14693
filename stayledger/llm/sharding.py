"""Sharding by weighted rendezvous hashing.

Each shard gets an exponentially distributed score from the hash of its id and the record's key, with a rate equal
to its weight, and the record goes to the shard with the lowest score. Shards therefore receive records in proportion
to their weights. Scores are independent, so adding a shard or raising its weight only moves records into that shard,
and removing a shard only moves the records it held.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.llm.corpus import row_struct
from stayledger.llm.offsets import with_offsets

# Either a count of equally weighted shards (numbered from 0) or a mapping of shard id to weight.
ShardSpec = int | Mapping[int, float]

_UNIFORM_BITS = 52


def shard_for_key(key: Column, shards: ShardSpec) -> Column:
    """Return the shard id for a key. Keys are hashed as strings, and null is a valid key."""
    weights = dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else shards
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "there must be at least one shard, and every weight must be positive and finite"
        )

    def score_shard(shard: Column, weight: Column) -> Column:
        hash_bits = F.shiftrightunsigned(
            F.xxhash64(key.cast("string"), shard), 64 - _UNIFORM_BITS
        )
        uniform = (hash_bits + 0.5) / float(1 << _UNIFORM_BITS)
        return F.struct((-F.ln(uniform) / weight).alias("wait"), shard.alias("shard"))

    scores = F.zip_with(
        F.lit(list(weights)),
        F.lit([float(weight) for weight in weights.values()]),
        score_shard,
    )
    return F.array_min(scores)["shard"]


def assign_shards(
    df: DataFrame, key: str, shards: ShardSpec, tie_breaks: Sequence[str] = ()
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its zero-based, contiguous position within the shard.

    Slots are ordered by a hash of the key, so each shard is shuffled deterministically. Rows with the same key get
    the same shard and consecutive slots, ordered by ``tie_breaks``. Existing ``shard`` or ``slot`` columns are
    overwritten.
    """
    tie_break_cols = {f"tie_{i}": F.col(name) for i, name in enumerate(tie_breaks)}
    sharded_df = df.select(
        row_struct(),
        F.col(key).alias("key"),
        shard_for_key(F.col(key), shards).alias("shard"),
        F.lit(1).alias("rows"),
        *(column.alias(name) for name, column in tie_break_cols.items()),
    )
    offsets_df = with_offsets(sharded_df, "shard", "key", "rows", *tie_break_cols)
    row = (
        F.col("row")
        .withField("shard", F.col("shard"))
        .withField("slot", F.col("offset"))
    )
    return offsets_df.select(row.alias("row")).select("row.*")


def moves(
    df: DataFrame, key: str, old_shards: ShardSpec, new_shards: ShardSpec
) -> DataFrame:
    """Return ``key``, ``from_shard`` and ``to_shard`` for each row that resharding would move."""
    assignments_df = df.select(
        F.col(key).alias("key"),
        shard_for_key(F.col(key), old_shards).alias("from_shard"),
        shard_for_key(F.col(key), new_shards).alias("to_shard"),
    )
    return assignments_df.where(F.col("from_shard") != F.col("to_shard"))


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write rows to a new Parquet directory, partitioned by shard and sorted by slot within each file."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
