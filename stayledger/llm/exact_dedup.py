"""Exact deduplication with a three-stage salted aggregation, using only built-in functions.

1. Each task combines the duplicates in its own partition (the partial phase of the first aggregation).
2. The partial results are aggregated by digest and salt. Each partition has a single salt, so even for the most
   duplicated text a task receives rows from only a fraction of the partitions, and one row from each.
3. The per-salt results are aggregated by digest, with at most one input row per text and salt.

The text is part of the grouping key in every stage, so a hash collision never merges different texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayledger.llm.corpus import row_struct, text_or_empty
from stayledger.operators.skew import (
    lookup_join,
    flag_key_exists,
    get_shuffle_partitions,
)
from stayledger.sources.scratch import materialise

Digest = Callable[[Column], Column]


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def drop_exact_duplicates(docs: DataFrame, digest_fn: Digest = sha256) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest ``doc_id`` and all of its columns.

    Null and empty texts are treated as equal, null ids sort lowest, and identical rows are reduced to one.
    """
    rows = docs.select(row_struct(), text_or_empty().alias("content"))
    # Shuffle the text only once, as the grouping key. The struct field just records whether it was null.
    stripped = rows.withColumn(
        "row", F.col("row").withField("text", F.left("row.text", F.lit(0)))
    )
    deduped = _aggregate_by_content(
        stripped, digest_fn, F.max_by("row", F.struct("row.doc_id")).alias("row")
    )
    return deduped.select(
        F.col("row").withField("text", F.concat("row.text", "content")).alias("row")
    ).select("row.*")


def exact_duplicate_groups(docs: DataFrame, digest_fn: Digest = sha256) -> DataFrame:
    """Return each row's ``doc_id`` with its group's ``digest``, largest id (``keep_id``) and ``group_size``.

    Null and empty texts are treated as equal. Identical rows are counted separately, and ``keep_id`` is null only if
    every id in the group is null. ``digest_fn`` must return a string. Hash collisions are resolved by comparing texts.
    """
    rows = docs.select("doc_id", text_or_empty().alias("content"))
    agg_input = rows.select(
        "content", F.col("doc_id").alias("keep_id"), F.lit(1).alias("group_size")
    )
    groups = materialise(
        _aggregate_by_content(
            agg_input,
            digest_fn,
            F.max("keep_id").alias("keep_id"),
            F.sum("group_size").alias("group_size"),
        )
        .withColumn("contested", F.count("*").over(Window.partitionBy("digest")) > 1)
        .select(_dedup_key(), "digest", "contested", "keep_id", "group_size")
    )

    members = rows.withColumn("digest", digest_fn(F.col("content")))
    collisions = groups.where("contested").select("digest")
    if collisions.isEmpty():
        members = members.withColumn("contested", F.lit(False))
    else:
        members = flag_key_exists(
            members, collisions.distinct(), "digest", "contested", spread_by="doc_id"
        )
    members = materialise(members.select("doc_id", _dedup_key()))
    return lookup_join(members, groups, "identity", spread_by="doc_id").select(
        "doc_id", "digest", "keep_id", "group_size"
    )


def _aggregate_by_content(
    df: DataFrame, digest_fn: Digest, *agg_exprs: Column
) -> DataFrame:
    """Aggregate to one row per ``content``. Each aggregate runs twice, so it must accept its own output as input."""
    salt = F.pmod(F.spark_partition_id(), F.lit(get_shuffle_partitions(df)))
    salted = df.withColumns({"digest": digest_fn(F.col("content")), "salt": salt})
    partial_aggs = salted.groupBy("digest", "salt", "content").agg(*agg_exprs)
    return (
        partial_aggs.repartition("digest").groupBy("digest", "content").agg(*agg_exprs)
    )


def _dedup_key() -> Column:
    """Build a unique key per text: its digest, plus the text itself in case of a hash collision."""
    text_on_collision = F.when(F.col("contested"), F.col("content"))
    return F.concat_ws(":", F.length("digest"), "digest", text_on_collision).alias(
        "identity"
    )
