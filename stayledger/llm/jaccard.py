"""Exact Jaccard similarity join on word shingles, and near-duplicate clustering by connected components.

Texts that provably have no match are pruned, identical texts are deduplicated, and candidates for the rest come from
the pigeonhole index. A cluster of n near duplicates has O(n^2) edges but needs only O(n) to be connected, so
candidates are verified in two passes. The first compares each set with a bounded number of likely matches, which
connects nearly all of them. The second compares every candidate pair that is still in different components, so no
edge that would change a component is missed.
"""

from __future__ import annotations

from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.llm.batches import map_in_batches
from stayledger.llm.corpus import hint_shuffle_hash, row_struct, text_or_empty
from stayledger.llm.link_tiles import verify_candidate_pairs
from stayledger.llm.pigeonhole import Similarity, find_isolated_sets, build_postings
from stayledger.llm.shingles import hashed_shingles
from stayledger.llm.staging import run_with_cleanup
from stayledger.operators.components import connected_components
from stayledger.operators.skew import lookup_join, flag_key_exists
from stayledger.sources.scratch import materialise

_BATCH_BYTES = 1 << 20
_BUCKET_BYTES = 1 << 19
# Fixed overhead added to each tile member's text size, so that tiles of very short texts are also bounded.
_MEMBER_OVERHEAD_BYTES = 256


def near_duplicate_components(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_size: int = 5,
    *,
    bucket_bytes: int = _BUCKET_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its connected component).

    Two rows match if their sets of ``shingle_size``-word shingles have a Jaccard index of at least ``threshold``.
    Null texts and texts without words match nothing. Identical rows match each other, and null ids are ignored when
    choosing ``component_id``. ``bucket_bytes`` bounds the text on each side of a tile and doesn't affect the result.
    """
    similarity = _build_similarity(threshold, shingle_size)
    return run_with_cleanup(
        docs.sparkSession, lambda: _compute_components(docs, similarity, bucket_bytes)
    )


def find_similar_pairs(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_size: int = 5,
    *,
    bucket_bytes: int = _BUCKET_BYTES,
) -> DataFrame:
    """Return each similar pair once, as ``doc_id``, ``other_id`` and ``jaccard``, with ``doc_id <= other_id``.

    Rows with identical texts are represented by their smallest id, and the other rows are paired only with that id.
    Rows with a null id or no words are excluded. Unlike components, the output can be quadratic in the cluster size.
    """
    similarity = _build_similarity(threshold, shingle_size)

    def find_pairs() -> DataFrame:
        _, remaining_docs, sets = _prepare_distinct_sets(
            docs.where(F.col("doc_id").isNotNull()), similarity
        )
        tiles = _build_cross_component_tiles(
            _find_candidate_sets(sets, similarity).withColumn(
                "component", F.col("set_id")
            ),
            bucket_bytes,
        )
        pairs = verified_pairs = materialise(
            verify_candidate_pairs(tiles, similarity, spanning=False)
        )
        for side, other_side in ("ab", "ba"):
            id_lookup = sets.select(
                F.col("set_id").alias(side), F.col("first_id").alias(f"{side}_id")
            )
            pairs = lookup_join(
                pairs, id_lookup, side, spread_by=other_side, like=verified_pairs
            )
        exact_matches = lookup_join(
            remaining_docs.select("doc_id", "digest"),
            sets.drop("text"),
            "digest",
            spread_by="doc_id",
        )
        return (
            pairs.select(F.least("a_id", "b_id"), F.greatest("a_id", "b_id"), "jaccard")
            .union(
                exact_matches.where("doc_id != first_id").select(
                    "first_id", "doc_id", F.lit(1.0)
                )
            )
            .toDF("doc_id", "other_id", "jaccard")
            .distinct()
        )

    return run_with_cleanup(docs.sparkSession, find_pairs)


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_size: int = 5
) -> DataFrame:
    """Keep each component's row with the smallest id, unchanged. Rows sharing an id are kept or dropped together."""
    is_representative = F.bool_or(F.col("doc_id").eqNullSafe(F.col("component_id")))
    join_key = F.struct("doc_id").alias("key")
    keep_flags = (
        near_duplicate_components(docs, threshold, shingle_size)
        .groupBy(join_key)
        .agg(is_representative.alias("stays"))
    )
    duplicate_keys = materialise(keep_flags.where(~F.col("stays")).select("key"))
    return (
        docs.select(row_struct(), join_key)
        .join(hint_shuffle_hash(duplicate_keys), "key", "left_anti")
        .select("row.*")
    )


def _build_similarity(threshold: float, shingle_size: int) -> Similarity:
    if not 0 < threshold <= 1 or shingle_size < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and shingles need at least one word"
        )
    return Similarity(Fraction(threshold).limit_denominator(10_000), shingle_size)


def _prepare_distinct_sets(
    docs: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the rows that cannot have a match, the remaining rows with their digest, and their distinct texts."""
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    unique_ids = texts.groupBy("doc_id").count().where(F.col("count") == 1)
    isolated_docs = materialise(
        find_isolated_sets(texts, similarity).join(unique_ids, "doc_id", "left_semi")
    )
    n_shingles = map_in_batches(
        lambda batch: pa.array(hashed_shingles(batch, similarity.width)[1]),
        "text",
        "long",
        _BATCH_BYTES,
    )
    remaining_docs = texts.join(hint_shuffle_hash(isolated_docs), "doc_id", "left_anti")
    remaining_docs = materialise(
        remaining_docs.withColumns(
            {"size": n_shingles, "digest": F.unhex(F.sha2("text", 256))}
        )
    )
    sets = materialise(
        remaining_docs.where(F.col("size") > 0)
        .groupBy("digest", "text")
        .agg(F.min("doc_id").alias("first_id"))
        .withColumn("set_id", F.monotonically_increasing_id())
    )
    return isolated_docs, remaining_docs, sets


def _compute_components(
    docs: DataFrame, similarity: Similarity, bucket_bytes: int
) -> DataFrame:
    isolated_docs, remaining_docs, sets = _prepare_distinct_sets(docs, similarity)
    labelled_sets = materialise(
        sets.drop("text")
        .join(
            _assign_components(
                _find_candidate_sets(sets, similarity), similarity, bucket_bytes
            ),
            "set_id",
            "left",
        )
        .withColumn("component", F.coalesce("component", "set_id"))
    )
    component_ids = labelled_sets.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    digest_lookup = lookup_join(
        labelled_sets, component_ids, "component", spread_by="set_id"
    ).select("digest", "component_id")
    labelled_docs = lookup_join(
        remaining_docs.drop("text"), digest_lookup, "digest", "left", spread_by="doc_id"
    )
    return labelled_docs.unionByName(isolated_docs, allowMissingColumns=True).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def _find_candidate_sets(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the sets that have a candidate match, with their text, keys and candidate group (``family``)."""
    # Prune again after deduplication, since many sets had no candidates other than their exact duplicates.
    isolated_sets = find_isolated_sets(
        sets.select(F.col("set_id").alias("doc_id"), "text"), similarity
    ).toDF("set_id", "size")
    probe_postings, index_postings = build_postings(
        sets.join(hint_shuffle_hash(isolated_sets), "set_id", "left_anti"), similarity
    )
    postings = probe_postings.withColumn("probing", F.lit(True)).unionByName(
        index_postings.withColumn("probing", F.lit(False))
    )
    # Sets that share a key usually also share the smallest set id probing any of their keys, so use it as the group id.
    min_probe_ids = materialise(
        probe_postings.groupBy("key").agg(F.min("set_id").alias("leader"))
    )
    return materialise(
        lookup_join(postings, min_probe_ids, "key", spread_by="set_id")
        .repartition("set_id")
        .groupBy("set_id")
        .agg(
            F.min("leader").alias("family"),
            F.collect_list(F.when(F.col("probing"), F.col("key"))).alias("probes"),
            F.collect_list(F.when(~F.col("probing"), F.col("key"))).alias("listed"),
        )
        .join(
            sets.select(
                "set_id",
                "text",
                (F.octet_length("text") + _MEMBER_OVERHEAD_BYTES).alias("weight"),
            ),
            "set_id",
        )
    )


def _assign_components(
    candidates: DataFrame, similarity: Similarity, bucket_bytes: int
) -> DataFrame:
    """Return each candidate's ``set_id`` and ``component``, which is the id of one of the sets in that component."""
    initial_components = connected_components(
        verify_candidate_pairs(
            _build_candidate_group_tiles(candidates, bucket_bytes), similarity
        )
    )
    labels = materialise(
        candidates.select("set_id")
        .join(initial_components.withColumnRenamed("node", "set_id"), "set_id", "left")
        .withColumn("component", F.coalesce("component", "set_id"))
    )
    remaining_edges = verify_candidate_pairs(
        _build_cross_component_tiles(candidates.join(labels, "set_id"), bucket_bytes),
        similarity,
    )
    merge_lookup = materialise(
        connected_components(remaining_edges).toDF("component", "merged")
    )
    merged_labels = lookup_join(
        labels, merge_lookup, "component", "left", spread_by="set_id"
    )
    return merged_labels.select(
        "set_id", F.coalesce("merged", "component").alias("component")
    )


def _build_candidate_group_tiles(candidates: DataFrame, bucket_bytes: int) -> DataFrame:
    """Hash each candidate group into a binary tree of size-bounded buckets. A tile is a bucket plus its parent."""
    bucket_counts = candidates.groupBy("family").agg(
        F.ceil(F.sum("weight") / bucket_bytes).alias("lanes")
    )
    with_counts = lookup_join(
        candidates,
        materialise(bucket_counts.where(F.col("lanes") > 1)),
        "family",
        "left",
        spread_by="set_id",
    )
    n_buckets = F.coalesce("lanes", F.lit(1))
    bucket = _hash_bucket(n_buckets)
    bucket_and_children = F.filter(
        F.array(bucket, 2 * bucket + 1, 2 * bucket + 2), lambda index: index < n_buckets
    )
    return with_counts.withColumn("lane", F.explode(bucket_and_children)).withColumns(
        {"tile": F.xxhash64("family", "lane"), "component": F.col("set_id")}
    )


def _build_cross_component_tiles(candidates: DataFrame, bucket_bytes: int) -> DataFrame:
    """Build tiles covering every pair of a probe set and an indexed set that share a key but not a component.

    Indexed sets are grouped into pools: one per large component, and one per candidate group for small components.
    A probe set is replicated to each pool that indexes a different component under one of its keys. Within a pool,
    every probe-side bucket is paired with every index-side bucket.
    """
    component_sizes = candidates.groupBy("component").agg(
        F.sum("weight").alias("weight")
    )
    large_components = materialise(
        component_sizes.where(F.col("weight") > bucket_bytes)
    )
    pool_id = F.when(F.col("large"), F.bitwise_not("component")).otherwise(
        F.col("family")
    )
    pooled = flag_key_exists(
        candidates.drop("text"),
        large_components,
        "component",
        "large",
        spread_by="set_id",
    )
    pooled = materialise(pooled.withColumn("pool", pool_id))
    probe_postings, index_postings = (
        pooled.select(
            "set_id", "component", "weight", "pool", F.explode(keys_col).alias("key")
        )
        for keys_col in ("probes", "listed")
    )

    component_range = (
        F.min("component").alias("lowest"),
        F.max("component").alias("highest"),
    )
    is_cross_component = (F.col("component") != F.col("lowest")) | (
        F.col("component") != F.col("highest")
    )
    probe_ranges = materialise(probe_postings.groupBy("key").agg(*component_range))
    probed_postings = lookup_join(
        index_postings, probe_ranges, "key", spread_by="set_id"
    )
    index_side = materialise(
        probed_postings.where(is_cross_component).drop("lowest", "highest")
    )
    pool_ranges = materialise(index_side.groupBy("key", "pool").agg(*component_range))
    probe_side = lookup_join(
        probe_postings.drop("pool"), pool_ranges, "key", spread_by="set_id"
    )
    pool_assignments = materialise(
        probe_side.where(is_cross_component)
        .select("set_id", "pool", "weight", F.lit(True).alias("visits"))
        .unionByName(
            index_side.select("set_id", "pool", "weight", F.lit(False).alias("visits"))
        )
        .distinct()
    )

    def by_side(probe_value: Column, index_value: Column) -> Column:
        return F.when(F.col("visits"), probe_value).otherwise(index_value)

    n_probe_buckets = F.col("visitor_lanes")
    n_index_buckets = F.col("host_lanes")
    zero = F.lit(0)
    bucket_counts = pool_assignments.groupBy("pool").agg(
        F.ceil(F.sum(by_side(F.col("weight"), zero)) / bucket_bytes).alias(
            "visitor_lanes"
        ),
        F.ceil(F.sum(by_side(zero, F.col("weight"))) / bucket_bytes).alias(
            "host_lanes"
        ),
    )
    bucket = _hash_bucket(by_side(n_probe_buckets, n_index_buckets))
    other_bucket = F.col("other_lane")
    return (
        lookup_join(pool_assignments, bucket_counts, "pool", spread_by="set_id")
        .join(candidates.drop("weight"), "set_id")
        .withColumn(
            "other_lane",
            F.explode(F.sequence(zero, by_side(n_index_buckets, n_probe_buckets) - 1)),
        )
        .withColumn(
            "tile",
            F.xxhash64(
                "pool", by_side(bucket, other_bucket), by_side(other_bucket, bucket)
            ),
        )
        .withColumns(
            {
                "probes": by_side(F.col("probes"), F.array()),
                "listed": by_side(F.array(), F.col("listed")),
            }
        )
    )


def _hash_bucket(n_buckets: Column) -> Column:
    return F.pmod(F.xxhash64("set_id"), n_buckets)
