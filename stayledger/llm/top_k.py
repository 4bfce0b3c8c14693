"""Exact top-k inner product search using branch and bound over dimensions.

Queries and candidates are hash-partitioned into blocks of bounded size. Each pair of a query block and a candidate
block forms one tile, so neither side is broadcast. A tile stores its candidates in columnar layout, one array row
per dimension, and accumulates scores one block of dimensions at a time. The remaining dimensions can contribute at
most the product of the two residual norms. A candidate whose upper bound can't beat a query's k-th best score is
pruned for that query, and the remaining pairs are compacted. Candidates are scanned in descending norm order, so the
thresholds rise early and the search stops once the remaining norms are too small to reach them. Each tile emits at
most k rows per query.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayledger.llm.ragged import (
    run_start_mask,
    lengths_to_parent_indices,
    places_in_runs,
    concat_ranges,
)

_NUM_DIMENSION_BLOCKS = 8
_QUERY_BATCH_SIZE = 64
_FIRST_STRIPE, _WIDEST_STRIPE = 64, 2048
# Below this fraction of unpruned pairs, scoring them individually is cheaper than a matrix product.
_SPARSE_THRESHOLD = 0.05
# Exceeds the float32 rounding error of a bound, as a fraction of the maximum possible score.
_BOUND_TOLERANCE = 1e-6


def quantise(vector: Column, scale: float) -> Column:
    """Map each component x to floor(scale * x). Return null if any component is null or non-finite."""
    is_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_k_inner_product(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    skip_own_id: bool = True,
    block_values: int = 1 << 21,
) -> DataFrame:
    """Return the top k candidates per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need an integer ``vec_id`` and an integer ``vector``, so scores are exact. The job fails if the norms
    are large enough that a score could overflow 64 bits. Ties are broken by the smaller id. Rows with a null id,
    vector or component are dropped, duplicate ids keep only the greatest vector, and vectors with fewer dimensions
    are zero-padded. Each task holds about ``block_values`` components from each input.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _filter_valid_vectors(queries)
    candidates = _filter_valid_vectors(candidates)
    num_candidate_blocks = _required_block_count(candidates, block_values)
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    num_query_blocks = max(
        _required_block_count(queries, block_values),
        math.ceil(parallelism / num_candidate_blocks),
    )

    def search(tile_queries: pa.Table, tile_candidates: pa.Table) -> pa.Table:
        return _search_tile(tile_queries, tile_candidates, k, skip_own_id)

    tile_keys = ("query_block", "candidate_block")
    tile_results_df = (
        _replicate_to_tiles(
            queries,
            "query_block",
            num_query_blocks,
            "candidate_block",
            num_candidate_blocks,
        )
        .groupBy(*tile_keys)
        .cogroup(
            _replicate_to_tiles(
                candidates,
                "candidate_block",
                num_candidate_blocks,
                "query_block",
                num_query_blocks,
            ).groupBy(*tile_keys)
        )
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return tile_results_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).where(F.col("rank") <= k)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_valid = F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    return df.where(is_valid).select(
        F.col("vec_id").cast("long").alias("vec_id"), "vector"
    )


def _required_block_count(df: DataFrame, block_values: int) -> int:
    row_count, dimensions = df.agg(F.count("*"), F.max(F.size("vector"))).first()
    return max(1, math.ceil(row_count * (dimensions or 1) / block_values))


def _replicate_to_tiles(
    df: DataFrame,
    block_col: str,
    num_blocks: int,
    other_block_col: str,
    num_other_blocks: int,
) -> DataFrame:
    """Deduplicate by id, hash each vector to a block and replicate it for every block of the other side."""
    return (
        df.groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
        .withColumn(
            block_col, F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int")
        )
        .withColumn(
            other_block_col,
            F.explode(F.sequence(F.lit(0), F.lit(num_other_blocks - 1))),
        )
    )


class _ColumnarVectors:
    """Columnar vectors split into dimension blocks, with their norms and the residual norms after each block."""

    def __init__(self, matrix: np.ndarray):
        self.blocks = np.array_split(matrix, min(_NUM_DIMENSION_BLOCKS, len(matrix)))
        squared_norms = np.array(
            [np.square(block, dtype=np.float64).sum(axis=0) for block in self.blocks]
        )
        self.norms = np.sqrt(squared_norms.sum(axis=0))
        self.remaining = np.zeros_like(
            squared_norms, np.result_type(matrix, np.float32)
        )
        self.remaining[:-1] = np.sqrt(squared_norms[:0:-1].cumsum(axis=0)[::-1])


def _search_tile(
    queries: pa.Table, candidates: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(queries) and len(candidates):
        query_ids = queries["vec_id"].to_numpy()
        candidate_ids = candidates["vec_id"].to_numpy()
        query_matrix, candidate_matrix, tolerance = _to_columnar_layouts(
            queries["vector"], candidates["vector"]
        )
        norm_order = np.lexsort(
            (candidate_ids, -_ColumnarVectors(candidate_matrix).norms)
        )
        stripe_indices = (
            norm_order[span] for span in _candidate_stripes(len(candidates))
        )
        stripes = [
            (candidate_ids[idx], _ColumnarVectors(candidate_matrix.take(idx, axis=1)))
            for idx in stripe_indices
        ]
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            results.append(
                _select_top_k(
                    query_ids[batch],
                    _ColumnarVectors(query_matrix[:, batch]),
                    stripes,
                    k,
                    skip_own_id,
                    tolerance,
                )
            )
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])


def _select_top_k(
    query_ids: np.ndarray,
    queries: _ColumnarVectors,
    stripes: list[tuple[np.ndarray, _ColumnarVectors]],
    k: int,
    skip_own_id: bool,
    tolerance: float,
) -> np.ndarray:
    """Return the top k per query as rows of query ids, candidate ids and scores.

    The stripes must be in descending norm order.
    """
    top_k = np.empty((3, 0), np.int64)
    kth_id, kth_score = kth = np.full((2, len(query_ids)), np.iinfo(np.int64).min)
    for stripe_ids, stripe in stripes:
        tie_threshold = kth_score - 0.5 - tolerance
        if (queries.norms * stripe.norms[0] <= tie_threshold).all():
            break
        # A stripe with no smaller id loses ties, so it must beat the k-th score by at least 1.
        query_idx, candidate_idx, scores = _survivors(
            queries, stripe, tie_threshold + (stripe_ids.min() > kth_id)
        )
        candidate_ids = stripe_ids[candidate_idx]
        scores = scores.astype(np.int64)
        beats_kth = np.where(
            candidate_ids < kth_id[query_idx],
            scores >= kth_score[query_idx],
            scores > kth_score[query_idx],
        )
        if skip_own_id:
            beats_kth &= candidate_ids != query_ids[query_idx]
        top_k = np.hstack(
            [top_k, [query_idx[beats_kth], candidate_ids[beats_kth], scores[beats_kth]]]
        )
        top_k = top_k[:, np.lexsort((top_k[1], -top_k[2], top_k[0]))]
        ranks = places_in_runs(run_start_mask(top_k[0]))
        kth[:, top_k[0, ranks == k - 1]] = top_k[1:, ranks == k - 1]
        top_k = top_k[:, ranks < k]
    return np.stack([query_ids[top_k[0]], top_k[1], top_k[2]])


def _survivors(
    queries: _ColumnarVectors, stripe: _ColumnarVectors, needed: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, candidate index and score of each pair that may exceed its ``needed`` threshold."""
    block_iter = zip(queries.blocks, queries.remaining, stripe.blocks, stripe.remaining)
    scores = 0
    needed = needed.astype(stripe.remaining.dtype)
    for query_block, query_residual, candidate_block, candidate_residual in block_iter:
        scores += query_block.T @ candidate_block
        upper_bounds = np.outer(query_residual, candidate_residual)
        upper_bounds += scores
        keep_mask = upper_bounds > needed[:, None]
        if np.count_nonzero(keep_mask) < _SPARSE_THRESHOLD * keep_mask.size:
            break
    query_idx, candidate_idx = np.nonzero(keep_mask)
    scores = scores[query_idx, candidate_idx]
    for query_block, query_residual, candidate_block, candidate_residual in block_iter:
        scores += (query_block[:, query_idx] * candidate_block[:, candidate_idx]).sum(
            axis=0
        )
        keep_mask = (
            scores + query_residual[query_idx] * candidate_residual[candidate_idx]
            > needed[query_idx]
        )
        query_idx = query_idx[keep_mask]
        candidate_idx = candidate_idx[keep_mask]
        scores = scores[keep_mask]
    return query_idx, candidate_idx, scores


def _candidate_stripes(num_candidates: int) -> list[slice]:
    """Split candidates into slices that start small, so that a pruning threshold is established early."""
    spans, start = [], 0
    while start < num_candidates:
        spans.append(
            slice(start, start + min(max(start, _FIRST_STRIPE), _WIDEST_STRIPE))
        )
        start = spans[-1].stop
    return spans


def _to_columnar_layouts(
    queries: pa.ChunkedArray, candidates: pa.ChunkedArray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the query and candidate matrices and the rounding tolerance for score bounds.

    Dimensions are sorted by descending magnitude, and the dtype is chosen so that scores accumulate exactly.
    """
    lengths = [pc.list_value_length(side).to_numpy() for side in (queries, candidates)]
    dimensions = max(1, *(side.max() for side in lengths))
    matrices, dimension_weights, max_score = [], 1.0, 1.0
    for side, side_lengths in zip((queries, candidates), lengths):
        matrix = np.zeros((dimensions, len(side)), np.int64)
        matrix[
            concat_ranges(0, side_lengths), lengths_to_parent_indices(side_lengths)
        ] = (pc.list_flatten(side).cast(pa.int64()).to_numpy())
        squares = np.square(matrix, dtype=np.float64)
        dimension_weights = dimension_weights * squares.sum(axis=1)
        max_score *= math.sqrt(squares.sum(axis=0).max())
        matrices.append(matrix)
    if max_score >= 2.0**63:
        raise OverflowError(
            "inner products of these vectors may not fit in 64 bits; quantise with a smaller scale"
        )
    exact_dtype = (
        np.float32
        if max_score < 2.0**23
        else np.float64 if max_score < 2.0**52 else np.int64
    )
    query_matrix, candidate_matrix = (
        matrix[np.argsort(-dimension_weights)].astype(exact_dtype)
        for matrix in matrices
    )
    return query_matrix, candidate_matrix, max_score * _BOUND_TOLERANCE
