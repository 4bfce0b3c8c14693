"""Verify Jaccard candidates in bounded-size tiles without materializing candidate pairs as rows."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stayledger.llm.batches import rebatch_by_key
from stayledger.llm.pigeonhole import Similarity
from stayledger.llm.ragged import (
    run_start_mask,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from stayledger.llm.shingles import numbered_shingles

_BLOCK_BYTES = 1 << 20


def verify_candidate_pairs(
    members_df: DataFrame, similarity: Similarity, *, spanning: bool = True
) -> DataFrame:
    """Return edges ``(a, b, jaccard)`` between the components of similar pairs in each tile.

    Each input row has a ``tile``, its current ``component``, its ``text``, its probe keys (``probes``) and its index
    keys (``listed``). A pair is compared on its exact words if one row probes an index key of the other and their
    components differ. If ``spanning`` is set, components are merged as edges are found, so only the edges needed to
    connect them are emitted.
    """

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_key(batches, "tile", "text", _BLOCK_BYTES):
            shingle_sets = _ShingleSets(block["text"], similarity)
            tile_bounds = pairwise(
                [
                    *np.flatnonzero(run_start_mask(block["tile"].to_numpy())).tolist(),
                    len(block),
                ]
            )
            edges = [
                edge
                for start, end in tile_bounds
                for edge in _find_tile_edges(
                    block[start:end], start, shingle_sets, spanning
                )
            ]
            if edges:
                yield pa.record_batch(
                    [np.concatenate(column) for column in zip(*edges)],
                    names=["a", "b", "jaccard"],
                )

    partitioned_df = members_df.select(
        "tile", "component", "text", "probes", "listed"
    ).repartition("tile")
    return partitioned_df.sortWithinPartitions("tile").mapInArrow(
        verify_partition, "a long, b long, jaccard double"
    )


class _ShingleSets:
    def __init__(self, texts: pa.Array, similarity: Similarity):
        self.share, self.whole = similarity.threshold.as_integer_ratio()
        self.shingles, self.sizes = numbered_shingles(texts, similarity.width)
        self.offsets = lengths_to_offsets(self.sizes)
        self.last_held_by = np.full(len(self.shingles), -1, np.int32)

    def similar(
        self, query_idx: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidates that meet the threshold against the query set, and their Jaccard similarities."""
        self.last_held_by[
            self.shingles[self.offsets[query_idx] : self.offsets[query_idx + 1]]
        ] = query_idx
        sizes = self.sizes[candidates]
        in_query = (
            self.last_held_by[
                self.shingles[concat_ranges(self.offsets[candidates], sizes)]
            ]
            == query_idx
        )
        intersection_sizes = np.add.reduceat(in_query, lengths_to_offsets(sizes)[:-1])
        union_sizes = self.sizes[query_idx] + sizes - intersection_sizes
        meets_threshold = intersection_sizes * self.whole >= union_sizes * self.share
        return (
            candidates[meets_threshold],
            (intersection_sizes / union_sizes)[meets_threshold],
        )


def _find_tile_edges(
    tile: pa.RecordBatch, tile_offset: int, shingle_sets: _ShingleSets, spanning: bool
) -> Iterator[tuple[np.ndarray, ...]]:
    components = tile["component"].to_numpy().copy()
    keys = tile["listed"].flatten().to_numpy()
    order = keys.argsort()
    keys, key_rows = (
        keys[order],
        lengths_to_parent_indices(tile["listed"].value_lengths().to_numpy())[order],
    )
    for row_idx, probes in enumerate(tile["probes"]):
        in_other_component = components != components[row_idx]
        if not in_other_component.any():
            return
        if not len(probes):
            continue
        starts, ends = (
            keys.searchsorted(probes.values.to_numpy(), side)
            for side in ("left", "right")
        )
        is_candidate = np.zeros(len(tile), bool)
        is_candidate[key_rows[concat_ranges(starts, ends - starts)]] = True
        matches, jaccard = shingle_sets.similar(
            tile_offset + row_idx,
            tile_offset + np.flatnonzero(is_candidate & in_other_component),
        )
        matched_components, first_match_idx = np.unique(
            components[matches - tile_offset], return_index=True
        )
        yield np.full(
            len(matched_components), components[row_idx]
        ), matched_components, jaccard[first_match_idx]
        if spanning:
            components[np.isin(components, matched_components)] = components[row_idx]
