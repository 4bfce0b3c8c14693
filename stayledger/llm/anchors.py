"""Minimizer-based text segmentation that gives all occurrences of a fixed-length substring the same key.

A window's anchor (its minimizer) is the smallest hash of the shorter substrings within it, so identical windows have
the same anchor regardless of position. Adjacent windows usually share an anchor, and each such run forms a segment.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from stayledger.llm.batches import map_in_batches
from stayledger.llm.ragged import (
    get_string_buffers,
    run_start_mask,
    to_list_array,
    lengths_to_parent_indices,
    concat_ranges,
    mix_bits,
)

_SEGMENTS_SCHEMA = "array<struct<start: int, end: int, anchor: long, recurs: boolean>>"
_BATCH_BYTES = 4 << 20
# Sized so that the hashes for one chunk fit in the CPU cache.
_WINDOWS_PER_CHUNK = 1 << 15


def stretches(content: Column | str, window: int, anchor_length: int) -> Column:
    """Return the ``start``, ``end`` and ``anchor`` of byte segments that together contain every window exactly once.

    A segment can contain duplicate windows only if its ``recurs`` flag is set.
    """
    kernel = partial(
        _compute_anchor_segments, window=window, anchor_length=anchor_length
    )
    return map_in_batches(kernel, content, _SEGMENTS_SCHEMA, _BATCH_BYTES)


def _compute_anchor_segments(
    contents: pa.Array, window: int, anchor_length: int
) -> pa.ListArray:
    data, offsets = get_string_buffers(contents)
    run_starts, run_anchors, recurring_anchors = _find_anchor_runs(
        data, window, anchor_length
    )

    # Runs were computed over the whole batch, so clip them to the windows that lie within a single text.
    starts = np.sort(np.concatenate([run_starts, offsets]))
    starts = starts[starts < len(data)]
    text_indices = offsets.searchsorted(starts, "right") - 1
    stops = np.minimum(
        np.append(starts, len(data))[1:], offsets[text_indices + 1] - window + 1
    )

    # Split runs of more than `window` windows, which occur only in periodic text.
    segment_counts = np.maximum(0, -((starts - stops) // window))
    run_indices = lengths_to_parent_indices(segment_counts)
    starts = starts[run_indices] + concat_ranges(0, segment_counts) * window
    text_indices = text_indices[run_indices]
    ends = np.minimum(starts + window, stops[run_indices]) + window - 1
    anchors = run_anchors[run_starts.searchsorted(starts, "right") - 1]
    fields = {
        "start": (starts - offsets[text_indices]).astype(np.int32),
        "end": (ends - offsets[text_indices]).astype(np.int32),
        "anchor": anchors.view(np.int64),
        "recurs": np.isin(anchors, recurring_anchors),
    }
    return to_list_array(
        pa.record_batch(fields).to_struct_array(),
        text_indices.searchsorted(np.arange(len(contents) + 1)),
    )


def _find_anchor_runs(
    data: np.ndarray, window: int, anchor_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and anchor of each run of windows sharing an anchor, plus all anchors that repeat nearby."""
    lookahead = 2 * window + 8
    padded = np.pad(data, (0, lookahead))
    starts, anchors, recurring_anchors = [], [], []
    for chunk_start in range(0, len(data) + 1, _WINDOWS_PER_CHUNK):
        hashes = _rolling_hashes(
            padded[chunk_start : chunk_start + _WINDOWS_PER_CHUNK + lookahead],
            anchor_length,
        )
        minima = _sliding_minima(hashes, window - anchor_length + 1)[
            :_WINDOWS_PER_CHUNK
        ]
        run_starts = np.flatnonzero(run_start_mask(minima))
        starts.append(chunk_start + run_starts)
        anchors.append(minima[run_starts])
        candidate_hashes = np.sort(hashes[hashes <= anchors[-1].max()])
        recurring_anchors.append(
            np.unique(candidate_hashes[~run_start_mask(candidate_hashes)])
        )
    starts, anchors, recurring_anchors = map(
        np.concatenate, (starts, anchors, recurring_anchors)
    )
    return (
        starts[run_start_mask(anchors)],
        anchors[run_start_mask(anchors)],
        recurring_anchors,
    )


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length``-byte substring at each position, starting from eight bytes and repeatedly doubling the span."""
    span = min(8, length)
    hashes = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)) << (64 - 8 * span)
    while span < length:
        step = min(span, length - span)
        hashes = mix_bits(hashes[:-step] + np.uint64(span)) + hashes[step:]
        span += step
    return mix_bits(hashes)


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values
