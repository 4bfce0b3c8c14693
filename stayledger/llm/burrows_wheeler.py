"""Find repeated substrings in a block of texts using its Burrows-Wheeler transform (BWT).

The longest common prefix (LCP) array follows Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common
prefix array based on the Burrows-Wheeler transform" (2013), with values capped at the requested substring length.
"""

from __future__ import annotations

import numpy as np

from stayledger.llm.ragged import (
    run_start_mask,
    lengths_to_parent_indices,
    concat_ranges,
)

_END, _SEPARATOR, _FIRST_BYTE = range(3)


def find_repeated_runs(
    data: np.ndarray, offsets: np.ndarray, copy_counts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start and end of each run of consecutive repeated ``length``-byte substrings.

    A substring is repeated if it occurs at least twice. ``copy_counts`` gives the number of times each text counts.
    """
    symbols = np.insert(data.astype(np.uint16) + _FIRST_BYTE, offsets[1:], _SEPARATOR)
    symbols[-1] = _END
    text_lengths = np.diff(offsets)
    text_indices = lengths_to_parent_indices(text_lengths + 1)
    positions = concat_ranges(0, text_lengths + 1)
    suffix_array = build_suffix_array(symbols)

    # Splitting the suffix array wherever LCP < length groups all occurrences of a substring into one interval.
    interval_starts = np.flatnonzero(
        compute_lcp_array(symbols[suffix_array - 1], length) < length
    )
    occurrences = np.add.reduceat(
        copy_counts[text_indices[suffix_array]], interval_starts
    )
    starts = np.sort(
        suffix_array[
            np.repeat(occurrences > 1, np.diff(interval_starts, append=len(symbols)))
        ]
    )
    starts = starts[positions[starts] + length <= text_lengths[text_indices[starts]]]

    is_run_start = run_start_mask(starts - np.arange(len(starts)))
    first = starts[is_run_start]
    last = starts[np.roll(is_run_start, -1)]
    return text_indices[first], positions[first], positions[last] + length


def compute_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at ``max_lcp``.

    Runs a breadth-first search over intervals of suffixes that share a prefix. Extending an interval backward by
    each BWT symbol in it yields the intervals for prefixes one symbol longer. If the LCP value at an interval's end
    is still unset, it is assigned and the interval is extended in the next round. All other intervals are pruned.
    """
    size = len(bwt)
    symbol_order = bwt.argsort(kind="stable")
    is_new_symbol = run_start_mask(bwt[symbol_order])
    last_to_first, prev_occurrence, next_occurrence = np.empty((3, size), np.int32)
    last_to_first[symbol_order] = np.arange(size)
    prev_occurrence[symbol_order] = np.where(
        is_new_symbol, -1, np.roll(symbol_order, 1)
    )
    next_occurrence[symbol_order] = np.where(
        np.roll(is_new_symbol, -1), size, np.roll(symbol_order, -1)
    )

    lcp = np.full(size + 1, max_lcp, np.min_scalar_type(max_lcp))
    lcp[[0, size]] = 0
    starts, ends = np.array([[0], [size]], np.int32)
    for prefix_length in range(max_lcp):
        # A symbol's first and last row in an interval map to the bounds of its extension. Extensions never overlap.
        lengths = ends - starts
        rows = concat_ranges(starts, lengths)
        first_rows = rows.compress(prev_occurrence.take(rows) < starts.repeat(lengths))
        last_rows = rows.compress(next_occurrence.take(rows) >= ends.repeat(lengths))
        starts = np.sort(last_to_first.take(first_rows))
        ends = np.sort(last_to_first.take(last_rows)) + 1
        unvisited = np.flatnonzero(lcp.take(ends) == max_lcp)
        if not len(unvisited):
            break
        starts, ends = starts[unvisited], ends[unvisited]
        lcp[ends] = prefix_length
    return lcp[:size]


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. ``symbols`` must end in a unique smallest symbol (the sentinel)."""
    size = len(symbols)
    index_bits = len(symbols).bit_length()
    codes = (np.cumsum(np.bincount(symbols) > 0) - 1)[symbols]
    keys = codes.copy()
    depth = 1
    radix = int(codes.max()) + 1
    while depth < size and radix ** (depth + 1) << index_bits < 1 << 63:
        keys *= radix
        keys[: size - depth] += codes[depth:]
        depth += 1

    suffix_array = np.empty(size, np.int64)
    rank = np.empty(size, np.int32)
    positions = suffixes = np.arange(size)
    while len(positions):
        keys, suffixes = _sort_by_key(keys, suffixes, index_bits)
        is_group_start = run_start_mask(keys)
        suffix_array[positions] = suffixes
        rank[suffixes] = group_ranks = np.maximum.accumulate(positions * is_group_start)
        tied = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        positions = positions[tied]
        suffixes = suffixes[tied]
        keys = group_ranks[tied] << index_bits | rank[suffixes + depth]
        depth *= 2
    return suffix_array


def _sort_by_key(
    keys: np.ndarray, values: np.ndarray, value_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort both arrays by key. Pairs are packed into one int64 when they fit, which is much faster than argsort."""
    if int(keys.max()).bit_length() + value_bits > 63:
        order = keys.argsort()
        return keys[order], values[order]
    packed = keys << value_bits | values
    packed.sort()
    return packed >> value_bits, packed & ((1 << value_bits) - 1)
