"""Count BPE tokens with merges vectorised across all pre-tokens in a batch.

The distinct pre-tokens are stored in one ragged array. Each step merges the lowest-ranked pair in every pre-token
and compacts the array. Pre-tokens with no merges left are removed and their final symbol counts recorded. Token ids
are never materialised for a whole text.

A very long pre-token would need a full pass over its symbols for each of thousands of ranks. To avoid this, it is
split every few steps at boundaries that no merge can cross, and the pieces are processed as independent sequences.
"""

from __future__ import annotations

from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from stayledger.llm.batches import map_in_batches
from stayledger.llm.corpus import text_or_empty
from stayledger.llm.pre_tokens import BATCH_BYTES, pre_tokenize
from stayledger.llm.ragged import lengths_to_offsets, places_in_runs
from stayledger.llm.vocabulary import NO_MERGE, Vocabulary, load_vocabulary

_LONG_SEQUENCE = 1024
_STEPS_BETWEEN_CUTS = 8


def token_count(text: Column | str, tokenizer_file: str) -> Column:
    """Count the tokens in a whole text, matching the ``tokenizers`` library with no special tokens added.

    A special token that appears in the text counts as one token. Null or empty text has zero tokens.
    """
    kernel = partial(_count_batch, vocabulary=load_vocabulary(tokenizer_file))
    return map_in_batches(kernel, text_or_empty(text), "long", BATCH_BYTES)


def _count_batch(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    symbols, pre_token_ids = pre_tokenize(texts, vocabulary)
    token_offsets = lengths_to_offsets(
        _count_symbols_after_merges(symbols, vocabulary)[
            pre_token_ids.values.to_numpy()
        ]
    )
    return pa.array(np.diff(token_offsets[pre_token_ids.offsets.to_numpy()]))


def _count_symbols_after_merges(
    symbols: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    """Return the number of symbols in each gap-terminated sequence after applying all merges."""
    lengths = _sequence_lengths(symbols, vocabulary)
    ranks = vocabulary.rank_of(symbols, np.roll(symbols, -1))
    symbol_counts = np.zeros_like(lengths)
    active_ids = np.arange(len(lengths))
    for step in count():
        if not len(active_ids):
            return symbol_counts
        if step % _STEPS_BETWEEN_CUTS == 0 and lengths.max() > _LONG_SEQUENCE:
            boundaries = _find_stable_boundaries(symbols, vocabulary)
            active_ids = np.repeat(
                active_ids,
                np.diff(boundaries.searchsorted(lengths_to_offsets(lengths))) + 1,
            )
            symbols = np.insert(symbols, boundaries, vocabulary.gap)
            ranks = np.insert(ranks, boundaries, NO_MERGE)
            lengths = _sequence_lengths(symbols, vocabulary)

        starts = lengths_to_offsets(lengths)[:-1]
        min_ranks = np.minimum.reduceat(ranks, starts)
        has_merge = min_ranks != NO_MERGE
        np.add.at(symbol_counts, active_ids[~has_merge], lengths[~has_merge] - 1)

        keep_mask = np.repeat(has_merge, lengths)
        merge_idx = np.flatnonzero(keep_mask & (ranks == np.repeat(min_ranks, lengths)))
        # Pairs overlap in a run of identical symbols, so merge every other pair, starting from the left.
        merge_idx = merge_idx[
            places_in_runs(np.diff(merge_idx, prepend=-2) > 1) % 2 == 0
        ]
        symbols[merge_idx] = vocabulary.merged_ids[ranks[merge_idx]]
        ranks[merge_idx] = -1
        keep_mask[merge_idx + 1] = False

        active_ids = active_ids[has_merge]
        lengths = np.add.reduceat(keep_mask, starts)[has_merge]
        symbols = symbols[keep_mask]
        ranks = ranks[keep_mask]
        merge_idx = np.flatnonzero(ranks < 0)
        ranks[merge_idx] = vocabulary.rank_of(
            symbols[merge_idx], symbols[merge_idx + 1]
        )
        ranks[merge_idx - 1] = vocabulary.rank_of(
            symbols[merge_idx - 1], symbols[merge_idx]
        )


def _sequence_lengths(symbols: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    return np.diff(np.flatnonzero(symbols == vocabulary.gap), prepend=-1)


def _find_stable_boundaries(symbols: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Return the positions inside sequences that are guaranteed to be token boundaries."""
    left, right = symbols[:-1], symbols[1:]
    return (
        np.flatnonzero(
            (left != vocabulary.gap)
            & (right != vocabulary.gap)
            & ~vocabulary.can_join(left, right)
        )
        + 1
    )
