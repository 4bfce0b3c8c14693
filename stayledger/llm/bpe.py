"""Byte-pair encoding (BPE) using an inverted index of pair positions, and the matching decoder.

Each partition is processed in bounded batches, with a batch's distinct pre-tokens stored in one linked list of
symbols. An index maps each mergeable pair to its positions. The lowest-ranked pending merge is applied at all its
positions at once, and only the adjacent pairs are reindexed. A merge only creates pairs of higher rank, so each rank
is visited once, and the work is proportional to the number of merges regardless of pre-token length.
"""

from __future__ import annotations

from functools import partial
from heapq import heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from stayledger.llm.batches import split_by_size, map_in_batches
from stayledger.llm.corpus import text_or_empty
from stayledger.llm.pre_tokens import BATCH_BYTES, pre_tokenize
from stayledger.llm.ragged import (
    to_binary_array,
    run_start_mask,
    to_list_array,
    lengths_to_offsets,
    places_in_runs,
    expand_indices,
)
from stayledger.llm.vocabulary import NO_MERGE, Vocabulary, load_vocabulary

_DECODE_BATCH_SIZE = 1 << 20


def encode(text: Column | str, tokenizer_file: str) -> Column:
    """Encode a whole text as token ids, matching the ``tokenizers`` library with no special tokens added.

    A special token that appears in the text is encoded as its id. Null or empty text yields an empty array.
    """
    kernel = partial(encode_batch, vocabulary=load_vocabulary(tokenizer_file))
    return map_in_batches(kernel, text_or_empty(text), "array<int>", BATCH_BYTES)


def decode(ids: Column | str, tokenizer_file: str) -> Column:
    """Decode an array of token ids to text, including special tokens, matching the ``tokenizers`` library.

    If the tokenizer file has no decoder, tokens are joined with spaces. Null and unknown ids are skipped, a null
    array yields an empty string, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    kernel = partial(_decode_batch, vocabulary=load_vocabulary(tokenizer_file))
    return F.make_valid_utf8(
        map_in_batches(kernel, ids, "binary", _DECODE_BATCH_SIZE).cast("string")
    )


def encode_and_decode(text: Column | str, tokenizer_file: str) -> Column:
    """Return a struct of the text's token ``ids``, packed as little-endian uint32, and their ``decoded`` text.

    Equivalent to ``encode`` followed by ``decode``, but uses one Python worker per task instead of two.
    """
    vocabulary = load_vocabulary(tokenizer_file)

    def round_trip(texts: pa.Array) -> pa.StructArray:
        ids = encode_batch(texts, vocabulary)
        decoded = pa.concat_arrays(
            _decode_batch(ids[row_slice], vocabulary)
            for row_slice in split_by_size(ids, _DECODE_BATCH_SIZE)
        )
        packed_ids = to_binary_array(
            ids.values.to_numpy().astype("<i4", copy=False), ids.offsets.to_numpy()
        )
        return pa.StructArray.from_arrays(
            [packed_ids, decoded.view(pa.string())], ["ids", "decoded"]
        )

    return map_in_batches(
        round_trip, text_or_empty(text), "ids binary, decoded string", BATCH_BYTES
    )


def encode_batch(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Encode a batch of non-null texts, returning a list of token ids for each."""
    pre_tokens = pre_tokenize(texts, vocabulary)
    symbols = _PairIndex(pre_tokens.symbols, vocabulary).merge_all()
    separator_positions = np.flatnonzero(symbols == vocabulary.gap)
    ids = to_list_array(
        np.delete(symbols, separator_positions),
        np.append(0, separator_positions - np.arange(len(separator_positions))),
    )
    return expand_indices(pre_tokens.of_text, ids)


class _PairIndex:
    """A circular doubly linked list of symbols, with an index from merge rank to (possibly stale) pair positions."""

    def __init__(self, symbols: np.ndarray, vocabulary: Vocabulary):
        all_positions = np.arange(len(symbols))
        self.vocabulary = vocabulary
        self.symbols = symbols
        self.alive = np.ones(len(symbols), bool)
        self.next = np.roll(all_positions, -1)
        self.previous = np.roll(all_positions, 1)
        self.rank_at = np.empty(len(symbols), np.int32)
        self.positions: dict[int, list[np.ndarray]] = {}
        self.active_ranks: list[int] = []
        self._enter(all_positions)

    def merge_all(self) -> np.ndarray:
        """Apply merges in rank order until no pair can merge, and return the remaining symbols."""
        while self.active_ranks:
            rank = heappop(self.active_ranks)
            candidate_positions = np.concatenate(self.positions.pop(rank))
            valid_positions = candidate_positions[
                self.rank_at[candidate_positions] == rank
            ]
            if len(valid_positions):
                self._merge(valid_positions, self.vocabulary.merged_ids[rank])
        return self.symbols[self.alive]

    def _merge(self, positions: np.ndarray, merged_id: int) -> None:
        if self.symbols[positions[0]] == self.symbols[self.next[positions[0]]]:
            # Pairs overlap in a run of identical symbols, so merge every other pair, starting from the left.
            positions.sort()
            positions = positions[
                places_in_runs(self.previous[positions] != np.roll(positions, 1)) % 2
                == 0
            ]
        right_positions = self.next[positions]
        next_positions = self.next[right_positions]
        self.alive[right_positions] = False
        self.rank_at[right_positions] = NO_MERGE
        self.symbols[positions] = merged_id
        self.next[positions] = next_positions
        self.previous[next_positions] = positions
        prev_positions = self.previous[positions]
        self._enter(
            np.concatenate(
                [positions, prev_positions[self.symbols[prev_positions] != merged_id]]
            )
        )

    def _enter(self, positions: np.ndarray) -> None:
        """Index the pairs that now start at these positions. Stale entries are lazily invalidated through ``rank_at``."""
        self.rank_at[positions] = ranks = self.vocabulary.rank_of(
            self.symbols[positions], self.symbols[self.next[positions]]
        )
        entries = (ranks.astype(np.int64) << 32 | positions)[ranks != NO_MERGE]
        entries.sort()
        ranks = entries >> 32
        positions = entries & 0xFFFFFFFF
        run_starts = np.flatnonzero(run_start_mask(ranks))
        for rank, (start, stop) in zip(
            ranks[run_starts].tolist(), pairwise([*run_starts.tolist(), len(positions)])
        ):
            if rank not in self.positions:
                heappush(self.active_ranks, rank)
            self.positions.setdefault(rank, []).append(positions[start:stop])


def _decode_batch(sequences: pa.ListArray, vocabulary: Vocabulary) -> pa.BinaryArray:
    ids = sequences.flatten().fill_null(-1).to_numpy()
    in_vocabulary = (ids >= 0) & (ids < vocabulary.gap)
    offsets = lengths_to_offsets(in_vocabulary)[
        lengths_to_offsets(pc.list_value_length(sequences).fill_null(0).to_numpy())
    ]
    return pc.binary_join(
        to_list_array(vocabulary.spellings.take(ids[in_vocabulary]), offsets),
        vocabulary.separator,
    )
