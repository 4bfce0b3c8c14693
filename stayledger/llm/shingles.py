"""Compute the set of word shingles for each text in a batch.

Texts are split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer words than the shingle
width yields one shingle containing all of them, and a text with no words yields none. The sets are returned as a
flat array of values, sorted within each text, and an array of set sizes.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from stayledger.llm.ragged import (
    to_binary_array,
    run_start_mask,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    mix_bits,
)


def hashed_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return shingles as 64-bit hashes that are comparable across batches."""
    words, codes, starts, counts = _dictionary_encode_words(texts, width)
    word_hashes = np.array(
        [*map(xxhash.xxh3_64_intdigest, words.to_pylist()), 0], np.uint64
    )[codes]
    shingle_hashes = word_hashes[: len(word_hashes) - width + 1].copy()
    for shift in range(1, width):
        shingle_hashes *= 0x9E3779B97F4A7C15
        shingle_hashes += word_hashes[shift : shift + len(shingle_hashes)]
    return _deduplicate_per_text(mix_bits(shingle_hashes[starts]), counts)


def numbered_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return shingles as collision-free, zero-based ids that are only comparable within the batch."""
    _, codes, starts, counts = _dictionary_encode_words(texts, width)
    shingle_codes = np.stack(
        [codes[starts + shift] for shift in range(width)], axis=1
    ).ravel()
    shingle_ids = (
        to_binary_array(shingle_codes, np.arange(len(starts) + 1) * width)
        .dictionary_encode()
        .indices
    )
    return _deduplicate_per_text(shingle_ids.to_numpy().copy(), counts)


def _dictionary_encode_words(
    texts: pa.Array, width: int
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct words, word codes padded after each text, shingle start indices and shingles per text."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    encoded = tokens.values.filter(is_word).dictionary_encode()
    offsets = lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]
    codes = np.insert(
        encoded.indices.to_numpy(),
        np.repeat(offsets[1:], width - 1),
        len(encoded.dictionary),
    )
    word_counts = np.diff(offsets)
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    starts = concat_ranges(
        offsets[:-1] + np.arange(len(texts)) * (width - 1), shingle_counts
    )
    return encoded.dictionary.cast(pa.large_binary()), codes, starts, shingle_counts


def _deduplicate_per_text(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = run_start_mask(values, lengths_to_parent_indices(counts))
    return values[is_first], np.diff(lengths_to_offsets(is_first)[offsets])
