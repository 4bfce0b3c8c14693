"""Split a batch of texts into deduplicated pre-tokens, the units within which BPE merges are applied.

Texts are first split into chunks at positions that are pre-token boundaries in any context. Most chunks are plain
words and are already pre-tokens. The few remaining distinct chunks go through the tokenizer file's own normalizer
and pre-tokenizer, so rare characters are classified using exactly the same Unicode tables.
"""

from __future__ import annotations

import re
import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from stayledger.llm.ragged import (
    to_binary_array,
    get_string_buffers,
    to_list_array,
    lengths_to_offsets,
    expand_indices,
)
from stayledger.llm.vocabulary import Vocabulary, build_byte_decoder

# Tokenization batch size. Larger batches benefit more from word deduplication but use more memory.
BATCH_BYTES = 8 << 20

_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
# This byte never occurs in valid UTF-8, so it can safely mark special tokens.
_SPECIAL_TOKEN_MARKER = b"\xff"


class PreTokens(NamedTuple):
    symbols: (
        np.ndarray
    )  # unmerged symbols of the distinct pre-tokens, each pre-token terminated by vocabulary.gap
    of_text: pa.ListArray  # pre-token indices for each text


def pre_tokenize(texts: pa.Array, vocabulary: Vocabulary) -> PreTokens:
    data, offsets = get_string_buffers(texts)
    boundaries = _chunk_offsets(data, offsets, vocabulary)
    chunks = to_binary_array(data, boundaries).dictionary_encode()
    words, word_indices_by_chunk = _split_chunks(chunks.dictionary, vocabulary)
    chunk_indices_by_text = to_list_array(
        chunks.indices, boundaries.searchsorted(offsets)
    )
    return PreTokens(
        _to_symbols(words, vocabulary),
        expand_indices(chunk_indices_by_text, word_indices_by_chunk),
    )


def _chunk_offsets(
    data: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    """Return the byte offsets of chunk boundaries.

    Splits before the last character of a whitespace run, after that character unless it is a space, and between a
    letter and punctuation.
    """
    raw_bytes = data.tobytes()

    def byte_mask(byte_values: set[int]) -> np.ndarray:
        return np.frombuffer(
            raw_bytes.translate(bytes(byte in byte_values for byte in range(256))), bool
        )

    whitespace_bytes = set(string.whitespace.encode())
    special_lead_bytes = {special.encode()[0] for special in vocabulary.specials}
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-1] = byte_mask(
        set(range(256))
        - whitespace_bytes
        - set(_UNICODE_SPACE_LEAD_BYTES)
        - special_lead_bytes
    )
    is_boundary[offsets] = False
    word_starts = np.flatnonzero(byte_mask(whitespace_bytes) & is_boundary[1:]) + 1

    is_boundary[:-1] = byte_mask(
        set(string.punctuation.encode()) - set("".join(vocabulary.specials).encode())
    )
    is_boundary[1:] &= byte_mask(set(string.ascii_letters.encode()))
    is_boundary[word_starts - 1] = True
    is_boundary[word_starts[data[word_starts - 1] != ord(" ")]] = True
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _split_chunks(
    chunks: pa.BinaryArray, vocabulary: Vocabulary
) -> tuple[pa.BinaryArray, pa.ListArray]:
    """Return the distinct pre-tokens, special tokens first, and the pre-token indices for each chunk."""
    chunk_strings = chunks.view(pa.string())
    is_plain = pc.match_substring_regex(chunk_strings, _PLAIN_WORD_PATTERN).to_numpy(
        zero_copy_only=False
    )
    plain_words = chunk_strings.filter(is_plain)
    if vocabulary.folds_text:
        plain_words = pc.utf8_lower(pc.ascii_ltrim(plain_words, " "))
    special_tokens = [
        [_SPECIAL_TOKEN_MARKER + special.encode() for special in vocabulary.specials]
    ]
    word_lists = pa.concat_arrays(
        [
            pa.array(special_tokens, pa.list_(pa.binary())),
            to_list_array(
                plain_words.view(pa.binary()), np.arange(len(plain_words) + 1)
            ),
            pa.array(
                _split_with_tokenizer_config(
                    chunks.filter(~is_plain).to_pylist(), vocabulary
                ),
                pa.list_(pa.binary()),
            ),
        ]
    )
    words = word_lists.values.dictionary_encode()
    list_indices = np.where(
        is_plain, is_plain.cumsum(), len(plain_words) + (~is_plain).cumsum()
    )
    return words.dictionary, pa.ListArray.from_arrays(
        word_lists.offsets, words.indices
    ).take(list_indices)


def _split_with_tokenizer_config(
    chunks: list[bytes], vocabulary: Vocabulary
) -> list[list[bytes]]:
    tokenizer = Tokenizer.from_str(vocabulary.splitter_json)
    normalize = tokenizer.normalizer.normalize_str if vocabulary.folds_text else str
    pre_tokenize_str = tokenizer.pre_tokenizer.pre_tokenize_str
    specials_longest_first = sorted(vocabulary.specials, key=len, reverse=True)
    split_on_specials = re.compile(
        f"({'|'.join(map(re.escape, specials_longest_first)) or '(?!)'})"
    ).split
    byte_decoder = build_byte_decoder()

    def split_part(part: str) -> list[bytes]:
        if part in vocabulary.specials:
            return [_SPECIAL_TOKEN_MARKER + part.encode()]
        return [
            word.translate(byte_decoder).encode("latin-1")
            for word, _ in pre_tokenize_str(normalize(part))
        ]

    return [
        [
            word
            for part in split_on_specials(chunk.decode(errors="replace"))
            for word in split_part(part)
        ]
        for chunk in chunks
    ]


def _to_symbols(words: pa.BinaryArray, vocabulary: Vocabulary) -> np.ndarray:
    data, offsets = get_string_buffers(words[len(vocabulary.specials) :])
    symbols = vocabulary.byte_ids[data]
    symbols[offsets[1:] - 1] = vocabulary.last_byte_ids[data[offsets[1:] - 1]]
    special_ids = np.array(list(vocabulary.specials.values()), np.int32)
    word_ends = lengths_to_offsets(
        np.concatenate([np.ones_like(special_ids), np.diff(offsets)])
    )[1:]
    return np.insert(np.concatenate([special_ids, symbols]), word_ends, vocabulary.gap)
