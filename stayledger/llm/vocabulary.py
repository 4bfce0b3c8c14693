"""Load byte-level BPE vocabularies from the ``tokenizers`` JSON format into arrays."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from functools import cache, cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa

# Sentinel rank for a pair with no merge rule.
NO_MERGE = np.iinfo(np.int32).max

# The two supported (normalizer, pre-tokenizer) configurations, as they appear in the tokenizer file.
_LOSSLESS_PIPELINE = (
    None,
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": True,
    },
)
_NORMALIZING_PIPELINE = (
    {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
)


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """Lookup tables for encoding and decoding. They take about 2 MB for 50,000 token ids."""

    splitter_json: str  # tokenizer config with the file's normalizer and pre-tokenizer, and an empty model
    folds_text: bool  # whether text is lowercased and whitespace is dropped
    specials: dict[str, int]
    byte_ids: np.ndarray  # token id of each byte within a word
    last_byte_ids: np.ndarray  # token id of each byte at the end of a word
    pair_keys: np.ndarray  # merge pairs packed into int64 keys, sorted ascending
    pair_ranks: np.ndarray
    merged_ids: np.ndarray  # indexed by merge rank
    spellings: pa.BinaryArray  # decoded bytes of each token id
    separator: bytes  # inserted between tokens when decoding

    @property
    def gap(self) -> int:
        """Sentinel symbol greater than all token ids. It never merges, so it serves as a word delimiter."""
        return len(self.spellings)

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each symbol pair, or ``NO_MERGE`` if it has no merge rule."""
        keys = _pair_keys(left, right)
        indices = self.pair_keys.searchsorted(keys)
        return np.where(
            self.pair_keys[indices] == keys, self.pair_ranks[indices], NO_MERGE
        )

    def can_join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether adjacent symbols could merge into one token, directly or after other merges."""
        keys = _pair_keys(left, right)
        return self._seam_keys[self._seam_keys.searchsorted(keys)] == keys

    @cached_property
    def _seam_keys(self) -> np.ndarray:
        """Sorted keys of all pairs that can straddle a merge boundary while the merge's two operands are built."""
        keys = self.pair_keys[:-1]
        operands = np.full((2, self.gap), -1)
        operands[:, self.merged_ids[self.pair_ranks[:-1]]] = np.divmod(keys, 1 << 32)
        boundary_keys = [self.pair_keys]
        while len(keys):
            left, right = np.divmod(keys, 1 << 32)
            left = np.append(operands[1, left], left)
            right = np.append(right, operands[0, right])
            keys = np.unique(_pair_keys(left, right)[(left >= 0) & (right >= 0)])
            boundary_keys.append(keys)
        return np.unique(np.concatenate(boundary_keys))


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


@cache
def load_vocabulary(path: str) -> Vocabulary:
    """Load a tokenizer file on the driver. Raise ``ValueError`` if it uses unsupported features."""
    config = json.loads(Path(path).read_text("utf-8"))
    model = config["model"]
    _validate_tokenizer_config(path, config)
    token_ids = model["vocab"]
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    pairs = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    left, right, merged = (
        np.array(
            [(token_ids[a], token_ids[b], token_ids[a + b]) for a, b in pairs], np.int32
        )
        .reshape(-1, 3)
        .T
    )
    token_bytes = _build_token_bytes(
        token_ids, special_tokens, as_bytes=config["decoder"] is not None
    )

    ranks = np.arange(len(merged))
    rank_by_id = np.full(len(token_bytes), -1)
    rank_by_id[merged] = ranks
    if (rank_by_id[merged] != ranks).any() or (
        np.maximum(rank_by_id[left], rank_by_id[right]) >= ranks
    ).any():
        raise ValueError(
            f"{path}: every token must come from one merge, ranked before those that use it"
        )

    keys = np.append(_pair_keys(left, right), np.iinfo(np.int64).max)
    order = keys.argsort()
    suffix = model["end_of_word_suffix"] or ""
    return Vocabulary(
        splitter_json=json.dumps(
            config | {"added_tokens": [], "model": model | {"vocab": {}, "merges": []}}
        ),
        folds_text=config["normalizer"] is not None,
        specials=special_tokens,
        byte_ids=np.array([token_ids[char] for char in byte_alphabet()], np.int32),
        last_byte_ids=np.array(
            [token_ids[char + suffix] for char in byte_alphabet()], np.int32
        ),
        pair_keys=keys[order],
        pair_ranks=order.astype(np.int32),
        merged_ids=merged.copy(),
        spellings=token_bytes,
        separator=b"" if config["decoder"] else b" ",
    )


def byte_alphabet() -> list[str]:
    """Map each byte to its Latin-1 character if visible, otherwise to the next unused code point from U+0100."""
    substitutes = map(chr, range(0x100, 0x200))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]


def build_byte_decoder() -> dict[int, int]:
    """Build a ``str.translate`` table. Encoding a translated token as Latin-1 gives its raw bytes."""
    return {ord(char): byte for byte, char in enumerate(byte_alphabet())}


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _build_token_bytes(
    token_ids: dict[str, int], special_tokens: dict[str, int], as_bytes: bool
) -> pa.BinaryArray:
    byte_decoder = build_byte_decoder()
    bytes_by_id = {
        token_id: (
            token.translate(byte_decoder).encode("latin-1")
            if as_bytes and token not in special_tokens
            else token.encode()
        )
        for token, token_id in (token_ids | special_tokens).items()
    }
    return pa.array(
        [bytes_by_id[token_id] for token_id in range(len(bytes_by_id))], pa.binary()
    )


def _validate_tokenizer_config(path: str, config: dict) -> None:
    model = config["model"]
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    unsupported = {
        "model": model["type"] != "BPE"
        or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ),
        "text splitting": (config["normalizer"], config["pre_tokenizer"])
        not in (_LOSSLESS_PIPELINE, _NORMALIZING_PIPELINE),
        "decoder": config["decoder"] and config["decoder"]["type"] != "ByteLevel",
        "added tokens": any(
            any(map(token.get, token_options))
            or any(map(str.isspace, token["content"]))
            for token in config["added_tokens"]
        ),
    }
    if any(unsupported.values()):
        raise ValueError(
            f"{path}: unsupported {', '.join(component for component, is_unsupported in unsupported.items() if is_unsupported)}"
        )
