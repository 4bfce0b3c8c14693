"""Pack documents into training sequences that each follow a target mixture of sources.

Each source is a token queue with its documents in a deterministic pseudorandom order. Deficit round-robin fills one
sequence per round. Each queue in turn is credited with its share of the remaining capacity, emits as many whole
tokens as its deficit and backlog allow, and carries the fractional credit over to the next sequence. Queues that
drain first are visited first, so their unused capacity is redistributed proportionally and only the final sequence
can be partially filled.

A queue's emitted token count and deficit are the quotient and remainder of its cumulative credit. A task can
therefore resume the schedule at any sequence with the exact deficits left by earlier sequences, wherever those are
packed, and split its own documents without waiting for other tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.llm.batches import split_by_size, map_in_batches
from stayledger.llm.bpe import encode_batch
from stayledger.llm.corpus import text_or_empty
from stayledger.llm.offsets import with_offsets
from stayledger.llm.pre_tokens import BATCH_BYTES
from stayledger.llm.ragged import (
    to_binary_array,
    get_string_buffers,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from stayledger.llm.vocabulary import Vocabulary, load_vocabulary
from stayledger.sources.scratch import materialise

# Shares and deficits are fixed-point values in units of 2 ** -_WEIGHT_BITS tokens.
_WEIGHT_BITS = 30
_SPLIT_BATCH_BYTES = 4 << 20
_CHUNK_SCHEMA = "doc_tokens long, start long, length long, sequence_id long, offset long, ids binary"


class RoundRobinSchedule:
    """Deficit round-robin schedule for queues of known size, visited in the given order."""

    def __init__(
        self, queue_sizes: Sequence[int], weights: Sequence[float], sequence_length: int
    ):
        self.sequence_length = sequence_length
        self.tokens = list(queue_sizes)
        self.sequences = math.ceil(sum(queue_sizes) / sequence_length)
        # Each share is relative to the capacity left by the preceding queues.
        self.shares = [
            round(weight / sum(weights[i:]) * (1 << _WEIGHT_BITS))
            for i, weight in enumerate(weights)
        ]

    def sent_before(
        self, sequence_ids: np.ndarray, queue_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token counts emitted before each sequence by the given queue and by the queues preceding it."""
        remaining_tokens = sum(self.tokens)
        total_emitted = capacity = np.minimum(
            sequence_ids * self.sequence_length, remaining_tokens
        )
        queue_emitted = np.zeros_like(capacity)
        preceding_emitted = np.zeros_like(capacity)
        for queue_id, (queue_size, share) in enumerate(zip(self.tokens, self.shares)):
            remaining_tokens -= queue_size
            high, low = np.divmod(capacity, 1 << _WEIGHT_BITS)
            credit = high * share + (low * share >> _WEIGHT_BITS)
            emitted = np.clip(credit, capacity - remaining_tokens, queue_size)
            np.copyto(queue_emitted, emitted, where=queue_ids == queue_id)
            np.copyto(
                preceding_emitted, total_emitted - capacity, where=queue_ids == queue_id
            )
            capacity = capacity - emitted
        return queue_emitted, preceding_emitted

    def sequence_of(self, positions: np.ndarray, queue_ids: np.ndarray) -> np.ndarray:
        """Binary search for the sequence that contains the token at each queue position."""
        sequence_ids = np.zeros_like(positions)
        for bit in reversed(range(self.sequences.bit_length())):
            candidate_ids = sequence_ids + (1 << bit)
            sequence_ids = np.where(
                self.sent_before(candidate_ids, queue_ids)[0] <= positions,
                candidate_ids,
                sequence_ids,
            )
        return sequence_ids


def pack_documents(
    docs_df: DataFrame,
    tokenizer_file: str,
    end_id: int,
    sequence_length: int = 4096,
    *,
    mixture: Mapping[str | None, float] | None = None,
    max_queues: int = 64,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the token IDs into chunks assigned to sequences.

    Each chunk has ``doc_id``, ``source``, ``doc_tokens``, its ``start`` in the document, ``length``, ``sequence_id``,
    its ``offset`` in the sequence, and ``ids`` as little-endian uint32 values. Every token is in exactly one chunk.

    ``mixture`` gives each listed source a share of every sequence until its tokens are exhausted. Unlisted sources
    split the remaining share in proportion to their size: the ``max_queues`` largest get their own queues, and the
    rest share an overflow queue. Every queue is credited with at least roughly one token per sequence. Null is
    treated as a regular source, null or empty text yields only ``end_id``, and duplicate rows are each packed. The
    result is independent of partitioning.
    """
    mixture = dict(mixture or {})
    if (
        sequence_length < 1
        or min(mixture.values(), default=1) <= 0
        or sum(mixture.values()) > 1 + 1e-9
    ):
        raise ValueError(
            "sequences need room for a token, and shares must be positive and add up to at most 1"
        )
    vocabulary = load_vocabulary(tokenizer_file)
    id_type = np.min_scalar_type(max(vocabulary.gap, end_id)).newbyteorder("<")
    tokenize = partial(
        _encode_packed_ids, vocabulary=vocabulary, end_id=end_id, id_type=id_type
    )
    tokenized_df = materialise(
        docs_df.select(
            "doc_id",
            "source",
            map_in_batches(tokenize, text_or_empty(), "binary", BATCH_BYTES).alias(
                "ids"
            ),
        ).withColumn("doc_tokens", (F.length("ids") / id_type.itemsize).cast("long"))
    )
    queue_col, schedule = _plan_queues(
        tokenized_df, mixture, max_queues, sequence_length
    )
    queued_df = with_offsets(
        tokenized_df.withColumn("queue", queue_col),
        "queue",
        "doc_id",
        "doc_tokens",
        "source",
        "ids",
    )
    dtypes = dict(docs_df.dtypes)
    return queued_df.mapInArrow(
        partial(_split_into_chunks, schedule=schedule, id_type=id_type),
        f"doc_id {dtypes['doc_id']}, source {dtypes['source']}, {_CHUNK_SCHEMA}",
    )


def assemble_sequences(
    chunks_df: DataFrame, pad_id: int, sequence_length: int = 4096
) -> DataFrame:
    """Return one row per ``sequence_id`` with padded ``ids``, ``n_tokens`` before padding, and chunk ``offsets``."""
    sorted_chunks = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    sequences_df = chunks_df.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk))
    padded_ids = F.rpad(
        ids, F.lit(4 * sequence_length), F.lit(pad_id.to_bytes(4, "little"))
    )
    return sequences_df.select(
        "sequence_id",
        padded_ids.alias("ids"),
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
    )


def _plan_queues(
    tokenized_df: DataFrame,
    mixture: dict[str | None, float],
    max_queues: int,
    sequence_length: int,
) -> tuple[Column, RoundRobinSchedule]:
    """Return the queue ID column and the schedule. Only queue sizes are collected to the driver."""
    source = F.col("source")
    source_sizes_df = materialise(
        tokenized_df.groupBy("source").agg(F.sum("doc_tokens").alias("tokens"))
    )
    total_tokens = source_sizes_df.agg(F.sum("tokens")).first()[0] or 0
    in_mixture = F.when(source.isNull(), None in mixture).otherwise(
        source.isin([n for n in mixture if n is not None])
    )
    queue_sizes = dict(
        source_sizes_df.orderBy(in_mixture.desc(), F.desc("tokens"), "source").take(
            len(mixture) + max_queues
        )
    )
    overflow_key = object()
    queue_sizes[overflow_key] = total_tokens - sum(queue_sizes.values())

    share_per_token = (1 - sum(mixture.values())) / max(
        1, sum(n for name, n in queue_sizes.items() if name not in mixture)
    )
    weights = {
        name: max(mixture.get(name, n * share_per_token), 1 / sequence_length)
        for name, n in queue_sizes.items()
    }
    queue_order = sorted(
        queue_sizes,
        key=lambda name: (round(queue_sizes[name] / weights[name]), queue_sizes[name]),
    )
    queue_col = F.when(F.lit(False), 0)
    for queue_id, name in enumerate(queue_order):
        if name is not overflow_key:
            queue_col = queue_col.when(source.eqNullSafe(name), queue_id)
    schedule = RoundRobinSchedule(
        [queue_sizes[name] for name in queue_order],
        [weights[name] for name in queue_order],
        sequence_length,
    )
    return queue_col.otherwise(queue_order.index(overflow_key)), schedule


def _encode_packed_ids(
    texts: pa.Array, vocabulary: Vocabulary, end_id: int, id_type: np.dtype
) -> pa.BinaryArray:
    encoded = encode_batch(texts, vocabulary)
    offsets = encoded.offsets.to_numpy()
    ids = np.insert(encoded.values.to_numpy().astype(id_type), offsets[1:], end_id)
    return to_binary_array(ids, offsets + np.arange(len(offsets)))


def _split_into_chunks(
    batches: Iterator[pa.RecordBatch], schedule: RoundRobinSchedule, id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[row_slice]
        for batch in batches
        for row_slice in split_by_size(batch["ids"], _SPLIT_BATCH_BYTES)
    ):
        queue_ids = docs["queue"].to_numpy()
        doc_start = docs["offset"].to_numpy()
        doc_end = doc_start + docs["doc_tokens"].to_numpy()
        first_sequence = schedule.sequence_of(doc_start, queue_ids)
        num_rounds = schedule.sequence_of(doc_end - 1, queue_ids) - first_sequence + 1

        # A chunk is the overlap between a document and the token range its queue emits in one round.
        doc_idx, sequence_ids = lengths_to_parent_indices(num_rounds), concat_ranges(
            first_sequence, num_rounds
        )
        round_start, preceding_start = schedule.sent_before(
            sequence_ids, queue_ids[doc_idx]
        )
        round_end, preceding_end = schedule.sent_before(
            sequence_ids + 1, queue_ids[doc_idx]
        )
        chunk_start = np.maximum(round_start, doc_start[doc_idx])
        chunk_length = np.minimum(round_end, doc_end[doc_idx]) - chunk_start
        chunks = {
            name: docs[name].take(doc_idx)
            for name in ("doc_id", "source", "doc_tokens")
        } | {
            "start": chunk_start - doc_start[doc_idx],
            "length": chunk_length,
            "sequence_id": sequence_ids,
            "offset": preceding_end - preceding_start + chunk_start - round_start,
            "ids": to_binary_array(
                get_string_buffers(docs["ids"])[0].view(id_type).astype("<u4"),
                lengths_to_offsets(chunk_length),
            ),
        }
        yield pa.record_batch(chunks).filter(chunk_length > 0)
