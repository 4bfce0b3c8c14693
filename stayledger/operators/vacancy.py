"""Determine which claims find their room vacant, given that each successful claim blocks later ones.

A claim is made at ``seq`` and, if the room is vacant, holds it ``until`` a later seq. The outcome depends on
every earlier claim, which a window function cannot express, so each room's claims are scanned sequentially.

A room with very many claims is split into slices that are scanned in parallel. The only state a slice needs
from earlier slices is the hold it inherits. Each slice computes its exit state for every possible entry state,
and the actual path through these transitions is resolved by pointer jumping.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from stayledger.operators.running import SLICE_COLUMN, RangeSlices
from stayledger.operators.skew import lookup_join
from stayledger.schema import LONG
from stayledger.sources.scratch import materialise

# Sentinels that sort before and after all real seq values.
MIN_SEQ = -(2**63)
MAX_SEQ = 2**63 - 1


def mark_vacant(claims: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Return each claim's ``seq`` with a ``vacant`` flag. ``room_num``, ``seq`` and ``until`` must be non-null.

    A claim at ``MIN_SEQ`` represents a hold that predates the first call and is excluded from the output.
    ``like`` is a DataFrame containing the claims' rooms and seqs that is cheaper to sample.
    """
    slices = RangeSlices(claims if like is None else like, "room_num", ["seq"])
    sliced = slices.assign(claims)
    if slices.any_cut:
        sliced = sliced.unionByName(
            _build_inherited_holds(sliced, slices), allowMissingColumns=True
        )
    return _sweep_claims(sliced).where(F.col("seq") > MIN_SEQ)


def _sweep_claims(claims: DataFrame) -> DataFrame:
    """Scan each slice in seq order, keeping only the claim that holds the room as state between batches."""
    columns = ["room_num", SLICE_COLUMN, "seq", "until"]

    def sweep_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        active_claim = np.empty((len(columns), 0), np.int64)
        for batch in batches:
            room, slice_id, seq, until = claim_matrix = np.hstack(
                [active_claim, [batch[name].to_numpy() for name in columns]]
            )
            num_claims = len(seq)
            # Rank all slices on one axis, so a claim's successor is the next claim after its hold or in a later slice.
            is_slice_start = (room != np.roll(room, 1)) | (
                slice_id != np.roll(slice_id, 1)
            )
            start_rank, end_rank = is_slice_start.cumsum() * (num_claims + 1) + np.sort(
                seq
            ).searchsorted([seq, until], "right")
            successor = np.append(
                start_rank.searchsorted(np.maximum(start_rank, end_rank), "right"),
                num_claims,
            )
            vacant = np.arange(num_claims + 1) == 0
            for _ in range(num_claims.bit_length()):
                vacant[successor[vacant]] = True
                successor = successor[successor]
            active_claim = claim_matrix[:, vacant[:num_claims]][:, -1:]
            yield pa.record_batch(
                {
                    "seq": batch["seq"],
                    "vacant": vacant[num_claims - len(batch) : num_claims],
                }
            )

    sorted_claims = (
        claims.select(*columns)
        .repartition("room_num", SLICE_COLUMN)
        .sortWithinPartitions("room_num", SLICE_COLUMN, "seq")
    )
    return sorted_claims.mapInArrow(sweep_partition, "seq long, vacant boolean")


def _build_inherited_holds(sliced: DataFrame, slices: RangeSlices) -> DataFrame:
    """Build a synthetic claim representing the inherited hold for every slice except a room's first."""
    claims = sliced.where(slices.is_cut()).select(
        "room_num", SLICE_COLUMN, "seq", "until"
    )
    all_slices = claims.select("room_num", SLICE_COLUMN).distinct()
    is_first_slice = F.col(SLICE_COLUMN).isin(slices.first_slices)

    transitions = materialise(
        _build_slice_transitions(claims, all_slices, slices).withColumn(
            "reached", is_first_slice & (F.col("held") == MIN_SEQ)
        )
    )
    for _ in range((slices.most_per_group - 1).bit_length()):
        transitions = materialise(_pointer_jump(transitions))

    # A slice that the path skips is fully covered by a single hold.
    return (
        all_slices.where(~is_first_slice)
        .join(
            transitions.where("reached").select(SLICE_COLUMN, "held"),
            SLICE_COLUMN,
            "left",
        )
        .select(
            "room_num",
            SLICE_COLUMN,
            F.lit(MIN_SEQ).alias("seq"),
            F.coalesce("held", F.lit(MAX_SEQ)).alias("until"),
        )
    )


def _build_slice_transitions(
    claims: DataFrame, all_slices: DataFrame, slices: RangeSlices
) -> DataFrame:
    """Map each entry state of a slice (vacant, or ``held`` until a seq within it) to the next entry state."""
    ends_in_later_slice = F.col("ends_in") > F.col(SLICE_COLUMN)
    cross_slice_claims = slices.locate(claims, "ends_in", ["until"]).where(
        ends_in_later_slice
    )
    held_states = (
        cross_slice_claims.select("room_num", "ends_in", "until")
        .toDF("room_num", SLICE_COLUMN, "held")
        .distinct()
    )
    entry_states = materialise(
        held_states.unionByName(all_slices.withColumn("held", F.lit(MIN_SEQ)))
    )

    exit_states = slices.locate(
        _add_exit_holds(entry_states, claims), "ends_in", ["leaving"]
    )
    next_if_held = _entry_key(F.col("ends_in"), F.col("leaving"))
    next_if_vacant = _entry_key(F.col(SLICE_COLUMN) + 1, F.lit(MIN_SEQ))
    return exit_states.select(
        SLICE_COLUMN,
        "held",
        _entry_key(F.col(SLICE_COLUMN), F.col("held")).alias("entry"),
        F.when(ends_in_later_slice, next_if_held)
        .otherwise(next_if_vacant)
        .alias("next"),
    )


def _add_exit_holds(entry_states: DataFrame, claims: DataFrame) -> DataFrame:
    """Add ``leaving`` to each entry state: the seq until which the room is held after applying the slice's claims."""

    def compute_exit_holds(tile_entries: pa.Table, slice_claims: pa.Table) -> pa.Table:
        sorted_claims = slice_claims.sort_by("seq")
        held_until = tile_entries["held"].to_numpy()
        seq = sorted_claims["seq"].to_numpy()
        until = sorted_claims["until"].to_numpy()
        successor = np.searchsorted(seq, until, side="right")
        last_holder = np.where(successor < len(seq), successor, np.arange(len(seq)))
        for _ in range(len(seq).bit_length()):
            last_holder = last_holder[last_holder]
        first_holder = np.where(
            held_until == MIN_SEQ, 0, np.searchsorted(seq, held_until, side="right")
        )
        exit_until = np.maximum(
            np.append(until[last_holder], MIN_SEQ)[first_holder], held_until
        )
        return tile_entries.append_column("leaving", pa.array(exit_until, pa.int64()))

    # Any number of earlier holds may end in one slice, so hash-partition them into tiles about the size of the slice.
    entries_and_claims = entry_states.select(SLICE_COLUMN, "held").unionByName(
        claims.select(SLICE_COLUMN, "seq"), allowMissingColumns=True
    )
    tiles_per_slice = entries_and_claims.groupBy(SLICE_COLUMN).agg(
        F.ceil(F.count("held") / F.count("seq")).alias("tiles")
    )
    # Safe to broadcast: there are at most a few slices per shuffle partition.
    tile_counts = F.broadcast(materialise(tiles_per_slice))
    tiled_entries = entry_states.join(tile_counts, SLICE_COLUMN).withColumn(
        "tile", F.pmod(F.xxhash64("held"), "tiles")
    )
    tile_ids = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("own_tile")
    replicated_claims = claims.join(tile_counts, SLICE_COLUMN).select(
        F.col(SLICE_COLUMN).alias("own_slice"), tile_ids, "seq", "until"
    )
    cogrouped = tiled_entries.groupBy(SLICE_COLUMN, "tile").cogroup(
        replicated_claims.groupBy("own_slice", "own_tile")
    )
    return cogrouped.applyInArrow(
        compute_exit_holds,
        StructType([*tiled_entries.schema, StructField("leaving", LONG)]),
    )


def _entry_key(slice_id: Column, held_until: Column) -> Column:
    return F.concat_ws(":", slice_id, held_until)


def _pointer_jump(transitions: DataFrame) -> DataFrame:
    """Run one round of pointer jumping: mark the successors of reached states and double each pointer's distance."""
    newly_reached = (
        transitions.where("reached")
        .select(F.col("next").alias("entry"), F.lit(True).alias("newly"))
        .distinct()
    )
    successors = transitions.select(
        F.col("entry").alias("next"), F.col("next").alias("after_next")
    )
    return (
        lookup_join(transitions, successors, "next", "left", spread_by="entry")
        .join(newly_reached, "entry", "left")
        .select(
            SLICE_COLUMN,
            "held",
            "entry",
            F.col("after_next").alias("next"),
            F.coalesce("newly", "reached").alias("reached"),
        )
    )
