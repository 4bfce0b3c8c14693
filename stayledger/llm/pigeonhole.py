"""Generate candidates for an exact Jaccard similarity join by partitioning the shingle universe.

Based on Deng, Li, Wen and Feng, "An efficient partition based method for exact set similarity joins" (2015).
Two similar sets differ in at most d shingles, where d depends on their sizes. Hash all shingles into parts and
allocate d + 1 units across the parts, at most two each. By the pigeonhole principle, the sets' segments in some part
differ by fewer shingles than that part has units: they are equal or, in a two-unit part, one deletion apart. Any
allocation is valid, so each set picks the one with the shortest posting lists, which skips boilerplate segments.

Sets whose sizes have the same bit length form a band and share a partitioning scheme. A set is indexed in its own band
and probes both that band and any lower band that could contain a match, so the larger set of a pair always finds the
smaller one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayledger.llm.batches import split_by_size
from stayledger.llm.ragged import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    mix_bits,
)
from stayledger.llm.shingles import hashed_shingles
from stayledger.operators.skew import lookup_join
from stayledger.sources.scratch import materialise

_BANDS = 33
# Use more parts than the minimum so that a set can skip its empty and high-frequency segments.
_HEADROOM = Fraction(6, 5)
_BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class Similarity:
    """Match criterion: the Jaccard similarity of two texts' ``width``-word shingle sets is at least ``threshold``."""

    threshold: Fraction
    width: int

    def parts(self) -> list[int]:
        """Return the number of parts in each band."""
        return [
            math.ceil(_HEADROOM * (2**band * (1 / self.threshold - 1) + 1))
            for band in range(_BANDS)
        ]

    def distance(self, size: Column, other_size: Column) -> Column:
        """Return the maximum size of the symmetric difference between similar sets of the given sizes."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return F.floor(
            (size + other_size) * (denominator - numerator) / (denominator + numerator)
        )


def find_isolated_sets(docs_df: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the ``doc_id`` and ``size`` of sets that cannot have a match. Only valid for IDs that occur once.

    A segment unique to one set counts as a difference from every other set. In every band, most texts have more
    unique segments than a match allows, so their deletion neighborhoods never need to be indexed.
    """

    def emit_nonempty_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, segments in _iter_segments(batches, similarity):
            is_nonempty = segments.shingles > 0
            columns = {
                name: getattr(segments, name)[is_nonempty]
                for name in ("size", "band", "signature")
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"].take(segments.row[is_nonempty]), **columns}
            )

    group_cols = ("doc_id", "size", "band")
    unique_counts_df = (
        docs_df.mapInArrow(
            emit_nonempty_segments,
            f"doc_id {dict(docs_df.dtypes)['doc_id']}, size long, band long, signature long",
        )
        .groupBy("signature")
        .agg(
            F.count("*").alias("sets"),
            *(F.min(name).alias(name) for name in group_cols),
        )
        .where(F.col("sets") == 1)
        .groupBy(*group_cols)
        .count()
    )
    numerator, denominator = similarity.threshold.as_integer_ratio()
    size = F.col("size")
    max_match_size = F.when(size > _band_max_size(), _band_max_size()).otherwise(
        F.floor(size * denominator / numerator)
    )
    num_bands = (
        F.length(F.bin(size))
        - F.length(F.bin(F.ceil(size * numerator / denominator)))
        + 1
    )
    pruned_bands_df = unique_counts_df.where(
        F.col("count") > similarity.distance(size, max_match_size)
    )
    return (
        pruned_bands_df.groupBy("doc_id", "size")
        .count()
        .where(F.col("count") == num_bands)
        .select("doc_id", "size")
    )


def build_postings(
    sets_df: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame]:
    """Return the probe keys and the inverted index postings for sets with a ``set_id`` and ``text``.

    Both results have columns ``set_id`` and ``key``. For any two similar sets, one probes a posting list containing
    the other. A signature is the key for segments that match it exactly, and its bitwise complement is the key for
    segments that match it after one deletion.
    """
    signatures_df = materialise(_build_signatures(sets_df, similarity))
    is_full_segment = F.col("whole")
    in_own_band = F.col("size") <= _band_max_size()
    posting_counts_df = materialise(
        signatures_df.groupBy("signature")
        .agg(
            F.count_if(is_full_segment & in_own_band).alias("equal"),
            F.count_if(~is_full_segment & in_own_band).alias("one_more"),
            (F.bool_or(is_full_segment) & (F.count("*") > 1)).alias("can_match"),
        )
        .where("can_match")
        .drop("can_match")
    )
    matched_df = materialise(
        lookup_join(signatures_df, posting_counts_df, "signature", spread_by="set_id")
    )
    key = F.when(is_full_segment, F.col("signature")).otherwise(
        F.bitwise_not("signature")
    )
    postings_df = matched_df.where(in_own_band).select("set_id", key.alias("key"))
    return (
        materialise(_select_cheapest_probes(matched_df, in_own_band, similarity)),
        postings_df,
    )


def _select_cheapest_probes(
    matched_df: DataFrame, in_own_band: Column, similarity: Similarity
) -> DataFrame:
    """Allocate each set's units to the parts that add the fewest candidates, and return the keys to probe."""

    def make_probe(unit: int, key: Column, cost: Column) -> Column:
        return F.struct(F.lit(unit).alias("unit"), key.alias("key"), cost.alias("cost"))

    def sum_unit_cost(unit: int) -> Column:
        return F.sum(F.when(F.col("unit") == unit, F.col("cost")).otherwise(0))

    signature = F.col("signature")
    exact_count = F.col("equal")
    full_segment_probes = F.array(
        make_probe(1, signature, exact_count - in_own_band.cast("int")),
        make_probe(2, F.bitwise_not(signature), F.col("one_more")),
    )
    probes = F.when(F.col("whole"), full_segment_probes).otherwise(
        F.array(make_probe(2, signature, exact_count))
    )
    units_df = (
        matched_df.select("set_id", "size", "band", "part", F.inline(probes))
        .where(F.col("cost") > 0)
        .repartition("set_id")
        .groupBy("set_id", "size", "band", "part")
        .agg(
            sum_unit_cost(1).alias("first"),
            sum_unit_cost(2).alias("second"),
            F.collect_list(F.struct("unit", "key")).alias("keys"),
        )
        .withColumn("unit", F.explode(F.lit([1, 2])))
    )
    # A part's second unit can only be allocated after its first. Parts absent from units_df have two zero-cost units.
    cost = F.when(F.col("unit") == 1, F.col("first")).otherwise(
        F.greatest("first", "second")
    )
    band_window = Window.partitionBy("set_id", "band")
    free_units = 2 * F.lit(similarity.parts())[F.col("band")] - F.count("*").over(
        band_window
    )
    required_units = (
        similarity.distance(F.col("size"), F.least("size", _band_max_size())) + 1
    )
    return (
        units_df.withColumn(
            "allotted",
            free_units + F.row_number().over(band_window.orderBy(cost, "part", "unit"))
            <= required_units,
        )
        .where("allotted")
        .select(
            "set_id",
            F.explode(
                F.filter("keys", lambda key: key["unit"] == F.col("unit"))["key"]
            ).alias("key"),
        )
    )


def _band_max_size() -> Column:
    return F.pow(2, "band").cast("long") - 1


def _build_signatures(sets_df: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the signatures of each full segment (flagged ``whole``) and of its single-shingle deletions."""

    def emit_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, segments in _iter_segments(batches, similarity):
            columns = {
                name: getattr(segments, name)
                for name in ("size", "band", "part", "signature")
            }
            columns = {"set_id": batch["set_id"].to_numpy()[segments.row], **columns}
            yield pa.record_batch(columns | {"whole": np.ones(len(segments.row), bool)})
            columns = {
                name: np.repeat(values, segments.shingles)
                for name, values in columns.items()
            }
            columns["signature"] -= segments.hashes.view(np.int64)
            yield pa.record_batch(
                columns | {"whole": np.zeros(len(segments.hashes), bool)}
            )

    schema = (
        "set_id long, size long, band long, part long, signature long, whole boolean"
    )
    return sets_df.select("set_id", "text").mapInArrow(emit_signatures, schema)


class _Segments(NamedTuple):
    """Columnar segment data, with one entry per (row, band, part) for the bands each row participates in."""

    row: np.ndarray
    size: np.ndarray
    band: np.ndarray
    part: np.ndarray
    shingles: np.ndarray
    signature: (
        np.ndarray
    )  # sum of the segment's shingle hashes and a hash of its (band, part)
    hashes: np.ndarray  # shingle hashes of all segments, concatenated in segment order


def _iter_segments(
    batches: Iterator[pa.RecordBatch], similarity: Similarity
) -> Iterator[tuple[pa.RecordBatch, _Segments]]:
    numerator, denominator = similarity.threshold.as_integer_ratio()
    parts_per_band = np.array(similarity.parts())
    for sub_batch in (
        batch[row_slice]
        for batch in batches
        for row_slice in split_by_size(batch["text"], _BATCH_BYTES)
    ):
        hashes, sizes = hashed_shingles(sub_batch["text"], similarity.width)
        min_band = np.frexp(-(-sizes * numerator // denominator))[1]
        own_band = np.frexp(sizes)[1]
        num_bands = np.where(sizes > 0, own_band - min_band + 1, 0)
        row, band = lengths_to_parent_indices(num_bands), concat_ranges(
            min_band, num_bands
        )
        num_parts, size = parts_per_band[band], sizes[row]

        # Parts are hash ranges and each set's hashes are sorted, so its segments are contiguous and ordered.
        hashes = hashes[concat_ranges(lengths_to_offsets(sizes)[row], size)]
        part_idx = (hashes >> 34).view(np.int64) * np.repeat(num_parts, size) >> 30
        shingle_counts = np.bincount(
            np.repeat(lengths_to_offsets(num_parts)[:-1], size) + part_idx,
            minlength=num_parts.sum(),
        )
        hash_sums = np.diff(
            np.append(np.uint64(0), hashes.cumsum())[lengths_to_offsets(shingle_counts)]
        )
        row, size, band = (np.repeat(values, num_parts) for values in (row, size, band))
        part = concat_ranges(0, num_parts)
        signature = hash_sums + mix_bits((band << 40 | part).view(np.uint64))
        yield sub_batch, _Segments(
            row, size, band, part, shingle_counts, signature.view(np.int64), hashes
        )
