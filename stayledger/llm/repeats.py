"""Remove repeated substrings from a corpus using bounded-size suffix arrays.

Texts are split into segments (the ``stretches`` column) such that identical substrings share an anchor. A segment
with a unique anchor can only contain repeats of itself, so usually only its hash is shuffled. The remaining segments
are fetched, deduplicated with a count, and grouped so that all segments sharing an anchor land in the same block.
Within a block, the Burrows-Wheeler transform finds repeats by comparing the actual bytes. A skewed anchor with too
many distinct segments for one block, such as that of a boilerplate line, is split by re-segmenting with longer
anchors and finally with full windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.llm.anchors import stretches
from stayledger.llm.batches import map_in_batches, rebatch_by_key
from stayledger.llm.burrows_wheeler import find_repeated_runs
from stayledger.llm.corpus import hint_shuffle_hash, row_struct, text_or_empty
from stayledger.llm.ragged import (
    get_string_buffers,
    to_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
)
from stayledger.llm.staging import run_with_cleanup
from stayledger.operators.skew import lookup_join, flag_key_exists
from stayledger.sources.scratch import materialise

_BLOCK_BYTES = 1 << 17
_BATCH_BYTES = 2 << 20


def find_repeated_spans(
    docs_df: DataFrame, min_length: int = 200, *, anchor_bytes: int = 1 << 20
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, sorted maximal repeated ``spans``, and remaining bytes (``kept``).

    A byte of the UTF-8 text is removed if it is covered by a ``min_length``-byte substring that also starts at another
    position, in any row, including overlapping occurrences. All occurrences are removed, so no tie-breaking is
    needed, and duplicate rows count as repeats of each other. Null and empty texts have zero bytes. ``anchor_bytes``
    limits the block size and does not affect the result.
    """
    return _with_repeated_spans(
        docs_df.select("doc_id", "text"), min_length, anchor_bytes
    ).select(
        "row.doc_id",
        F.length(_text_bytes()).cast("long").alias("n_bytes"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce(_bytes_outside_spans(whole_characters=False), _text_bytes()).alias(
            "kept"
        ),
    )


def remove_repeated_spans(
    docs_df: DataFrame, min_length: int = 200, *, anchor_bytes: int = 1 << 20
) -> DataFrame:
    """Remove the spans reported by ``find_repeated_spans`` from ``text``, and update ``n_chars`` if present.

    A character is removed entirely if any of its bytes is in a span. Rows that lose all their text are dropped.
    Rows without repeats, including those with null or empty text, are unchanged.
    """
    deduped_df = _with_repeated_spans(docs_df, min_length, anchor_bytes).select(
        "row", _bytes_outside_spans(whole_characters=True).cast("string").alias("rest")
    )
    updated_row = F.col("row").withField("text", F.col("rest"))
    if "n_chars" in docs_df.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("rest").cast(docs_df.schema["n_chars"].dataType)
        )
    output_row = F.when(F.col("rest").isNull(), F.col("row")).otherwise(updated_row)
    return (
        deduped_df.where(~F.col("rest").eqNullSafe(""))
        .select(output_row.alias("row"))
        .select("row.*")
    )


def _text_bytes() -> Column:
    return text_or_empty("row.text").cast("binary")


def _with_repeated_spans(
    docs_df: DataFrame, min_length: int, anchor_bytes: int
) -> DataFrame:
    """Return each input ``row`` as a struct with its repeated ``spans``, which is null if there are none."""
    if min_length < 1:
        raise ValueError("min_length must be at least 1")
    keyed_df = docs_df.select(
        row_struct(),
        F.struct("doc_id", F.xxhash64(text_or_empty()).alias("text_hash")).alias(
            "owner"
        ),
    )
    texts_df = keyed_df.select("owner", _text_bytes().alias("content"))
    initial_anchor_length, *fallback_anchor_lengths = sorted(
        {-(-min_length // 3), -(-4 * min_length // 5), min_length}
    )

    def find_spans() -> DataFrame:
        candidates_df = texts_df.join(
            hint_shuffle_hash(
                _find_candidate_segments(texts_df, min_length, initial_anchor_length)
            ),
            "owner",
        )
        runs_df = _find_runs_in_segments(
            candidates_df.withColumn("copies", F.lit(1)),
            min_length,
            fallback_anchor_lengths,
            anchor_bytes,
        )
        sorted_runs_df = runs_df.groupBy("owner").agg(
            F.sort_array(F.collect_set(F.struct("start", "end"))).alias("runs")
        )
        return sorted_runs_df.select(
            "owner", _merge_overlapping_runs(F.col("runs")).alias("spans")
        )

    return keyed_df.join(
        hint_shuffle_hash(run_with_cleanup(docs_df.sparkSession, find_spans)),
        "owner",
        "left",
    )


def _find_candidate_segments(
    texts_df: DataFrame, min_length: int, anchor_length: int
) -> DataFrame:
    """Return each ``owner``'s segments whose anchor occurs more than once, within or across texts."""
    segments_df = texts_df.select(
        "owner", stretches("content", min_length, anchor_length).alias("stretches")
    )
    segments_df = materialise(segments_df.select("owner", F.inline("stretches")))
    anchor_counts_df = segments_df.groupBy("anchor").agg(
        F.sum(F.when(F.col("recurs"), 2).otherwise(1)).alias("at_least")
    )
    repeated_anchors_df = materialise(
        anchor_counts_df.where(F.col("at_least") > 1).select("anchor")
    )
    return materialise(
        lookup_join(segments_df, repeated_anchors_df, "anchor", spread_by="owner")
        .groupBy("owner")
        .agg(F.collect_set(F.struct("start", "end", "anchor")).alias("stretches"))
    )


def _find_runs_in_segments(
    texts_df: DataFrame, min_length: int, anchor_lengths: list[int], anchor_bytes: int
) -> DataFrame:
    """Return the ``owner``, ``start`` and ``end`` of each run of repeated substrings within the texts' segments."""
    segment_bytes = map_in_batches(
        _extract_segment_bytes,
        F.struct("content", "stretches"),
        "array<binary>",
        _BATCH_BYTES,
    )
    segments_df = materialise(
        texts_df.select("owner", "copies", "stretches", segment_bytes.alias("content"))
        .select("owner", "copies", F.inline(F.arrays_zip("stretches", "content")))
        .select("owner", "copies", "stretches.start", "stretches.anchor", "content")
    )
    digest = F.unhex(F.sha2("content", 256))
    distinct_df = materialise(
        segments_df.groupBy("anchor", "content").agg(F.sum("copies").alias("copies"))
    )
    anchor_sizes_df = distinct_df.groupBy("anchor").agg(
        F.sum(F.length("content")).alias("bytes")
    )
    skewed_anchors_df = materialise(
        anchor_sizes_df.where(
            (F.col("bytes") > anchor_bytes) & F.lit(bool(anchor_lengths))
        )
    )

    # From here on, treat each distinct segment as a separate text keyed by its digest.
    if skewed_anchors_df.isEmpty():
        runs_df = _search_blocks(distinct_df.withColumn("owner", digest), min_length)
    else:
        flagged_df = flag_key_exists(
            distinct_df, skewed_anchors_df, "anchor", "crowded", spread_by="content"
        ).withColumn("owner", digest)
        resegmented_df = flagged_df.where("crowded").withColumn(
            "stretches", stretches("content", min_length, anchor_lengths[0])
        )
        runs_df = _search_blocks(
            flagged_df.where(~F.col("crowded")), min_length
        ).unionByName(
            _find_runs_in_segments(
                resegmented_df, min_length, anchor_lengths[1:], anchor_bytes
            )
        )
    runs_by_digest_df = materialise(
        runs_df.groupBy(F.col("owner").alias("digest")).agg(
            F.collect_list(F.struct("start", "end")).alias("runs")
        )
    )
    return (
        lookup_join(
            segments_df.select("owner", "start", digest.alias("digest")),
            runs_by_digest_df,
            "digest",
            spread_by="owner",
        )
        .select("owner", F.col("start").alias("at"), F.inline("runs"))
        .select(
            "owner",
            *((F.col("at") + F.col(bound)).alias(bound) for bound in ("start", "end")),
        )
    )


def _search_blocks(segments_df: DataFrame, min_length: int) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_key(batches, "anchor", "content", _BLOCK_BYTES):
            row_idx, start, end = find_repeated_runs(
                *get_string_buffers(block["content"]),
                block["copies"].to_numpy(),
                min_length,
            )
            yield pa.record_batch(
                {"owner": block["owner"].take(row_idx), "start": start, "end": end}
            )

    partitioned_df = segments_df.select(
        "anchor", "owner", "content", "copies"
    ).repartition("anchor")
    return partitioned_df.sortWithinPartitions("anchor").mapInArrow(
        search_partition, "owner binary, start long, end long"
    )


def _merge_overlapping_runs(runs: Column) -> Column:
    """Merge adjacent or overlapping runs. Assumes the runs are sorted and none is nested within another."""
    first_runs = F.filter(
        runs,
        lambda run, i: run["start"] > F.coalesce(F.get(runs, i - 1)["end"], F.lit(-1)),
    )
    last_runs = F.filter(
        runs,
        lambda run, i: F.coalesce(
            F.get(runs, i + 1)["start"] > run["end"], F.lit(True)
        ),
    )
    return F.zip_with(
        first_runs, last_runs, lambda first, last: first.withField("end", last["end"])
    )


def _extract_segment_bytes(rows: pa.StructArray) -> pa.ListArray:
    (data, offsets), spans = get_string_buffers(rows.field(0)), rows.field(1)
    span_counts = spans.value_lengths().to_numpy()
    starts, ends = (
        offsets[lengths_to_parent_indices(span_counts)]
        + spans.flatten().field(bound).to_numpy()
        for bound in ("start", "end")
    )
    data = data.tobytes()
    return to_list_array(
        pa.array(
            [data[a:b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()
        ),
        lengths_to_offsets(span_counts),
    )


def _bytes_outside_spans(whole_characters: bool) -> Column:
    """Return the bytes outside a row's spans. Rows without spans yield null, and their text never leaves the JVM."""
    udf_input = F.struct(
        F.when(F.col("spans").isNotNull(), _text_bytes()).alias("content"), "spans"
    )
    return map_in_batches(
        partial(_remove_spans_batch, whole_characters=whole_characters),
        udf_input,
        "binary",
        _BATCH_BYTES,
    )


def _remove_spans_batch(rows: pa.StructArray, whole_characters: bool) -> pa.BinaryArray:
    def remove_spans(content: bytes, spans: list[dict[str, int]]) -> bytes:
        boundaries = [
            0,
            *(span[bound] for span in spans for bound in ("start", "end")),
            len(content),
        ]
        gaps = [
            content[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        ]
        return b"".join(
            gap.decode(errors="ignore").encode() if whole_characters else gap
            for gap in gaps
        )

    return pa.array(
        [row["spans"] and remove_spans(**row) for row in rows.to_pylist()], pa.binary()
    )
