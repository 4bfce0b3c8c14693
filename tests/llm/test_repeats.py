import hashlib
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stayledger.llm.anchors import _compute_anchor_segments
from stayledger.llm.burrows_wheeler import (
    _sort_by_key,
    compute_lcp_array,
    find_repeated_runs,
    build_suffix_array,
)
from stayledger.llm.queries import repeated_passages
from stayledger.llm.ragged import get_string_buffers
from stayledger.llm.repeats import find_repeated_spans, remove_repeated_spans
from tests.llm.support import row_counts, documents, edge_case_rows, prose, read_rows

TEXTS = st.lists(
    st.text("ab\x00é", max_size=40).map(str.encode), min_size=1, max_size=6
)


def brute_force_repeats(rows, length):
    """Yield each row's ID, byte length, repeated spans and remaining bytes by counting every window."""
    contents = [(text or "").encode() for _, text in rows]
    counts = Counter(
        data[pos : pos + length]
        for data in contents
        for pos in range(len(data) - length + 1)
    )
    for (doc_id, _), data in zip(rows, contents):
        mask = bytearray(len(data))
        for pos in range(len(data) - length + 1):
            if counts[data[pos : pos + length]] > 1:
                mask[pos : pos + length] = b"x" * length
        spans = tuple(match.span() for match in re.finditer(b"x+", mask))
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_repeated in zip(data, mask) if not is_repeated
        )


def collect_repeats(df):
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in df.collect()
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 3), max_size=90), st.integers(1, 12))
def test_suffix_array_and_capped_lcp_array_match_brute_force(text, limit):
    symbols = np.array([*text, 0], np.uint16)
    suffixes = sorted(symbols[pos:].tolist() for pos in range(len(symbols)))
    suffix_array = build_suffix_array(symbols)
    assert [symbols[pos:].tolist() for pos in suffix_array] == suffixes
    expected = [
        min(limit, len(os.path.commonprefix(pair)))
        for pair in zip([[], *suffixes], suffixes)
    ]
    assert compute_lcp_array(symbols[suffix_array - 1], limit).tolist() == expected


@pytest.mark.parametrize("unit", [1, 2**59, 2**61])
def test_sorts_key_value_pairs_with_and_without_bit_packing(unit):
    keys, values = _sort_by_key(np.array([3, 1, 2]) * unit, np.array([0, 3, 1]), 2)
    assert ((keys // unit).tolist(), values.tolist()) == ([1, 2, 3], [3, 1, 0])


@settings(deadline=None)
@given(TEXTS, st.integers(1, 9), st.integers(0, 6))
def test_runs_cover_exactly_the_repeated_windows(texts, length, duplicate_index):
    copies = np.array([1 + (index == duplicate_index) for index in range(len(texts))])
    windows = {
        (n, pos): text[pos : pos + length]
        for n, text in enumerate(texts)
        for pos in range(len(text) - length + 1)
    }
    counts = Counter(
        window for (n, _), window in windows.items() for _ in range(copies[n])
    )
    runs = zip(
        *find_repeated_runs(*get_string_buffers(pa.array(texts)), copies, length)
    )
    assert [
        (n, pos) for n, start, end in runs for pos in range(start, end - length + 1)
    ] == [location for location, window in windows.items() if counts[window] > 1]


@settings(deadline=None)
@given(TEXTS, st.integers(1, 12), st.integers(0, 8), st.sampled_from([0, 32_750]))
def test_each_window_is_in_one_segment_and_equal_windows_share_an_anchor(
    texts, anchor_length, extra_length, padding
):
    window_length = anchor_length + extra_length
    anchors = {}
    segment_lists = _compute_anchor_segments(
        pa.array([b"z" * padding, *texts]), window_length, anchor_length
    )[1:].to_pylist()
    for text, segments in zip(texts, segment_lists):
        start_ranges = [
            range(segment["start"], segment["end"] - window_length + 1)
            for segment in segments
        ]
        assert [pos for starts in start_ranges for pos in starts] == list(
            range(len(text) - window_length + 1)
        )
        for segment, starts in zip(segments, start_ranges):
            distinct_windows = {text[pos : pos + window_length] for pos in starts}
            assert segment["recurs"] or len(distinct_windows) == len(starts)
            assert {
                anchors.setdefault(window, segment["anchor"])
                for window in distinct_windows
            } == {segment["anchor"]}


def test_spans_match_brute_force_on_synthetic_repeats_and_edge_cases(
    spark, no_broadcast
):
    passage = prose(90, seed=1)
    rows = [
        (1, f"{prose(30, seed=2)}<{passage[:200]}>{prose(30, seed=3)}"),
        (2, f"[{passage[:200]}]"),
        (3, f"<{passage[300:499]}>"),
        (4, f"[{passage[300:499]}]"),
        (5, "x" * 200),
        (6, "y" * 201),
        (7, "ab" * 5000),
        (8, f"{prose(40, seed=4)} | {prose(40, seed=4)}"),
        (9, prose(60, seed=5)[:150]),
        (10, prose(60, seed=5)[150:300]),
        (11, prose(60, seed=5)),
        *edge_case_rows(),
    ]
    result = collect_repeats(find_repeated_spans(documents(spark, rows, clashing=True)))
    assert result == Counter(brute_force_repeats(rows, 200))
    spans_by_id = {doc_id: spans for doc_id, _, spans, _ in result}
    assert [spans_by_id[doc_id] for doc_id in (2, 4, 5, 6, 11)] == [
        ((1, 201),),
        (),
        (),
        ((0, 201),),
        (),
    ]


def test_splitting_skewed_anchors_does_not_change_result(spark):
    shared_line = "a line that every text shares"
    rows = [
        (n, f"{prose(3, seed=n % 70)} {shared_line} {prose(3, seed=n % 110)}")
        for n in range(150)
    ]
    assert collect_repeats(
        find_repeated_spans(documents(spark, rows), 40, anchor_bytes=100)
    ) == Counter(brute_force_repeats(rows, 40))


def test_removal_preserves_other_columns_and_utf8_boundaries(spark):
    passage = prose(50, seed=6)
    # The two characters after the passage share their first UTF-8 byte, and the two before it share their last.
    rows = [
        (1, f"one é{passage}é end"),
        (2, f"two ĩ{passage}è"),
        (3, passage),
        (4, None),
        (5, ""),
        (None, "clean"),
    ]
    docs_df = documents(spark, rows, clashing=True)
    result_df = remove_repeated_spans(docs_df)
    assert result_df.dtypes == docs_df.dtypes
    expected = [
        (1, "one  end", 8),
        (2, "two ", 4),
        (4, None, 0),
        (5, "", 0),
        (None, "clean", 5),
    ]
    assert row_counts(result_df, "doc_id", "text", "n_chars", "rest") == Counter(
        (*row, "extra") for row in expected
    )


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    assert row_counts(repeated_passages(spark, sample_dir)) == Counter(
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, spans, remaining in brute_force_repeats(
            read_rows(sample_dir, "doc_id", "text"), 200
        )
    )


def test_rejects_min_length_below_one(spark):
    with pytest.raises(ValueError, match="min_length"):
        find_repeated_spans(documents(spark, []), 0)
