from collections import Counter
from math import inf, nan
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stayledger.llm.top_k import (
    _ColumnarVectors,
    _search_tile,
    _survivors,
    quantise,
    top_k_inner_product,
)
from tests.llm.support import row_counts

# Component bounds that produce many ties, and scores within float32 precision, near its limit, within float64 and beyond.
MAX_MAGNITUDES = st.sampled_from([1, 40, 800, 2**15, 2**29])


def brute_force_top_k(queries, candidates, k, skip_own_id=True):
    results = Counter()
    for query_id, query in queries:
        eligible = [
            (n, vector) for n, vector in candidates if n != query_id or not skip_own_id
        ]
        top_k = sorted(
            (-sum(a * b for a, b in zip(query, vector)), n) for n, vector in eligible
        )[:k]
        results.update(
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(top_k, 1)
        )
    return results


def table(rows):
    return pa.table(
        [[n for n, _ in rows], pa.array([v for _, v in rows], pa.list_(pa.int64()))],
        ["vec_id", "vector"],
    )


@settings(deadline=None, max_examples=150)
@given(
    st.integers(0, 99),
    st.integers(1, 400),
    st.integers(0, 20),
    MAX_MAGNITUDES,
    st.integers(1, 90),
)
def test_tile_search_is_exact_with_ties_and_scores_beyond_float_precision(
    seed, count, dimensions, max_magnitude, k
):
    rows = list(
        enumerate(
            np.random.default_rng(seed)
            .integers(-max_magnitude, max_magnitude + 1, (count, dimensions))
            .tolist()
        )
    )
    result = _search_tile(table(rows[::37]), table(rows[::-1]), k, True)
    expected = {
        (query_id, n, score)
        for query_id, _, n, score in brute_force_top_k(rows[::37], rows, k)
    }
    assert Counter(zip(*result.to_pydict().values())) == Counter(expected)


def test_prunes_candidates_before_reading_remaining_dimensions():
    column_vectors = np.random.default_rng(0).normal(size=(16, 1000))
    column_vectors[:2, 7] = 50
    stripe = _ColumnarVectors(column_vectors.copy())
    for block in stripe.blocks[1:]:
        block[:, 8:] = 1e9 * np.sign(block[:, 7:8])
    _, candidates, scores = _survivors(
        _ColumnarVectors(column_vectors[:, 7:8]), stripe, np.array([1000.0])
    )
    assert (candidates.tolist(), scores.tolist()) == (
        [7],
        [pytest.approx(np.square(column_vectors[:, 7]).sum())],
    )


def test_skips_low_norm_candidates_regardless_of_id():
    rows = [(n, [n, 2 * n]) for n in range(1, 5000)]
    with patch("stayledger.llm.top_k._survivors", wraps=_survivors) as stripe_scan_spy:
        result = _search_tile(table(rows[:1]), table(rows), 3, True)
    assert (result["vec_id"].to_pylist(), stripe_scan_spy.call_count) == (
        [4999, 4998, 4997],
        1,
    )


def test_breaks_ties_by_id_even_for_lowest_norm_candidate():
    rows = [(n, [3, n]) for n in range(129)]
    result = _search_tile(table([(-1, [5, 0])]), table(rows), 1, True)
    assert result.to_pylist() == [{"query_id": -1, "vec_id": 0, "score": 15}]


def test_raises_when_scores_could_overflow():
    rows = [(1, [2**40]), (2, [2**40])]
    with pytest.raises(OverflowError):
        _search_tile(table(rows), table(rows), 1, True)


@pytest.mark.parametrize("k, skip_own_id", [(5, True), (400, False)])
def test_multi_tile_search_matches_brute_force_with_skew_and_edge_cases(
    spark, k, skip_own_id
):
    rows = list(enumerate(np.random.default_rng(1).integers(-9, 10, (200, 6)).tolist()))
    rows += [
        *((n, [9] * 6) for n in range(-100, 0)),
        (300, []),
        (320, [5]),
        (2**63 - 1, [0] * 6),
    ]
    ignored_rows = [
        (None, [9] * 6),
        (340, None),
        (360, [9, None]),
        (320, [-5]),
        rows[0],
    ]
    vectors_df = spark.createDataFrame(
        rows + ignored_rows, "vec_id long, vector array<int>"
    ).withColumn("rank", F.lit(0))
    result_df = top_k_inner_product(
        vectors_df.where("vec_id % 20 = 0"),
        vectors_df,
        k,
        skip_own_id=skip_own_id,
        block_values=90,
    )
    assert row_counts(result_df) == brute_force_top_k(
        [row for row in rows if row[0] % 20 == 0], rows, k, skip_own_id
    )


def test_quantise_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.5, -0.001, 0.0], [], None, [1.0, None], [nan], [inf], [-inf, 1.0]]
    df = spark.createDataFrame([(vector,) for vector in vectors], "v array<float>")
    assert [vector for vector, in df.select(quantise(F.col("v"), 64)).collect()] == [
        [32, -1, 0],
        [],
        *[None] * 5,
    ]
