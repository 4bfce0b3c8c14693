"""Check that salted joins and sliced windows match the plain versions and spread hot keys across tasks."""

from unittest.mock import patch

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stayledger.operators.running import (
    SLICE_COLUMN,
    RangeSlices,
    last_non_null,
    with_row_number,
    with_monotonic_id,
    running_max,
    running_sum,
)
from stayledger.operators.skew import can_broadcast, lookup_join, share_sample
from stayledger.sources.snapshots import open_tables
from tests.support.folders import assert_same_rows, collect_as_dict
from tests.support.settings import settings

NUM_ROWS = 20_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with key 7 in about 50% of rows, null keys in about 20%, and unevenly spaced positions."""
    bucket = F.pmod(F.xxhash64("id"), 10)
    return spark.range(NUM_ROWS).select(
        F.when(F.col("id") == 5, 2**62)
        .otherwise(F.col("id") * F.col("id") - 1000)
        .alias("position"),
        F.when(bucket < 5, 7).when(bucket < 8, F.col("id") % 900).alias("key"),
        F.when(
            (F.col("id") % 7 == 0) & ~F.col("id").between(4000, 12_000), F.hash("id")
        ).alias("value"),
    )


def largest_group_fraction(df, *group_cols):
    return (
        df.groupBy(*group_cols).count().agg(F.max("count") / F.sum("count")).first()[0]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, no_broadcast, skewed, how):
    lookup_df = spark.range(1, 900, 2).select(
        F.col("id").alias("key"), (-F.col("id")).alias("detail")
    )
    assert_same_rows(
        lookup_join(skewed, lookup_df, "key", how, spread_by="position"),
        skewed.join(lookup_df, "key", how),
    )


def test_salted_lookup_spreads_hot_and_null_keys(spark, no_broadcast, skewed):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined = lookup_join(
            skewed, spark.range(900).toDF("key"), "key", "left", spread_by="position"
        )
        assert largest_group_fraction(joined, F.spark_partition_id()) < 0.2


def test_can_broadcast_respects_session_threshold(spark, data_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        assert can_broadcast(open_tables(spark, data_dir / "sf0.001").guests)
        assert not can_broadcast(open_tables(spark, data_dir / "sf0.1").guests)


@pytest.mark.parametrize("before", [False, True])
def test_running_aggregates_match_plain_window(no_broadcast, skewed, before):
    df = skewed.dropna(subset="key")
    value = F.col("value")
    window = (
        Window.partitionBy("key")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, -before)
    )
    aggregates = {
        "total": F.sum(value),
        "peak": F.max(value),
        "latest": F.last(value, ignorenulls=True),
    }
    sliced = RangeSlices(df, "key", ["position"]).running(
        df,
        before=before,
        total=running_sum(value),
        peak=running_max(value),
        latest=last_non_null(value),
    )
    assert_same_rows(
        sliced,
        df.withColumns({name: agg.over(window) for name, agg in aggregates.items()}),
    )


@pytest.mark.parametrize(
    "key, position",
    [
        ("key", "position"),
        ("'é \"' || key", "CAST(position % 99999989 / 100 AS DECIMAL(10, 2))"),
        (
            "key",
            "TIMESTAMP_NTZ '2024-03-10 02:00:00' + position % 999999937 * INTERVAL '0.000001' SECOND",
        ),
    ],
)
def test_range_slices_are_balanced(no_broadcast, skewed, key, position):
    df = skewed.dropna(subset="key").selectExpr(
        f"{key} AS key", f"{position} AS position"
    )
    assert (
        largest_group_fraction(
            RangeSlices(df, "key", ["position"]).assign(df), "key", SLICE_COLUMN
        )
        < 0.12
    )


@pytest.mark.parametrize("threshold, large", [("10m", False), ("10k", True)])
def test_input_is_sampled_and_sliced_only_above_broadcast_threshold(
    spark, skewed, threshold, large
):
    with (
        settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}),
        patch(
            "stayledger.operators.running.share_sample", wraps=share_sample
        ) as sample_spy,
    ):
        assert (
            RangeSlices(skewed, None, ["position"]).any_cut
            == sample_spy.called
            == large
        )


@pytest.mark.parametrize("partitions", [1, 13])
def test_row_numbers_are_consecutive_regardless_of_partitioning(
    no_broadcast, skewed, partitions
):
    has_value = F.col("value").isNotNull()
    numbered = with_row_number(
        skewed.repartition(partitions),
        "number",
        ["position"],
        after=2**40,
        only=has_value,
    )
    positions = sorted(collect_as_dict(skewed.where(has_value), "position", "value"))
    expected = {position: 2**40 + rank for rank, position in enumerate(positions, 1)}
    assert (
        collect_as_dict(numbered.dropna(subset="number"), "position", "number")
        == expected
    )
    assert numbered.count() == NUM_ROWS


@pytest.mark.parametrize("regrouped", ["false", "true"])
def test_monotonic_ids_increase_across_partitions_and_are_shared_by_duplicates(
    spark, skewed, regrouped
):
    conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.requireAllClusterKeysForDistribution": regrouped,
    }
    with settings(spark, conf):
        ids = collect_as_dict(
            with_monotonic_id(skewed.union(skewed), "place", ["key", "position"]),
            "position",
            "place",
        )
    assert len(set(ids.values())) == NUM_ROWS
    assert sorted(ids, key=ids.get) == list(
        collect_as_dict(skewed.orderBy("key", "position"), "position", "key")
    )
