"""Approximate aggregates from fixed-size, mergeable sketches, for metrics that need a wide shuffle to be exact."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.functions.times import month_start, reporting_periods
from stayledger.operators.billing import get_revenue_bills, with_room_rate
from stayledger.operators.services import with_service_name
from stayledger.tables import Tables

# 2^14 HyperLogLog registers give a standard error of 0.8% in 8 KB.
_GUEST_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The error in a frequent name's count is at most 3.5 / _MAX_TRACKED_NAMES of the total row count.
_MAX_TRACKED_NAMES = 10_000
# Pre-aggregate into this many groups so that no single task merges the sketches of all input splits.
_MERGE_GROUPS = 64


def build_monthly_guest_sketches(tables: Tables) -> DataFrame:
    """Return the booking count and a HyperLogLog sketch of guest IDs per room type and check-in month."""
    return (
        with_room_rate(tables, tables.bookings.where(F.col("guest_id").isNotNull()))
        .groupBy("room_type", month_start(F.col("check_in")).alias("month"))
        .agg(
            F.count("*").alias("bookings"),
            F.hll_sketch_agg("guest_id", _GUEST_SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_distinct_guests(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate distinct guests per room type by month, year and overall, using only the monthly sketches."""
    return (
        monthly_sketches.withColumn(
            "period", F.explode(reporting_periods(F.col("month")))
        )
        .groupBy("room_type", "period")
        .agg(
            F.sum("bookings").alias("bookings"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("guests"),
        )
    )


def estimate_bill_quantiles(tables: Tables) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of revenue bill totals per room type."""
    quantiles = F.percentile_approx(
        "total_charges", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        get_revenue_bills(tables)
        .groupBy("room_type")
        .agg(
            F.count("*").alias("bills"),
            *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )


def find_frequent_services(services: DataFrame, min_share: float) -> DataFrame:
    """Find service names that appear in at least ``min_share`` of all rows, with estimated counts, in one scan.

    The threshold is lowered by the sketch's maximum error, so there are no false negatives.
    """
    if not 0.001 <= min_share <= 1:
        raise ValueError("min_share must be between 0.001 and 1")
    threshold = min_share - 3.5 / _MAX_TRACKED_NAMES

    def top_k_sketch(operation: str, column: str) -> Column:
        return F.call_function(
            f"approx_top_k_{operation}", F.col(column), F.lit(_MAX_TRACKED_NAMES)
        ).alias("sketch")

    # The final merge groups by a constant so that empty input yields no rows; Spark can't merge zero sketches.
    merged = (
        with_service_name(services)
        .groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(top_k_sketch("accumulate", "service_name"), F.count("*").alias("services"))
        .groupBy(F.lit(True))
        .agg(top_k_sketch("combine", "sketch"), F.sum("services").alias("all_services"))
    )
    top_k = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(math.ceil(2 / threshold))
    )
    estimated_counts = merged.select(
        F.inline(top_k).alias("service_name", "services"), "all_services"
    )
    return estimated_counts.where(
        F.col("services") >= threshold * F.col("all_services")
    )
