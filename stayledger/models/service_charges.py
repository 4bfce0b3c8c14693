"""Predict a stay's service charges from its room type and length.

Spending is heavy-tailed and some costs are entered ten times too high, so the model is a lookup table of medians.
The median minimises absolute error and is robust to such outliers. When a room type has too few stays of a given
length, the prediction falls back to the type's median per day, then to the hotel-wide median per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.functions.stays import billed_days, is_open
from stayledger.operators.billing import with_room_rate, service_totals, with_charges
from stayledger.operators.skew import INVENTORY_BROADCAST_BYTES, lookup_join
from stayledger.tables import Tables

_MIN_STAYS = 25
_MEDIAN_ACCURACY = 1_000


def _billed_days_min_one() -> Column:
    return F.greatest(billed_days(), F.lit(1))


def get_closed_stays(tables: Tables) -> DataFrame:
    """Return checked-out bookings with their room rate and ``service_charges``."""
    closed_df = tables.bookings.where(~is_open())
    return with_charges(
        with_room_rate(tables, closed_df), service_totals(tables.services)
    )


def train(stays_df: DataFrame) -> DataFrame:
    """Roll up spend by room type and length, by room type (``days`` null) and overall (``room_type`` also null)."""
    charges = F.col("service_charges").cast("double")
    return (
        stays_df.select(
            "room_type",
            _billed_days_min_one().alias("days"),
            charges.alias("spent"),
            (charges / _billed_days_min_one()).alias("per_day"),
        )
        .rollup("room_type", "days")
        .agg(
            F.count("*").alias("stays"),
            F.avg("spent").alias("mean"),
            F.percentile_approx("per_day", 0.5, _MEDIAN_ACCURACY).alias(
                "median_per_day"
            ),
        )
        .where(F.col("room_type").isNull() | (F.col("stays") >= _MIN_STAYS))
    )


def score(model: DataFrame, stays_df: DataFrame) -> DataFrame:
    """Add ``predicted`` and ``baseline`` (the training mean) to priced bookings. Both are 0 for an empty model."""
    overall_stats = (
        model.where(F.col("room_type").isNull())
        .select("mean", "median_per_day")
        .first()
    )
    baseline, overall_per_day = overall_stats or (0.0, 0.0)
    medians_by_length = F.collect_list(
        F.when(F.col("days").isNotNull(), F.struct("days", "median_per_day"))
    )
    per_type_df = model.groupBy("room_type").agg(
        F.map_from_entries(medians_by_length).alias("by_length"),
        F.max(F.when(F.col("days").isNull(), F.col("median_per_day"))).alias(
            "type_per_day"
        ),
    )
    per_day = F.coalesce(
        F.try_element_at("by_length", _billed_days_min_one()),
        "type_per_day",
        F.lit(overall_per_day),
    )
    joined_df = lookup_join(
        stays_df,
        per_type_df,
        "room_type",
        "left",
        spread_by="booking_id",
        small_bytes=INVENTORY_BROADCAST_BYTES,
    )
    return joined_df.select(
        *stays_df.columns,
        F.lit(baseline).alias("baseline"),
        (per_day * _billed_days_min_one()).alias("predicted"),
    )
