"""Room occupancy and utilisation metrics.

To avoid self-joins and range joins against a calendar, stays are converted into start and end events, and the
metrics are computed as running aggregates over those events (a sweep line).
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayledger.functions.stays import billed_days, is_open
from stayledger.functions.times import (
    MICROSECOND,
    units_since_epoch,
    truncate_to_seconds,
)
from stayledger.operators.billing import with_room_rate
from stayledger.operators.rooms import get_rooms_with_type
from stayledger.operators.running import RangeSlices, running_max, running_sum
from stayledger.schema import DATE
from stayledger.tables import Tables

_MAX_LONG = 2**63 - 1


def double_bookings(bookings: DataFrame) -> DataFrame:
    """Return bookings that overlap others in the same room, flagging those whose room was already occupied.

    A stay overlaps every other stay that starts before it ends, except those that end at or before its start.
    """
    stays = bookings.where(
        F.col("room_num").isNotNull()
        & (is_open() | (F.col("check_out") > F.col("check_in")))
    )
    arrival = F.struct(
        units_since_epoch(F.col("check_in")).alias("at"), F.lit(True).alias("arrives")
    )
    departure_time = F.coalesce(units_since_epoch(F.col("check_out")), F.lit(_MAX_LONG))
    departure = F.struct(departure_time.alias("at"), F.lit(False).alias("arrives"))
    events = stays.select(
        "room_num", "booking_id", F.inline(F.array(arrival, departure))
    )

    # Departures sort before arrivals at the same timestamp, so back-to-back stays don't count as overlapping.
    is_arrival = F.col("arrives")
    running_counts = RangeSlices(
        events, "room_num", ["at", "arrives", "booking_id"]
    ).running(
        events,
        begun=running_sum(is_arrival.cast("int")),
        ended=running_sum((~is_arrival).cast("int")),
    )
    return (
        running_counts.groupBy("booking_id", "room_num")
        .agg(
            (
                F.sum(F.when(is_arrival, -F.col("ended")).otherwise(F.col("begun"))) - 1
            ).alias("clashes"),
            F.bool_or(is_arrival & (F.col("begun") - F.col("ended") > 1)).alias(
                "room_was_taken"
            ),
        )
        .where(F.col("clashes") > 0)
    )


def room_utilisation(tables: Tables) -> DataFrame:
    """Merge each room's completed stays into continuous intervals and return their count, duration and longest gap."""

    def to_epoch_seconds(column: str) -> Column:
        return units_since_epoch(
            truncate_to_seconds(F.col(column)), timedelta(seconds=1)
        )

    stays = tables.bookings.select(
        "room_num",
        "booking_id",
        to_epoch_seconds("check_in").alias("start"),
        to_epoch_seconds("check_out").alias("end"),
    ).where(F.col("room_num").isNotNull() & (F.col("end") > F.col("start")))
    with_previous_end = RangeSlices(stays, "room_num", ["start", "booking_id"]).running(
        stays, before=True, used_until=running_max(F.col("end"))
    )
    gap = F.col("start") - F.col("used_until")
    usage = with_previous_end.groupBy("room_num").agg(
        F.count("*").alias("stays"),
        F.count_if(gap.isNull() | (gap > 0)).alias("spells"),
        F.sum(
            F.greatest(F.col("end") - F.greatest("start", "used_until"), F.lit(0))
        ).alias("used_seconds"),
        F.max(F.when(gap > 0, gap)).alias("longest_idle_seconds"),
    )
    all_rooms = tables.rooms.select("room_num").join(usage, "room_num", "left")
    return all_rooms.fillna(0, ["stays", "spells", "used_seconds"])


def nightly_occupancy(tables: Tables, first_night: date, last_night: date) -> DataFrame:
    """Count active stays and occupied rooms per room type and night, as of midnight at the end of each date.

    Deltas are aggregated per night before windowing, so each window partition has at most one row per night.
    """
    if last_night < first_night:
        raise ValueError("the period ends before it begins")
    room_deltas = _compute_nightly_deltas(tables, first_night, last_night)
    active_stays = F.sum("stay_change").over(
        Window.partitionBy("room_num").orderBy("night")
    )
    room_change = (active_stays > 0).cast("long") - (
        active_stays - F.col("stay_change") > 0
    ).cast("long")
    room_type_deltas = (
        room_deltas.withColumn("room_change", room_change)
        .groupBy("room_type", "night")
        .agg(
            F.sum("stay_change").alias("stay_change"),
            F.sum("room_change").alias("room_change"),
        )
    )
    room_counts = (
        get_rooms_with_type(tables)
        .groupBy("room_type")
        .agg(F.count("*").alias("rooms"))
    )
    nights = F.sequence(F.lit(first_night), F.lit(last_night), F.lit(timedelta(days=1)))
    calendar = tables.room_types.join(room_counts, "room_type", "left").withColumn(
        "night", F.explode(nights)
    )
    cumulative_window = Window.partitionBy("room_type").orderBy("night")
    return (
        calendar.join(room_type_deltas, ["room_type", "night"], "left")
        .fillna(0, ["rooms", "stay_change", "room_change"])
        .select(
            "room_type",
            "night",
            "rooms",
            F.sum("stay_change").over(cumulative_window).alias("stays"),
            F.sum("room_change").over(cumulative_window).alias("occupied_rooms"),
        )
        .withColumn("occupancy", F.try_divide("occupied_rooms", "rooms"))
    )


def _compute_nightly_deltas(
    tables: Tables, first_night: date, last_night: date
) -> DataFrame:
    """Return the net change in active stays from the previous night, per room and night."""

    def to_night_date(column: str) -> Column:
        # A timestamp at exactly midnight belongs to the previous date.
        return (F.col(column) - F.lit(MICROSECOND)).cast(DATE)

    intervals = with_room_rate(tables, tables.bookings).select(
        "room_type",
        "room_num",
        F.greatest(to_night_date("check_in"), F.lit(first_night)).alias("first"),
        F.least(
            to_night_date("check_out"), F.lit(last_night + timedelta(days=1))
        ).alias("after_last"),
    )
    deltas = F.stack(F.lit(2), "first", F.lit(1), "after_last", F.lit(-1)).alias(
        "night", "change"
    )
    return (
        intervals.where(F.col("first") < F.col("after_last"))
        .select("room_type", "room_num", deltas)
        .groupBy("room_type", "room_num", "night")
        .agg(F.sum("change").alias("stay_change"))
    )


def stay_lengths(tables: Tables) -> DataFrame:
    """Count completed stays by room type and billed days, including how many were billed more days than nights."""
    check_in = F.col("check_in")
    check_out = F.col("check_out")
    days = billed_days()
    nights = F.datediff(check_out.cast(DATE), check_in.cast(DATE))
    histogram = (
        with_room_rate(tables, tables.bookings.where(check_out.isNotNull()))
        .groupBy("room_type", days.alias("billed_days"))
        .agg(
            F.count("*").alias("bookings"),
            F.count_if(days > nights).alias("above_nights"),
        )
    )
    room_type_window = Window.partitionBy("room_type")
    cumulative_share = F.sum("bookings").over(
        room_type_window.orderBy("billed_days")
    ) / F.sum("bookings").over(room_type_window)
    return histogram.withColumn("cumulative_share", cumulative_share)
