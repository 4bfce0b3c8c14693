"""Jobs that list rooms, refresh the ``is_occupied`` flag, and report occupancy over time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.ledger import Ledger
from stayledger.operators import occupancy, rooms
from stayledger.sources.snapshots import open_tables
from stayledger.tables import Change


def vacant_rooms(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the rooms flagged as vacant, sorted by daily rate descending."""
    return rooms.list_rooms(open_tables(spark, input_dir), occupied=False).orderBy(
        "list_position"
    )


def occupied_rooms(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the rooms flagged as occupied, sorted by daily rate descending."""
    return rooms.list_rooms(open_tables(spark, input_dir), occupied=True).orderBy(
        "list_position"
    )


def room_status(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each room's ``is_occupied`` flag from its open bookings, and report which flags were stale."""
    ledger = Ledger(spark, output_dir, input_dir)
    tables_before = ledger.tables
    ledger.commit(Change([rooms.refresh_occupied_flags(tables_before)]))
    return rooms.room_status(tables_before)


def room_status_as_written(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the rooms with ``is_occupied`` inverted: true where there is no open booking.

    This is for consumers of a database whose trigger wrote the flag inverted. The result is written to
    ``rooms_as_written``; the ``rooms`` table used by the front desk is unchanged.
    """
    ledger = Ledger(spark, output_dir, input_dir)
    inverted_df = rooms.refresh_occupied_flags(ledger.tables).rows.withColumn(
        "is_occupied", ~F.col("is_occupied")
    )
    return ledger.publish(rooms_as_written=inverted_df).rooms_as_written


def double_bookings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the bookings that overlap others in the same room, with an overlap count for each."""
    return occupancy.double_bookings(open_tables(spark, input_dir).bookings)


def nightly_occupancy(
    spark: SparkSession,
    input_dir: str,
    *,
    first_night: date = date(2021, 1, 1),
    last_night: date = date(2024, 12, 31),
) -> DataFrame:
    """Count stays and occupied rooms by room type for each night in a date range."""
    return occupancy.nightly_occupancy(
        open_tables(spark, input_dir), first_night, last_night
    )


def room_utilisation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each room's occupied time, counting overlapping stays once, and its longest idle gap."""
    return occupancy.room_utilisation(open_tables(spark, input_dir))


def stay_lengths(spark: SparkSession, input_dir: str) -> DataFrame:
    """Tabulate billed days per room type, and how often they exceed the nights stayed."""
    return occupancy.stay_lengths(open_tables(spark, input_dir))
