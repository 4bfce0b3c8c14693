"""Room and room type joins, occupied and vacant room listings, and updates to the occupied flag."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayledger.functions.names import name_key
from stayledger.functions.stays import is_open
from stayledger.operators.skew import INVENTORY_BROADCAST_BYTES, lookup_join
from stayledger.schema import ROOMS
from stayledger.tables import Edit, Tables


def get_room_types_with_key(tables: Tables) -> DataFrame:
    """Return the room types with ``type_key``, the normalized type name used as a join key."""
    return tables.room_types.withColumn("type_key", name_key("room_type"))


def get_rooms_with_type(tables: Tables, how: str = "inner") -> DataFrame:
    """Join rooms to their type's name, rate and capacity, using the spelling from room_types."""
    rooms = tables.rooms.withColumn("type_key", name_key("room_type")).drop("room_type")
    return lookup_join(
        rooms,
        get_room_types_with_key(tables),
        "type_key",
        how,
        spread_by="room_num",
        small_bytes=INVENTORY_BROADCAST_BYTES,
    )


def join_rooms(
    df: DataFrame, rooms: DataFrame, how: str = "inner", spread_by: str = "booking_id"
) -> DataFrame:
    """Join ``df`` on ``room_num`` to a lookup table with one row per room."""
    return lookup_join(
        df,
        rooms,
        "room_num",
        how,
        spread_by=spread_by,
        small_bytes=INVENTORY_BROADCAST_BYTES,
    )


def list_rooms(tables: Tables, *, occupied: bool) -> DataFrame:
    """List rooms of a known type whose stored flag equals ``occupied``, numbered by descending daily cost."""
    rooms = get_rooms_with_type(tables).where(F.col("is_occupied") == occupied)
    # Only the per-type counts need a global sort. Rooms are then numbered within each type, from its offset.
    type_counts = rooms.groupBy("is_occupied", "daily_cost", "type_key").count()
    cumulative_window = Window.partitionBy("is_occupied").orderBy(
        F.desc("daily_cost"), "type_key"
    )
    offsets = type_counts.select(
        "type_key",
        (F.sum("count").over(cumulative_window) - F.col("count")).alias("offset"),
    )
    position = F.col("offset") + F.row_number().over(
        Window.partitionBy("type_key").orderBy("room_num")
    )
    with_offsets = rooms.join(offsets, "type_key")
    return with_offsets.select(
        "room_num", "room_type", "daily_cost", position.alias("list_position")
    )


def count_open_bookings_per_room(rooms: DataFrame, bookings: DataFrame) -> DataFrame:
    """Add ``open_bookings``, the number of each room's bookings that have no check-out."""
    open_counts = bookings.where(is_open()).groupBy("room_num").count()
    with_counts = rooms.join(open_counts, "room_num", "left")
    return with_counts.select(
        *rooms.columns, F.coalesce("count", F.lit(0)).alias("open_bookings")
    )


def room_status(tables: Tables) -> DataFrame:
    """Derive each room's occupied flag from its open bookings and compare it with the stored flag.

    ``as_written`` negates the derived flag, for comparison with systems whose trigger stores it inverted.
    """
    is_occupied = F.col("open_bookings") > 0
    return count_open_bookings_per_room(tables.rooms, tables.bookings).select(
        "room_num",
        "open_bookings",
        is_occupied.alias("is_occupied"),
        F.col("is_occupied").alias("was_occupied"),
        (~is_occupied.eqNullSafe(F.col("is_occupied"))).alias("changed"),
        (~is_occupied).alias("as_written"),
    )


def refresh_occupied_flags(tables: Tables) -> Edit:
    """Return an edit that marks rooms with an open booking as occupied and all others as vacant."""
    with_counts = count_open_bookings_per_room(tables.rooms, tables.bookings)
    updated_rooms = with_counts.withColumn("is_occupied", F.col("open_bookings") > 0)
    return Edit("rooms", "replace", updated_rooms.select(*ROOMS.columns))


def set_occupied_flags(
    tables: Tables, target_rooms: DataFrame, *, occupied: bool
) -> Edit:
    """Return an edit that sets the occupied flag for ``target_rooms`` and leaves other rooms unchanged."""
    new_flags = target_rooms.select(
        "room_num", F.lit(occupied).alias("new_flag")
    ).distinct()
    updated_rooms = tables.rooms.join(new_flags, "room_num", "left")
    updated_rooms = updated_rooms.withColumn(
        "is_occupied", F.coalesce("new_flag", "is_occupied")
    )
    return Edit("rooms", "replace", updated_rooms.select(*ROOMS.columns))
