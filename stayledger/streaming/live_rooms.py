"""Streaming job that maintains room occupancy from the bookings change data capture (CDC) feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.functions.stays import is_open
from stayledger.operators.captures import get_latest_changes
from stayledger.operators.rooms import count_open_bookings_per_room
from stayledger.operators.skew import prefilter_by_keys
from stayledger.streaming.base import StreamJob
from stayledger.tables import Change, Edit


class RoomStatusStream(StreamJob):
    """Incrementally maintain ``room_status`` from CDC events that may arrive out of order.

    The state store holds the latest event for each changed booking. A batch decrements the open booking count of
    the room a booking previously held and increments that of the room it holds now, avoiding a full recomputation.
    """

    name = "room_status"
    feed = "booking_changes"
    output_mode = "update"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        holds_room = ~F.col("deleted") & is_open()
        return get_latest_changes(stream_df).select(
            "booking_id", F.when(holds_room, F.col("room_num")).alias("room_num")
        )

    def change_for(self, batch_df: DataFrame) -> Change:
        initial_change = (
            Change() if "room_status" in self.tables else self._opening_state()
        )
        prev_tables = self.tables.after(initial_change)
        held_rooms_df = prefilter_by_keys(
            prev_tables.held_rooms, batch_df, "booking_id"
        )
        decrements_df = held_rooms_df.join(batch_df, "booking_id", "left_semi").select(
            "room_num", F.lit(-1).alias("move")
        )
        increments_df = batch_df.select("room_num", F.lit(1).alias("move"))
        deltas_df = (
            decrements_df.unionByName(increments_df)
            .groupBy("room_num")
            .agg(F.sum("move").alias("moves"))
        )
        open_bookings = F.col("open_bookings") + F.coalesce("moves", F.lit(0))
        status_df = prev_tables.room_status.join(deltas_df, "room_num", "left").select(
            "room_num",
            open_bookings.alias("open_bookings"),
            (open_bookings > 0).alias("is_occupied"),
        )
        return initial_change + Change(
            [
                Edit("held_rooms", "merge", batch_df),
                Edit("room_status", "replace", status_df),
            ]
        )

    def _opening_state(self) -> Change:
        bookings_df = self.tables.bookings
        held_rooms_df = bookings_df.where(is_open()).select("booking_id", "room_num")
        counts_df = count_open_bookings_per_room(
            self.tables.rooms.select("room_num"), bookings_df
        )
        return Change.replacing(held_rooms=held_rooms_df, room_status=counts_df)

    def result(self) -> DataFrame:
        return self.tables.room_status


def stream_room_status(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    deliveries: int = 3,
) -> DataFrame:
    """Stream booking CDC events and return each room's final open booking count and occupancy flag."""
    return RoomStatusStream(spark, input_dir, output_dir).replay(deliveries)
