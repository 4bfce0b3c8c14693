"""Streaming jobs that maintain running revenue and live bills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.functions.money import total
from stayledger.operators.billing import (
    filter_revenue_stays,
    with_room_rate,
    service_totals,
    with_charges,
)
from stayledger.operators.revenue import sum_revenue_per_type
from stayledger.operators.skew import prefilter_by_keys
from stayledger.streaming.base import StreamJob
from stayledger.tables import Change, Edit


class RevenueStream(StreamJob):
    """Aggregate each micro-batch of bookings into ``running_revenue``. The other tables are treated as static.

    Sums are order-independent, so there is no watermark and late bookings are never dropped. Service totals
    per booking are computed once and reused across batches.
    """

    name = "revenue"
    feed = "bookings"

    def change_for(self, batch_df: DataFrame) -> Change:
        if "service_totals" not in self.tables:
            self.ledger.publish(service_totals=service_totals(self.tables.services))
        totals_df = prefilter_by_keys(
            self.tables.service_totals, batch_df, "booking_id"
        )
        revenue_df = sum_revenue_per_type(
            self.tables.room_types,
            with_charges(filter_revenue_stays(self.tables, batch_df), totals_df),
        )
        if "running_revenue" in self.tables:
            revenue_df = (
                revenue_df.unionByName(self.tables.running_revenue)
                .groupBy("room_type")
                .agg(
                    F.sum("earning_bookings").alias("earning_bookings"),
                    total("revenue").alias("revenue"),
                )
            )
        return Change.replacing(running_revenue=revenue_df)

    def result(self) -> DataFrame:
        return self.tables.running_revenue


class LiveBillStream(StreamJob):
    """Upsert into ``live_bills`` as services arrive, no matter how long after check-out.

    The state store holds a count and a sum per booking, and only the bills affected by a batch are written.
    """

    name = "live_bills"
    feed = "services"
    output_mode = "update"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return service_totals(stream_df)

    def change_for(self, batch_df: DataFrame) -> Change:
        bookings_df = prefilter_by_keys(self.tables.bookings, batch_df, "booking_id")
        charges_df = with_charges(
            with_room_rate(self.tables, bookings_df), batch_df, "inner"
        )
        bills_df = charges_df.select(
            "booking_id", "services", "service_charges", "total_charges"
        )
        return Change([Edit("live_bills", "merge", bills_df)])

    def result(self) -> DataFrame:
        return self.tables.live_bills


def stream_revenue(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    deliveries: int = 3,
) -> DataFrame:
    """Stream the bookings and return the total revenue per room type."""
    return RevenueStream(spark, input_dir, output_dir).replay(deliveries)


def stream_live_bills(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    deliveries: int = 3,
) -> DataFrame:
    """Stream the services and return the bill for each booking with at least one service."""
    return LiveBillStream(spark, input_dir, output_dir).replay(deliveries)
