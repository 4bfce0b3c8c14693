"""Reservation and billing jobs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.operators import billing as operators
from stayledger.operators.feeds import filter_ops
from stayledger.schema import AS_OF
from stayledger.sources.exports import MonthlyExport
from stayledger.sources.parquet import read_table
from stayledger.sources.snapshots import open_tables


def reservations(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the bookings that have a matching guest, room and room type, including the guest's name."""
    return operators.reservations(open_tables(spark, input_dir))


def billing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each booking's bill: room, service and miscellaneous charges, and their total."""
    return operators.bills(open_tables(spark, input_dir))


def bills_for_bookings(
    spark: SparkSession, input_dir: str, *, booking_ids: Sequence[int] | None = None
) -> DataFrame:
    """Return the bills for ``booking_ids``, defaulting to the bookings with a check-out or cancel request."""
    tables = open_tables(spark, input_dir)
    if booking_ids is not None:
        is_requested = F.col("booking_id").isin(
            [int(booking_id) for booking_id in booking_ids]
        )
        filtered_tables = tables.replacing(
            bookings=tables.bookings.where(is_requested),
            services=tables.services.where(is_requested),
        )
        return operators.bills(filtered_tables)
    return operators.get_bills_for_bookings(
        tables,
        filter_ops(
            read_table(spark, input_dir, "desk_requests"), "check_out", "cancel"
        ),
    )


def itemised_bills(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return itemised bills with one numbered line per charge and a running total."""
    return operators.itemised_bills(open_tables(spark, input_dir))


def open_balances(
    spark: SparkSession, input_dir: str, *, at: datetime = AS_OF
) -> DataFrame:
    """Compute the balance each open stay would owe if it ended at ``at``."""
    return operators.compute_open_balances(open_tables(spark, input_dir), at)


def export_monthly_bills(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    months: Sequence[str] | None = None,
) -> DataFrame:
    """Export completed bills for accounting as CSV partitioned by check-out month, and read the export back.

    If ``months`` (yyyy-MM) is given, only those partitions are overwritten.
    """
    export = MonthlyExport(spark, output_dir)
    export.write(
        operators.get_bills_with_addresses(open_tables(spark, input_dir)), months
    )
    return export.read()
