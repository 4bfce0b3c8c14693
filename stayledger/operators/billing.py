"""Reservation and billing queries.

A bill is the sum of room charges (the room type's current rate times the billed days), service charges and
miscellaneous charges. The total is null if the stay is still open or the miscellaneous charge is null.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.functions.money import money_or_zero, total
from stayledger.functions.stays import billed_days, is_open, room_charges
from stayledger.functions.times import timestamp_literal, month_start
from stayledger.operators.rooms import get_rooms_with_type, join_rooms
from stayledger.operators.running import (
    RangeSlices,
    running_count,
    running_max,
    running_sum,
)
from stayledger.operators.skew import lookup_join, prefilter_by_keys
from stayledger.schema import MONEY
from stayledger.tables import Tables

CHARGE_COLUMNS = ["room_charges", "service_charges", "misc_charges", "total_charges"]
CHECK_OUT_BILL_SCHEMA = (
    "seq long, booking_id long, check_out timestamp_ntz, "
    + ", ".join(f"{name} {MONEY.simpleString()}" for name in CHARGE_COLUMNS)
)


def with_room_rate(tables: Tables, bookings: DataFrame) -> DataFrame:
    """Add ``room_type`` and ``daily_cost``, dropping bookings with no matching room or room type."""
    return join_rooms(
        bookings,
        get_rooms_with_type(tables).select("room_num", "room_type", "daily_cost"),
    )


def with_guest(tables: Tables, bookings: DataFrame, *guest_columns: str) -> DataFrame:
    """Add the given guest columns, dropping bookings with no matching guest."""
    with_guest_id = bookings.where(F.col("guest_id").isNotNull())
    return lookup_join(
        with_guest_id,
        tables.guests.select("guest_id", *guest_columns),
        "guest_id",
        spread_by="booking_id",
    )


def service_totals(services: DataFrame) -> DataFrame:
    """Return the service count (``services``) and total cost (``service_charges``) per booking.

    Aggregating before any join avoids skew: partial aggregation reduces the house account, a hot key, to one row
    per task before the shuffle.
    """
    return services.groupBy("booking_id").agg(
        F.count("*").alias("services"), total("service_cost").alias("service_charges")
    )


def with_charges(stays: DataFrame, totals: DataFrame, how: str = "left") -> DataFrame:
    """Add the four charge columns and the service count to bookings that already have a room rate."""
    with_subtotals = stays.join(totals, "booking_id", how).withColumns(
        {
            "services": F.coalesce("services", F.lit(0)),
            "room_charges": room_charges(),
            "service_charges": money_or_zero("service_charges"),
            "misc_charges": F.col("misc_charges").cast(MONEY),
        }
    )
    total_charges = (
        F.col("room_charges") + F.col("service_charges") + F.col("misc_charges")
    )
    return with_subtotals.withColumn("total_charges", total_charges.cast(MONEY))


def filter_billable(bookings: DataFrame) -> DataFrame:
    """Keep closed bookings with non-null ``misc_charges``, the only ones whose bill can have a total."""
    return bookings.where(~is_open() & F.col("misc_charges").isNotNull())


def filter_revenue_stays(
    tables: Tables, bookings: DataFrame, *guest_columns: str
) -> DataFrame:
    """Keep bookings that count as revenue (billable, with a known guest) and add their room rate."""
    return with_room_rate(
        tables, with_guest(tables, filter_billable(bookings), *guest_columns)
    )


def get_revenue_bills(tables: Tables, *guest_columns: str) -> DataFrame:
    """Return the stored bookings that count as revenue, with their charges."""
    return with_charges(
        filter_revenue_stays(tables, tables.bookings, *guest_columns),
        service_totals(tables.services),
    )


def reservations(tables: Tables) -> DataFrame:
    """Return bookings with a matching guest, room and room type, including the guest's name."""
    name_columns = ["first_name", "middle_initial", "last_name"]
    return with_room_rate(
        tables, with_guest(tables, tables.bookings, *name_columns)
    ).select(
        "booking_id",
        *name_columns,
        "room_num",
        "room_type",
        F.col("check_in").alias("check_in_time"),
        F.col("check_out").alias("check_out_time"),
    )


def bills(tables: Tables) -> DataFrame:
    """Return a bill for each booking with a matching room and room type. A guest is not required."""
    all_bills = with_charges(
        with_room_rate(tables, tables.bookings), service_totals(tables.services)
    )
    return all_bills.select("booking_id", *CHARGE_COLUMNS)


def get_bills_for_bookings(tables: Tables, booking_ids: DataFrame) -> DataFrame:
    """Return the bills for the given booking ids, ignoring duplicate ids."""
    ids = booking_ids.select("booking_id").distinct()
    stays = with_room_rate(
        tables, prefilter_by_keys(tables.bookings, ids, "booking_id")
    ).join(ids, "booking_id", "left_semi")
    requested_bills = with_charges(
        stays, service_totals(prefilter_by_keys(tables.services, ids, "booking_id"))
    )
    return requested_bills.select("booking_id", *CHARGE_COLUMNS)


def build_check_out_bills(
    tables: Tables, closed_bookings: DataFrame, services: DataFrame
) -> DataFrame:
    """Build the bill issued by each check-out call ``seq``. All charges are null if the room rate is unknown."""
    with_rate = join_rooms(
        closed_bookings,
        get_rooms_with_type(tables).select("room_num", "daily_cost"),
        "left",
    )
    charges = (
        F.when(F.col("daily_cost").isNotNull(), F.col(name)).alias(name)
        for name in CHARGE_COLUMNS
    )
    return with_charges(with_rate, service_totals(services)).select(
        "seq", "booking_id", "check_out", *charges
    )


def compute_open_balances(tables: Tables, as_of: datetime) -> DataFrame:
    """Compute the balance each open stay that began by ``as_of`` would owe if it checked out at that time."""
    in_house = tables.bookings.where(
        is_open() & (F.col("check_in") <= timestamp_literal(as_of))
    )
    projected_stays = with_room_rate(tables, in_house).withColumn(
        "check_out", timestamp_literal(as_of)
    )
    return with_charges(
        projected_stays,
        service_totals(prefilter_by_keys(tables.services, in_house, "booking_id")),
    ).select(
        "booking_id",
        "guest_id",
        "room_num",
        billed_days().alias("billed_days"),
        "room_charges",
        "service_charges",
        F.col("total_charges").alias("balance"),
    )


def get_bills_with_addresses(tables: Tables) -> DataFrame:
    """Return the bill totals that count as revenue, with the check-out month and the guest's name and address."""
    guest_columns = ["first_name", "last_name", "address"]
    bill_month = month_start(F.col("check_out")).alias("bill_month")
    return get_revenue_bills(tables, *guest_columns).select(
        "booking_id", bill_month, *guest_columns, "total_charges"
    )


def itemised_bills(tables: Tables) -> DataFrame:
    """Return each bill's line items with a running total: the room, services by id, then miscellaneous charges.

    Booking and service lines share one window, which also checks that each service is preceded by a room line.
    This takes a single shuffle and avoids joining services to bookings.
    """
    lines = _build_bill_lines(tables)
    numbered = RangeSlices(lines, "booking_id", ["section", "service_id"]).running(
        lines,
        line_no=running_count(),
        spent=running_sum(F.col("amount")),
        billable=running_max(F.col("kind") == "room"),
    )
    return numbered.where("billable").select(
        "booking_id",
        "line_no",
        "kind",
        "service_id",
        "description",
        "amount",
        money_or_zero("spent").alias("running_total"),
    )


def _build_bill_lines(tables: Tables) -> DataFrame:
    def line_columns(section: int, kind: str, amount: Column) -> list[Column]:
        return [
            F.lit(section).alias("section"),
            F.lit(kind).alias("kind"),
            amount.cast(MONEY).alias("amount"),
        ]

    room = F.struct(*line_columns(1, "room", room_charges()))
    misc = F.struct(*line_columns(3, "misc", F.col("misc_charges")))
    booking_lines = with_room_rate(tables, tables.bookings).select(
        "booking_id", F.inline(F.array(room, misc))
    )
    service_lines = tables.services.where(F.col("booking_id").isNotNull()).select(
        "booking_id",
        *line_columns(2, "service", F.col("service_cost")),
        "service_id",
        "description",
    )
    return service_lines.unionByName(booking_lines, allowMissingColumns=True)


def _join_new_service_totals(
    stored_bills: DataFrame, new_services: DataFrame
) -> DataFrame:
    new_totals = service_totals(new_services).toDF(
        "booking_id", "new_services", "added_charges"
    )
    return stored_bills.join(new_totals, "booking_id")


def apply_services_to_bills(
    stored_bills: DataFrame, new_services: DataFrame
) -> DataFrame:
    """Return the stored bills affected by new services, updated incrementally without reading earlier services."""
    updates = {
        name: (F.col(name) + F.col("added_charges")).cast(MONEY)
        for name in ("service_charges", "total_charges")
    }
    return (
        _join_new_service_totals(stored_bills, new_services)
        .withColumns(updates)
        .select("booking_id", *CHARGE_COLUMNS)
    )


def compare_service_totals(tables: Tables, services: DataFrame) -> DataFrame:
    """Return each affected bill's total before and after ``services``, which the stored bills must already include."""
    return (
        _join_new_service_totals(tables.bills, services)
        .join(tables.bookings.select("booking_id", "check_out"), "booking_id")
        .select(
            "booking_id",
            "new_services",
            "added_charges",
            (F.col("total_charges") - F.col("added_charges"))
            .cast(MONEY)
            .alias("old_total"),
            F.col("total_charges").alias("new_total"),
            (~is_open()).alias("after_check_out"),
        )
    )
