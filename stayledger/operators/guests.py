"""Guest lifetime value, revenue ranking and retention metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayledger.functions.money import money_or_zero, total
from stayledger.functions.stays import is_open
from stayledger.functions.times import month_start
from stayledger.operators.billing import (
    filter_billable,
    with_room_rate,
    service_totals,
    with_charges,
)
from stayledger.operators.rooms import get_rooms_with_type, join_rooms
from stayledger.operators.running import top_n_per_group
from stayledger.tables import Tables


def compute_lifetime_value(tables: Tables) -> DataFrame:
    """Return stay counts and revenue per guest. All stays are counted, even those with no matching room or revenue."""
    stays = join_rooms(
        tables.bookings,
        get_rooms_with_type(tables).select("room_num", "daily_cost"),
        "left",
    )
    guest_totals = (
        with_charges(stays, service_totals(tables.services))
        .groupBy("guest_id")
        .agg(
            F.count("*").alias("stays"),
            F.count_if(is_open()).alias("open_stays"),
            F.min("check_in").alias("first_check_in"),
            F.max("check_in").alias("last_check_in"),
            F.sum("total_charges").alias("revenue"),
        )
    )
    all_guests = tables.guests.select("guest_id").join(guest_totals, "guest_id", "left")
    return all_guests.fillna(0, ["stays", "open_stays"]).withColumn(
        "revenue", money_or_zero("revenue")
    )


def top_by_room_type(tables: Tables, top_n: int) -> DataFrame:
    """Return the ``top_n`` guests by revenue for each room type, breaking ties by lowest guest id.

    Guests are joined after aggregation, when each has at most one row per room type. No single task processes
    all guests of a room type, regardless of ``top_n``.
    """
    guest_totals = (
        with_charges(
            with_room_rate(tables, filter_billable(tables.bookings)),
            service_totals(tables.services),
        )
        .groupBy("room_type", "guest_id")
        .agg(F.count("*").alias("bookings"), total("total_charges").alias("revenue"))
    )
    with_names = guest_totals.join(
        tables.guests.select("guest_id", "first_name", "last_name"), "guest_id"
    )
    top_guests = top_n_per_group(
        with_names.withColumn("negated", -F.col("revenue")),
        "room_type",
        ["negated", "guest_id"],
        top_n,
    )
    return top_guests.select(
        "room_type",
        "place",
        "guest_id",
        "first_name",
        "last_name",
        "bookings",
        "revenue",
    )


def compute_retention_cohorts(tables: Tables) -> DataFrame:
    """Group guests into cohorts by month of first stay and count how many checked in again in each later month."""
    # The set holds at most one entry per calendar month, so it stays small even for guests with many bookings.
    active_months = F.collect_set(month_start(F.col("check_in"))).alias("months")
    guest_months = (
        tables.bookings.groupBy("guest_id")
        .agg(active_months)
        .join(tables.guests, "guest_id", "left_semi")
    )
    month = F.col("month")
    cohort_month = F.col("cohort_month")
    months_later = (
        12 * (F.year(month) - F.year(cohort_month))
        + F.month(month)
        - F.month(cohort_month)
    )
    active_counts = (
        guest_months.withColumn("cohort_month", F.array_min("months"))
        .select("cohort_month", F.explode("months").alias("month"))
        .groupBy("cohort_month", months_later.alias("months_later"))
        .agg(F.count("*").alias("active_guests"))
    )
    # Every guest is active in the cohort's first month, so the maximum is the cohort size.
    with_cohort_size = active_counts.withColumn(
        "cohort_guests", F.max("active_guests").over(Window.partitionBy("cohort_month"))
    )
    return with_cohort_size.withColumn(
        "return_rate", F.col("active_guests") / F.col("cohort_guests")
    )
