"""Revenue reports over completed stays with a known guest, room and room type."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayledger.functions.money import money_or_zero, total
from stayledger.functions.names import name_key
from stayledger.functions.stays import billed_days, is_open, room_charges
from stayledger.functions.times import age_on, month_start, reporting_periods
from stayledger.operators.billing import get_revenue_bills, service_totals
from stayledger.operators.feeds import first_matching_status
from stayledger.operators.rooms import (
    count_open_bookings_per_room,
    get_rooms_with_type,
    join_rooms,
)
from stayledger.operators.skew import flag_key_exists
from stayledger.schema import DATE, TEXT
from stayledger.tables import Tables

_RECONCILIATION_CATEGORIES = [
    "NO_BOOKING",
    "NO_ROOM",
    "NO_ROOM_TYPE",
    "OPEN",
    "NULL_MISC",
    "NO_GUEST",
    "EARNED",
]


def sum_revenue_per_type(room_types: DataFrame, revenue_bills: DataFrame) -> DataFrame:
    """Aggregate the given bills into ``earning_bookings`` and ``revenue`` for every room type."""
    type_totals = revenue_bills.groupBy("room_type").agg(
        F.count("*").alias("bookings"), F.sum("total_charges").alias("sum")
    )
    return room_types.join(type_totals, "room_type", "left").select(
        "room_type",
        F.coalesce("bookings", F.lit(0)).alias("earning_bookings"),
        money_or_zero("sum").alias("revenue"),
    )


def by_room_type(tables: Tables) -> DataFrame:
    """Return the revenue per room type, with 0 for types that have none."""
    return sum_revenue_per_type(tables.room_types, get_revenue_bills(tables)).drop(
        "earning_bookings"
    )


def revenue_for_type_names(tables: Tables, names: Sequence[str | None]) -> DataFrame:
    """Return the revenue for each room type, matched by normalized name. Unknown or null names get 0."""
    requested_names = F.array(*(F.lit(name).cast(TEXT) for name in names))
    # Filter the room types first to keep unrelated bookings out of the join with services.
    is_requested = F.array_contains(
        F.transform(requested_names, name_key), name_key("room_type")
    )
    filtered_tables = tables.replacing(room_types=tables.room_types.where(is_requested))
    requests = tables.room_types.sparkSession.tvf.posexplode(requested_names).toDF(
        "index", "asked"
    )
    joined = requests.join(
        by_room_type(filtered_tables),
        name_key("asked") == name_key("room_type"),
        "left",
    )
    return joined.select(
        (F.col("index") + 1).alias("ask_no"),
        "asked",
        money_or_zero("revenue").alias("revenue"),
    )


def pivot_revenue_by_type(tables: Tables, names: Sequence[str]) -> DataFrame:
    """Pivot revenue into a single row with a ``revenue_<name>`` column for each name."""
    return revenue_for_type_names(tables, names).agg(
        *(
            total(F.when(F.col("ask_no") == position, F.col("revenue"))).alias(
                _revenue_column_name(name)
            )
            for position, name in enumerate(names, start=1)
        )
    )


def _revenue_column_name(name: str) -> str:
    return "revenue_" + re.sub(r"\W", "_", name.lower())


def revenue_by_period(tables: Tables) -> DataFrame:
    """Return each type's revenue by check-out month, year and overall, with its share and prior-year revenue."""
    period_totals = (
        get_revenue_bills(tables)
        .groupBy("room_type", month_start(F.col("check_out")).alias("month"))
        .agg(F.count("*").alias("bookings"), total("total_charges").alias("revenue"))
        .withColumn("period", F.explode(reporting_periods(F.col("month"))))
        .groupBy("room_type", "period")
        .agg(F.sum("bookings").alias("bookings"), total("revenue").alias("revenue"))
    )
    year = F.substring("period", 1, 4).try_cast("int")
    month_part = F.substring("period", 5, 3)
    yoy_window = Window.partitionBy("room_type", month_part).orderBy(year)
    prior_year_revenue = F.when(
        F.lag(year).over(yoy_window) == year - 1, F.lag("revenue").over(yoy_window)
    )
    all_types_revenue = F.sum("revenue").over(Window.partitionBy("period"))
    share = F.try_divide(
        F.col("revenue").cast("double"), all_types_revenue.cast("double")
    )
    return period_totals.withColumns(
        {"share": share, "revenue_year_before": prior_year_revenue}
    )


def revenue_by_demographic(tables: Tables) -> DataFrame:
    """Return each type's revenue by guest gender and ten-year age band at check-in."""
    gender = F.when(F.lower("gender").isin("m", "f", "o"), F.lower("gender")).otherwise(
        "unknown"
    )
    age = F.col("age")
    age_band = F.when(age >= 0, (age - age % 10).cast(TEXT)).otherwise("unknown")
    return (
        get_revenue_bills(tables, "gender", "birth_date")
        .withColumn("arrival", F.col("check_in").cast(DATE))
        .withColumn("age", age_on(F.col("birth_date"), F.col("arrival")))
        .groupBy("room_type", gender.alias("gender"), age_band.alias("age_band"))
        .agg(F.count("*").alias("bookings"), total("total_charges").alias("revenue"))
    )


def reconcile_revenue(tables: Tables) -> DataFrame:
    """Count every booking and service once, under its first reason for exclusion from revenue or as ``EARNED``."""
    bookings = flag_key_exists(
        tables.bookings,
        tables.guests,
        "guest_id",
        "guest_known",
        spread_by="booking_id",
    )
    rooms = get_rooms_with_type(tables, "left").select(
        "room_num", "daily_cost", F.lit(True).alias("room_known")
    )
    category = first_matching_status(
        ("NO_ROOM", F.col("room_known").isNull()),
        ("NO_ROOM_TYPE", F.col("daily_cost").isNull()),
        ("OPEN", is_open()),
        ("NULL_MISC", F.col("misc_charges").isNull()),
        ("NO_GUEST", ~F.col("guest_known")),
        otherwise="EARNED",
    )
    categorized_bookings = join_rooms(bookings, rooms, "left").select(
        "booking_id",
        category.alias("booking_category"),
        room_charges().alias("room_charges"),
        "misc_charges",
    )
    with_services = categorized_bookings.join(
        service_totals(tables.services), "booking_id", "full"
    )
    charges = with_services.withColumn(
        "category", F.coalesce("booking_category", F.lit("NO_BOOKING"))
    )
    all_categories = charges.sparkSession.tvf.explode(
        F.lit(_RECONCILIATION_CATEGORIES)
    ).toDF("category")
    return (
        charges.unionByName(all_categories, allowMissingColumns=True)
        .groupBy("category")
        .agg(
            F.count("booking_category").alias("bookings"),
            F.coalesce(F.sum("services"), F.lit(0)).alias("services"),
            *(
                total(name).alias(name)
                for name in ("room_charges", "service_charges", "misc_charges")
            ),
        )
    )


def revenue_at_new_rates(tables: Tables, rates: DataFrame) -> DataFrame:
    """Return each type's revenue at its ``old_cost`` and at its ``new_cost``.

    Revenue is linear in the rate, so both can be computed from a single aggregation of the billed days.
    """
    type_totals = (
        get_revenue_bills(tables)
        .groupBy("room_type")
        .agg(
            F.sum(billed_days()).alias("days"),
            total(F.col("service_charges") + F.col("misc_charges")).alias("extras"),
        )
    )
    return rates.join(type_totals, "room_type", "left").select(
        "room_type",
        "old_cost",
        "new_cost",
        money_or_zero(F.col("days") * F.col("old_cost") + F.col("extras")).alias(
            "old_revenue"
        ),
        money_or_zero(F.col("days") * F.col("new_cost") + F.col("extras")).alias(
            "new_revenue"
        ),
    )


def summarize_occupancy_and_revenue(tables: Tables) -> DataFrame:
    """Return occupied and vacant room counts, based on open bookings, and revenue per room type."""
    is_occupied = F.col("open_bookings") > 0
    occupancy = (
        count_open_bookings_per_room(get_rooms_with_type(tables), tables.bookings)
        .groupBy("room_type")
        .agg(
            F.count_if(is_occupied).alias("occupied_rooms"),
            F.count_if(~is_occupied).alias("vacant_rooms"),
        )
    )
    summary = sum_revenue_per_type(tables.room_types, get_revenue_bills(tables)).join(
        occupancy, "room_type", "left"
    )
    count_columns = ["occupied_rooms", "vacant_rooms"]
    return summary.fillna(0, count_columns).select(
        "room_type", *count_columns, "earning_bookings", "revenue"
    )
