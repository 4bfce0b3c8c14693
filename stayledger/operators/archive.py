"""Move closed stays and their services from the live tables to the archive tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.functions.money import total
from stayledger.functions.stays import room_charges
from stayledger.functions.times import timestamp_literal, month_start, reporting_periods
from stayledger.operators.billing import filter_revenue_stays
from stayledger.operators.skew import lookup_join
from stayledger.schema import BOOKINGS, SERVICES
from stayledger.sources.scratch import materialise
from stayledger.tables import Change, Edit, Tables

_LIVE = "live"


def archive_stays(tables: Tables, cutoff: datetime) -> Change:
    """Move bookings that ended before the cutoff to ``archived_bookings`` and their services to ``archived_services``.

    Both tables are partitioned by check-out ``month``. Return an empty change if the archive already exists and no
    bookings are eligible.
    """
    should_archive = (F.col("check_out") < timestamp_literal(cutoff)).eqNullSafe(True)
    to_archive_df = tables.bookings.where(should_archive).withColumn(
        "month", reporting_periods(month_start(F.col("check_out")))[0]
    )
    booking_months_df = materialise(to_archive_df.select("booking_id", "month"))
    if "archived_bookings" in tables and booking_months_df.isEmpty():
        return Change()

    def join_services(how: str) -> DataFrame:
        return lookup_join(
            tables.services,
            booking_months_df,
            "booking_id",
            how,
            spread_by="service_id",
        )

    edits = [
        Edit(
            "archived_bookings",
            "append",
            to_archive_df.select(*BOOKINGS.columns, "month"),
            filed_by="month",
        ),
        Edit(
            "archived_services",
            "append",
            join_services("inner").select(*SERVICES.columns, "month"),
            filed_by="month",
        ),
        Edit("bookings", "replace", tables.bookings.where(~should_archive)),
        Edit(
            "services", "replace", join_services("left_anti").select(*SERVICES.columns)
        ),
    ]
    return Change(edits, last_ids=tables.last_ids([BOOKINGS, SERVICES]))


def summarize_live_and_archived(tables: Tables) -> DataFrame:
    """Return booking and service counts, service charges and revenue for the live tables and each archived month."""

    def union_with_archive(table_name: str) -> DataFrame:
        archived_df = tables[f"archived_{table_name}"].withColumnRenamed(
            "month", "location"
        )
        return (
            tables[table_name]
            .withColumn("location", F.lit(_LIVE))
            .unionByName(archived_df)
        )

    bookings_df = union_with_archive("bookings")
    services_df = union_with_archive("services")
    join_keys = ["booking_id", "location"]
    service_totals_df = services_df.groupBy(*join_keys).agg(
        F.count("*").alias("given"), total("service_cost").alias("cost")
    )
    stay_revenue_df = filter_revenue_stays(tables, bookings_df).select(
        *join_keys, (room_charges() + F.col("misc_charges")).alias("stay")
    )
    metrics_df = (
        service_totals_df.join(stay_revenue_df, join_keys, "full")
        .unionByName(
            bookings_df.select("location", F.lit(True).alias("booked")),
            allowMissingColumns=True,
        )
        .unionByName(
            bookings_df.sparkSession.range(1).select(F.lit(_LIVE).alias("location")),
            allowMissingColumns=True,
        )
    )
    return metrics_df.groupBy("location").agg(
        F.count("booked").alias("bookings"),
        F.coalesce(F.sum("given"), F.lit(0)).alias("services"),
        total("cost").alias("service_charges"),
        total(F.col("stay") + F.coalesce("cost", F.lit(0))).alias("revenue"),
    )
