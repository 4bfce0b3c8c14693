"""Service analytics: staff workload, revenue, cost outliers and frequent service pairs."""

from __future__ import annotations

import math
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayledger.functions.money import money_or_zero, total
from stayledger.functions.names import normalize_text
from stayledger.operators.billing import with_room_rate
from stayledger.operators.running import RangeSlices, running_sum
from stayledger.operators.skew import lookup_join
from stayledger.sources.scratch import materialise
from stayledger.tables import Tables


def with_service_name(services: DataFrame) -> DataFrame:
    """Add ``service_name``, the trimmed and lowercased description."""
    return services.withColumn("service_name", normalize_text("description"))


def staff_workload(tables: Tables) -> DataFrame:
    """Return each employee's service totals and rank by service count within their job position."""
    staff_totals = tables.services.groupBy("staff_id").agg(
        F.count("*").alias("services"),
        F.count_distinct("booking_id").alias("bookings_served"),
        F.sum("service_cost").alias("service_charges"),
    )
    workload = materialise(
        tables.staff.select("staff_id", F.lower("job_position").alias("position_group"))
        .join(staff_totals, "staff_id", "left")
        .fillna(0, ["services", "bookings_served"])
        .withColumn("service_charges", money_or_zero("service_charges"))
    )
    # Rank only the distinct service counts per position; n services yield at most about sqrt(2n) of them.
    join_key = F.concat_ws(" ", "services", "position_group").alias("standing")
    rank_window = Window.partitionBy("position_group").orderBy(F.desc("services"))
    rank = F.sum("count").over(rank_window) - F.col("count") + 1
    rank_lookup = (
        workload.groupBy("position_group", "services")
        .count()
        .select(join_key, rank.alias("place"))
    )
    ranked = lookup_join(
        workload.select("*", join_key), rank_lookup, "standing", spread_by="staff_id"
    )
    return ranked.select(*workload.columns, "place")


def revenue_by_service(tables: Tables) -> DataFrame:
    """Aggregate orders, distinct bookings, unpriced orders and charges by room type and service name."""
    services = with_service_name(tables.services.where(F.col("booking_id").isNotNull()))
    stays = with_room_rate(tables, tables.bookings).select("booking_id", "room_type")
    return (
        lookup_join(services, stays, "booking_id", spread_by="service_id")
        .groupBy("room_type", "service_name")
        .agg(
            F.count("*").alias("services"),
            F.count_distinct("booking_id").alias("bookings"),
            F.count_if(F.col("service_cost").isNull()).alias("unpriced"),
            total("service_cost").alias("service_charges"),
        )
    )


def find_cost_outliers(services: DataFrame, factor: float) -> DataFrame:
    """Return services that cost more than ``factor`` times the exact median positive cost for their name."""
    charged_services = with_service_name(services.where(F.col("service_cost") > 0))
    threshold = F.col("usual_cost") * F.lit(Decimal(str(factor)))
    names_with_outliers = materialise(
        _service_cost_stats(charged_services)
        .where(F.col("highest") > threshold)
        .drop("highest")
    )
    return (
        lookup_join(
            charged_services,
            names_with_outliers,
            "service_name",
            spread_by="service_id",
        )
        .where(F.col("service_cost") > threshold)
        .select(
            "service_id", "booking_id", "service_name", "service_cost", "usual_cost"
        )
    )


def _service_cost_stats(charged_services: DataFrame) -> DataFrame:
    """Compute the lower median and maximum cost per service name from a cumulative histogram of costs."""
    histogram = materialise(
        charged_services.groupBy("service_name", "service_cost").count()
    )
    cumulative_counts = RangeSlices(
        histogram, "service_name", ["service_cost"]
    ).running(histogram, at_most=running_sum(F.col("count")))
    order_counts = histogram.groupBy("service_name").agg(F.sum("count").alias("orders"))
    return (
        lookup_join(
            cumulative_counts,
            order_counts,
            "service_name",
            spread_by="service_cost",
            like=histogram,
        )
        .where(2 * F.col("at_most") >= F.col("orders"))
        .groupBy("service_name")
        .agg(
            F.min("service_cost").alias("usual_cost"),
            F.max("service_cost").alias("highest"),
        )
    )


def find_frequent_service_pairs(services: DataFrame, min_support: float) -> DataFrame:
    """Return service name pairs that co-occur in at least ``min_support`` of booking baskets, with their lift.

    A pair is no more frequent than either name (the Apriori property), so infrequent names are pruned first.
    This bounds every basket, even the house account's, by the mean basket size divided by ``min_support``.
    Identical baskets are grouped so that their pairs are generated only once.
    """
    if not 0 < min_support <= 1:
        raise ValueError("min_support must be above 0 and at most 1")
    valid_services = with_service_name(services).where(
        F.col("booking_id").isNotNull() & (F.col("service_name") != "")
    )
    items = materialise(valid_services.select("booking_id", "service_name").distinct())
    basket_count = items.select("booking_id").distinct().count()
    min_count = math.ceil(Fraction(str(min_support)) * basket_count)
    frequent_items = materialise(
        items.groupBy("service_name").count().where(F.col("count") >= min_count)
    )

    baskets = (
        lookup_join(
            items,
            frequent_items.select("service_name"),
            "service_name",
            "left_semi",
            spread_by="booking_id",
        )
        .groupBy("booking_id")
        .agg(F.sort_array(F.collect_list("service_name")).alias("names"))
        .groupBy("names")
        .count()
    )
    remaining_names = F.slice("names", F.col("index") + 2, F.size("names"))
    pairs = (
        baskets.select("names", "count", F.posexplode("names").alias("index", "name_a"))
        .select("name_a", F.explode(remaining_names).alias("name_b"), "count")
        .groupBy("name_a", "name_b")
        .agg(F.sum("count").alias("together"))
        .where(F.col("together") >= min_count)
    )
    lift = (
        F.col("together")
        * float(basket_count)
        / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    )
    return (
        pairs.join(frequent_items.toDF("name_a", "baskets_a"), "name_a")
        .join(frequent_items.toDF("name_b", "baskets_b"), "name_b")
        .select(
            "name_a", "name_b", "together", "baskets_a", "baskets_b", lift.alias("lift")
        )
    )
