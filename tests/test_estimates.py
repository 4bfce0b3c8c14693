"""Check that sketch-based estimates stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from stayledger.operators.billing import get_revenue_bills, with_room_rate
from stayledger.operators.sketches import (
    estimate_distinct_guests,
    find_frequent_services,
)
from stayledger.plans.guests import approx_distinct_guests
from stayledger.plans.revenue import approx_bill_quantiles
from stayledger.plans.services import approx_frequent_services
from stayledger.sources.snapshots import open_tables
from tests.support.folders import collect_as_dict, rows_of

parametrize_inputs = pytest.mark.parametrize(
    "any_dir", ["sf0.1", "rough", "empty"], indirect=True
)


@parametrize_inputs
def test_distinct_guests(spark, any_dir, out):
    tables = open_tables(spark, any_dir)
    guest_ids = defaultdict(list)
    for booking in rows_of(
        with_room_rate(tables, tables.bookings).where("guest_id IS NOT NULL")
    ):
        for period in (
            f"{booking['check_in']:%Y-%m}",
            f"{booking['check_in']:%Y}",
            "all",
        ):
            guest_ids[booking["room_type"], period].append(booking["guest_id"])

    result = approx_distinct_guests(spark, any_dir, out)
    for estimates in map(
        rows_of,
        (result, estimate_distinct_guests(open_tables(spark, out).guest_sketches)),
    ):
        assert sorted((row["room_type"], row["period"]) for row in estimates) == sorted(
            guest_ids
        )
        for row in estimates:
            ids = guest_ids[row["room_type"], row["period"]]
            assert row["bookings"] == len(ids)
            assert row["guests"] == pytest.approx(len(set(ids)), rel=0.05, abs=3)


@parametrize_inputs
def test_bill_quantiles(spark, any_dir):
    totals = defaultdict(list)
    for bill in rows_of(
        get_revenue_bills(open_tables(spark, any_dir)).orderBy("total_charges")
    ):
        totals[bill["room_type"]].append(bill["total_charges"])

    estimates = collect_as_dict(
        approx_bill_quantiles(spark, any_dir), "room_type", "bills", "p50", "p90", "p99"
    )
    assert estimates.keys() == totals.keys()
    for room_type, (bill_count, *quantiles) in estimates.items():
        assert bill_count == len(totals[room_type])
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert value in totals[room_type]
            assert (
                bisect_left(totals[room_type], value) / bill_count
                <= probability + 0.005
            )
            assert (
                bisect_right(totals[room_type], value) / bill_count
                >= probability - 0.005
            )


@parametrize_inputs
def test_frequent_services(spark, any_dir):
    services = rows_of(open_tables(spark, any_dir).services.select("description"))
    counts = Counter(service["description"].strip(" ").lower() for service in services)
    estimates = collect_as_dict(
        approx_frequent_services(spark, any_dir),
        "service_name",
        "services",
        "all_services",
    )
    assert {
        name for name, count in counts.items() if count >= 0.01 * len(services)
    } <= estimates.keys()
    for name, (estimate, total_count) in estimates.items():
        assert total_count == len(services)
        assert counts[name] >= 0.008 * total_count
        assert abs(estimate - counts[name]) <= 0.001 * total_count


def test_frequent_services_at_threshold_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1000
    name = (
        F.when(bucket < 10, "just enough")
        .when(bucket < 17, "too few")
        .otherwise(F.col("id").cast("string"))
    )
    services = spark.range(1_000_000, numPartitions=12).select(
        name.alias("description")
    )
    estimates = collect_as_dict(
        find_frequent_services(services, 0.01), "service_name", "services"
    )
    assert estimates == {"just enough": pytest.approx(10_000, abs=1_000)}
