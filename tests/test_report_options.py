"""Test boundary cases of report options on small, hand-checkable datasets."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from stayledger.plans.bills import open_balances
from stayledger.plans.guests import top_guests_by_room_type
from stayledger.plans.rooms import nightly_occupancy
from stayledger.plans.services import (
    approx_frequent_services,
    service_cost_outliers,
    services_ordered_together,
)
from tests.support.folders import collect_as_dict
from tests.support.settings import settings

INVENTORY = {
    "room_types": [{"room_type": "bunk", "daily_cost": Decimal(10)}],
    "rooms": [{"room_num": 1001, "room_type": "bunk"}],
}
NOON = datetime(2024, 5, 1, 12)


def stay(booking_id, **overrides):
    return {
        "booking_id": booking_id,
        "room_num": 1001,
        "check_in": NOON,
        "misc_charges": Decimal(0),
    } | overrides


def test_top_guests_breaks_revenue_ties_by_lowest_guest_id(spark, folder):
    bookings = [
        stay(i, guest_id=guest_id, check_out=NOON)
        for i, guest_id in enumerate([5, 9, 9, 2, 7, 8, 8, 8])
    ]
    source = folder(
        **INVENTORY,
        guests=[{"guest_id": guest_id} for guest_id in (2, 5, 7, 9)],
        bookings=bookings
    )
    assert collect_as_dict(
        top_guests_by_room_type(spark, source, places=3), "place", "guest_id"
    ) == {1: 9, 2: 2, 3: 5}


def test_top_guests_uses_range_slices_above_window_group_limit_threshold(
    spark, any_dir
):
    expected = top_guests_by_room_type(spark, any_dir, places=900)
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": 899}):
        sliced = top_guests_by_room_type(spark, any_dir, places=900)
    assert "_slice" in sliced._jdf.queryExecution().analyzed().toString()
    assert sliced.dtypes == expected.dtypes and sorted(sliced.collect()) == sorted(
        expected.collect()
    )


def test_open_balances_are_computed_as_of_given_timestamp(spark, folder):
    source = folder(
        **INVENTORY, bookings=[stay(1), stay(2, check_in=datetime(2024, 5, 4))]
    )
    assert collect_as_dict(
        open_balances(spark, source, at=datetime(2024, 5, 3, 12)),
        "booking_id",
        "balance",
    ) == {1: 30}


def test_outlier_threshold_is_exclusive(spark, folder):
    costs = ["0.70", "0.70", "0.70", "0.77", "0.78", "-9"]
    services = [
        {"service_id": i, "description": "tea", "service_cost": Decimal(cost)}
        for i, cost in enumerate(costs)
    ]
    outliers = service_cost_outliers(spark, folder(services=services), factor=1.1)
    assert collect_as_dict(outliers, "service_id", "usual_cost") == {4: Decimal("0.70")}


def test_min_support_threshold_is_inclusive(spark, folder):
    orders = [
        (basket, name)
        for name, num_baskets in {"a": 100, "b": 7, "c": 6}.items()
        for basket in range(num_baskets)
    ]
    services = [
        {"service_id": i, "booking_id": basket, "description": name}
        for i, (basket, name) in enumerate(orders)
    ]
    pairs = services_ordered_together(
        spark, folder(services=services), min_support=0.07
    )
    assert collect_as_dict(pairs, "name_b", "name_a", "together", "lift") == {
        "b": ("a", 7, 1.0)
    }


@pytest.mark.parametrize(
    "job, options",
    [
        (
            nightly_occupancy,
            {"first_night": date(2024, 1, 2), "last_night": date(2024, 1, 1)},
        ),
        (services_ordered_together, {"min_support": 0}),
        (approx_frequent_services, {"min_share": 0.0001}),
    ],
)
def test_invalid_options_raise_value_error(spark, empty_dir, job, options):
    with pytest.raises(ValueError):
        job(spark, empty_dir, **options)
