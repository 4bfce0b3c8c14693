"""End-to-end tests that run one day of jobs from empty tables to revenue, then check edge cases from that state."""

import shutil
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from stayledger.ledger import AlreadyProcessedError, Ledger
from stayledger.operators.views import publish_views
from stayledger.plans.audits import quarantine_broken_rows
from stayledger.plans.bills import billing, reservations
from stayledger.plans.front_desk import (
    add_misc_charges,
    cancel_bookings,
    check_in,
    check_out,
    rebill_after_services,
    record_services,
)
from stayledger.plans.imports import load_room_inventory
from stayledger.plans.profiles import (
    add_guests,
    add_staff,
    apply_profile_requests,
    patch_guests,
    patch_staff,
)
from stayledger.plans.revenue import (
    reprice_room_types,
    revenue_by_room_type,
    revenue_for_type,
    revenue_pivot,
)
from stayledger.plans.rooms import (
    occupied_rooms,
    room_status,
    room_status_as_written,
    vacant_rooms,
)
from stayledger.plans.sql_access import sql_revenue_function, sql_views
from stayledger.sources.snapshots import open_tables
from tests.support.folders import (
    assert_same_rows,
    collect_as_dict,
    rows_of,
    write_folder,
)
from tests.support.small_hotel import (
    arrivals,
    make_request,
    make_charge_requests,
    inventory_lines,
    make_booking_requests,
    make_registration,
    service,
)


@pytest.fixture(scope="module")
def evening(spark, tmp_path_factory) -> str:
    """Return the end-of-day output directory: bookings 2, 4 and 6 are still open, and 9 and 10 are cancelled."""
    room_nums = [1005, 1003, 3001, 4001, 1002, 2002, 3003, 2004, 1001, 5005]
    service_costs = {
        1: [190, 1900, 1800],
        2: [190, 190, 1300],
        4: [190],
        5: [1200],
        6: [190],
        8: [190, 1400],
    }
    staff_requests = [
        make_registration(1, job_position="porter"),
        make_registration(2, job_position=None),
    ]
    steps = [
        (load_room_inventory, "import_lines", inventory_lines()),
        (
            add_guests,
            "guest_requests",
            [make_registration(index) for index in range(1, 11)],
        ),
        (add_staff, "staff_requests", staff_requests),
        (
            check_in,
            "desk_requests",
            arrivals(*zip(room_nums, range(1, 11), strict=True)),
        ),
        (cancel_bookings, "desk_requests", make_booking_requests("cancel", 10, 9)),
        (
            record_services,
            "desk_requests",
            [
                service(key, cost)
                for key in service_costs
                for cost in service_costs[key]
            ],
        ),
        (
            add_misc_charges,
            "desk_requests",
            make_charge_requests((1, 3400), (2, 1300), (3, 2000), (4, 2500), (5, 1000)),
        ),
        (check_out, "desk_requests", make_booking_requests("check_out", 1, 3, 5, 7, 8)),
    ]
    output_dir = str(tmp_path_factory.mktemp("evening"))
    for job, feed, rows in steps:
        job(
            spark,
            write_folder(tmp_path_factory.mktemp("step"), **{feed: rows}),
            output_dir,
        )
    return output_dir


@pytest.fixture
def then(spark, evening, folder, out):
    """Copy the end-of-day output to ``out`` and return a function that runs a job against the copy."""
    shutil.copytree(evening, out)
    return lambda job, **feeds: job(spark, folder(**feeds), out)


def collect_statuses(outcomes_df):
    return [row["status"] for row in rows_of(outcomes_df.orderBy("seq"))]


def collect_room_numbers(rooms_df):
    return [row["room_num"] for row in rows_of(rooms_df)]


def collect_bill_totals(spark, folder):
    return collect_as_dict(billing(spark, folder), "booking_id", "total_charges")


def test_bills(spark, evening):
    columns = ["room_charges", "service_charges", "misc_charges", "total_charges"]
    assert collect_as_dict(billing(spark, evening), "booking_id", *columns) == {
        1: (7000, 3890, 3400, 14290),
        2: (None, 1680, 1300, None),
        3: (2500, 0, 2000, 4500),
        4: (None, 190, 2500, None),
        5: (2500, 1200, 1000, 4700),
        6: (None, 190, 0, None),
        7: (3500, 0, 0, 3500),
        8: (5000, 1590, 0, 6590),
    }


def test_revenue(spark, evening):
    pivot_df = revenue_pivot(
        spark, evening, names=["suite", "premium", "standard", "deluxe"]
    )
    assert rows_of(pivot_df) == [
        {
            "revenue_suite": 14290,
            "revenue_premium": 6590,
            "revenue_standard": 9200,
            "revenue_deluxe": 3500,
        }
    ]
    revenue_df = revenue_for_type(
        spark, evening, names=["SUÍTE", "suite ", "unknown", None, "suite"]
    )
    assert collect_as_dict(revenue_df, "ask_no", "revenue") == {
        1: 14290,
        2: 0,
        3: 0,
        4: 0,
        5: 14290,
    }


def test_reports_from_sql(spark, evening):
    sql_views(spark, evening)
    sql_revenue_function(spark, evening)
    literal_query = "SELECT room_type_revenue('SUÍTE'), room_type_revenue('unknown'), room_type_revenue(NULL)"
    assert spark.sql(literal_query).first() == (14290, 0, 0)
    column_query = "SELECT room_num FROM occupied_rooms WHERE room_type_revenue(room_type) > 5000 ORDER BY list_position"
    assert collect_room_numbers(spark.sql(column_query)) == [2002, 4001]


def test_room_lists_are_sorted(spark, evening):
    assert collect_room_numbers(occupied_rooms(spark, evening)) == [1003, 2002, 4001]
    vacant_room_nums = collect_room_numbers(vacant_rooms(spark, evening))
    assert len(vacant_room_nums) == 22
    assert vacant_room_nums[:6] == [1005, 2005, 3005, 4005, 5005, 1004]
    publish_views(open_tables(spark, evening))
    assert (
        collect_room_numbers(spark.sql("SELECT * FROM vacant_rooms"))
        == vacant_room_nums
    )
    assert collect_room_numbers(spark.sql("SELECT * FROM occupied_rooms")) == [
        1003,
        2002,
        4001,
    ]


def corrupt_occupancy_flags(spark, input_dir, out):
    inverted_df = room_status_as_written(spark, input_dir, out)
    Ledger(spark, out).publish(rooms=inverted_df)


def test_inverted_flags_are_stored_separately_from_rooms_table(spark, then, out):
    assert then(room_status_as_written).where("is_occupied").count() == 22
    assert collect_room_numbers(occupied_rooms(spark, out)) == [1003, 2002, 4001]
    assert collect_statuses(
        then(check_in, desk_requests=arrivals((1003, 1), (1005, 1)))
    ) == ["ROOM_OCCUPIED", "OK"]


def test_stale_occupancy_flags_are_corrected(spark, evening, out):
    corrupt_occupancy_flags(spark, evening, out)
    assert collect_room_numbers(vacant_rooms(spark, out)) == [1003, 2002, 4001]
    assert room_status(spark, evening, out).where("changed").count() == 25
    assert room_status(spark, out).where("changed").isEmpty()


def test_billed_days_are_full_24_hour_periods_plus_one(spark, folder):
    billed_days_by_hours = {0: 1, 2: 1, 23.999: 1, 24: 2, 60: 3, -1: 1, -30: 0, -48: -1}
    start = datetime(2024, 3, 9, 23)
    input_dir = folder(
        room_types=[{"room_type": "bunk", "daily_cost": Decimal(1)}],
        rooms=[{"room_num": 1001, "room_type": "bunk"}],
        bookings=[
            {
                "booking_id": i,
                "room_num": 1001,
                "check_in": start,
                "check_out": start + timedelta(hours=hours),
            }
            for i, hours in enumerate(billed_days_by_hours)
        ],
    )
    assert collect_as_dict(
        billing(spark, input_dir), "booking_id", "room_charges"
    ) == dict(enumerate(billed_days_by_hours.values()))


def test_first_valid_check_in_is_accepted_and_cancelled_ids_are_not_reused(
    spark, then, out
):
    requests = arrivals(
        (9999, 1), (1003, 1), (1001, 99), (1001, 1), (1001, 2), (1001, 99)
    )
    outcomes_df = then(check_in, desk_requests=requests)
    rejected_statuses = ["ROOM_NOT_FOUND", "ROOM_OCCUPIED", "GUEST_NOT_FOUND"]
    assert collect_statuses(outcomes_df) == [
        *rejected_statuses,
        "OK",
        "ROOM_OCCUPIED",
        "ROOM_OCCUPIED",
    ]
    bookings_df = open_tables(spark, out).bookings
    bookings = collect_as_dict(
        bookings_df, "booking_id", "room_num", "guest_id", "check_out", "misc_charges"
    )
    assert len(bookings) == 9
    assert bookings[11] == (1001, 1, None, 0)
    assert collect_room_numbers(occupied_rooms(spark, out)) == [1003, 1001, 2002, 4001]


def test_booking_without_guest_is_billed_but_excluded_from_revenue(
    spark, then, evening, out
):
    then(check_in, desk_requests=arrivals((1001, None)))
    assert (
        then(check_out, desk_requests=make_booking_requests("check_out", 11))
        .first()
        .total_charges
        == 2500
    )
    for report in (reservations, revenue_by_room_type):
        assert_same_rows(report(spark, out), report(spark, evening))


def test_booking_can_only_be_checked_out_once(spark, then, out):
    outcomes_df = then(
        check_out, desk_requests=make_booking_requests("check_out", 2, 2, 1, 99, None)
    )
    assert collect_statuses(outcomes_df) == ["OK", *["BOOKING_NOT_OPEN"] * 4]
    assert collect_bill_totals(spark, out)[2] == 6480
    assert collect_room_numbers(occupied_rooms(spark, out)) == [2002, 4001]


def test_cancellation_requires_booking_without_services_and_removes_its_revenue(
    spark, then, out
):
    outcomes_df = then(
        cancel_bookings, desk_requests=make_booking_requests("cancel", 2, 7, 7)
    )
    assert collect_statuses(outcomes_df) == [
        "BOOKING_HAS_SERVICES",
        "OK",
        "BOOKING_NOT_FOUND",
    ]
    assert collect_room_numbers(occupied_rooms(spark, out)) == [1003, 2002, 4001]
    assert (
        collect_as_dict(revenue_by_room_type(spark, out), "room_type", "revenue")[
            "deluxe"
        ]
        == 0
    )


def test_services_require_active_staff_and_are_allowed_after_check_out(
    spark, then, out
):
    invalid_requests = [
        service(2, 1, staff_id=99),
        service(2, 1, staff_id=2),
        service(2, 1, description=None),
        service(99, 1),
    ]
    outcomes_df = then(
        record_services,
        desk_requests=[*invalid_requests, service(None, 1), service(7, "190.50")],
    )
    assert collect_statuses(outcomes_df) == [
        *["STAFF_UNAVAILABLE"] * 2,
        "INVALID_VALUE",
        "BOOKING_NOT_FOUND",
        "OK",
        "OK",
    ]
    assert collect_bill_totals(spark, out)[7] == 3691
    then(
        patch_staff, staff_requests=[make_request("patch", staff_id=2, job_position="")]
    )
    assert (
        then(record_services, desk_requests=[service(2, None, staff_id=2)])
        .first()
        .service_id
        == 14
    )


def test_misc_charges_keep_precision_for_large_amounts_and_propagate_nulls(
    spark, then, out
):
    large_charges = [(4, "99999999.99"), (4, "99999999.99"), (4, "131072.01")]
    outcomes_df = then(
        add_misc_charges,
        desk_requests=make_charge_requests(
            (1, 5), (6, 100), (6, -30), (6, None), (6, 5), *large_charges
        ),
    )
    assert collect_statuses(outcomes_df) == ["BOOKING_NOT_OPEN", *["OK"] * 7]
    assert [row["misc_charges"] for row in rows_of(outcomes_df.orderBy("seq"))][:5] == [
        None,
        100,
        70,
        None,
        None,
    ]
    stored_charges = collect_as_dict(
        open_tables(spark, out).bookings, "booking_id", "misc_charges"
    )
    assert (stored_charges[1], stored_charges[4], stored_charges[6]) == (
        3400,
        Decimal("200133571.99"),
        None,
    )


@pytest.mark.parametrize(
    "job, op", [(add_misc_charges, "misc"), (check_out, "check_out")]
)
def test_flags_are_refreshed_only_if_a_booking_is_updated(spark, then, out, job, op):
    corrupt_occupancy_flags(spark, out, out)
    then(job, desk_requests=make_booking_requests(op, 1))
    assert room_status(spark, out).where("changed").count() == 25
    then(job, desk_requests=make_booking_requests(op, 2))
    assert room_status(spark, out).where("changed").isEmpty()


def test_patches_merge_per_field_and_apply_atomically(spark, then, out):
    changes = [
        {"last_name": "A"},
        {"address": "B"},
        {"last_name": "C"},
        {"first_name": "D", "phone": 123},
    ]
    patches = [make_request("patch", guest_id=1, **fields) for fields in changes] + [
        make_request("patch", guest_id=99, phone=1)
    ]
    guests_df = then(patch_guests, guest_requests=patches)
    assert collect_as_dict(
        guests_df, "guest_id", "first_name", "last_name", "address", "patches"
    )[1] == ("First1", "C", "B", 3)
    assert collect_statuses(open_tables(spark, out).patch_guests_outcomes) == [
        *["OK"] * 3,
        "INVALID_VALUE",
        "NOT_FOUND",
    ]


def test_only_accepted_registrations_get_sequential_ids(then):
    edge_cases = [
        {"phone": 123456789},
        {"phone": -123456789},
        {"first_name": "x" * 51},
        {"gender": "x"},
    ]
    outcomes_df = then(
        add_guests,
        guest_requests=[make_registration(0, **fields) for fields in edge_cases],
    )
    assert [row["guest_id"] for row in rows_of(outcomes_df.orderBy("seq"))] == [
        None,
        11,
        None,
        12,
    ]


def test_repricing_applies_retroactively_to_bills(spark, then, out):
    line = {
        "line_no": 1,
        "target_table": "room_types",
        "payload": '{"room_type": "SUITE", "daily_cost": "8000"}',
    }
    revenue_changes = collect_as_dict(
        then(reprice_room_types, import_lines=[line]),
        "room_type",
        "old_revenue",
        "new_revenue",
    )
    assert revenue_changes["suite"] == (14290, 15290)
    assert collect_bill_totals(spark, out)[1] == 15290


def test_repricing_can_restore_earlier_rate_and_is_idempotent(spark, then, out):
    def reprice(rate):
        payload = f'{{"room_type": "suite", "daily_cost": {rate}}}'
        line = {"line_no": 1, "target_table": "room_types", "payload": payload}
        return collect_as_dict(
            then(reprice_room_types, import_lines=[line]),
            "room_type",
            "old_cost",
            "new_cost",
        )["suite"]

    assert [reprice(rate) for rate in (100, 200, 100, 100)] == [
        (7000, 100),
        (100, 200),
        (200, 100),
        (200, 100),
    ]
    assert (
        collect_as_dict(open_tables(spark, out).room_types, "room_type", "daily_cost")[
            "suite"
        ]
        == 100
    )


@pytest.mark.parametrize(
    "first, second",
    [(add_guests, apply_profile_requests), (apply_profile_requests, add_guests)],
)
def test_second_job_rejects_already_processed_request(spark, then, out, first, second):
    request = make_registration(11)
    then(first, guest_requests=[request])
    with pytest.raises(AlreadyProcessedError, match="1 of these requests"):
        then(second, guest_requests=[request, make_registration(12)])
    assert open_tables(spark, out).guests.count() == 11


def test_rebilling_matches_full_recomputation_and_is_idempotent(spark, then, out):
    batch = [service(7, 10), service(7, None), service(2, "2.50")]
    expected = {7: (2, 3500, 3510), 2: (1, None, None)}
    for _ in range(2):
        rebilled_df = then(rebill_after_services, desk_requests=batch)
        assert (
            collect_as_dict(
                rebilled_df, "booking_id", "new_services", "old_total", "new_total"
            )
            == expected
        )
        assert_same_rows(open_tables(spark, out).bills, billing(spark, out))
    then(check_out, desk_requests=make_booking_requests("check_out", 2))
    rebilled_df = then(rebill_after_services, desk_requests=[*batch, service(2, 7)])
    assert collect_as_dict(rebilled_df, "booking_id", "old_total", "new_total") == {
        7: (3500, 3510),
        2: (6480, 6490),
    }
    assert_same_rows(open_tables(spark, out).bills, billing(spark, out))


def test_rebilling_does_not_double_count_recorded_services(then):
    batch = [service(7, 10)]
    then(record_services, desk_requests=batch)
    rebilled_df = then(rebill_after_services, desk_requests=batch)
    assert collect_as_dict(rebilled_df, "booking_id", "old_total", "new_total") == {
        7: (3500, 3510)
    }


@pytest.mark.parametrize(
    "job", [check_in, check_out, cancel_bookings, record_services, add_misc_charges]
)
def test_empty_batch_leaves_tables_unchanged(spark, then, evening, out, job):
    assert then(job).isEmpty()
    for name in ("rooms", "bookings", "services"):
        assert_same_rows(
            open_tables(spark, out)[name], open_tables(spark, evening)[name]
        )
