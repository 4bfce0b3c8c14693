"""Report tests on a synthetic dataset of nine stays, with all expected values calculated by hand.

stay  room  guest  days x rate  services    misc  total
1     1001  1      2 x 100      10 + 10     5     225    exactly 24 hours
2     1001  2      1 x 100                  0     100    starts when stay 1 ends
3     1001  1      3 x 100      null - 4    0     296    a year later, on guest 1's 20th birthday
4     1001  none   1 x 100                  0     100    nested within stay 3
5     1002  1      1 x 50       7           -7    50     two hours
6     1002  2      open         1           2
7     1002  3      1 x 50                   null         same check-in time as stay 6
8     1003  3      no rate                  8
9     9999  3      no room                  9
"""

from datetime import date, datetime

import pytest

from stayledger.catalog import jobs
from tests.support.folders import rows_of, write_folder
from tests.support.small_hotel import make_request, make_booking_requests

SECONDS_PER_HOUR = 3600
STAYS = [
    (1001, 1, "2023-02-28 12:00", "2023-03-01 12:00", 5),
    (1001, 2, "2023-03-01 12:00", "2023-03-02 11:00", 0),
    (1001, 1, "2024-02-29 12:00", "2024-03-03 10:00", 0),
    (1001, None, "2024-03-01 08:00", "2024-03-01 09:00", 0),
    (1002, 1, "2024-03-31 21:00", "2024-03-31 23:00", -7),
    (1002, 2, "2024-05-01 12:00", None, 2),
    (1002, 3, "2024-05-01 12:00", "2024-05-02 01:00", None),
    (1003, 3, "2024-05-09 12:00", "2024-05-09 13:00", 8),
    (9999, 3, "2024-07-01 12:00", "2024-07-01 12:00", 9),
]
SERVICES = [
    ("Tea", 1, 1, 10),
    (" tea ", 1, 1, 10),
    ("TEA", 2, 3, None),
    ("", 2, 3, -4),
    ("tea", 3, 5, 7),
    ("thé", 4, 6, 1),
    ("tea", None, 77, 3),
]
IMPORT_LINES = [
    ("guests", '{"guest_id": "001", "email": null, "address": ""}'),
    ("guests", '{"guest_id": null}'),
    ("bookings", '{"booking_id": "50", "check_in": null}'),
    ("bookings", '{"booking_id": "50"}'),
    ("bookings", '{"booking_id": "-1"}'),
    ("bookings", '{"booking_id": "-1"}'),
    ("room_types", '{"room_type": "CABANA"}'),
    ("room_types", '{"room_type": "cabana "}'),
    ("Guests", '{"guest_id": "2"}'),
    ("guests", "[]"),
]
REQUESTS = [
    *make_booking_requests("check_out", 1, 1, 6, 8, None),
    *make_booking_requests("cancel", 7, 77),
    *make_booking_requests("misc", 2),
]
PATCHES = [
    make_request("patch", guest_id=1, last_name="Lee"),
    make_request("patch", guest_id=1, last_name="lee"),
    make_request("patch", guest_id=1, last_name="Moss", phone=123),
    make_request("patch", guest_id=1, address="2 Quay"),
    make_request("patch", guest_id=1, address="2 Quay", last_name="lee"),
    make_request("PATCH", guest_id=2, last_name="Moss"),
]


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    """Return a function that runs a job on the dataset and collects the given columns (default all) as a set of tuples."""

    def with_sequential_ids(id_column, columns, rows):
        return [
            {id_column: row_id, **dict(zip(columns, row))}
            for row_id, row in enumerate(rows, 1)
        ]

    booking_rows = [
        (*row[:2], *(ts and datetime.fromisoformat(ts) for ts in row[2:4]), row[4])
        for row in STAYS
    ]
    guest_rows = [
        ("F", date(2004, 2, 29)),
        ("x", None),
        ("m", date(1950, 1, 1)),
        ("o", None),
    ]
    source = write_folder(
        tmp_path_factory.mktemp("house"),
        room_types=[
            {"room_type": "Loft", "daily_cost": 100},
            {"room_type": "Cabaña", "daily_cost": 50},
        ],
        rooms=[
            {"room_num": 1001 + n, "room_type": name}
            for n, name in enumerate(["LOFT", "cabana", "igloo", "loft"])
        ],
        guests=with_sequential_ids(
            "guest_id",
            ["gender", "birth_date", "last_name"],
            [(*row, "Lee") for row in guest_rows],
        ),
        staff=with_sequential_ids(
            "staff_id",
            ["job_position"],
            [["Porter"], ["porter"], ["PORTER"], [None], [None]],
        ),
        bookings=with_sequential_ids(
            "booking_id",
            ["room_num", "guest_id", "check_in", "check_out", "misc_charges"],
            booking_rows,
        ),
        services=with_sequential_ids(
            "service_id",
            ["description", "staff_id", "booking_id", "service_cost"],
            SERVICES,
        ),
        import_lines=with_sequential_ids(
            "line_no", ["target_table", "payload"], IMPORT_LINES
        ),
        desk_requests=REQUESTS,
        guest_requests=[*PATCHES, PATCHES[1]],
    )

    def run_report(job_name, *columns, where="true", **options):
        rows = rows_of(
            jobs()[job_name](spark, source, **options)
            .where(where)
            .select(*columns or "*")
        )
        distinct_rows = {tuple(row.values()) for row in rows}
        assert len(distinct_rows) == len(rows)
        return distinct_rows

    return run_report


def test_double_bookings_ignores_adjacent_stays_and_breaks_ties_by_lower_id(report):
    overlaps = report("double_bookings")
    assert overlaps == {
        (3, 1001, 1, False),
        (4, 1001, 1, True),
        (6, 1002, 1, False),
        (7, 1002, 1, True),
    }


def test_room_utilisation_merges_adjacent_and_nested_intervals(report):
    assert report("room_utilisation") == {
        (1001, 4, 2, (47 + 70) * SECONDS_PER_HOUR, (364 * 24 + 1) * SECONDS_PER_HOUR),
        (1002, 2, 2, (2 + 13) * SECONDS_PER_HOUR, (30 * 24 + 13) * SECONDS_PER_HOUR),
        (1003, 1, 1, SECONDS_PER_HOUR, None),
        (1004, 0, 0, 0, None),
    }


def test_stay_lengths(report):
    assert report("stay_lengths") == {
        ("Loft", 1, 2, 1, 0.5),
        ("Loft", 2, 1, 1, 0.75),
        ("Loft", 3, 1, 0, 1.0),
        ("Cabaña", 1, 2, 1, 1.0),
    }


def test_itemised_bills_running_total_ignores_null_amounts(report):
    assert report("itemised_bills", where="booking_id IN (3, 6, 7, 8, 9, 77)") == {
        (3, 1, "room", None, None, 300, 300),
        (3, 2, "service", 3, "TEA", None, 300),
        (3, 3, "service", 4, "", -4, 296),
        (3, 4, "misc", None, None, 0, 296),
        (6, 1, "room", None, None, None, 0),
        (6, 2, "service", 6, "thé", 1, 1),
        (6, 3, "misc", None, None, 2, 3),
        (7, 1, "room", None, None, 50, 50),
        (7, 2, "misc", None, None, None, 50),
    }


def test_bills_for_bookings_filters_by_desk_requests_or_explicit_ids(report):
    assert report("bills_for_bookings") == {
        (1, 200, 20, 5, 225),
        (6, None, 1, 2, None),
        (7, 50, 0, None, None),
    }
    assert report("bills_for_bookings", booking_ids=[3, 3, 4, 77]) == {
        (3, 300, -4, 0, 296),
        (4, 100, 0, 0, 100),
    }
    assert report("bills_for_bookings", booking_ids=[]) == set()


def test_prior_year_revenue_is_null_when_room_type_had_no_revenue(report):
    assert report(
        "revenue_by_month",
        "room_type",
        "period",
        "bookings",
        "revenue",
        "revenue_year_before",
    ) == {
        ("Loft", "2023-03", 2, 325, None),
        ("Loft", "2023", 2, 325, None),
        ("Loft", "2024-03", 1, 296, 325),
        ("Loft", "2024", 1, 296, 325),
        ("Loft", "all", 3, 621, None),
        ("Cabaña", "2024-03", 1, 50, None),
        ("Cabaña", "2024", 1, 50, None),
        ("Cabaña", "all", 1, 50, None),
    }
    shares = dict(
        report("revenue_by_month", "period", "share", where="room_type = 'Cabaña'")
    )
    assert shares == pytest.approx(
        {"2024-03": 50 / 346, "2024": 50 / 346, "all": 50 / 671}
    )


def test_leap_day_birthday_increments_age_on_29_february_in_leap_years(report):
    assert report("revenue_by_guest_group") == {
        ("Loft", "f", "10", 1, 225),
        ("Loft", "f", "20", 1, 296),
        ("Loft", "unknown", "unknown", 1, 100),
        ("Cabaña", "f", "20", 1, 50),
    }


def test_leap_day_birthday_increments_age_on_1_march_in_non_leap_years(spark, folder):
    stay_dates = {
        1: datetime(2022, 2, 28),
        2: datetime(2022, 3, 1),
        4: datetime(1992, 2, 28),
    }
    source = folder(
        room_types=[{"room_type": "loft", "daily_cost": 0}],
        rooms=[{"room_num": 1, "room_type": "loft"}],
        guests=[{"guest_id": 1, "gender": "o", "birth_date": date(1992, 2, 29)}],
        bookings=[
            {
                "booking_id": n,
                "room_num": 1,
                "guest_id": 1,
                "check_in": day,
                "check_out": day,
                "misc_charges": n,
            }
            for n, day in stay_dates.items()
        ],
    )
    revenue_by_age_band = {
        row["age_band"]: row["revenue"]
        for row in rows_of(jobs()["revenue_by_guest_group"](spark, source))
    }
    assert revenue_by_age_band == {"20": 1, "30": 2, "unknown": 4}


def test_reconciliation_assigns_each_booking_and_service_to_one_category(report):
    assert report("revenue_reconciliation") == {
        ("EARNED", 4, 5, 650, 23, -2),
        ("NO_GUEST", 1, 0, 100, 0, 0),
        ("OPEN", 1, 1, 0, 1, 2),
        ("NULL_MISC", 1, 0, 50, 0, 0),
        ("NO_ROOM_TYPE", 1, 0, 0, 0, 8),
        ("NO_ROOM", 1, 0, 0, 0, 9),
        ("NO_BOOKING", 0, 1, 0, 3, 0),
    }


def test_service_names_are_lowercased_and_trimmed_but_keep_accents(report):
    assert report("service_revenue") == {
        ("Loft", "tea", 3, 2, 1, 20),
        ("Loft", "", 1, 1, 0, -4),
        ("Cabaña", "tea", 1, 1, 0, 7),
        ("Cabaña", "thé", 1, 1, 0, 1),
    }


def test_profile_history_adds_version_only_when_patch_changes_a_value(report):
    name_patch, address_patch = PATCHES[1], PATCHES[3]
    columns = [
        "guest_id",
        "version",
        "last_name",
        "address",
        "from_seq",
        "valid_from",
        "valid_to",
    ]
    assert report("guest_profile_history", *columns, where="guest_id <= 2") == {
        (1, 0, "Lee", None, None, None, name_patch["ts"]),
        (1, 1, "lee", None, name_patch["seq"], name_patch["ts"], address_patch["ts"]),
        (1, 2, "lee", "2 Quay", address_patch["seq"], address_patch["ts"], None),
        (2, 0, "Lee", None, None, None, None),
    }


def test_lifetime_value_counts_all_stays_but_sums_only_earned_revenue(report):
    assert report("guest_lifetime_value") == {
        (1, 3, 0, datetime(2023, 2, 28, 12), datetime(2024, 3, 31, 21), 571),
        (2, 2, 1, datetime(2023, 3, 1, 12), datetime(2024, 5, 1, 12), 100),
        (3, 3, 0, datetime(2024, 5, 1, 12), datetime(2024, 7, 1, 12), 0),
        (4, 0, 0, None, None, 0),
    }


def test_return_cohorts_count_each_guest_once_per_month(report):
    offsets_by_cohort = {
        date(2023, 2, 1): (0, 12, 13),
        date(2023, 3, 1): (0, 14),
        date(2024, 5, 1): (0, 2),
    }
    assert report("guest_return_cohorts") == {
        (month, n, 1, 1, 1.0)
        for month in offsets_by_cohort
        for n in offsets_by_cohort[month]
    }


def test_staff_workload_gives_ties_equal_rank_and_ranks_former_staff_separately(report):
    assert report("staff_workload") == {
        (1, "porter", 2, 1, 20, 1),
        (2, "porter", 2, 1, -4, 1),
        (3, "porter", 1, 1, 7, 3),
        (4, None, 1, 1, 1, 1),
        (5, None, 0, 0, 0, 2),
    }


def test_not_null_audit_allows_missing_values_for_auto_increment_keys_and_defaults(
    report,
):
    audit_rows = report("audit_not_null")
    assert len(audit_rows) == 21
    assert audit_rows > {
        ("guests", "guest_id", 4, 0, 2, 0, 1, 0),
        ("guests", "email", 4, 4, 2, 1, 1, 6),
        ("guests", "address", 4, 4, 2, 1, 0, 5),
        ("bookings", "check_in", 9, 0, 4, 3, 1, 1),
        ("room_types", "daily_cost", 2, 0, 2, 2, 0, 2),
        ("services", "description", 7, 0, 0, 0, 0, 0),
    }


def test_primary_key_audit_groups_keys_by_normalised_value(report):
    assert report("audit_primary_keys") == {
        ("guests", "1", 1, 1, 1),
        ("bookings", "50", 0, 2, 3),
        ("room_types", "cabana", 1, 1, 7),
    }


def test_only_rows_without_child_rows_can_be_deleted(report):
    child_counts = {
        "room_types": {"Loft": 2, "Cabaña": 1},
        "rooms": {1001: 4, 1002: 3, 1003: 1, 1004: 0},
        "guests": {1: 3, 2: 2, 3: 3, 4: 0},
        "staff": {1: 2, 2: 2, 3: 1, 4: 1, 5: 0},
        "bookings": {1: 2, 2: 0, 3: 2, 4: 0, 5: 1, 6: 1, 7: 0, 8: 0, 9: 0},
    }
    assert report("delete_restrictions") == {
        (table, str(key), count, count == 0)
        for table, counts in child_counts.items()
        for key, count in counts.items()
    }
