"""Tests that batch jobs are idempotent and that the tables they write match their reported outcomes."""

import pytest

from stayledger.ledger import Ledger
from stayledger.operators import desk
from stayledger.plans.front_desk import (
    add_misc_charges,
    cancel_bookings,
    check_in,
    check_out,
    record_services,
)
from stayledger.plans.profiles import add_guests, add_staff, apply_profile_requests
from stayledger.schema import STORED_TABLES
from stayledger.sources.parquet import DECLARED_TABLES
from stayledger.tables import Tables
from tests.support.folders import (
    assert_same_rows,
    collect_as_dict,
    read_folder,
    rows_of,
)
from tests.support.one_at_a_time import House
from tests.support.small_hotel import arrivals, make_booking_requests


@pytest.fixture
def house(rough_dir):
    return House(read_folder(rough_dir))


@pytest.fixture
def accepted_by(spark, rough_dir, out):
    """Return a function that runs a job twice to check idempotency and returns its accepted outcomes ordered by seq."""

    def run_job(job):
        outcomes = job(spark, rough_dir, out)
        version = Ledger(spark, out).version
        assert_same_rows(job(spark, rough_dir, out), outcomes)
        assert Ledger(spark, out).version == version
        accepted = rows_of(outcomes.where("status = 'OK'").orderBy("seq"))
        assert accepted
        return accepted

    return run_job


def assert_stored(spark, out, reference_model):
    tables = Ledger(spark, out).tables
    for table_name in STORED_TABLES:
        assert_same_rows(tables[table_name], reference_model.rows(table_name))


def insert(reference_model, table_name, row):
    table = STORED_TABLES[table_name]
    reference_model.tables[table_name][row[table.key]] = {
        column: row.get(column) for column in table.columns
    }


def refresh_occupancy_flags(reference_model):
    occupied_rooms = {
        stay["room_num"]
        for stay in reference_model.rows("bookings")
        if stay["check_out"] is None
    }
    for room in reference_model.rows("rooms"):
        room["is_occupied"] = room["room_num"] in occupied_rooms


def test_check_in(spark, out, house, accepted_by):
    for outcome in accepted_by(check_in):
        insert(house, "bookings", outcome | {"misc_charges": 0})
        house.tables["rooms"][outcome["room_num"]]["is_occupied"] = True
    assert_stored(spark, out, house)


def test_check_out(spark, out, house, accepted_by):
    for outcome in accepted_by(check_out):
        house.tables["bookings"][outcome["booking_id"]]["check_out"] = outcome[
            "check_out"
        ]
    refresh_occupancy_flags(house)
    assert_stored(spark, out, house)


def test_cancel_bookings(spark, out, house, accepted_by):
    for outcome in accepted_by(cancel_bookings):
        del house.tables["bookings"][outcome["booking_id"]]
        house.tables["rooms"].get(outcome["freed_room"], {})["is_occupied"] = False
    assert_stored(spark, out, house)


def test_record_services(spark, rough_dir, out, house, accepted_by):
    requests_by_seq = {
        request["seq"]: request for request in read_folder(rough_dir)["desk_requests"]
    }
    for outcome in accepted_by(record_services):
        insert(house, "services", requests_by_seq[outcome["seq"]] | outcome)
    assert_stored(spark, out, house)


def test_add_misc_charges(spark, out, house, accepted_by):
    for outcome in accepted_by(add_misc_charges):
        house.tables["bookings"][outcome["booking_id"]]["misc_charges"] = outcome[
            "misc_charges"
        ]
    refresh_occupancy_flags(house)
    assert_stored(spark, out, house)


@pytest.mark.parametrize("job, name", [(add_guests, "guests"), (add_staff, "staff")])
def test_registrations(spark, out, house, accepted_by, job, name):
    for outcome in accepted_by(job):
        insert(house, name, outcome)
    assert_stored(spark, out, house)


def test_apply_profile_requests(spark, rough_dir, out, house, accepted_by):
    accepted_by(apply_profile_requests)
    input_tables = read_folder(rough_dir)
    house.apply_profile_requests("guests", input_tables["guest_requests"])
    house.apply_profile_requests("staff", input_tables["staff_requests"])
    assert_stored(spark, out, house)


def test_operators_can_be_chained_on_in_memory_dataframes(spark):
    def create_df(table_name, rows=()):
        return spark.createDataFrame(list(rows), DECLARED_TABLES[table_name].struct)

    rooms = create_df("rooms", [{"room_num": 1001, "is_occupied": False}])
    tables = Tables.of(
        rooms=rooms,
        guests=create_df("guests"),
        bookings=create_df("bookings"),
        services=create_df("services"),
    )
    for operator, requests in [
        (desk.check_in, arrivals((1001, None))),
        (desk.cancel, make_booking_requests("cancel", 1)),
        (desk.check_in, arrivals((1001, None))),
    ]:
        tables = tables.after(operator(tables, create_df("desk_requests", requests)))
    assert collect_as_dict(tables.bookings, "booking_id", "room_num") == {2: 1001}
