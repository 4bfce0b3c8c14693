from stayledger.ledger import Ledger
from stayledger.plans.bills import billing, reservations
from stayledger.plans.full_run import run_end_to_end
from stayledger.plans.rooms import occupied_rooms, vacant_rooms
from stayledger.schema import STORED_TABLES
from stayledger.sources.snapshots import open_tables
from tests.support.folders import assert_same_rows, read_folder
from tests.support.one_at_a_time import House, deduplicate_and_sort
from tests.support.stops import stopped_at_commit


def run_reference_model(input_dir):
    data = read_folder(input_dir)
    reference = House(data)
    reference.load(
        [
            line
            for line in data["import_lines"]
            if line["target_table"] in ("room_types", "rooms")
        ]
    )
    reference.apply_profile_requests("guests", data["guest_requests"])
    reference.apply_profile_requests("staff", data["staff_requests"])
    reference.replay(deduplicate_and_sort(data["desk_log"]))
    return reference


def assert_published(spark, out, summary, reference):
    assert_same_rows(summary, reference.summary())
    published = open_tables(spark, out)
    for name in STORED_TABLES:
        assert_same_rows(published[name], reference.rows(name))


def test_full_run_matches_reference_model(spark, any_dir, out):
    assert_published(
        spark, out, run_end_to_end(spark, any_dir, out), run_reference_model(any_dir)
    )


def test_full_run_publishes_atomically_and_recovers_from_failure_at_each_stage(
    spark, rough_dir, out
):
    for commit in (1, 2, 2, 2, 2):
        with stopped_at_commit(commit):
            run_end_to_end(spark, rough_dir, out)
        assert Ledger(spark, out).version == 0
    reference = run_reference_model(rough_dir)
    for _ in range(2):
        assert_published(spark, out, run_end_to_end(spark, rough_dir, out), reference)
    assert Ledger(spark, out).version == 1

    for report in (reservations, billing, vacant_rooms, occupied_rooms):
        assert_same_rows(open_tables(spark, out)[report.__name__], report(spark, out))
    data = read_folder(rough_dir)
    stages = open_tables(spark, f"{out}/stages")
    for feed in ("guest_requests", "staff_requests", "desk_log"):
        assert stages[f"{feed}_outcomes"].count() == len(
            deduplicate_and_sort(data[feed])
        )
