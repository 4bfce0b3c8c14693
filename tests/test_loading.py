import json
from datetime import datetime
from decimal import Decimal

import pytest

from stayledger.plans.imports import (
    apply_defaults,
    assign_ids,
    bulk_load_tables,
    conform_types,
    load_room_inventory,
    load_room_types,
    load_rooms,
)
from stayledger.schema import STORED_TABLES
from stayledger.sources.snapshots import open_tables
from tests.support.folders import (
    assert_same_rows,
    collect_as_dict,
    read_folder,
    rows_of,
)
from tests.support.one_at_a_time import House, normalize_key
from tests.support.stops import stopped_at_commit


def make_import_lines(table, *payloads):
    texts = [
        payload if isinstance(payload, str) else json.dumps(payload)
        for payload in payloads
    ]
    return [
        {"line_no": line_no, "target_table": table, "payload": text}
        for line_no, text in enumerate(texts, 1)
    ]


def assert_loaded(written, reference):
    for name, table in STORED_TABLES.items():
        rows = sorted(rows_of(written[name]), key=lambda row: row[table.key])
        auto_id_rows = [
            row
            for row in rows
            if normalize_key(row[table.key]) not in reference.tables[name]
        ]
        assert_same_rows(rows, reference.rows(name) + auto_id_rows)
        assert [row | {table.key: None} for row in auto_id_rows] == reference.keyless[
            name
        ]
        assert len({row[table.key] for row in rows}) == len(rows)
        if auto_id_rows:
            assert written.last_id(name) == auto_id_rows[-1][table.key]


def test_bulk_load_matches_reference_model(spark, any_dir, out):
    data = read_folder(any_dir)
    reference = House(data)
    statuses = reference.load(data["import_lines"])
    validated_lines = [
        line | {"status": statuses[line["line_no"]]} for line in data["import_lines"]
    ]
    outcomes = collect_as_dict(
        bulk_load_tables(spark, any_dir, out), "line_no", "target_table", "status"
    )
    assert outcomes == {
        line["line_no"]: (line["target_table"], line["status"])
        for line in validated_lines
    }

    written = open_tables(spark, out)
    assert_loaded(written, reference)
    assert_same_rows(
        written.refused_lines,
        [line for line in validated_lines if line["status"] != "OK"],
    )


def test_bulk_load_is_idempotent_after_failure(spark, rough_dir, out):
    data = read_folder(rough_dir)
    reference = House(data)
    statuses = reference.load(data["import_lines"])
    assert len(set(statuses.values())) == 7
    for after_publishing in (False, True):
        with stopped_at_commit(1, after_publishing=after_publishing):
            bulk_load_tables(spark, rough_dir, out)
    assert (
        collect_as_dict(bulk_load_tables(spark, rough_dir, out), "line_no", "status")
        == statuses
    )
    assert_loaded(open_tables(spark, out), reference)


def test_inventory_load_matches_reference_model(spark, any_dir, out):
    data = read_folder(any_dir)
    reference = House(data)
    lines = [
        line
        for line in data["import_lines"]
        if line["target_table"] in ("room_types", "rooms")
    ]
    statuses = reference.load(lines)
    loaded = [
        line
        for line in lines
        if line["target_table"] == "rooms" and statuses[line["line_no"]] == "OK"
    ]
    line_no_by_room = {
        int(json.loads(line["payload"])["room_num"]): line["line_no"] for line in loaded
    }
    null_room_type = dict.fromkeys(STORED_TABLES["room_types"].columns)
    expected = [
        room
        | reference.tables["room_types"].get(
            normalize_key(room["room_type"]), null_room_type
        )
        | {"line_no": line_no_by_room.get(room_num)}
        for room_num, room in reference.tables["rooms"].items()
    ]
    assert_same_rows(load_room_inventory(spark, any_dir, out), expected)
    written = open_tables(spark, out)
    assert_loaded(written, reference)
    assert collect_as_dict(written.refused_lines, "line_no", "status") == {
        n: s for n, s in statuses.items() if s != "OK"
    }


@pytest.mark.parametrize(
    "job, name", [(load_room_types, "room_types"), (load_rooms, "rooms")]
)
def test_single_table_load_matches_reference_model(spark, any_dir, out, job, name):
    data = read_folder(any_dir)
    reference = House(data)
    statuses = reference.load(
        [line for line in data["import_lines"] if line["target_table"] == name]
    )
    loaded = job(spark, any_dir, out)
    assert_same_rows(loaded.drop("line_no"), reference.rows(name))
    assert_same_rows(
        loaded.select("line_no").dropna(),
        [{"line_no": n} for n in statuses if statuses[n] == "OK"],
    )
    assert_loaded(open_tables(spark, out), reference)


def test_non_string_json_values_are_read_as_text_and_last_duplicate_key_wins(
    spark, folder
):
    # All payloads, including the malformed ones, are synthetic.
    payloads = {
        '{"job_position": 12345678.90}': "12345678.90",
        '{"note": "a\\": 1.0", "job_position": -1e3}': "-1e3",
        '{"job_position": true}': "true",
        '{"job_position": {"a":1.5,"b":[2]}, "n": 1}': '{"a":1.5,"b":[2]}',
        '{"job_position": "x\\": 1.0"}': 'x": 1.0',
        '{"job_position": "a", "job_position": "b"}': "b",
        '{"job_position": "a", "job_position": null}': None,
        ' {"Job_Position": "a"} ': "Unallocated",
    }
    source = folder(
        import_lines=make_import_lines(
            "staff", *payloads, '{"job_position": 01}', '{"job_position": NaN}'
        )
    )
    assert collect_as_dict(
        apply_defaults(spark, source), "line_no", "filled_value"
    ) == dict(enumerate(payloads.values(), 1))


def test_conform_types_writes_valid_lines_as_typed_rows(spark, folder, out):
    payloads = [
        {"booking_id": "007", "misc_charges": -2.675},
        {"room_num": "12a"},
        {"check_in": None},
    ]
    lines = make_import_lines("bookings", *payloads)
    now = datetime(2024, 3, 10, 2, 30)
    errors = conform_types(spark, folder(import_lines=lines), out, now=now)
    assert collect_as_dict(errors, "line_no", "column_name", "reason", "raw_value") == {
        2: ("room_num", "UNREADABLE", "12a")
    }
    typed = collect_as_dict(
        open_tables(spark, out).typed_bookings,
        "line_no",
        "booking_id",
        "check_in",
        "misc_charges",
    )
    assert typed == {1: (7, now, Decimal("-2.68")), 3: (None, None, 0)}


def test_id_sequence_continues_across_batches(spark, folder, out):
    existing = [{"service_id": 10, "description": "tea"}]
    first = folder(
        services=existing,
        import_lines=make_import_lines(
            "services", {}, {"service_id": "40"}, {"service_id": None}
        ),
    )
    assert collect_as_dict(assign_ids(spark, first, out), "line_no", "new_id") == {
        1: 41,
        3: 42,
    }
    second = folder(import_lines=make_import_lines("services", {}))
    assert collect_as_dict(assign_ids(spark, second, out), "line_no", "new_id") == {
        1: 43
    }
    assert collect_as_dict(assign_ids(spark, first, out), "line_no", "new_id") == {
        1: 41,
        3: 42,
    }


def test_rejected_line_does_not_advance_id_sequence(spark, folder, out):
    max_id_payload = {"service_id": str(2**63 - 1)}
    lines = make_import_lines(
        "services",
        max_id_payload,
        max_id_payload | {"description": "tea", "booking_id": "5"},
        {"description": "tea"},
    )
    outcomes = bulk_load_tables(spark, folder(import_lines=lines), out)
    assert collect_as_dict(outcomes, "line_no", "status") == {
        1: "NULL_VALUE",
        2: "NO_PARENT",
        3: "OK",
    }
    assert collect_as_dict(
        open_tables(spark, out).services, "service_id", "description"
    ) == {1: "tea"}
