"""Test data builders for one day in a 25-room hotel, small enough to verify by hand. All personal data is synthetic."""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import count

START_TIME = datetime(2025, 6, 1, 8)
# Room type -> (daily cost, capacity, door numbers on each of the five floors).
ROOM_TYPES = {
    "standard": (2500, 2, [1, 2]),
    "deluxe": (3500, 2, [3]),
    "premium": (5000, 4, [4]),
    "suite": (7000, 6, [5]),
}
_seq_counter = count(1)


def inventory_lines() -> list[dict]:
    rows = [
        ("rooms", {"room_num": 1000 * floor + door_num, "room_type": name})
        for name, (_, _, door_nums) in ROOM_TYPES.items()
        for floor in range(1, 6)
        for door_num in door_nums
    ]
    rows += [
        ("room_types", {"room_type": name, "daily_cost": cost, "capacity": capacity})
        for name, (cost, capacity, _) in ROOM_TYPES.items()
    ]
    return [
        {"line_no": n, "target_table": table, "payload": json.dumps(row)}
        for n, (table, row) in enumerate(rows)
    ]


def make_request(op: str, **fields) -> dict:
    """Build a request with the next sequence number and, by default, a later timestamp on the same day."""
    seq = next(_seq_counter)
    ts = START_TIME + timedelta(seconds=seq)
    if fields.get("amount") is not None:
        fields["amount"] = Decimal(fields["amount"])
    return {"seq": seq, "ts": ts, "received_at": ts, "op": op, **fields}


def make_registration(index: int, **overrides) -> dict:
    defaults = {
        "email": f"person{index}@x.example",
        "first_name": f"First{index}",
        "middle_initial": "",
        "last_name": f"Last{index}",
        "phone": 5550000000 + index,
        "gender": "o",
        "birth_date": "1990-01-31",
        "address": f"{index} Quay",
    }
    return make_request("add", **defaults | overrides)


def arrivals(*rooms_and_guests) -> list[dict]:
    return [
        make_request("check_in", room_num=room_num, guest_id=guest_id)
        for room_num, guest_id in rooms_and_guests
    ]


def make_booking_requests(op: str, *booking_ids) -> list[dict]:
    return [make_request(op, booking_id=booking_id) for booking_id in booking_ids]


def make_charge_requests(*bookings_and_amounts) -> list[dict]:
    return [
        make_request("misc", booking_id=booking_id, amount=amount)
        for booking_id, amount in bookings_and_amounts
    ]


def service(booking_id, amount, staff_id=1, description="tea") -> dict:
    return make_request(
        "service",
        staff_id=staff_id,
        booking_id=booking_id,
        description=description,
        amount=amount,
    )
