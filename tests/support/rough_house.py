"""Generate a small random hotel dataset with a high rate of edge cases and invalid records.

Keys are skewed: one room, guest, employee and booking each account for about a third of the rows with that
foreign key. Timestamps cluster around midnight and a daylight-saving gap. All personal data and corrupted text
are synthetic.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import cycle
from random import Random

from stayledger.schema import DESK_OPS

ROOM_TYPES = {
    "Loft": "120.50",
    "atelier": "120.50",
    "cabaña": "310.00",
    "Écurie": "120.50",
    "courtyard": "0.00",
}
ROOM_TYPE_SPELLINGS = [
    *ROOM_TYPES,
    "LOFT",
    "CABANA",
    "caban\u0303a",
    "ecurie",
    "loft ",
    "",
    "annex",
    None,
]
ROOM_NUMBERS = [*range(1001, 1037), -214, 77, 123456]
FIRST_NAMES = [
    "Ana",
    "ana ",
    "Anna",
    "Nna",
    "Ána",
    "",
    "Ян",
    "An𠀋",
    'A "n", a',
    "Ana B",
    "x" * 50,
]
LAST_NAMES = ["Bo", " BO", "Boo", "Ob", "o", "B\\o", ""]
SHARED_EMAILS = ["", " ", "Desk@x.example ", "desk@x.example"]
ADDRESSES = [
    "1 Quay",
    ' "2", Row ',
    "3 Walk\nTown",
    "4 Rise\r\nTown\r",
    "",
    "\\",
    "#5",
    '""',
    "NULL",
    "é" * 255,
]
DESCRIPTIONS = [
    "Tea",
    "tea ",
    " TEA",
    "Café",
    "cafe",
    "Late  supper",
    "Laundry",
    "",
    " ",
    "Ωmega",
    "𠀋",
    "ｚ",
]
GUESTS, STAFF, BOOKINGS = 150, 20, 700

INTEGER_TEXTS = [
    "007",
    "-0",
    "-3",
    "",
    " 5",
    "5\n",
    "1.0",
    "+4",
    "٣",
    "9" * 20,
    "0" * 30 + "12",
    None,
]
MONEY_TEXTS = [
    "1.005",
    "-1.005",
    "0.004",
    "0.004" + "9" * 50,
    "99999999.994",
    "99999999.995",
]
MONEY_TEXTS += ["1e3", ".5", "5.", "1,000", "", None]
EDGE_CASE_TEXTS = {
    "birth_date": [
        "0001-01-01",
        "0000-01-01",
        "1582-10-10",
        "2023-02-29",
        "2024-02-29",
        "2024-2-3",
        "",
        None,
    ],
    "check_in": [
        "2024-03-10 02:30:00",
        "2024-01-01 24:00:00",
        "2024-01-01T10:00:00",
        "2024-01-01 10:00:60",
        None,
    ],
    "check_out": ["2024-02-30 10:00:00", "2024-01-01", "0001-01-01 00:00:00", ""],
    "is_occupied": ["TRUE", "1", "0", "yes", "t", "", None],
    "capacity": ["2147483647", "2147483648", "-1", "two"],
    "phone": ["-123456789", "123456789", "0123456789", "01234567890", *INTEGER_TEXTS],
    "room_type": ["y" * 21, "é" * 20, None],
    "daily_cost": MONEY_TEXTS,
    "misc_charges": MONEY_TEXTS,
    "service_cost": MONEY_TEXTS,
}
INVALID_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    "[{}]",
    '"x"',
    '{"a":"b"',
    '{"a":"b"} x',
    "{'a':'b'}",
    "{},{}",
    '{"a":"b"}]',
]


class _DataGenerator(Random):
    def rarely(self, edge_cases: list, default, probability: float = 0.08):
        return self.choice(edge_cases) if self.random() < probability else default

    def key(self, known_keys) -> int | None:
        return self.rarely(
            [None, 999_999, 0],
            known_keys[0] if self.random() < 0.36 else self.choice(known_keys),
        )

    def id_up_to(self, max_id: int) -> int | None:
        return self.key(range(1, max_id + 1))

    def money(self) -> Decimal | None:
        edge_cases = [
            None,
            "0",
            "-12.50",
            "0.50",
            "4000",
            "99999999.49",
            "99999999.50",
            "-99999999.50",
        ]
        amount = self.rarely(edge_cases, f"{self.randrange(500, 9000) / 100:.2f}", 0.12)
        return amount and Decimal(amount)

    def time(self) -> datetime:
        days = [
            (2024, 3, 9),
            (2024, 3, 10),
            (2023, 2, 28),
            (2023, 3, 1),
            (2022, 3, 1),
            (2024, 12, 31),
            (2021, 1, 1),
        ]
        day = datetime(
            *self.rarely(
                [(1969, 12, 31), (2020, 12, 30), (2025, 1, 1)], self.choice(days)
            )
        )
        microseconds = self.rarely([1, 500_000, 999_999], 0, 0.2)
        return day + timedelta(
            hours=self.choice([0, 2.5, 14, 23, 24, 72]), microseconds=microseconds
        )

    def person(self) -> dict:
        birth_dates = [
            None,
            date(2000, 2, 29),
            date(1983, 3, 1),
            date(2024, 3, 10),
            date(2030, 1, 1),
        ]
        return {
            "email": self.rarely(
                SHARED_EMAILS, f"{self.randrange(200)}@x.example", 0.3
            ),
            "first_name": self.choice(FIRST_NAMES),
            "middle_initial": self.choice([None, "", "Q", "𠀋"]),
            "last_name": self.choice(LAST_NAMES),
            "phone": self.rarely(
                [123, -123456789, 12345678901], 5550000000 + self.randrange(200)
            ),
            "gender": self.choice(["m", "F", "o", "x", ""]),
            "birth_date": self.rarely(birth_dates, date(1900, 1, 1), 0.65),
            "address": self.choice(ADDRESSES),
        }

    def employee(self) -> dict:
        return self.person() | {
            "job_position": self.choice(["Chef", "chef", "chef ", "", "Porter", None])
        }

    def booking(self) -> dict:
        check_in = self.time()
        duration = timedelta(
            hours=self.choice([0, 2, 21.5, 24, 24, 48, 60, 900, -1, -30, -48])
        )
        duration += timedelta(microseconds=self.rarely([-1, 1, 600_000], 0, 0.2))
        return {
            "room_num": self.key(ROOM_NUMBERS),
            "guest_id": self.id_up_to(GUESTS),
            "check_in": check_in,
            "check_out": self.rarely([None], check_in + duration, 0.06),
            "misc_charges": self.money(),
        }

    def service(self) -> dict:
        return {
            "description": self.rarely(
                [f"note {self.random()}"], self.choice(DESCRIPTIONS)
            ),
            "staff_id": self.id_up_to(STAFF),
            "booking_id": self.id_up_to(BOOKINGS + 40),
            "service_cost": self.money(),
        }

    def as_feed(self, requests: list[dict]) -> list[dict]:
        """Assign sequence numbers and timestamps to requests, injecting late, out-of-order and duplicate events."""
        rows, seq, clock = [], -500, datetime(2025, 3, 1)
        for request in requests:
            seq += self.rarely([10**13], self.randrange(1, 50), 0.01)
            clock += timedelta(seconds=self.choice([0, 0.25, 1800, 2400]))
            ts = clock - timedelta(hours=self.rarely([1, 30], 0, 0.03))
            delay = timedelta(
                seconds=self.rarely([-5, 7200, 86_400, 86_400.000001, 400_000], 0, 0.12)
            )
            op = self.rarely(
                [None, request["op"].upper(), "transfer"], request["op"], 0.01
            )
            rows += [
                request | {"seq": seq, "ts": ts, "op": op, "received_at": ts + delay}
            ] * self.rarely([2, 3], 1, 0.05)
        self.shuffle(rows)
        return rows

    def profile_request(self, key_column: str, max_id: int, profile: dict) -> dict:
        op = self.choice(["add", "patch", "patch"])
        birth_date = profile["birth_date"] and profile["birth_date"].isoformat()
        profile |= {
            "birth_date": self.rarely(EDGE_CASE_TEXTS["birth_date"], birth_date, 0.15)
        }
        profile |= self.rarely(
            [{"email": None}, {"gender": "mf"}, {"last_name": "é" * 51}], {}, 0.15
        )
        fields = {
            name: value
            for name, value in profile.items()
            if op == "add" or self.random() < 0.2
        }
        return fields | {"op": op, key_column: self.id_up_to(max_id + 60)}

    def booking_change(self) -> dict:
        op = self.choice(["insert", "update", "delete"])
        return {
            "op": op,
            "booking_id": self.id_up_to(BOOKINGS + 50) or 1,
            **self.booking(),
        }

    def desk_call(self, op: str, booking_id: int | None) -> dict:
        return {
            "op": op,
            "room_num": self.key(ROOM_NUMBERS),
            "booking_id": booking_id,
            "guest_id": self.id_up_to(GUESTS + 8),
            "staff_id": self.id_up_to(STAFF + 3),
            "description": self.rarely(
                [None, "x" * 256, "𠀋" * 255], self.choice(DESCRIPTIONS)
            ),
            "amount": self.money(),
        }

    def desk_log(self, bookings: list[dict]) -> list[dict]:
        """Generate front-desk requests for mostly short stays, so that each room is booked many times."""
        requests, next_id = [], BOOKINGS + 1
        pending_ids = [
            row["booking_id"] for row in bookings[1:] if row["check_out"] is None
        ] * 3
        for _ in range(900):
            booking_id = self.rarely([None, 5, next_id - 3, next_id + 2], next_id)
            requests.append(self.desk_call("check_in", booking_id))
            requests += [
                self.desk_call(self.choice(["service", "misc"]), 1) for _ in range(2)
            ]
            requests.append(
                self.desk_call(
                    self.choice(["service", "misc", "cancel"]),
                    next_id + self.randrange(-6, 2),
                )
            )
            pending_ids += [booking_id] * 3
            while len(pending_ids) > self.rarely([0], 20):
                id_to_close = pending_ids.pop(self.randrange(len(pending_ids)))
                requests.append(
                    self.desk_call(
                        self.rarely(["cancel"], "check_out", 0.05), id_to_close
                    )
                )
            next_id += 1
        return requests

    def import_line(self, line_no: int) -> dict:
        room_type = self.choice([*ROOM_TYPE_SPELLINGS, "Yurt", "YÜRT", "pod", "annex"])
        room_num = self.key(range(1020, 1070))
        booking = self.booking() | {
            "room_num": room_num,
            "guest_id": self.id_up_to(GUESTS + 90),
        }
        row_by_table = {
            "room_types": {
                "room_type": room_type,
                "daily_cost": self.money(),
                "capacity": 2,
            },
            "rooms": {
                "room_num": room_num,
                "room_type": room_type,
                "is_occupied": "true",
            },
            "guests": {
                "guest_id": self.key(range(GUESTS + 90, GUESTS - 9, -1)),
                **self.person(),
            },
            "staff": {"staff_id": self.id_up_to(3 * STAFF), **self.employee()},
            "bookings": {
                "booking_id": self.key(range(BOOKINGS + 60, BOOKINGS - 9, -1)),
                **booking,
            },
            "services": {"service_id": self.id_up_to(6000), **self.service()},
        }
        target_table, row = self.choice(list(row_by_table.items()))
        fields = {"clerk_note": 'a: 1, "b": 2.50'}
        for name, value in row.items():
            edge_cases = EDGE_CASE_TEXTS.get(
                name, INTEGER_TEXTS if isinstance(value, int) else ["z" * 256, None]
            )
            if self.random() > 0.04:
                fields[name] = self.rarely(
                    edge_cases, None if value is None else str(value), 0.06
                )
        return {
            "line_no": line_no,
            "target_table": self.rarely(
                [None, "Guests", "invoices"], target_table, 0.02
            ),
            "payload": self.rarely(
                [*INVALID_PAYLOADS, "{}"],
                json.dumps(fields, ensure_ascii=line_no % 2 == 0),
                0.05,
            ),
        }


def generate_messy_dataset(seed: int) -> dict[str, list[dict]]:
    """Generate the rows of every table and feed, keyed by name."""
    rng = _DataGenerator(seed)
    room_types = [
        {"room_type": name, "daily_cost": Decimal(cost), "capacity": 2}
        for name, cost in ROOM_TYPES.items()
    ]
    room_types.append(
        {
            "room_type": "tree house",
            "daily_cost": Decimal("99999999.99"),
            "capacity": None,
        }
    )
    occupancy_flags = cycle([False, False, True, None])
    rooms = [
        {
            "room_num": room_num,
            "room_type": spelling,
            "is_occupied": next(occupancy_flags),
        }
        for room_num, spelling in zip(ROOM_NUMBERS, cycle(ROOM_TYPE_SPELLINGS))
    ]
    staff = [{"staff_id": i + 1, **rng.employee()} for i in range(STAFF)]
    staff[0] |= {"job_position": "Shared login", "phone": 5550000000}
    bookings = [{"booking_id": i + 1, **rng.booking()} for i in range(BOOKINGS)]
    bookings[0] |= {"room_num": 1002, "check_out": None, "misc_charges": Decimal(0)}
    feeds = {
        "guest_requests": [
            rng.profile_request("guest_id", GUESTS, rng.person()) for _ in range(900)
        ],
        "staff_requests": [
            rng.profile_request("staff_id", STAFF, rng.employee()) for _ in range(200)
        ],
        "desk_requests": [
            rng.desk_call(rng.choice(DESK_OPS), rng.id_up_to(BOOKINGS))
            for _ in range(2500)
        ],
        "desk_log": rng.desk_log(bookings),
        "booking_changes": [rng.booking_change() for _ in range(1500)],
    }
    return {
        "room_types": room_types,
        "rooms": rooms,
        "guests": [{"guest_id": i + 1, **rng.person()} for i in range(GUESTS)],
        "staff": staff,
        "bookings": bookings,
        "services": [{"service_id": 3 * i + 1, **rng.service()} for i in range(1200)],
        "import_lines": [
            rng.import_line(line_no) for line_no in rng.sample(range(1, 9000), 2000)
        ],
        **{name: rng.as_feed(requests) for name, requests in feeds.items()},
    }
