"""Plain-Python reference implementation of the business rules, processing rows and requests sequentially."""

from __future__ import annotations

import json
import re
import unicodedata
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

PERSON_COLUMNS = [
    "email",
    "first_name",
    "middle_initial",
    "last_name",
    "phone",
    "gender",
    "birth_date",
    "address",
]
COLUMNS = {
    "room_types": ["room_type", "daily_cost", "capacity"],
    "rooms": ["room_num", "room_type", "is_occupied"],
    "guests": ["guest_id", *PERSON_COLUMNS],
    "staff": ["staff_id", *PERSON_COLUMNS, "job_position"],
    "bookings": [
        "booking_id",
        "room_num",
        "guest_id",
        "check_in",
        "check_out",
        "misc_charges",
    ],
    "services": ["service_id", "description", "staff_id", "booking_id", "service_cost"],
}
TABLE_BY_KEY = {columns[0]: name for name, columns in COLUMNS.items()}
MAX_LENGTHS = {
    "room_type": 20,
    "job_position": 30,
    "middle_initial": 1,
    "gender": 1,
    "address": 255,
    "description": 255,
}
MAX_LENGTHS |= {"email": 50, "first_name": 50, "last_name": 50}
REQUIRED_COLUMNS = {
    "email",
    "first_name",
    "last_name",
    "phone",
    "gender",
    "address",
    "daily_cost",
    "check_in",
    "description",
}
NOW = "2025-01-01 00:00:00"
DEFAULTS = {
    "job_position": "Unallocated",
    "is_occupied": "false",
    "check_in": NOW,
    "misc_charges": "0",
}


def normalize_key(key):
    if not isinstance(key, str):
        return key
    return "".join(
        char
        for char in unicodedata.normalize("NFD", key.lower())
        if not unicodedata.combining(char)
    )


def read_text(column: str, text: str | None):
    """Parse text into the column's type, raising ValueError if it is invalid for that column."""

    def require(condition) -> None:
        if not condition:
            raise ValueError(text)

    if text is None:
        return None
    if column in MAX_LENGTHS:
        require(len(text) <= MAX_LENGTHS[column])
        return text
    if column == "is_occupied":
        require(text.lower() in ("true", "false", "1", "0"))
        return text.lower() in ("true", "1")
    if column == "birth_date":
        require(str(date.fromisoformat(text)) == text)
        return date.fromisoformat(text)
    if column in ("check_in", "check_out"):
        require(len(text) == 19 and str(datetime.fromisoformat(text)) == text)
        return datetime.fromisoformat(text)
    if column in ("daily_cost", "misc_charges", "service_cost"):
        require(
            re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text)
            and abs(Decimal(text)) < Decimal("99999999.995")
        )
        return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
    limit = 2**31 if column == "capacity" else 2**63
    require(
        re.fullmatch("-?[0-9]+", text)
        and (0 if column.endswith("_id") else -limit) <= int(text) < limit
    )
    return int(text)


def fails_check(table: str, row: dict) -> bool:
    if table == "rooms":
        return len(str(row["room_num"])) != 4
    if table == "room_types":
        return row["daily_cost"] <= 0
    return row.get("phone") is not None and len(str(row["phone"])) != 10


def billed_days(booking: dict) -> int:
    duration = booking["check_out"] - booking["check_in"]
    return abs(duration).days * (-1 if duration < timedelta(0) else 1) + 1


def deduplicate_and_sort(feed: list[dict], *sort_columns: str) -> list[dict]:
    return sorted(
        {row["seq"]: row for row in feed}.values(),
        key=lambda row: [row[name] for name in (*sort_columns, "seq")],
    )


class House:
    """In-memory model of the six hotel tables, each a dictionary indexed by normalized primary key."""

    def __init__(self, data: dict[str, list[dict]]):
        self.tables = {
            name: {normalize_key(row[columns[0]]): dict(row) for row in data[name]}
            for name, columns in COLUMNS.items()
        }
        self.keyless = {name: [] for name in COLUMNS}
        self.bills = []

    def rows(self, table: str) -> list[dict]:
        return list(self.tables[table].values())

    def parents_of(self, table: str, row: dict) -> list[tuple]:
        foreign_keys = [
            column
            for column in COLUMNS[table][1:]
            if column in TABLE_BY_KEY and row[column] is not None
        ]
        return [
            (TABLE_BY_KEY[column], normalize_key(row[column]))
            for column in foreign_keys
        ]

    def load(self, lines: list[dict]) -> dict[int, str]:
        statuses = {line["line_no"]: "MALFORMED" for line in lines}
        for table in COLUMNS:
            for line in sorted(lines, key=lambda line: line["line_no"]):
                if line["target_table"] == table:
                    statuses[line["line_no"]] = self._load_line(table, line["payload"])
        return statuses

    def _load_line(self, table: str, payload: str | None) -> str:
        try:
            fields = json.loads(payload or "")
        except ValueError:
            return "MALFORMED"
        if not isinstance(fields, dict):
            return "MALFORMED"
        try:
            row = {
                column: read_text(column, fields.get(column, DEFAULTS.get(column)))
                for column in COLUMNS[table]
            }
        except ValueError:
            return "BAD_TYPE"
        key = normalize_key(row[COLUMNS[table][0]])
        if any(row[column] is None for column in REQUIRED_COLUMNS & set(row)) or (
            key is None and table.startswith("room")
        ):
            return "NULL_VALUE"
        if fails_check(table, row):
            return "CHECK_FAILED"
        if any(
            parent_key not in self.tables[parent]
            for parent, parent_key in self.parents_of(table, row)
        ):
            return "NO_PARENT"
        if key in self.tables[table]:
            return "DUPLICATE_KEY"
        if key is None:
            self.keyless[table].append(row)
        else:
            self.tables[table][key] = row
        return "OK"

    def broken_rows(self) -> dict[tuple, str]:
        """Return the quarantine reason for each invalid row, keyed by table and normalized key."""
        reasons = {}
        for table, rows in self.tables.items():
            for key, row in rows.items():
                parents = self.parents_of(table, row)
                if fails_check(table, row):
                    reasons[table, key] = "CHECK_FAILED"
                elif any(
                    parent_key not in self.tables[parent]
                    for parent, parent_key in parents
                ):
                    reasons[table, key] = "NO_PARENT"
                elif any(parent in reasons for parent in parents):
                    reasons[table, key] = "PARENT_REMOVED"
        return reasons

    def apply_profile_requests(self, table: str, requests: list[dict]) -> None:
        profiles, (key_column, *value_columns) = self.tables[table], COLUMNS[table]
        for request in deduplicate_and_sort(requests):
            try:
                fields = {
                    name: read_text(name, str(request[name]))
                    for name in value_columns
                    if request[name] is not None
                }
            except ValueError:
                continue
            if fails_check(table, fields):
                continue
            if request["op"] == "patch" and request[key_column] in profiles:
                profiles[request[key_column]] |= fields
            elif request["op"] == "add" and REQUIRED_COLUMNS & set(
                value_columns
            ) <= set(fields):
                new_id = max(profiles, default=0) + 1
                profiles[new_id] = (
                    {key_column: new_id} | dict.fromkeys(value_columns) | fields
                )

    def replay(self, requests: list[dict]) -> dict[int, str]:
        desk = Desk(self.tables)
        statuses = {request["seq"]: desk.answer(request) for request in requests}
        self.bills += desk.bills
        for room_num, room in self.tables["rooms"].items():
            room["is_occupied"] = desk.open_in_room[room_num] > 0
        return statuses

    def summary(self) -> list[dict]:
        metrics = {
            "occupied_rooms": 0,
            "vacant_rooms": 0,
            "earning_bookings": 0,
            "revenue": 0,
        }
        room_types = {
            key: row | metrics for key, row in self.tables["room_types"].items()
        }
        type_by_room = {
            num: room_types.get(normalize_key(room["room_type"]))
            for num, room in self.tables["rooms"].items()
        }
        for room_num, room in self.tables["rooms"].items():
            if type_by_room[room_num]:
                type_by_room[room_num][
                    "occupied_rooms" if room["is_occupied"] else "vacant_rooms"
                ] += 1
        service_totals = Counter()
        for service in self.rows("services"):
            service_totals[service["booking_id"]] += service["service_cost"] or 0
        for booking in self.rows("bookings"):
            room_type = type_by_room.get(booking["room_num"])
            has_total = room_type and None not in (
                booking["check_out"],
                booking["misc_charges"],
            )
            if has_total and booking["guest_id"] in self.tables["guests"]:
                days = billed_days(booking)
                room_type["earning_bookings"] += 1
                room_type["revenue"] += (
                    days * room_type["daily_cost"]
                    + service_totals[booking["booking_id"]]
                    + booking["misc_charges"]
                )
        return [
            {name: row[name] for name in ("room_type", *metrics)}
            for row in room_types.values()
        ]


class Desk:
    def __init__(self, tables: dict[str, dict]):
        self.tables = tables
        self.bookings = tables["bookings"]
        self.services = tables["services"]
        self.used_ids = set(self.bookings)
        self.served = {service["booking_id"] for service in self.services.values()}
        self.open_in_room = Counter(
            row["room_num"]
            for row in self.bookings.values()
            if row["check_out"] is None
        )
        self.last_service_id = max(self.services, default=0)
        self.bills, self.spent = [], Counter()
        for service in self.services.values():
            self.spent[service["booking_id"]] += service["service_cost"] or 0

    def bill(self, booking: dict) -> dict:
        """Compute the current charges for a checked-out booking."""
        room = self.tables["rooms"].get(booking["room_num"], {})
        room_type = self.tables["room_types"].get(normalize_key(room.get("room_type")))
        charges = [None] * 3
        if room_type:
            charges = [
                billed_days(booking) * room_type["daily_cost"],
                self.spent[booking["booking_id"]],
                booking["misc_charges"],
            ]
        columns = ["room_charges", "service_charges", "misc_charges", "total_charges"]
        return dict(zip(columns, [*charges, None if None in charges else sum(charges)]))

    def revenue_of(self, booking_id):
        booking = self.bookings.get(booking_id)
        earns_revenue = (
            booking
            and booking["check_out"]
            and booking["guest_id"] in self.tables["guests"]
        )
        return earns_revenue and self.bill(booking)["total_charges"] or 0

    def answer(self, request: dict) -> str:
        if request["op"] not in ("check_in", "check_out", "misc", "cancel", "service"):
            return "UNKNOWN_OP"
        return (
            getattr(self, request["op"])(
                request, self.bookings.get(request["booking_id"])
            )
            or "OK"
        )

    def check_in(self, request, _):
        is_new_id = (
            request["booking_id"] is not None
            and request["booking_id"] not in self.used_ids
        )
        self.used_ids.add(request["booking_id"])
        if request["room_num"] not in self.tables["rooms"]:
            return "ROOM_NOT_FOUND"
        if self.open_in_room[request["room_num"]]:
            return "ROOM_OCCUPIED"
        if (
            request["guest_id"] is not None
            and request["guest_id"] not in self.tables["guests"]
        ):
            return "GUEST_NOT_FOUND"
        if not is_new_id:
            return "INVALID_VALUE"
        fields = {
            "check_in": request["ts"].replace(microsecond=0),
            "check_out": None,
            "misc_charges": Decimal(0),
        }
        self.bookings[request["booking_id"]] = {
            name: request[name] for name in ("booking_id", "room_num", "guest_id")
        } | fields
        self.open_in_room[request["room_num"]] += 1

    def check_out(self, request, booking):
        if not booking or booking["check_out"]:
            return "BOOKING_NOT_OPEN"
        booking["check_out"] = request["ts"].replace(microsecond=0)
        bill_header = {
            "seq": request["seq"],
            "booking_id": request["booking_id"],
            "check_out": booking["check_out"],
        }
        self.bills.append(bill_header | self.bill(booking))
        self.open_in_room[booking["room_num"]] -= 1

    def misc(self, request, booking):
        if not booking or booking["check_out"]:
            return "BOOKING_NOT_OPEN"
        amounts = booking["misc_charges"], request["amount"]
        booking["misc_charges"] = None if None in amounts else sum(amounts)

    def cancel(self, request, booking):
        if not booking:
            return "BOOKING_NOT_FOUND"
        if request["booking_id"] in self.served:
            return "BOOKING_HAS_SERVICES"
        self.open_in_room[booking["room_num"]] -= booking["check_out"] is None
        del self.bookings[request["booking_id"]]

    def service(self, request, booking):
        cost = request["amount"] and request["amount"].quantize(1, ROUND_HALF_UP)
        if (
            self.tables["staff"].get(request["staff_id"], {}).get("job_position")
            is None
        ):
            return "STAFF_UNAVAILABLE"
        if (
            request["description"] is None
            or len(request["description"]) > 255
            or abs(cost or 0) >= 10**8
        ):
            return "INVALID_VALUE"
        if request["booking_id"] is not None and not booking:
            return "BOOKING_NOT_FOUND"
        self.last_service_id += 1
        fields = {
            name: request[name] for name in ("description", "staff_id", "booking_id")
        }
        self.services[self.last_service_id] = {
            "service_id": self.last_service_id,
            "service_cost": cost,
        } | fields
        self.served.add(request["booking_id"])
        self.spent[request["booking_id"]] += cost or 0
