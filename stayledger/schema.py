"""Schemas and constraints for the six stored tables and the feeds that update them.

Readers, validators, audits and loaders all use these definitions, so each constraint is declared once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
FLAG = BooleanType()
DATE = DateType()
TIME = TimestampNTZType()
PRICE = DecimalType(10, 2)
# Aggregated prices in reports.
MONEY = DecimalType(18, 2)
# Stored running totals, which must stay exact however many charges are posted.
BALANCE = DecimalType(38, 2)

# Default timestamp that jobs use as the current time.
AS_OF = datetime(2025, 1, 1)


@dataclass(frozen=True)
class Check:
    """A CHECK constraint on a single column. Null values pass."""

    rule: str
    holds: Callable[[Column], Column]

    def broken_by(self, value: Column) -> Column:
        return self.holds(value).eqNullSafe(False)


@dataclass(frozen=True)
class Default:
    """The default value for an omitted column, as a string template; ``{now}`` expands to the load timestamp."""

    template: str | None

    def text(self, now: datetime) -> str | None:
        return self.template and self.template.format(now=now.isoformat(" ", "seconds"))


@dataclass(frozen=True)
class Field:
    """A column and its constraints. ``parent`` names the table that a nullable foreign key references.

    ``dtype`` is the type of incoming values. A running balance is stored as the wider ``widens_to`` type once
    a charge is posted to it.
    """

    name: str
    dtype: DataType
    required: bool = False
    max_length: int | None = None
    check: Check | None = None
    parent: str | None = None
    default: Default | None = None
    widens_to: DataType | None = None


@dataclass(frozen=True)
class Table:
    """A table schema whose first field is the primary key. With ``auto_key``, missing keys are generated."""

    name: str
    fields: tuple[Field, ...]
    auto_key: bool = False

    @property
    def key_field(self) -> Field:
        return self.fields[0]

    @property
    def key(self) -> str:
        return self.key_field.name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def details(self) -> tuple[Field, ...]:
        """The non-key fields."""
        return self.fields[1:]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def checked(self) -> list[Field]:
        return [field for field in self.fields if field.check]

    @property
    def struct(self) -> StructType:
        return StructType(
            [StructField(field.name, field.dtype) for field in self.fields]
        )

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    def issues(self, field: Field) -> bool:
        """Return whether the field is a key that is auto-generated when missing."""
        return self.auto_key and field.name == self.key


def _length_check(length: int) -> Check:
    return Check(
        f"{length} characters", lambda value: F.length(value.cast(TEXT)) == length
    )


def _person_fields(birth_date_type: DataType) -> tuple[Field, ...]:
    return (
        Field("email", TEXT, required=True, max_length=50),
        Field("first_name", TEXT, required=True, max_length=50),
        Field("middle_initial", TEXT, max_length=1),
        Field("last_name", TEXT, required=True, max_length=50),
        Field("phone", LONG, required=True, check=_length_check(10)),
        Field("gender", TEXT, required=True, max_length=1),
        Field("birth_date", birth_date_type),
        Field("address", TEXT, required=True, max_length=255),
    )


def _request_feed(name: str, *payload_fields: Field) -> Table:
    """Build a request feed schema. ``seq`` orders the requests, and rows with the same ``seq`` are duplicates."""
    header_fields = (Field("seq", LONG), Field("ts", TIME), Field("op", TEXT))
    return Table(name, (*header_fields, *payload_fields, Field("received_at", TIME)))


ROOM_TYPES = Table(
    "room_types",
    (
        Field("room_type", TEXT, required=True, max_length=20),
        Field(
            "daily_cost",
            PRICE,
            required=True,
            check=Check("above 0", lambda cost: cost > 0),
        ),
        Field("capacity", INT),
    ),
)
ROOMS = Table(
    "rooms",
    (
        Field("room_num", LONG, required=True, check=_length_check(4)),
        Field("room_type", TEXT, max_length=20, parent="room_types"),
        Field("is_occupied", FLAG, default=Default("false")),
    ),
)
GUESTS = Table(
    "guests",
    (Field("guest_id", LONG, required=True), *_person_fields(DATE)),
    auto_key=True,
)
STAFF = Table(
    "staff",
    (
        Field("staff_id", LONG, required=True),
        *_person_fields(DATE),
        Field("job_position", TEXT, max_length=30, default=Default("Unallocated")),
    ),
    auto_key=True,
)
BOOKINGS = Table(
    "bookings",
    (
        Field("booking_id", LONG, required=True),
        Field("room_num", LONG, parent="rooms"),
        Field("guest_id", LONG, parent="guests"),
        Field("check_in", TIME, required=True, default=Default("{now}")),
        Field("check_out", TIME, default=Default(None)),
        Field("misc_charges", PRICE, default=Default("0"), widens_to=BALANCE),
    ),
    auto_key=True,
)
SERVICES = Table(
    "services",
    (
        Field("service_id", LONG, required=True),
        Field("description", TEXT, required=True, max_length=255),
        Field("staff_id", LONG, parent="staff"),
        Field("booking_id", LONG, parent="bookings"),
        Field("service_cost", PRICE),
    ),
    auto_key=True,
)

# In dependency order: parent tables precede the tables that reference them.
STORED_TABLES = {
    table.name: table
    for table in (ROOM_TYPES, ROOMS, GUESTS, STAFF, BOOKINGS, SERVICES)
}
AUTO_KEY_TABLES = tuple(table for table in STORED_TABLES.values() if table.auto_key)

DESK_OPS = ("check_in", "check_out", "cancel", "service", "misc")
_DESK_ARGUMENT_FIELDS = (
    Field("room_num", LONG),
    Field("booking_id", LONG),
    Field("guest_id", LONG),
    Field("staff_id", LONG),
    Field("description", TEXT),
    Field("amount", PRICE),
)

FEEDS = {
    feed.name: feed
    for feed in (
        _request_feed("guest_requests", Field("guest_id", LONG), *_person_fields(TEXT)),
        _request_feed(
            "staff_requests",
            Field("staff_id", LONG),
            *_person_fields(TEXT),
            Field("job_position", TEXT),
        ),
        _request_feed("desk_requests", *_DESK_ARGUMENT_FIELDS),
        _request_feed("desk_log", *_DESK_ARGUMENT_FIELDS),
        _request_feed("booking_changes", *BOOKINGS.fields),
        Table(
            "import_lines",
            (
                Field("line_no", LONG),
                Field("target_table", TEXT),
                Field("payload", TEXT),
            ),
        ),
    )
}
