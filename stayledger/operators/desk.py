"""Batch operators for front-desk calls, one per call type.

Each operator is equivalent to processing its calls sequentially in seq order. Conflicts are resolved by
aggregation rather than by sorting all conflicting calls in one partition. Rejected calls have no side effects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.functions.money import add_to_balance, strict_sum
from stayledger.functions.stays import is_open
from stayledger.functions.text_forms import parse_value
from stayledger.functions.times import truncate_to_seconds
from stayledger.operators.billing import (
    CHARGE_COLUMNS,
    apply_services_to_bills,
    build_check_out_bills,
)
from stayledger.operators.feeds import (
    OK,
    filter_accepted,
    first_matching_status,
    is_ok,
    deduplicate_by_seq,
)
from stayledger.operators.rooms import (
    refresh_occupied_flags,
    set_occupied_flags,
    join_rooms,
)
from stayledger.operators.running import (
    RangeSlices,
    with_row_number,
    running_max,
    running_sum,
)
from stayledger.operators.skew import lookup_join, flag_key_exists, prefilter_by_keys
from stayledger.schema import BOOKINGS, MONEY, PRICE, SERVICES, TIME
from stayledger.sources.scratch import materialise
from stayledger.tables import Change, Edit, Tables

SERVICE_ARGUMENTS = ("staff_id", "booking_id", "description", "amount")


def mark_unknown_guest(tables: Tables, calls: DataFrame, like: DataFrame) -> DataFrame:
    """Add an ``unknown_guest`` flag to check-in calls. A null ``guest_id`` is allowed and is not flagged."""
    flagged = flag_key_exists(
        calls, tables.guests, "guest_id", "guest_known", spread_by="seq", like=like
    )
    return flagged.withColumn(
        "unknown_guest", F.col("guest_id").isNotNull() & ~F.col("guest_known")
    )


def build_new_bookings(check_ins: DataFrame) -> DataFrame:
    """Build an open booking for each accepted check-in."""
    initial_values = {
        "check_in": truncate_to_seconds(F.col("ts")),
        "check_out": F.lit(None).cast(TIME),
        "misc_charges": F.lit(0).cast(PRICE),
    }
    return check_ins.withColumns(initial_values).select(*BOOKINGS.columns)


def check_in(tables: Tables, requests: DataFrame) -> Change:
    """Assign each room flagged as vacant to its earliest request with a known or null guest."""
    calls = mark_unknown_guest(
        tables, deduplicate_by_seq(requests, "ts", "room_num", "guest_id"), requests
    )
    room_flags = tables.rooms.select(
        "room_num", "is_occupied", F.lit(True).alias("room_known")
    )
    calls = materialise(join_rooms(calls, room_flags, "left", spread_by="seq"))

    first_requests = (
        calls.where(~F.col("is_occupied") & ~F.col("unknown_guest"))
        .groupBy("room_num")
        .agg(
            F.min("seq").alias("seq"),
            *(F.min_by(name, "seq").alias(name) for name in ("ts", "guest_id")),
        )
    )
    last_id = tables.last_id("bookings")
    accepted = materialise(
        with_row_number(
            first_requests, "booking_id", ["seq"], after=last_id, like=calls
        )
    )

    status = first_matching_status(
        ("ROOM_NOT_FOUND", F.col("room_known").isNull()),
        ("ROOM_OCCUPIED", F.col("is_occupied") | (F.col("won_at") < F.col("seq"))),
        ("ROOM_STATUS_UNKNOWN", F.col("is_occupied").isNull()),
        ("GUEST_NOT_FOUND", F.col("unknown_guest")),
    )
    room_assignments = accepted.select(
        "room_num", "booking_id", F.col("seq").alias("won_at")
    )
    outcomes = (
        join_rooms(calls, room_assignments, "left", spread_by="seq")
        .withColumn("status", status)
        .select(
            "seq",
            "room_num",
            "guest_id",
            "status",
            F.when(is_ok(), F.col("booking_id")).alias("booking_id"),
            F.when(is_ok(), truncate_to_seconds(F.col("ts"))).alias("check_in"),
        )
    )
    edits = [
        Edit("bookings", "append", build_new_bookings(accepted)),
        set_occupied_flags(tables, accepted, occupied=True),
    ]
    return Change(edits, outcomes, {"bookings": last_id + accepted.count()})


def check_out(tables: Tables, requests: DataFrame) -> Change:
    """Close each open booking on its earliest request and return its bill in the outcomes."""
    first_requests = requests.groupBy("booking_id").agg(
        F.min("seq").alias("seq"),
        truncate_to_seconds(F.min_by("ts", "seq")).alias("check_out"),
    )
    closed = materialise(
        _get_open_bookings(tables).drop("check_out").join(first_requests, "booking_id")
    )
    bills = build_check_out_bills(
        tables, closed, prefilter_by_keys(tables.services, closed, "booking_id")
    ).drop("booking_id")
    # Bills are joined on seq, so only the request that closed the booking gets a match.
    status = first_matching_status(("BOOKING_NOT_OPEN", F.col("check_out").isNull()))
    outcomes = (
        deduplicate_by_seq(requests, "booking_id")
        .join(bills, "seq", "left")
        .select(
            "seq", "booking_id", status.alias("status"), "check_out", *CHARGE_COLUMNS
        )
    )
    return Change(_update_bookings(tables, closed), outcomes)


def cancel(tables: Tables, requests: DataFrame) -> Change:
    """Delete each booking without services on its earliest request, and free the room if the stay was open."""
    first_requests = requests.groupBy("booking_id").agg(F.min("seq").alias("first_seq"))
    occupied_room = F.when(is_open(), F.col("room_num")).alias("room_num")
    requested_bookings = tables.bookings.select("booking_id", occupied_room).join(
        first_requests, "booking_id"
    )
    targets = materialise(mark_has_services(tables, requested_bookings, first_requests))

    already_cancelled = ~F.col("has_services") & (F.col("first_seq") < F.col("seq"))
    status = first_matching_status(
        ("BOOKING_NOT_FOUND", F.col("first_seq").isNull() | already_cancelled),
        ("BOOKING_HAS_SERVICES", F.col("has_services")),
    )
    outcomes = (
        lookup_join(
            deduplicate_by_seq(requests, "booking_id"),
            targets,
            "booking_id",
            "left",
            spread_by="seq",
            like=requests,
        )
        .withColumn("status", status)
        .select(
            "seq",
            "booking_id",
            "status",
            F.when(is_ok(), F.col("room_num")).alias("freed_room"),
        )
    )
    deleted = targets.where(~F.col("has_services"))
    edits = [
        Edit("bookings", "delete", deleted.select("booking_id")),
        set_occupied_flags(tables, deleted, occupied=False),
    ]
    return Change(edits, outcomes, {"bookings": tables.last_id("bookings")})


def mark_has_services(
    tables: Tables, bookings: DataFrame, booking_ids: DataFrame
) -> DataFrame:
    """Add a ``has_services`` flag to one row per booking. The flag is only reliable for ids in ``booking_ids``."""
    ids_with_services = (
        prefilter_by_keys(tables.services, booking_ids, "booking_id")
        .select("booking_id")
        .distinct()
    )
    flagged = bookings.join(
        ids_with_services.withColumn("has_services", F.lit(True)), "booking_id", "left"
    )
    return flagged.fillna(False, ["has_services"])


def service_cost() -> Column:
    """Round a service call's amount to whole units, returning null if it overflows ``PRICE``."""
    return F.round("amount").try_cast(PRICE)


def validate_service_calls(
    tables: Tables, calls: DataFrame, like: DataFrame
) -> DataFrame:
    """Add ``service_cost`` and a ``refusal`` reason from the checks that do not depend on the booking."""
    active_staff = tables.staff.where(F.col("job_position").isNotNull())
    calls = flag_key_exists(
        calls, active_staff, "staff_id", "employed", spread_by="seq", like=like
    )
    cost = service_cost()
    description = parse_value(F.col("description"), SERVICES.field("description"))
    rejection_reason = first_matching_status(
        ("STAFF_UNAVAILABLE", ~F.col("employed")),
        (
            "INVALID_VALUE",
            description.isNull() | (F.col("amount").isNotNull() & cost.isNull()),
        ),
        otherwise=None,
    )
    return calls.withColumns({"service_cost": cost, "refusal": rejection_reason}).drop(
        "employed", "amount"
    )


def assign_service_ids(tables: Tables, validated_calls: DataFrame) -> Change:
    """Assign ids to accepted service calls in seq order and append them. The outcomes are the calls with those ids."""
    last_id = tables.last_id("services")
    numbered = with_row_number(
        validated_calls, "service_id", ["seq"], after=last_id, only=is_ok()
    )
    edit = Edit(
        "services", "append", filter_accepted(numbered).select(*SERVICES.columns)
    )
    return Change(
        [edit],
        numbered,
        {"services": last_id + filter_accepted(validated_calls).count()},
    )


def record_services(tables: Tables, requests: DataFrame) -> Change:
    """Record services provided by current staff. ``booking_id`` must be null or match an open or closed booking."""
    calls = validate_service_calls(
        tables, deduplicate_by_seq(requests, *SERVICE_ARGUMENTS), requests
    )
    flagged = flag_key_exists(
        calls, tables.bookings, "booking_id", "booked", spread_by="seq", like=requests
    )
    booking_status = first_matching_status(
        ("BOOKING_NOT_FOUND", F.col("booking_id").isNotNull() & ~F.col("booked"))
    )
    validated_calls = materialise(
        flagged.withColumn("status", F.coalesce("refusal", booking_status))
    )
    services_change = assign_service_ids(tables, validated_calls)
    cost = F.when(is_ok(), F.col("service_cost")).alias("service_cost")
    outcomes = services_change.outcomes.select(
        "seq", "staff_id", "booking_id", "status", "service_id", cost
    )
    return Change(outcomes=outcomes) + services_change


def record_services_and_update_bills(tables: Tables, requests: DataFrame) -> Change:
    """Record services and merge the affected bills into the stored ``bills`` table."""
    services_change = record_services(tables, requests)
    outcomes = materialise(services_change.outcomes)
    return (
        Change(
            [
                Edit(
                    "bills",
                    "merge",
                    apply_services_to_bills(tables.bills, filter_accepted(outcomes)),
                )
            ],
            outcomes,
        )
        + services_change
    )


def add_misc_charges(tables: Tables, requests: DataFrame) -> Change:
    """Add miscellaneous charges to open bookings. A null amount makes the booking's charge null from that call on."""
    balances = _get_open_bookings(tables).select(
        "booking_id", "misc_charges", F.lit(OK).alias("status")
    )
    calls = deduplicate_by_seq(requests, "booking_id", "amount")
    calls = lookup_join(
        calls, balances, "booking_id", "left", spread_by="seq", like=requests
    )
    calls = materialise(calls.fillna("BOOKING_NOT_OPEN", ["status"]))
    charges = filter_accepted(calls)

    amount = F.col("amount")
    running_totals = RangeSlices(charges, "booking_id", ["seq"]).running(
        charges, added=running_sum(amount), voided=running_max(amount.isNull())
    )
    running_balances = running_totals.withColumn(
        "misc_charges", F.when(~F.col("voided"), F.col("misc_charges") + F.col("added"))
    )
    output_columns = ["seq", "booking_id", "status", F.col("misc_charges").cast(MONEY)]
    outcomes = running_balances.select(*output_columns).unionByName(
        calls.where(~is_ok()).select(*output_columns)
    )

    charge_totals = charges.groupBy("booking_id").agg(strict_sum(amount).alias("added"))
    charged_bookings = _get_open_bookings(tables).join(charge_totals, "booking_id")
    updated = materialise(
        charged_bookings.withColumn(
            "misc_charges", add_to_balance(F.col("misc_charges"), F.col("added"))
        )
    )
    return Change(_update_bookings(tables, updated), outcomes)


def _get_open_bookings(tables: Tables) -> DataFrame:
    return tables.bookings.where(is_open())


def _update_bookings(tables: Tables, updated: DataFrame) -> list[Edit]:
    """Build the edits that merge updated bookings and, if there are any, refresh every room's occupied flag."""
    merge_edit = Edit("bookings", "merge", updated.select(*BOOKINGS.columns))
    if updated.isEmpty():
        return [merge_edit]
    return [merge_edit, refresh_occupied_flags(tables.after(Change([merge_edit])))]
