"""Replay a log of interleaved front-desk calls as if they were processed sequentially.

Very little of the log needs sequential processing. Once a booking exists, its lifecycle is determined by three
minimum seqs over its own calls: its first check-out, first cancellation and first valid service. The replay

1. validates every call against the rules that don't depend on order,
2. derives the lifecycle of every stored booking, and of every candidate booking that a check-in might create,
3. scans each room's check-ins to determine which found it vacant (the only sequential step), and
4. resolves the status of all other calls against the lifecycles of the stored and accepted bookings.

A booking's calls are only ever aggregated or joined, so the replay tolerates any amount of skew on booking id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.functions.money import add_to_balance, strict_sum
from stayledger.functions.stays import is_open
from stayledger.functions.times import truncate_to_seconds
from stayledger.operators.billing import build_check_out_bills
from stayledger.operators.desk import (
    SERVICE_ARGUMENTS,
    assign_service_ids,
    mark_has_services,
    mark_unknown_guest,
    build_new_bookings,
    validate_service_calls,
)
from stayledger.operators.feeds import (
    OK,
    filter_accepted,
    first_matching_status,
    is_ok,
    deduplicate_by_seq,
    filter_ops,
    exclude_ops,
)
from stayledger.operators.rooms import refresh_occupied_flags
from stayledger.operators.skew import (
    INVENTORY_BROADCAST_BYTES,
    lookup_join,
    flag_key_exists,
    prefilter_by_keys,
)
from stayledger.operators.vacancy import MIN_SEQ, MAX_SEQ, mark_vacant
from stayledger.schema import BOOKINGS, DESK_OPS, SERVICES
from stayledger.session import run_concurrently
from stayledger.sources.scratch import materialise
from stayledger.tables import Change, Edit, Tables, union

# Table of ids from cancelled bookings and rejected check-ins, which later check-ins may not reuse.
CONSUMED_BOOKING_IDS = "spent_booking_ids"
# Table with the bill for every accepted check-out. Later calls never modify a bill.
CHECK_OUT_BILLS = "check_out_bills"
# Column that preserves a call's original seq for reporting when the ``place`` column replaces it as the sort key.
_ORIGINAL_SEQ = "own_seq"


def replay(tables: Tables, log: DataFrame, *, place: str | None = None) -> Change:
    """Apply check-ins, services, charges, check-outs and cancellations in seq order.

    A room counts as occupied while it has an open booking, regardless of its occupied flag. Splitting the log at
    any seq and replaying the batches in order produces the same tables and outcomes.

    To apply the calls in a different order, set ``place`` to the name of a column of unique numbers to order by.
    The log must then be free of duplicate rows.
    """
    spark = log.sparkSession
    if place:
        log = log.withColumnRenamed("seq", _ORIGINAL_SEQ).withColumnRenamed(
            place, "seq"
        )
    relevant_bookings, other_calls, cancel_ids, last_ids = run_concurrently(
        spark,
        lambda: materialise(_filter_relevant_bookings(tables.bookings, log)),
        lambda: materialise(_prevalidate_other_calls(tables, log)),
        # Materialise these ids separately so they are known to be small enough to prefilter the stored services.
        lambda: materialise(filter_ops(log, "cancel").select("booking_id")),
        lambda: tables.last_ids([BOOKINGS, SERVICES]),
    )
    tables = tables.after(Change(last_ids=last_ids)).replacing(
        bookings=relevant_bookings
    )

    check_ins = materialise(_prevalidate_check_ins(tables, log))
    lifecycles = materialise(
        _build_booking_lifecycles(tables, check_ins, other_calls, cancel_ids)
    )
    resolved_check_ins = materialise(_resolve_check_in_status(check_ins, lifecycles))
    confirmed_lifecycles = lifecycles.join(
        _get_rejected_booking_ids(resolved_check_ins), "booking_id", "left_anti"
    )
    resolved_other_calls = materialise(
        _resolve_other_call_status(other_calls, confirmed_lifecycles)
    )

    stays_change, services_change = run_concurrently(
        spark,
        lambda: _update_stays(tables, resolved_check_ins, resolved_other_calls),
        lambda: assign_service_ids(
            tables, filter_accepted(filter_ops(resolved_other_calls, "service"))
        ),
    )
    outcomes = union(
        calls.select(_original_seq(calls).alias("seq"), "op", "status")
        for calls in (resolved_check_ins, resolved_other_calls)
    )
    return Change(outcomes=outcomes) + stays_change + services_change


def _select_distinct_calls(log: DataFrame, *columns: str) -> DataFrame:
    """Select the columns with one row per call. A log ordered by ``place`` is already unique, so skip the shuffle."""
    return (
        log.select("seq", _ORIGINAL_SEQ, *columns)
        if _ORIGINAL_SEQ in log.columns
        else deduplicate_by_seq(log, *columns)
    )


def _original_seq(calls: DataFrame) -> Column:
    return F.col(_ORIGINAL_SEQ if _ORIGINAL_SEQ in calls.columns else "seq")


def _filter_relevant_bookings(bookings: DataFrame, log: DataFrame) -> DataFrame:
    """Return the bookings that are open or referenced in the log. No others can affect or be changed by the replay."""
    booking_ids = materialise(log.select("booking_id").distinct())
    referenced_closed = prefilter_by_keys(
        bookings.where(~is_open()), booking_ids, "booking_id"
    ).join(booking_ids, "booking_id", "left_semi")
    return bookings.where(is_open()).unionByName(referenced_closed)


def _prevalidate_check_ins(tables: Tables, log: DataFrame) -> DataFrame:
    """Return check-ins with ``room_known``, ``fresh_id``, and any ``refusal`` that applies even if the room is vacant."""
    raw_check_ins = filter_ops(log, "check_in")
    used_ids = tables.bookings.select("booking_id")
    if CONSUMED_BOOKING_IDS in tables:
        used_ids = used_ids.unionByName(tables[CONSUMED_BOOKING_IDS])
    first_occurrences = (
        raw_check_ins.where(F.col("booking_id").isNotNull())
        .groupBy("booking_id")
        .agg(F.min("seq").alias("seq"))
        .join(
            prefilter_by_keys(used_ids, raw_check_ins, "booking_id"),
            "booking_id",
            "left_anti",
        )
        .select("seq", F.lit(True).alias("fresh_id"))
    )
    calls = _select_distinct_calls(
        raw_check_ins, "ts", "op", "room_num", "booking_id", "guest_id"
    ).join(first_occurrences, "seq", "left")
    calls = mark_unknown_guest(tables, calls.fillna(False, ["fresh_id"]), raw_check_ins)
    calls = flag_key_exists(
        calls,
        tables.rooms,
        "room_num",
        "room_known",
        spread_by="seq",
        like=raw_check_ins,
        small_bytes=INVENTORY_BROADCAST_BYTES,
    )
    rejection_reason = first_matching_status(
        ("GUEST_NOT_FOUND", F.col("unknown_guest")),
        ("INVALID_VALUE", ~F.col("fresh_id")),
        otherwise=None,
    )
    return calls.withColumn("refusal", rejection_reason).drop(
        "guest_known", "unknown_guest"
    )


def _prevalidate_other_calls(tables: Tables, log: DataFrame) -> DataFrame:
    """Return all calls except check-ins, with any ``refusal`` that applies regardless of booking state."""
    raw_services = filter_ops(log, "service")
    service_calls = validate_service_calls(
        tables,
        _select_distinct_calls(raw_services, *SERVICE_ARGUMENTS, "op"),
        raw_services,
    )
    remaining_calls = _select_distinct_calls(
        exclude_ops(log, "check_in", "service"), "ts", "op", "booking_id", "amount"
    )
    rejection_reason = F.when(F.col("op").isin(*DESK_OPS), None).otherwise("UNKNOWN_OP")
    return service_calls.unionByName(
        remaining_calls.withColumn("refusal", rejection_reason),
        allowMissingColumns=True,
    )


def _build_booking_lifecycles(
    tables: Tables, check_ins: DataFrame, other_calls: DataFrame, cancel_ids: DataFrame
) -> DataFrame:
    """Return the seqs at which each booking is opened, closed and cancelled, assuming its room is vacant at check-in."""
    stored_bookings = tables.bookings.select(
        "booking_id",
        "room_num",
        F.lit(MIN_SEQ).alias("opened_at"),
        is_open().alias("is_open"),
    )
    candidate_bookings = check_ins.where(
        F.col("room_known") & F.col("refusal").isNull()
    ).select(
        "booking_id",
        "room_num",
        F.col("seq").alias("opened_at"),
        F.lit(True).alias("is_open"),
    )

    def first_seq(op: str) -> Column:
        return F.min(F.when(F.col("op") == op, F.col("seq"))).alias(f"first_{op}")

    valid_calls = other_calls.where(
        F.col("refusal").isNull() & F.col("booking_id").isNotNull()
    )
    first_seqs = (
        lookup_join(
            valid_calls,
            candidate_bookings.select("booking_id", "opened_at"),
            "booking_id",
            "left",
            spread_by="seq",
        )
        .where(F.col("seq") > F.coalesce("opened_at", F.lit(MIN_SEQ)))
        .groupBy("booking_id")
        .agg(first_seq("check_out"), first_seq("cancel"), first_seq("service"))
    )
    bookings = stored_bookings.unionByName(candidate_bookings).join(
        first_seqs, "booking_id", "left"
    )
    bookings = mark_has_services(tables, bookings, cancel_ids)

    # Services are never deleted, so if the first cancellation fails, all later ones fail too.
    cancel_succeeds = ~F.col("has_services") & (
        F.col("first_cancel") < F.coalesce("first_service", F.lit(MAX_SEQ))
    )
    cancelled_at = F.when(cancel_succeeds, F.col("first_cancel")).otherwise(MAX_SEQ)
    open_until = F.when(
        F.col("is_open"), F.least("first_check_out", cancelled_at)
    ).otherwise(MIN_SEQ)
    return bookings.select(
        "booking_id",
        "room_num",
        "opened_at",
        open_until.alias("open_until"),
        cancelled_at.alias("cancelled_at"),
    )


def _resolve_check_in_status(check_ins: DataFrame, lifecycles: DataFrame) -> DataFrame:
    """Add the final ``status`` to each check-in, taking room vacancy into account."""
    is_stored = F.col("opened_at") == MIN_SEQ
    initial_occupancy = (
        lifecycles.where(
            is_stored & (F.col("open_until") > MIN_SEQ) & F.col("room_num").isNotNull()
        )
        .groupBy("room_num")
        .agg(F.lit(MIN_SEQ).alias("seq"), F.max("open_until").alias("until"))
    )
    candidate_intervals = lifecycles.where(~is_stored).select(
        F.col("opened_at").alias("seq"), "open_until"
    )
    # A check-in that already failed validation gets a zero-length interval, so it never blocks the room.
    known_room_check_ins = check_ins.where("room_known")
    interval_end = F.coalesce("open_until", "seq").alias("until")
    requested_intervals = known_room_check_ins.join(
        candidate_intervals, "seq", "left"
    ).select("room_num", "seq", interval_end)
    vacancy_flags = mark_vacant(
        requested_intervals.unionByName(initial_occupancy), known_room_check_ins
    )
    room_error = first_matching_status(
        ("ROOM_NOT_FOUND", ~F.col("room_known")),
        ("ROOM_OCCUPIED", ~F.col("vacant")),
        otherwise=None,
    )
    status = F.coalesce(room_error, "refusal", F.lit(OK))
    return check_ins.join(vacancy_flags, "seq", "left").select(
        *check_ins.columns, status.alias("status")
    )


def _get_rejected_booking_ids(resolved_check_ins: DataFrame) -> DataFrame:
    """Return the booking ids that were first used by a rejected check-in."""
    return resolved_check_ins.where(F.col("fresh_id") & ~is_ok()).select("booking_id")


def _resolve_other_call_status(
    other_calls: DataFrame, confirmed_lifecycles: DataFrame
) -> DataFrame:
    """Add the final ``status`` to each call other than a check-in, based on its booking's state at that seq."""
    seq, op = F.col("seq"), F.col("op")
    is_after_opening = (seq > F.col("opened_at")).eqNullSafe(True)
    booking_exists = is_after_opening & (seq <= F.col("cancelled_at"))
    stay_is_open = is_after_opening & (seq <= F.col("open_until"))
    lifecycle_status = first_matching_status(
        ("BOOKING_NOT_OPEN", op.isin("check_out", "misc") & ~stay_is_open),
        (
            "BOOKING_NOT_FOUND",
            ~booking_exists & ((op == "cancel") | F.col("booking_id").isNotNull()),
        ),
        ("BOOKING_HAS_SERVICES", (op == "cancel") & (seq < F.col("cancelled_at"))),
    )
    joined = lookup_join(
        other_calls,
        confirmed_lifecycles.drop("room_num"),
        "booking_id",
        "left",
        spread_by="seq",
    )
    return joined.select(
        *other_calls.columns, F.coalesce("refusal", lifecycle_status).alias("status")
    )


def _update_stays(
    tables: Tables, resolved_check_ins: DataFrame, resolved_other_calls: DataFrame
) -> Change:
    """Build the booking and room updates and the check-out bills that result from the accepted calls."""
    affected_bookings = materialise(
        _get_affected_bookings(tables, resolved_check_ins, resolved_other_calls)
    )
    cancelled_ids = filter_accepted(filter_ops(resolved_other_calls, "cancel")).select(
        "booking_id"
    )
    edits = [
        Edit("bookings", "delete", cancelled_ids),
        Edit(
            "bookings",
            "merge",
            affected_bookings.where(~F.col("cancelled")).select(*BOOKINGS.columns),
        ),
        Edit(
            CONSUMED_BOOKING_IDS,
            "append",
            cancelled_ids.unionByName(_get_rejected_booking_ids(resolved_check_ins)),
        ),
        Edit(
            CHECK_OUT_BILLS,
            "append",
            _build_bills_at_check_out(tables, affected_bookings, resolved_other_calls),
        ),
    ]
    last_ids = {
        "bookings": tables.last_id_with("bookings", filter_accepted(resolved_check_ins))
    }
    return Change(
        [*edits, refresh_occupied_flags(tables.after(Change(edits)))], last_ids=last_ids
    )


def _get_affected_bookings(
    tables: Tables, resolved_check_ins: DataFrame, resolved_other_calls: DataFrame
) -> DataFrame:
    """Return the final state of new and updated open bookings, with a ``cancelled`` flag and the check-out ``seq``."""
    op = F.col("op")
    updates = (
        filter_accepted(filter_ops(resolved_other_calls, "check_out", "misc", "cancel"))
        .groupBy("booking_id")
        .agg(
            F.min(F.when(op == "check_out", F.col("seq"))).alias("seq"),
            F.min(F.when(op == "check_out", _original_seq(resolved_other_calls))).alias(
                _ORIGINAL_SEQ
            ),
            F.min(F.when(op == "check_out", truncate_to_seconds(F.col("ts")))).alias(
                "closed"
            ),
            strict_sum(F.when(op == "misc", F.col("amount")).otherwise(0)).alias(
                "added"
            ),
            F.bool_or(op == "cancel").alias("cancelled"),
        )
    )
    stored_bookings = tables.bookings.where(is_open()).join(updates, "booking_id")
    new_bookings = build_new_bookings(filter_accepted(resolved_check_ins)).join(
        updates, "booking_id", "left"
    )
    has_no_updates = F.col("cancelled").isNull()
    final_columns = {
        "check_out": F.col("closed"),
        "misc_charges": add_to_balance(
            F.col("misc_charges"), F.when(has_no_updates, 0).otherwise(F.col("added"))
        ),
        "cancelled": F.col("cancelled").eqNullSafe(True),
    }
    return (
        stored_bookings.unionByName(new_bookings)
        .withColumns(final_columns)
        .select(*BOOKINGS.columns, "seq", _ORIGINAL_SEQ, "cancelled")
    )


def _build_bills_at_check_out(
    tables: Tables, affected_bookings: DataFrame, resolved_other_calls: DataFrame
) -> DataFrame:
    """Build each bill as of its check-out, excluding services recorded afterwards."""
    closed_bookings = affected_bookings.where(~is_open())
    check_out_seqs = closed_bookings.select(
        "booking_id", F.col("seq").alias("closed_at")
    )
    new_services = lookup_join(
        filter_accepted(filter_ops(resolved_other_calls, "service")),
        check_out_seqs,
        "booking_id",
        spread_by="seq",
    )
    services_before_check_out = new_services.where(F.col("seq") < F.col("closed_at"))
    stored_services = prefilter_by_keys(tables.services, closed_bookings, "booking_id")
    services = union(
        df.select("booking_id", "service_cost")
        for df in (stored_services, services_before_check_out)
    )
    return build_check_out_bills(
        tables, closed_bookings.withColumn("seq", F.col(_ORIGINAL_SEQ)), services
    )
