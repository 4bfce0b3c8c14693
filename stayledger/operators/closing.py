"""Night audit of a replayed log: daily metrics, and the charges and cancellations that follow check-out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayledger.functions.money import money_or_zero, total
from stayledger.functions.stays import is_open, room_charges
from stayledger.operators.billing import (
    filter_revenue_stays,
    get_revenue_bills,
    with_guest,
)
from stayledger.operators.desk import service_cost
from stayledger.operators.feeds import (
    filter_accepted,
    is_ok,
    deduplicate_by_seq,
    filter_ops,
)
from stayledger.operators.replay import CHECK_OUT_BILLS, replay
from stayledger.operators.skew import lookup_join, prefilter_by_keys
from stayledger.schema import DATE, LONG
from stayledger.sources.scratch import materialise
from stayledger.tables import Change, Tables, union

_OPS_BY_COUNT_COLUMN = {
    "arrivals": "check_in",
    "departures": "check_out",
    "cancellations": "cancel",
}
_OPS_BY_REVENUE_COLUMN = {
    "billed": "check_out",
    "later_charges": "service",
    "reversals": "cancel",
}


def with_post_check_out_activity(
    bills: DataFrame, log: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Return the log's check-out bills with subsequent service costs (``later_charges``) and a ``cancelled_later`` flag."""
    log_bills = bills.join(outcomes, "seq", "left_semi")
    calls = filter_ops(log, "service", "cancel")
    accepted_calls = deduplicate_by_seq(calls, "op", "booking_id", "amount").join(
        filter_accepted(outcomes), "seq", "left_semi"
    )
    check_out_seqs = log_bills.select("booking_id", F.col("seq").alias("billed_at"))
    later_activity = (
        lookup_join(
            accepted_calls, check_out_seqs, "booking_id", spread_by="seq", like=calls
        )
        .where(F.col("seq") > F.col("billed_at"))
        .groupBy(F.col("billed_at").alias("seq"))
        .agg(
            F.sum(F.when(F.col("op") == "service", service_cost())).alias("charged"),
            F.bool_or(F.col("op") == "cancel").alias("cancelled"),
        )
    )
    return log_bills.join(later_activity, "seq", "left").select(
        *bills.columns,
        money_or_zero("charged").alias("later_charges"),
        F.col("cancelled").eqNullSafe(True).alias("cancelled_later"),
    )


def replay_and_audit(tables: Tables, log: DataFrame) -> Change:
    """Replay a log and add its daily metrics to ``night_audit``."""
    replayed = replay(tables, log)
    bills = next(edit.rows for edit in replayed.edits if edit.table == CHECK_OUT_BILLS)
    calls = materialise(
        deduplicate_by_seq(log, "ts", "booking_id", "guest_id", "amount").join(
            replayed.outcomes, "seq"
        )
    )
    closed_bookings = materialise(_get_closed_bookings(tables, calls, bills))
    deltas = _compute_daily_deltas(
        lookup_join(calls, closed_bookings, "booking_id", "left", spread_by="seq")
    )
    return replayed + Change.replacing(
        night_audit=_compute_running_balances(tables, deltas)
    )


def _get_closed_bookings(
    tables: Tables, calls: DataFrame, bills: DataFrame
) -> DataFrame:
    """Return the bookings referenced by the calls that were closed before or during the replay.

    ``closed_at`` is the seq of the check-out, or null if the booking was already closed. ``worth`` is the booking's
    revenue, or null if it does not count as revenue. For already closed bookings ``worth`` excludes services, since
    a booking with services cannot be cancelled.
    """
    referenced = prefilter_by_keys(tables.bookings, calls, "booking_id")
    referenced = materialise(
        referenced.join(
            filter_accepted(calls).select("booking_id").distinct(),
            "booking_id",
            "left_semi",
        )
    )
    revenue = (room_charges() + F.col("misc_charges")).alias("worth")
    already_closed = referenced.where(~is_open()).select(
        "booking_id", F.lit(None).cast(LONG).alias("closed_at")
    )
    already_closed = already_closed.join(
        filter_revenue_stays(tables, referenced).select("booking_id", revenue),
        "booking_id",
        "left",
    )

    stays = union(
        df.select("booking_id", "guest_id")
        for df in (referenced, filter_accepted(filter_ops(calls, "check_in")))
    )
    newly_closed = bills.join(with_guest(tables, stays), "booking_id", "left").select(
        "booking_id",
        F.col("seq").alias("closed_at"),
        F.when(F.col("guest_id").isNotNull(), F.col("total_charges")).alias("worth"),
    )
    return already_closed.unionByName(newly_closed).withColumn("closes", F.lit(True))


def _compute_daily_deltas(calls: DataFrame) -> DataFrame:
    """Compute each call's contribution to the daily metrics."""

    def is_accepted(op: str) -> Column:
        return is_ok() & F.col("op").eqNullSafe(op)

    is_closed = F.coalesce(F.col("seq") >= F.col("closed_at"), "closes", F.lit(False))
    revenue = (
        F.when(is_accepted("service"), service_cost())
        .when(is_accepted("cancel"), -F.col("worth"))
        .otherwise(F.col("worth"))
    )
    is_revenue = is_closed & F.col("worth").isNotNull()
    ends_stay = is_accepted("check_out") | (is_accepted("cancel") & ~is_closed)
    return calls.select(
        F.col("ts").cast(DATE).alias("audit_date"),
        *(
            is_accepted(op).cast(LONG).alias(name)
            for name, op in _OPS_BY_COUNT_COLUMN.items()
        ),
        (~is_ok()).cast(LONG).alias("refused"),
        *(
            money_or_zero(F.when(is_accepted(op) & is_revenue, revenue)).alias(name)
            for name, op in _OPS_BY_REVENUE_COLUMN.items()
        ),
        (is_accepted("check_in").cast(LONG) - ends_stay.cast(LONG)).alias(
            "opened_less_ended"
        ),
    )


def _compute_running_balances(tables: Tables, deltas: DataFrame) -> DataFrame:
    """Return one row per day, including previously audited days, with end-of-day open stays and revenue to date.

    Opening balances from before the first day seed the running sums as a row with a null date.
    """
    net_opened = F.col("opened_less_ended")
    revenue = sum(map(F.col, _OPS_BY_REVENUE_COLUMN))
    opening_balances = [
        tables.bookings.agg(F.count_if(is_open()).alias("opened_less_ended")),
        get_revenue_bills(tables).agg(total("total_charges").alias("billed")),
    ]
    if "night_audit" in tables:
        deltas = deltas.unionByName(tables.night_audit.select(*deltas.columns))
        opening_balances.append(
            tables.night_audit.select(
                (-net_opened).alias("opened_less_ended"), (-revenue).alias("billed")
            )
        )
    for balance in opening_balances:
        deltas = deltas.unionByName(balance, allowMissingColumns=True)

    daily_totals = deltas.groupBy("audit_date").agg(
        *(F.sum(name).alias(name) for name in (*_OPS_BY_COUNT_COLUMN, "refused")),
        *(total(name).alias(name) for name in _OPS_BY_REVENUE_COLUMN),
        F.sum(net_opened).alias("opened_less_ended"),
    )
    # An unpartitioned window is safe here because there is only one row per day.
    window = Window.orderBy("audit_date")
    running_totals = {
        "open_stays": F.sum(net_opened).over(window),
        "revenue_to_date": money_or_zero(F.sum(revenue).over(window)),
    }
    return daily_totals.withColumns(running_totals).where(
        F.col("audit_date").isNotNull()
    )
