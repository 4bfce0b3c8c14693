"""Jobs that apply front-desk requests. Requests that already have an outcome are skipped."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.ledger import AlreadyProcessedError, Ledger, Operator
from stayledger.operators import closing, desk
from stayledger.operators.billing import bills, compare_service_totals
from stayledger.operators.feeds import filter_accepted, filter_ops
from stayledger.operators.replay import CHECK_OUT_BILLS, replay
from stayledger.schema import MONEY
from stayledger.sources.parquet import read_table
from stayledger.tables import Change, Edit, Tables

LOG_OUTCOMES = "desk_log_outcomes"


def check_in(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create a booking for the first valid check-in request for each vacant room, and flag the room as occupied."""
    return _apply_desk_requests(
        Ledger(spark, output_dir, input_dir), input_dir, "check_in", desk.check_in
    )


def check_out(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Close the requested open stays and return their bills."""
    return _apply_desk_requests(
        Ledger(spark, output_dir, input_dir), input_dir, "check_out", desk.check_out
    )


def cancel_bookings(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete the requested bookings that have no services, and release the rooms they occupied."""
    return _apply_desk_requests(
        Ledger(spark, output_dir, input_dir), input_dir, "cancel", desk.cancel
    )


def record_services(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Record the services provided by current employees, priced in whole currency units."""
    return _apply_desk_requests(
        Ledger(spark, output_dir, input_dir), input_dir, "service", desk.record_services
    )


def add_misc_charges(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Post miscellaneous charges to open stays, and return the running balance after each charge."""
    return _apply_desk_requests(
        Ledger(spark, output_dir, input_dir), input_dir, "misc", desk.add_misc_charges
    )


def rebill_after_services(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Record services, merge them into the stored ``bills`` table, and return the bills that changed.

    The table is fully recomputed first, unless this job was the last to write to the output directory.
    """
    ledger = Ledger(spark, output_dir, input_dir)

    def with_bills_version(change: Change) -> Change:
        return change + Change(progress={"bills_as_of_version": ledger.version + 1})

    def rebill(tables: Tables, requests_df: DataFrame) -> Change:
        return with_bills_version(
            desk.record_services_and_update_bills(tables, requests_df)
        )

    if ledger.progress.get("bills_as_of_version") != ledger.version:
        ledger.commit(
            with_bills_version(Change([Edit("bills", "replace", bills(ledger.tables))]))
        )
    outcomes_df = _apply_desk_requests(ledger, input_dir, "service", rebill)
    return compare_service_totals(ledger.tables, filter_accepted(outcomes_df))


def apply_command_log(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the desk log, which interleaves all five request types, and return each request's outcome."""
    log_df = read_table(spark, input_dir, "desk_log")
    return Ledger(spark, output_dir, input_dir).apply_requests(
        LOG_OUTCOMES, log_df, replay
    )


def check_out_bills(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the desk log, and return the bill issued at each check-out with any later activity on the booking."""
    ledger = Ledger(spark, output_dir, input_dir)
    log_df = read_table(spark, input_dir, "desk_log")
    outcomes_df = ledger.apply_requests(LOG_OUTCOMES, log_df, replay)
    return closing.with_post_check_out_activity(
        ledger.tables[CHECK_OUT_BILLS], log_df, outcomes_df
    )


def night_audit(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the desk log and summarise each day's requests, revenue changes and carried-forward totals.

    A request's effect can only be captured while it is applied, so this raises ``AlreadyProcessedError`` if
    another job has replayed the log into the output directory.
    """
    ledger = Ledger(spark, output_dir, input_dir)
    if ledger.last_changed(LOG_OUTCOMES) != ledger.last_changed("night_audit"):
        raise AlreadyProcessedError(
            f"{ledger.folder.path} has calls that were applied without an audit"
        )
    ledger.apply_requests(
        LOG_OUTCOMES, read_table(spark, input_dir, "desk_log"), closing.replay_and_audit
    )
    return ledger.tables.night_audit.drop("opened_less_ended")


def resume_log_backfill(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    num_ranges: int = 3,
) -> DataFrame:
    """Backfill a long log in separately committed ``seq`` ranges, and return the final bookings.

    After the first range the job discards its in-memory state and resumes from the output directory, exactly as
    an interrupted run would. Late-arriving requests, at or below an earlier run's ``last_seq``, are applied first.
    """
    log_df = read_table(spark, input_dir, "desk_log")
    initial_ledger = Ledger(spark, output_dir, input_dir)
    if "last_seq" in initial_ledger.progress:
        initial_ledger.apply_requests(
            LOG_OUTCOMES,
            log_df.where(F.col("seq") <= initial_ledger.progress["last_seq"]),
            replay,
        )
    run_backfill(initial_ledger, log_df, num_ranges, stop_after=1)
    resumed_ledger = Ledger(spark, initial_ledger.folder.path, input_dir)
    run_backfill(resumed_ledger, log_df, num_ranges)
    return resumed_ledger.tables.bookings.withColumn(
        "misc_charges", F.col("misc_charges").cast(MONEY)
    )


def run_backfill(
    ledger: Ledger, log_df: DataFrame, num_ranges: int, stop_after: int | None = None
) -> None:
    """Replay the requests after the ledger's ``last_seq``, committing tables and progress after each range."""
    percentiles = [i / num_ranges for i in range(1, num_ranges + 1)]
    seq_quantiles, max_seq = log_df.agg(
        F.percentile_approx("seq", percentiles), F.max("seq")
    ).first()
    range_ends = [] if max_seq is None else sorted({*seq_quantiles[:-1], max_seq})
    last_seq = ledger.progress.get("last_seq")
    for end in [end for end in range_ends if last_seq is None or end > last_seq][
        :stop_after
    ]:
        batch_df = log_df.where(F.col("seq") <= end)
        if last_seq is not None:
            batch_df = batch_df.where(F.col("seq") > last_seq)
        ledger.apply_requests(LOG_OUTCOMES, batch_df, partial(_replay_range, end=end))
        last_seq = end


def _replay_range(tables: Tables, calls: DataFrame, end: int) -> Change:
    return replay(tables, calls) + Change(progress={"last_seq": end})


def _apply_desk_requests(
    ledger: Ledger, input_dir: str, op: str, operator: Operator
) -> DataFrame:
    requests_df = filter_ops(read_table(ledger.spark, input_dir, "desk_requests"), op)
    return ledger.apply_requests(f"{op}_outcomes", requests_df, operator)
