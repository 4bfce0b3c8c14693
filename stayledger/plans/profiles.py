"""Jobs that register and update guests and employees.

A job skips requests it has already processed, and rejects a batch if another job has processed any part of it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.ledger import Ledger
from stayledger.operators import profiles
from stayledger.operators.feeds import filter_ops
from stayledger.schema import GUESTS, STAFF, Table
from stayledger.sources.parquet import read_table
from stayledger.sources.snapshots import open_tables
from stayledger.tables import Change, union

_FEED_BY_TABLE = {GUESTS: "guest_requests", STAFF: "staff_requests"}


def add_guests(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert a guest with a new id for each valid ``add`` request, and return each request's outcome."""
    return _apply_add_requests(Ledger(spark, output_dir, input_dir), input_dir, GUESTS)


def add_staff(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert an employee with a new id for each valid ``add`` request, and return each request's outcome."""
    return _apply_add_requests(Ledger(spark, output_dir, input_dir), input_dir, STAFF)


def patch_guests(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the valid ``patch`` requests to guests, and return every guest with a count of patches."""
    return _apply_patch_requests(
        Ledger(spark, output_dir, input_dir), input_dir, GUESTS
    )


def patch_staff(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the valid ``patch`` requests to staff, and return every employee with a count of patches."""
    return _apply_patch_requests(Ledger(spark, output_dir, input_dir), input_dir, STAFF)


def apply_profile_requests(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply all guest and staff requests in sequence order, and return each request's outcome."""
    return apply_profile_feeds(Ledger(spark, output_dir, input_dir), input_dir)


def guest_profile_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of guest profiles from patches: each version with its validity interval."""
    history_df = profiles.guest_history(
        open_tables(spark, input_dir).guests,
        filter_ops(read_table(spark, input_dir, "guest_requests"), "patch"),
    )
    return (
        Ledger(spark, output_dir, input_dir)
        .publish(guest_history=history_df)
        .guest_history
    )


def apply_profile_feeds(ledger: Ledger, input_dir: str) -> DataFrame:
    """Apply the guest and staff request feeds in ``input_dir`` to a ledger, and return the combined outcomes."""
    outcome_dfs = []
    for table, feed in _FEED_BY_TABLE.items():
        requests_df = read_table(ledger.spark, input_dir, feed)
        conflicting_tables = [f"{op}_{table.name}_outcomes" for op in ("add", "patch")]
        operator = partial(profiles.apply_mixed, table=table)
        feed_outcomes_df = ledger.apply_requests(
            f"{feed}_outcomes", requests_df, operator, rivals=conflicting_tables
        )
        outcome_dfs.append(
            feed_outcomes_df.select(F.lit(table.name).alias("table_name"), "*")
        )
    return union(outcome_dfs)


def _apply_add_requests(ledger: Ledger, input_dir: str, table: Table) -> DataFrame:
    return _apply_profile_requests(ledger, input_dir, table, "add", profiles.register)


def _apply_patch_requests(ledger: Ledger, input_dir: str, table: Table) -> DataFrame:
    outcomes_df = _apply_profile_requests(
        ledger, input_dir, table, "patch", profiles.patch
    )
    return profiles.with_patch_counts(ledger.tables[table.name], outcomes_df, table)


def _apply_profile_requests(
    ledger: Ledger,
    input_dir: str,
    table: Table,
    op: str,
    operator: Callable[..., Change],
) -> DataFrame:
    requests_df = filter_ops(
        read_table(ledger.spark, input_dir, _FEED_BY_TABLE[table]), op
    )
    conflicting_tables = [f"{_FEED_BY_TABLE[table]}_outcomes"]
    return ledger.apply_requests(
        f"{op}_{table.name}_outcomes",
        requests_df,
        partial(operator, table=table),
        rivals=conflicting_tables,
    )
