"""Guest analytics: lifetime value, retention and deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayledger.ledger import Ledger
from stayledger.operators import duplicates, guests, sketches
from stayledger.sources.scratch import scratch_scope
from stayledger.sources.snapshots import open_tables


def guest_lifetime_value(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each guest's stay count, first and last check-in, and revenue."""
    return guests.compute_lifetime_value(open_tables(spark, input_dir))


def top_guests_by_room_type(
    spark: SparkSession, input_dir: str, *, places: int = 10
) -> DataFrame:
    """Rank the highest-spending guests within each room type."""
    return guests.top_by_room_type(open_tables(spark, input_dir), places)


def guest_return_cohorts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the retention rate of each monthly cohort of new guests in each later month."""
    return guests.compute_retention_cohorts(open_tables(spark, input_dir))


def guest_contact_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group guest records into connected components linked by shared phone numbers or emails."""
    return duplicates.group_by_shared_contact(open_tables(spark, input_dir).guests)


def similar_guests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find pairs of guest records with the same birth date and names that differ by at most a typo."""
    return duplicates.similar_guests(open_tables(spark, input_dir).guests)


def merge_duplicate_guests(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge similar guest records that share a phone or email into the first, reassigning their bookings to it."""
    ledger = Ledger(spark, output_dir, input_dir)
    tables_before = ledger.tables
    with scratch_scope(spark):
        tables_after = ledger.commit(duplicates.merge_registrations(tables_before))
    return duplicates.build_merge_report(tables_before, tables_after)


def approx_distinct_guests(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a guest sketch per room type and month, and merge the sketches into approximate distinct counts."""
    sketches_df = sketches.build_monthly_guest_sketches(open_tables(spark, input_dir))
    published_tables = Ledger(spark, output_dir).publish(guest_sketches=sketches_df)
    return sketches.estimate_distinct_guests(published_tables.guest_sketches)
