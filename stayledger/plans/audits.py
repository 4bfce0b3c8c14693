"""Data-quality jobs. Parquet enforces no constraints, so these validate the declared ones on full tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayledger.ledger import Ledger
from stayledger.operators import foreign_keys, integrity
from stayledger.sources.parquet import read_table
from stayledger.sources.scratch import scratch_scope
from stayledger.sources.snapshots import open_tables
from stayledger.tables import Change, Edit


def audit_not_null(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count missing values in required columns, in both the stored tables and the pending bulk file."""
    lines_df = read_table(spark, input_dir, "import_lines")
    return integrity.count_missing_values(open_tables(spark, input_dir), lines_df)


def audit_checks(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count invalid phone numbers, room numbers and rates, and write the failing rows to ``failed_checks``."""
    tables = open_tables(spark, input_dir)
    Ledger(spark, output_dir).publish(
        failed_checks=integrity.rows_failing_checks(tables)
    )
    return integrity.count_failed_checks(tables)


def audit_primary_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the primary keys that would be duplicated if the bulk file were appended as is."""
    return integrity.repeated_keys(
        open_tables(spark, input_dir), read_table(spark, input_dir, "import_lines")
    )


def audit_foreign_keys(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the rows whose foreign key references a missing parent, and write them to ``orphans``."""
    counts_df, orphans_df = foreign_keys.find_orphans(open_tables(spark, input_dir))
    Ledger(spark, output_dir).publish(orphans=orphans_df)
    return counts_df


def delete_restrictions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report which parent rows are safe to delete because no foreign key references them."""
    return foreign_keys.delete_restrictions(open_tables(spark, input_dir))


def quarantine_broken_rows(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid rows and their dependent rows, write the cleaned tables, and list the removed rows."""
    ledger = Ledger(spark, output_dir, input_dir)
    with scratch_scope(spark):
        change = foreign_keys.quarantine_invalid_rows(ledger.tables)
        return ledger.commit(
            change + Change([Edit("last_removed", "replace", change.outcomes)])
        ).last_removed
