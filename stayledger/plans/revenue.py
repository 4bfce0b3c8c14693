"""Revenue reports. A booking counts towards revenue once its bill has a total, provided its guest exists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.ledger import Ledger
from stayledger.operators import revenue, sketches
from stayledger.operators.imports import get_rate_changes
from stayledger.sources.parquet import read_table
from stayledger.sources.scratch import materialise
from stayledger.sources.snapshots import open_tables
from stayledger.tables import Change, Edit, Tables


def revenue_by_room_type(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sum the revenue from completed stays by room type."""
    return revenue.by_room_type(open_tables(spark, input_dir))


def revenue_for_type(
    spark: SparkSession,
    input_dir: str,
    *,
    names: Sequence[str | None] = ("CABANA", "courtyard", "igloo", None),
) -> DataFrame:
    """Return the revenue for each given room type name, using case- and accent-insensitive matching."""
    return revenue.revenue_for_type_names(open_tables(spark, input_dir), names)


def revenue_pivot(
    spark: SparkSession,
    input_dir: str,
    *,
    names: Sequence[str] = ("pavilion", "loft", "courtyard", "tree house"),
) -> DataFrame:
    """Pivot revenue into a single row with one column per given room type."""
    return revenue.pivot_revenue_by_type(open_tables(spark, input_dir), names)


def revenue_by_month(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each room type's monthly and yearly revenue, compared with other types and year over year."""
    return revenue.revenue_by_period(open_tables(spark, input_dir))


def revenue_by_guest_group(spark: SparkSession, input_dir: str) -> DataFrame:
    """Break down each room type's revenue by guest gender and age."""
    return revenue.revenue_by_demographic(open_tables(spark, input_dir))


def revenue_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile all recorded charges with reported revenue, breaking down the difference by reason."""
    return revenue.reconcile_revenue(open_tables(spark, input_dir))


def approx_bill_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile bill for each room type without a full sort."""
    return sketches.estimate_bill_quantiles(open_tables(spark, input_dir))


def reprice_room_types(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the rates of existing room types from a bulk file, and compare revenue before and after.

    There is no rate history, so a new rate also changes the bills of past stays. A file is skipped only if the
    room types have not changed since it was applied, so an earlier rate can be restored by reapplying its file.
    """
    lines_df = read_table(spark, input_dir, "import_lines")
    return Ledger(spark, output_dir, input_dir).apply_file(
        "repricing", lines_df, _reprice, sets="room_types"
    )


def _reprice(tables: Tables, lines: DataFrame) -> Change:
    rates_df = materialise(get_rate_changes(tables, lines))
    room_types_df = rates_df.select(
        "room_type", F.col("new_cost").alias("daily_cost"), "capacity"
    )
    return Change(
        [Edit("room_types", "replace", room_types_df)],
        revenue.revenue_at_new_rates(tables, rates_df),
    )
