"""Jobs that process the ``import_lines`` bulk file. Loads are idempotent: an already loaded file is skipped."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.ledger import Ledger
from stayledger.operators import imports, loading
from stayledger.operators.feeds import filter_accepted
from stayledger.operators.rooms import get_rooms_with_type
from stayledger.schema import AS_OF, ROOM_TYPES, ROOMS, STORED_TABLES, Table
from stayledger.sources.parquet import read_table
from stayledger.sources.scratch import materialise


def bulk_load_tables(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = AS_OF,
) -> DataFrame:
    """Load a bulk file into the six tables, quarantine invalid lines, and return each line's outcome."""
    lines_df = read_table(spark, input_dir, "import_lines")
    ledger = Ledger(spark, output_dir, input_dir)
    return ledger.apply_file(
        "load_outcomes", lines_df, partial(loading.load_lines, now=now)
    ).drop("key_value")


def load_room_types(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load only the room types from a bulk file, and return every room type with its source line number."""
    ledger = Ledger(spark, output_dir, input_dir)
    outcomes_df = load_selected_tables(ledger, input_dir, ROOM_TYPES)
    return _with_line_no(ledger.tables.room_types, ROOM_TYPES, outcomes_df)


def load_rooms(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load only the bulk file's rooms whose type exists, and return every room with its source line number."""
    ledger = Ledger(spark, output_dir, input_dir)
    outcomes_df = load_selected_tables(ledger, input_dir, ROOMS)
    return _with_line_no(ledger.tables.rooms, ROOMS, outcomes_df)


def load_room_inventory(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load room types and then rooms from a bulk file, and return every room with its type and line number."""
    ledger = Ledger(spark, output_dir, input_dir)
    outcomes_df = load_selected_tables(ledger, input_dir, ROOM_TYPES, ROOMS)
    inventory_df = _with_line_no(
        get_rooms_with_type(ledger.tables, "left"), ROOMS, outcomes_df
    )
    return inventory_df.select(
        "room_num", "is_occupied", "room_type", "daily_cost", "capacity", "line_no"
    )


def conform_types(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = AS_OF,
) -> DataFrame:
    """Return the values that don't match their column types, and write the conforming lines to ``typed_<table>``."""
    validated_df = materialise(
        imports.validate_lines(read_table(spark, input_dir, "import_lines"), now)
    )
    conforming_df = validated_df.where(~F.col("status").isin("MALFORMED", "BAD_TYPE"))
    typed_tables = {
        f"typed_{name}": imports.get_table_rows(conforming_df, table)
        for name, table in STORED_TABLES.items()
    }
    Ledger(spark, output_dir, input_dir).publish(**typed_tables)
    return imports.get_invalid_values(validated_df)


def apply_defaults(
    spark: SparkSession, input_dir: str, *, now: datetime = AS_OF
) -> DataFrame:
    """Report, for each column with a default, whether each line supplies a value or uses the default."""
    return imports.get_defaulted_values(
        read_table(spark, input_dir, "import_lines"), now
    )


def assign_ids(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reserve consecutive ids above the high-water mark for the lines that have no id."""
    lines_df = read_table(spark, input_dir, "import_lines")
    return Ledger(spark, output_dir, input_dir).apply_file(
        "assigned_ids", lines_df, loading.assign_ids
    )


def load_selected_tables(ledger: Ledger, input_dir: str, *tables: Table) -> DataFrame:
    """Load the bulk file lines that target the given tables into a ledger, and return their outcomes."""
    lines_df = read_table(ledger.spark, input_dir, "import_lines").where(
        imports.targets_any_table(*tables)
    )
    outcomes_table = f"load_{'_and_'.join(table.name for table in tables)}_outcomes"
    return ledger.apply_file(
        outcomes_table, lines_df, partial(loading.load_lines, now=AS_OF, targets=tables)
    )


def _with_line_no(df: DataFrame, table: Table, outcomes_df: DataFrame) -> DataFrame:
    """Add each row's source ``line_no``, which is null for rows that existed before the load."""
    join_key = F.col("key_value").try_cast(table.key_field.dtype).alias(table.key)
    return df.join(
        filter_accepted(outcomes_df)
        .where(imports.targets_any_table(table))
        .select(join_key, "line_no"),
        table.key,
        "left",
    )
