"""Row-level parsing and validation of bulk import files.

Each line has a target table and a JSON payload that maps column names to strings. A line is malformed if its
target is not a stored table or its payload is not a single JSON object of that shape.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.functions.json_objects import parse_object_fields
from stayledger.functions.names import name_key
from stayledger.functions.rules import (
    any_of,
    violates_check_constraint,
    has_null_required_field,
)
from stayledger.functions.text_forms import parse_value, parse_error_reason
from stayledger.operators.feeds import first_matching_status
from stayledger.operators.rooms import get_room_types_with_key
from stayledger.schema import ROOM_TYPES, STORED_TABLES, TEXT, Field, Table
from stayledger.tables import Tables


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse the payload into ``names`` and ``texts`` arrays in reverse field order, both null for malformed lines."""
    payload = F.when(F.col("target_table").isin(*STORED_TABLES), F.col("payload"))
    # Wrap the parse in a generator so it runs once instead of being re-evaluated by each downstream filter.
    return lines.select("*", F.inline(F.array(parse_object_fields(payload))))


def filter_well_formed(lines: DataFrame, targets: Iterable[Table]) -> DataFrame:
    """Parse the lines for the given target tables and drop the malformed ones."""
    return parse_lines(lines.where(targets_any_table(*targets))).where(~is_malformed())


def targets_any_table(*targets: Table) -> Column:
    return F.col("target_table").isin([table.name for table in targets])


def value_by_target_table(
    targets: Iterable[Table], value_fn: Callable[[Table], Column]
) -> Column:
    """Return ``value_fn(table)`` for the line's target table, or null if that table is not in ``targets``."""
    return F.coalesce(
        *(F.when(targets_any_table(table), value_fn(table)) for table in targets)
    )


def is_malformed() -> Column:
    return F.col("names").isNull()


def has_field(field: Field) -> Column:
    """Return whether a parsed line contains the field. An explicit null counts as present."""
    return F.array_contains("names", field.name)


def field_text(field: Field) -> Column:
    """Return the field's raw text from a parsed line, or null if omitted. Duplicate fields use the last value."""
    return _text_by_name(F.lit(field.name))


def field_value(field: Field) -> Column:
    """Return the field's typed value from a parsed line, or null if it is omitted or invalid for its type."""
    return parse_value(field_text(field), field)


def _text_by_name(name: Column) -> Column:
    return F.get("texts", F.array_position("names", name).cast("int") - 1)


def _text_or_default(name: Column, default: Column) -> Column:
    """Return the named field's raw text, or the default if it is omitted. Explicit nulls are preserved."""
    is_present = F.array_contains("names", name)
    return F.when(is_present, _text_by_name(name)).when(~is_present, default)


def validate_lines(
    lines: DataFrame, now: datetime, targets: Collection[Table] = STORED_TABLES.values()
) -> DataFrame:
    """Return the lines with typed columns, a ``faults`` array of parse errors, and a validation ``status``.

    A column has the same type in every table that contains it, so lines for all tables are cast in one pass.
    """
    fields = list(
        {field.name: field for table in targets for field in table.fields}.values()
    )
    raw_values = {field: F.col("cells")[index] for index, field in enumerate(fields)}
    status = first_matching_status(
        ("MALFORMED", is_malformed()),
        ("BAD_TYPE", F.size("faults") > 0),
        (
            "NULL_VALUE",
            any_of(
                targets_any_table(table) & has_null_required_field(table)
                for table in targets
            ),
        ),
        (
            "CHECK_FAILED",
            any_of(
                targets_any_table(table) & violates_check_constraint(table)
                for table in targets
            ),
        ),
    )
    return (
        parse_lines(lines)
        .withColumn("cells", _field_texts_with_defaults(fields, targets, now))
        .withColumns(
            {field.name: parse_value(text, field) for field, text in raw_values.items()}
        )
        .withColumn(
            "faults",
            F.array_compact(
                F.array(
                    *(_field_error(text, field) for field, text in raw_values.items())
                )
            ),
        )
        .select(
            *lines.columns,
            *(field.name for field in fields),
            "faults",
            status.alias("status"),
        )
    )


def _field_texts_with_defaults(
    fields: list[Field], targets: Collection[Table], now: datetime
) -> Column:
    """Return an array of raw field values with defaults applied, null for fields not in the line's target table.

    Using one ``zip_with`` instead of an expression per field keeps the generated code small enough for the JVM
    to compile.
    """

    def masked_field_names(table: Table) -> Column:
        return F.lit(
            [field.name if field.name in table.columns else None for field in fields]
        )

    defaults = F.lit([field.default and field.default.text(now) for field in fields])
    return F.zip_with(
        value_by_target_table(targets, masked_field_names), defaults, _text_or_default
    )


def _field_error(text: Column, field: Field) -> Column:
    error = F.struct(
        F.lit(field.name).alias("column_name"),
        parse_error_reason(text, field).alias("reason"),
        text.alias("raw_value"),
    )
    return F.when(text.isNotNull() & F.col(field.name).isNull(), error)


def get_table_rows(validated_lines: DataFrame, table: Table) -> DataFrame:
    """Return the validated lines for one table, projected to its columns plus ``line_no``."""
    return validated_lines.where(targets_any_table(table)).select(
        "line_no", *table.columns
    )


def get_invalid_values(validated_lines: DataFrame) -> DataFrame:
    """Return one error row per value that is invalid for its column type, and one per malformed line."""
    malformed_error = F.struct(
        F.lit("payload").alias("column_name"),
        F.lit("MALFORMED").alias("reason"),
        F.lit(None).cast(TEXT).alias("raw_value"),
    )
    errors = F.when(F.col("status") == "MALFORMED", F.array(malformed_error)).otherwise(
        F.col("faults")
    )
    exploded = validated_lines.select("line_no", "target_table", F.inline(errors))
    return exploded.select(
        "line_no", "column_name", "target_table", "reason", "raw_value"
    )


def get_defaulted_values(lines: DataFrame, now: datetime) -> DataFrame:
    """For each line and column with a default, return the resulting text and whether the default was applied."""
    fields_with_defaults = [
        (table, field)
        for table in STORED_TABLES.values()
        for field in table.fields
        if field.default
    ]
    value_structs = [
        F.when(
            targets_any_table(table),
            F.struct(
                F.lit(field.name).alias("column_name"),
                "target_table",
                _text_or_default(
                    F.lit(field.name), F.lit(field.default.text(now))
                ).alias("filled_value"),
                (~has_field(field)).alias("defaulted"),
            ),
        )
        for table, field in fields_with_defaults
    ]
    parsed_lines = filter_well_formed(
        lines, (table for table, _ in fields_with_defaults)
    )
    return parsed_lines.select(
        "line_no", F.inline(F.array_compact(F.array(*value_structs)))
    )


def get_rate_changes(tables: Tables, lines: DataFrame) -> DataFrame:
    """Return each stored room type with its ``old_cost`` and the ``new_cost`` from its last line with a valid rate."""
    name_field, cost_field, _ = ROOM_TYPES.fields
    incoming_rates = filter_well_formed(lines, [ROOM_TYPES]).select(
        "line_no",
        name_key(field_text(name_field)).alias("type_key"),
        field_value(cost_field).alias("offered"),
    )
    latest_rates = (
        incoming_rates.where(cost_field.check.holds(F.col("offered")))
        .groupBy("type_key")
        .agg(F.max_by("offered", "line_no").alias("offered"))
    )
    return (
        get_room_types_with_key(tables)
        .join(latest_rates, "type_key", "left")
        .select(
            "room_type",
            F.col("daily_cost").alias("old_cost"),
            F.coalesce("offered", "daily_cost").alias("new_cost"),
            "capacity",
        )
    )
