"""Load a bulk import file into the stored tables, enforcing all table constraints."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.functions.rules import any_of, normalize_key
from stayledger.operators.feeds import filter_accepted, first_matching_status, is_ok
from stayledger.operators.foreign_keys import (
    materialize_in_dependency_order,
    with_parent,
)
from stayledger.operators.imports import (
    field_text,
    field_value,
    targets_any_table,
    validate_lines,
    value_by_target_table,
    get_table_rows,
    filter_well_formed,
)
from stayledger.operators.running import RangeSlices, running_count
from stayledger.operators.skew import prefilter_by_keys
from stayledger.schema import AUTO_KEY_TABLES, LONG, STORED_TABLES, TEXT, Table
from stayledger.session import run_concurrently
from stayledger.sources.scratch import materialise
from stayledger.tables import Change, Edit, Tables, union


def load_lines(
    tables: Tables,
    lines: DataFrame,
    now: datetime,
    targets: Collection[Table] = STORED_TABLES.values(),
) -> Change:
    """Load the lines as if inserted sequentially: parent tables first, and in line order within each table.

    Every line gets a status, and rejected lines are appended to ``refused_lines`` with their payload. If the lines
    cover only some of the stored tables, pass those as ``targets`` to leave the others untouched.
    """
    validated_lines = materialise(validate_lines(lines, now, targets))

    def validate_table_keys(
        table: Table, parents: Mapping[str, DataFrame]
    ) -> DataFrame:
        return _validate_keys(
            tables,
            table,
            get_table_rows(filter_accepted(validated_lines), table),
            parents,
        )

    rows_by_table = materialize_in_dependency_order(
        lines.sparkSession, targets, validate_table_keys
    )
    key_statuses = union(
        rows_by_table[table.name].select(
            "line_no",
            _target_table_literal(table),
            "status",
            F.col(table.key).cast(TEXT).alias("key_value"),
        )
        for table in targets
    )
    invalid_lines = validated_lines.where(~is_ok()).select(
        "line_no", "target_table", "status", "payload"
    )
    key_violations = key_statuses.where(~is_ok()).drop("key_value")
    violating_lines = key_violations.join(
        prefilter_by_keys(
            filter_accepted(validated_lines), key_violations, "line_no"
        ).select("line_no", "payload"),
        "line_no",
    )
    rejects_edit = Edit(
        "refused_lines", "append", invalid_lines.unionByName(violating_lines)
    )
    outcomes = key_statuses.unionByName(
        invalid_lines.drop("payload"), allowMissingColumns=True
    )
    return Change([rejects_edit], outcomes) + _append_accepted(tables, rows_by_table)


def _validate_keys(
    tables: Tables, table: Table, rows: DataFrame, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Check the foreign and primary keys of valid rows, adding a ``status`` of NO_PARENT, DUPLICATE_KEY or OK."""
    joined = rows
    for field in table.foreign_keys:
        key = STORED_TABLES[field.parent].key
        parent_keys = tables[field.parent].select(key)
        if field.parent in parents:
            parent_keys = parent_keys.unionByName(
                filter_accepted(parents[field.parent]).select(key)
            )
        joined = with_parent(
            joined, field, parent_keys, F.lit(True), spread_by="line_no", like=rows
        )
    is_orphan = any_of(
        F.col(field.name).isNotNull() & F.col(f"{field.name}_parent").isNull()
        for field in table.foreign_keys
    )
    # Join the first occurrences back on line_no rather than the key, so heavily duplicated keys cause no skew.
    key = normalize_key(table.key_field).alias("key")
    first_occurrences = (
        joined.where(~is_orphan)
        .groupBy(key)
        .agg(F.min("line_no").alias("line_no"))
        .join(
            prefilter_by_keys(tables[table.name].select(key), rows.select(key), "key"),
            "key",
            "left_anti",
        )
        .select("line_no", F.lit(True).alias("wins"))
    )
    status = first_matching_status(
        ("NO_PARENT", is_orphan),
        ("DUPLICATE_KEY", F.col(table.key).isNotNull() & F.col("wins").isNull()),
    )
    return joined.join(first_occurrences, "line_no", "left").select(
        *rows.columns, status.alias("status")
    )


def _append_accepted(tables: Tables, rows_by_table: Mapping[str, DataFrame]) -> Change:
    """Append the accepted rows, generating surrogate keys where missing. Rejected lines do not consume ids."""
    new_rows = {
        STORED_TABLES[name]: filter_accepted(lines)
        for name, lines in rows_by_table.items()
    }
    auto_key_tables = [table for table in new_rows if table.auto_key]
    id_assignment = Change()
    if auto_key_tables:
        provided_ids = union(
            new_rows[table].select(
                "line_no",
                _target_table_literal(table),
                F.col(table.key).alias("given_id"),
            )
            for table in auto_key_tables
        )
        id_assignment = _assign_surrogate_keys(
            tables,
            auto_key_tables,
            provided_ids.where(F.col("given_id").isNull()).drop("given_id"),
            provided_ids,
        )

    def build_append_edit(table: Table, rows: DataFrame) -> Edit:
        if table.auto_key:
            rows = rows.join(
                id_assignment.outcomes.where(targets_any_table(table)),
                "line_no",
                "left",
            )
            rows = rows.withColumn(table.key, F.coalesce(table.key, "new_id"))
        return Edit(table.name, "append", rows.select(*table.columns))

    return Change(
        [build_append_edit(table, rows) for table, rows in new_rows.items()],
        last_ids=id_assignment.last_ids,
    )


def _target_table_literal(table: Table) -> Column:
    return F.lit(table.name).alias("target_table")


def assign_ids(tables: Tables, lines: DataFrame) -> Change:
    """Assign an id to every well-formed line whose auto-increment key is omitted or null, without loading any rows."""
    line_keys = materialise(
        filter_well_formed(lines, AUTO_KEY_TABLES).select(
            "line_no",
            "target_table",
            value_by_target_table(
                AUTO_KEY_TABLES, lambda table: field_text(table.key_field)
            )
            .isNull()
            .alias("keyless"),
            value_by_target_table(
                AUTO_KEY_TABLES, lambda table: field_value(table.key_field)
            ).alias("given_id"),
        )
    )
    return _assign_surrogate_keys(
        tables,
        AUTO_KEY_TABLES,
        line_keys.where("keyless").select("line_no", "target_table"),
        line_keys,
    )


def _assign_surrogate_keys(
    tables: Tables,
    targets: Sequence[Table],
    keyless_lines: DataFrame,
    provided_ids: DataFrame,
) -> Change:
    """Assign sequential ids per table in line order, starting above all existing ids and any ``given_id`` in the file."""
    id_stats = (
        provided_ids.where(targets_any_table(*targets))
        .select("target_table", "given_id")
        .unionByName(keyless_lines, allowMissingColumns=True)
        .groupBy("target_table")
        .agg(F.coalesce(F.max("given_id"), F.lit(0)), F.count("line_no"))
    )
    offsets, stats_rows, ranked_lines = run_concurrently(
        provided_ids.sparkSession,
        lambda: tables.last_ids(targets),
        id_stats.collect,
        lambda: materialise(
            RangeSlices(keyless_lines, "target_table", ["line_no"]).running(
                keyless_lines, rank=running_count()
            )
        ),
    )
    last_ids = dict(offsets)
    for table_name, max_provided_id, keyless_count in stats_rows:
        offsets[table_name] = max(offsets[table_name], max_provided_id)
        last_ids[table_name] = offsets[table_name] + keyless_count

    offset = value_by_target_table(
        targets, lambda table: F.lit(offsets[table.name]).cast(LONG)
    )
    assigned_ids = ranked_lines.select(
        "line_no", "target_table", (offset + F.col("rank")).alias("new_id")
    )
    return Change(outcomes=assigned_ids, last_ids=last_ids)
