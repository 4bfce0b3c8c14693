"""Referential integrity: orphan detection, delete restrictions and cascading quarantine of invalid rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.functions.findings import column_labels, offending_row, row_labels
from stayledger.functions.rules import any_of, violates_check_constraint, normalize_key
from stayledger.operators.feeds import first_matching_status
from stayledger.operators.skew import lookup_join
from stayledger.schema import STORED_TABLES, Field, Table
from stayledger.session import map_concurrently
from stayledger.sources.scratch import materialise
from stayledger.tables import Change, Edit, Tables, union

_FOREIGN_KEYS = [
    (table, field) for table in STORED_TABLES.values() for field in table.foreign_keys
]


def materialize_in_dependency_order(
    spark: SparkSession,
    targets: Iterable[Table],
    transform: Callable[[Table, Mapping[str, DataFrame]], DataFrame],
) -> dict[str, DataFrame]:
    """Materialise ``transform(table, completed)`` for each table, parents first and independent tables concurrently."""
    completed: dict[str, DataFrame] = {}
    pending = {table.name: table for table in targets}
    while pending:
        ready = [
            table
            for table in pending.values()
            if not any(key.parent in pending for key in table.foreign_keys)
        ]
        results = map_concurrently(
            spark, lambda table: materialise(transform(table, completed)), ready
        )
        for table, result in zip(ready, results, strict=True):
            completed[table.name] = result
            del pending[table.name]
    return completed


def with_parent(
    df: DataFrame,
    field: Field,
    parents: DataFrame,
    parent_expr: Column,
    *,
    spread_by: str,
    like: DataFrame,
) -> DataFrame:
    """Add ``<field>_parent``: ``parent_expr`` evaluated on the referenced parent row, or null if there is no match."""
    join_key = normalize_key(field).alias("_key")
    parent_lookup = parents.select(
        _parent_key(field).alias("_key"), parent_expr.alias(f"{field.name}_parent")
    )
    joined = lookup_join(
        df.select("*", join_key),
        parent_lookup,
        "_key",
        "left",
        spread_by=spread_by,
        like=like.select(join_key),
    )
    return joined.drop("_key")


def _parent_key(field: Field) -> Column:
    """Return the normalised primary key of the parent table that a foreign key references."""
    return normalize_key(STORED_TABLES[field.parent].key_field)


def _count_children_per_key(tables: Tables, table: Table, field: Field) -> DataFrame:
    return (
        tables[table.name]
        .groupBy(normalize_key(field).alias("key"))
        .agg(F.count("*").alias("child_rows"))
    )


def find_orphans(tables: Tables) -> tuple[DataFrame, DataFrame]:
    """Return violation counts per foreign key, and the orphaned rows with each full row serialised as JSON."""

    def check_foreign_key(
        foreign_key: tuple[Table, Field],
    ) -> tuple[DataFrame, DataFrame]:
        table, field = foreign_key
        children = tables[table.name]
        parents = tables[field.parent].select(_parent_key(field).alias("key"))
        unmatched = materialise(
            _count_children_per_key(tables, table, field).join(
                parents, "key", "left_anti"
            )
        )
        is_null = F.col("key").isNull()
        counts = unmatched.agg(
            *column_labels(table, field),
            F.lit(field.parent).alias("parent_table"),
            F.lit(children.count()).cast("long").alias("rows_checked"),
            F.coalesce(F.sum(F.when(is_null, F.col("child_rows"))), F.lit(0)).alias(
                "null_refs"
            ),
            F.coalesce(F.sum(F.when(~is_null, F.col("child_rows"))), F.lit(0)).alias(
                "violations"
            ),
            F.count("key").alias("missing_keys"),
        )
        keyed_children = children.where(F.col(field.name).isNotNull()).withColumn(
            "key", normalize_key(field)
        )
        orphans = lookup_join(
            keyed_children,
            unmatched.select("key"),
            "key",
            "left_semi",
            spread_by=table.key,
        )
        return counts, orphans.select(
            *offending_row(table, field, f"a key of {field.parent}")
        )

    counts, orphans = zip(
        *map_concurrently(tables.rooms.sparkSession, check_foreign_key, _FOREIGN_KEYS),
        strict=True,
    )
    return union(counts), union(orphans)


def delete_restrictions(tables: Tables) -> DataFrame:
    """Return each parent row with its count of referencing rows and a ``can_delete`` flag. Deletes do not cascade."""
    return union(
        tables[field.parent]
        .withColumn("key", _parent_key(field))
        .join(_count_children_per_key(tables, table, field), "key", "left")
        .select(
            *row_labels(STORED_TABLES[field.parent]),
            F.coalesce("child_rows", F.lit(0)).alias("child_rows"),
            F.col("child_rows").isNull().alias("can_delete"),
        )
        for table, field in _FOREIGN_KEYS
    )


def quarantine_invalid_rows(tables: Tables) -> Change:
    """Move rows that violate a check or foreign key constraint, and all their dependants, to ``removed_<table>``."""
    is_invalid = F.col("reason").isNotNull()

    def with_removal_reason(
        table: Table, parents: Mapping[str, DataFrame]
    ) -> DataFrame:
        df = source_df = tables[table.name]
        for field in table.foreign_keys:
            df = with_parent(
                df,
                field,
                parents[field.parent],
                is_invalid,
                spread_by=table.key,
                like=source_df,
            )
        parent_removed = {
            field.name: F.col(f"{field.name}_parent") for field in table.foreign_keys
        }
        reason = first_matching_status(
            ("CHECK_FAILED", violates_check_constraint(table)),
            (
                "NO_PARENT",
                any_of(
                    F.col(name).isNotNull() & flag.isNull()
                    for name, flag in parent_removed.items()
                ),
            ),
            ("PARENT_REMOVED", any_of(parent_removed.values())),
            otherwise=None,
        )
        return df.select(*table.columns, reason.alias("reason"))

    validated = materialize_in_dependency_order(
        tables.rooms.sparkSession, STORED_TABLES.values(), with_removal_reason
    )
    cleanup_edits = [
        Edit(name, "replace", df.where(~is_invalid).drop("reason"))
        for name, df in validated.items()
    ]
    quarantine_edits = [
        Edit(f"removed_{name}", "append", df.where(is_invalid))
        for name, df in validated.items()
    ]
    report = union(
        df.where(is_invalid).select(*row_labels(STORED_TABLES[name]), "reason")
        for name, df in validated.items()
    )
    return Change(cleanup_edits + quarantine_edits, report, tables.last_ids())
