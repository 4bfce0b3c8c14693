"""Holding versions of a table against each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from stayledger.schema import TEXT, Table

KEY_TOTAL = DecimalType(38, 0)


def differences(old: DataFrame, new: DataFrame, table: Table) -> DataFrame:
    """Each key whose rows differ, with the ``change``, an update's ``changed_columns``, and both rows whole.

    Null equals null, text compares exactly, and money by value.
    """
    sides = [
        rows.select(table.key, F.struct(*table.columns).alias(name))
        for name, rows in (("old", old), ("new", new))
    ]
    differing = [
        F.when(~F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}")), name)
        for name in sorted(table.columns)
    ]
    change = (
        F.when(F.col("old").isNull(), "insert")
        .when(F.col("new").isNull(), "delete")
        .otherwise("update")
    )
    compared = (
        sides[0]
        .join(sides[1], table.key, "full")
        .select(
            table.key,
            change.alias("change"),
            F.when(change == "update", F.concat_ws(",", *differing)).alias(
                "changed_columns"
            ),
            "old",
            "new",
        )
    )
    return compared.where(~F.col("changed_columns").eqNullSafe(""))


def key_totals(rows: DataFrame, table: Table) -> DataFrame:
    """The table's name, its number of rows and the sum of its keys, a name counting as its length."""
    key = F.length(table.key) if table.key_field.dtype == TEXT else F.col(table.key)
    return rows.agg(
        F.lit(table.name).alias("table_name"),
        F.count("*").alias("row_count"),
        F.coalesce(F.sum(key.cast(KEY_TOTAL)), F.lit(0)).alias("key_total"),
    )
