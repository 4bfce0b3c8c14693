"""Helpers for converting rows between Python, Parquet input directories, Spark and DuckDB."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from stayledger.sources.parquet import DECLARED_TABLES


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(DECLARED_TABLES[table_name].struct)),
        path,
    )


def write_folder(folder: Path, **tables: list[dict]) -> str:
    """Write all declared tables and feeds as Parquet. Columns missing from a row are written as null."""
    for name in DECLARED_TABLES:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def read_folder(folder: str) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(f"{folder}/{name}.parquet").to_pylist()
        for name in DECLARED_TABLES
    }


def run_sql(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in DECLARED_TABLES:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def rows_of(frame: DataFrame) -> list[dict]:
    return frame.toArrow().to_pylist()


def collect_as_dict(frame: DataFrame, key_col: str, *value_cols: str) -> dict:
    """Map each key to its column value, or to a tuple if several value columns are given. Keys must be unique."""
    rows = rows_of(frame)
    result = {
        row[key_col]: (
            row[value_cols[0]]
            if len(value_cols) == 1
            else tuple(map(row.get, value_cols))
        )
        for row in rows
    }
    assert len(result) == len(rows)
    return result


def assert_same_rows(
    actual: DataFrame | Iterable[dict], expected: DataFrame | Iterable[dict]
) -> None:
    """Assert that the rows match, including duplicates, in any order. Floats are compared to ten significant digits."""
    actual_counts = _normalized_row_counts(actual)
    expected_counts = _normalized_row_counts(expected)
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"{len(extra)} extra: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"


def _normalized_row_counts(rows: DataFrame | Iterable[dict]) -> Counter:
    def normalize(value):
        return float(f"{value:.10g}") if isinstance(value, float) else value

    records = rows_of(rows) if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple((name, normalize(row[name])) for name in sorted(row)) for row in records
    )
