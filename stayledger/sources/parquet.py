"""Read input tables and feeds with their declared schemas. Each is a ``<name>.parquet`` file or directory."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from stayledger.schema import FEEDS, STORED_TABLES, Table
from stayledger.sources.files import Location

DECLARED_TABLES = STORED_TABLES | FEEDS


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a file or has a different data type."""


def table_location(spark: SparkSession, base_dir: str, table_name: str) -> Location:
    return Location(spark, str(base_dir)) / f"{table_name}.parquet"


def read_table(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Read a stored table or feed from an input directory."""
    return read_with_schema(
        table_location(spark, input_dir, table_name), DECLARED_TABLES[table_name]
    )


def read_with_schema(location: Location, table: Table) -> DataFrame:
    """Read with the table's declared schema, validating it first so that no column is silently read as null."""
    if not location.exists():
        raise FileNotFoundError(f"{table.name} is not at {location.path}")
    _validate_schema(location, location.modified_at(), table)
    return location.spark.read.schema(table.struct).parquet(location.path)


@lru_cache(maxsize=256)
def _validate_schema(location: Location, _modified_at: int, table: Table) -> None:
    """Validate the file's schema against the declared schema. Cached per file modification time."""
    actual_types = dict(location.spark.read.parquet(location.path).dtypes)
    mismatches = [
        f"{field.name} should be {field.dtype.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in table.fields
        if actual_types.get(field.name) != field.dtype.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(f"{location.path}: {'; '.join(mismatches)}")
