"""Versioned snapshots of a set of Parquet tables, committed atomically.

Each version is a small JSON manifest in ``_versions/`` that lists the Parquet directories of each table. Data is
written first, to uniquely named directories, and the manifest is renamed into place last, so an interrupted write
leaves only unreferenced directories. Nothing is overwritten. A snapshot directory supports one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from itertools import groupby
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stayledger.schema import LONG, STORED_TABLES
from stayledger.sources.files import Location
from stayledger.sources.parquet import read_with_schema, table_location
from stayledger.tables import Edit, Tables, compact_edits

_VERSIONS_DIR = "_versions"
_OLDEST_MARKER_SUFFIX = ".oldest"


class ExpiredVersionError(LookupError):
    """Raised when the requested version has expired and its data may have been deleted."""


@dataclass(frozen=True)
class Part:
    """Manifest entry for the data files written by one edit.

    ``path`` is relative to the snapshot directory unless ``borrowed`` is set, in which case it references an input
    directory. A part without a ``schema`` is an unversioned input table, which must match the declared schema.
    ``version`` is the version the part was written for, and ``rows`` is its row count, or None if not counted.
    """

    kind: str
    path: str
    schema: str | None = None
    borrowed: bool = False
    version: int = 0
    rows: int | None = None
    filed_by: str | None = None


@dataclass(frozen=True)
class Snapshot:
    """A single version: each table's parts, the last issued ids, and job progress."""

    folder: Location
    version: int = 0
    parts: Mapping[str, list[Part]] = field(default_factory=dict)
    last_ids: Mapping[str, int] = field(default_factory=dict)
    progress: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def read(cls, folder: Location, version: int | None = None) -> Snapshot | None:
        """Load the given version. By default, load the latest, or return None if nothing has been published."""
        if version is None:
            manifest_names = [
                name
                for name in (folder / _VERSIONS_DIR).names()
                if name.endswith(".json")
            ]
            if not manifest_names:
                return None
            version = int(manifest_names[-1].removesuffix(".json"))
        elif version < (oldest := _get_oldest_version(folder)):
            raise ExpiredVersionError(
                f"version {version} of {folder.path} has expired; the oldest one kept is {oldest}"
            )
        manifest = json.loads(_manifest_file(folder, version).read_text())
        parts = {
            name: [Part(**part) for part in entries]
            for name, entries in manifest["tables"].items()
        }
        return cls(folder, version, parts, manifest["last_ids"], manifest["progress"])

    @classmethod
    def of_input(cls, spark: SparkSession, input_dir: str) -> Snapshot:
        """Load the latest version in a directory, falling back to its unversioned ``<name>.parquet`` tables."""
        folder = Location(spark, str(input_dir)).absolute()
        unversioned_parts = {
            name: [
                Part(
                    "replace",
                    table_location(spark, folder.path, name).path,
                    borrowed=True,
                )
            ]
            for name in STORED_TABLES
        }
        return cls.read(folder) or cls(folder, parts=unversioned_parts)

    def completed_from(self, source: Snapshot) -> Snapshot:
        """Return a copy that references any missing stored tables from ``source`` and inherits their last ids."""
        missing_tables = [
            name
            for name in STORED_TABLES
            if name not in self.parts and name in source.parts
        ]
        parts = {
            name: [
                replace(part, path=source._location(part).path, borrowed=True)
                for part in source.parts[name]
            ]
            for name in missing_tables
        }
        last_ids = {
            name: last_id
            for name, last_id in source.last_ids.items()
            if name in missing_tables
        }
        return replace(
            self, parts={**parts, **self.parts}, last_ids={**last_ids, **self.last_ids}
        )

    def tables(self) -> Tables:
        return Tables(
            {
                name: partial(self.read_parts, name, self.parts[name])
                for name in self.parts
            },
            self.last_ids,
        )

    def read_parts(self, table_name: str, parts: list[Part]) -> DataFrame:
        """Build a table from its parts. Later edits are compacted so the base part needs at most one anti join."""
        base_edit, *later_edits = self.edits(table_name, parts)
        df = base_edit.rows
        for edit in compact_edits(later_edits):
            df = edit.onto(df)
        return df

    def edits(self, table_name: str, parts: list[Part]) -> list[Edit]:
        """Read a table's parts as a list of edits."""
        edits = []
        for (kind, schema, partition_col), group in groupby(
            parts, lambda part: (part.kind, part.schema, part.filed_by)
        ):
            locations = [self._location(part) for part in group]
            # Read consecutive unpartitioned appends in a single scan; all other edits are applied sequentially.
            for scan_locations in (
                [locations]
                if kind == "append" and not partition_col
                else [[loc] for loc in locations]
            ):
                if schema is None:
                    df = read_with_schema(scan_locations[0], STORED_TABLES[table_name])
                else:
                    df = self.folder.spark.read.schema(schema).parquet(
                        *(loc.path for loc in scan_locations)
                    )
                edits.append(Edit(table_name, kind, df, partition_col))
        return edits

    def write_part(self, edit: Edit, path: str) -> Part:
        """Write an edit's rows to an empty directory as a part of the next version.

        If the key is a bigint, each file is sorted by it to enable data skipping for key range filters.
        """
        df, key_field = edit.rows, edit.rows.schema[0]
        partition_cols = [edit.filed_by] if edit.filed_by else []
        if partition_cols:
            df = df.hint("rebalance", *partition_cols)
        if key_field.dataType == LONG:
            df = df.sortWithinPartitions(*partition_cols, key_field.name)
        df.write.parquet(
            (self.folder / path).path, mode="append", partitionBy=partition_cols
        )
        return Part(
            edit.kind,
            path,
            _schema_to_ddl(edit.rows.schema),
            version=self.version + 1,
            filed_by=edit.filed_by,
        )

    def publish(self) -> None:
        """Commit this snapshot as the latest version. Fails if another writer already committed this version number."""
        tables = {
            name: [asdict(part) for part in table_parts]
            for name, table_parts in self.parts.items()
        }
        manifest = {
            "tables": tables,
            "last_ids": self.last_ids,
            "progress": self.progress,
        }
        temp_file = self.folder / _VERSIONS_DIR / f"{uuid4().hex}.draft"
        temp_file.write_text(json.dumps(manifest, indent=1))
        temp_file.move_to(_manifest_file(self.folder, self.version))

    def kept_versions(self) -> range:
        """Return the retained versions, up to and including this one."""
        return range(_get_oldest_version(self.folder), self.version + 1)

    def expire_before(self, version: int) -> None:
        """Mark all versions before ``version`` as expired so that they can no longer be read."""
        if version > _get_oldest_version(self.folder):
            (
                self.folder / _VERSIONS_DIR / f"{version:012d}{_OLDEST_MARKER_SUFFIX}"
            ).write_text("")

    def needed_paths(self) -> set[str]:
        """Return the part paths in this directory that are referenced by a retained version."""
        return self._paths_in(self.kept_versions())

    def unneeded_folders(self) -> list[str]:
        """Return the directories that still exist but are referenced only by expired versions."""
        paths = (
            self._paths_in(range(1, self.kept_versions().start)) - self.needed_paths()
        )
        return [
            (self.folder / path).path
            for path in sorted(paths)
            if (self.folder / path).exists()
        ]

    def _paths_in(self, versions: range) -> set[str]:
        manifests = (
            json.loads(_manifest_file(self.folder, version).read_text())
            for version in versions
        )
        parts = (
            part
            for manifest in manifests
            for entries in manifest["tables"].values()
            for part in entries
        )
        return {part["path"] for part in parts if not part["borrowed"]}

    def _location(self, part: Part) -> Location:
        return (
            Location(self.folder.spark, part.path)
            if part.borrowed
            else self.folder / part.path
        )


def open_tables(spark: SparkSession, input_dir: str, version: int = 0) -> Tables:
    """Open a directory of unversioned Parquet tables, or a version of another job's output (latest by default)."""
    if version:
        return Snapshot.read(Location(spark, str(input_dir)), version).tables()
    return Snapshot.of_input(spark, input_dir).tables()


def _get_oldest_version(folder: Location) -> int:
    markers = [
        name
        for name in (folder / _VERSIONS_DIR).names()
        if name.endswith(_OLDEST_MARKER_SUFFIX)
    ]
    return int(markers[-1].removesuffix(_OLDEST_MARKER_SUFFIX)) if markers else 1


def _manifest_file(folder: Location, version: int) -> Location:
    return folder / _VERSIONS_DIR / f"{version:012d}.json"


def _schema_to_ddl(schema: StructType) -> str:
    return ", ".join(
        f"`{column.name}` {column.dataType.simpleString()}" for column in schema
    )
