"""Operator input and output types: a collection of tables, and the changes applied to them."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field, replace
from functools import partial, reduce
from itertools import dropwhile
from typing import Any, Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.schema import AUTO_KEY_TABLES, STORED_TABLES, Table
from stayledger.session import map_concurrently

# Edit kinds that remove existing rows by key.
ROW_REMOVING_MODES = ("merge", "delete")


def union(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


@dataclass(frozen=True)
class Edit:
    """A write operation on one table. ``merge`` (upsert) and ``delete`` use the first column as the join key.

    ``filed_by``, if set, names the partition column, which must be the last column.
    """

    table: str
    kind: Literal["replace", "append", "merge", "delete"]
    rows: DataFrame
    filed_by: str | None = None

    def onto(self, target_df: DataFrame | None) -> DataFrame:
        """Return the result of applying this edit to ``target_df``, which is None if the table doesn't exist yet."""
        if target_df is None or self.kind == "replace":
            return self.rows
        if self.kind in ROW_REMOVING_MODES:
            join_key = self.rows.columns[0]
            target_df = target_df.join(
                self.rows.select(join_key), join_key, "left_anti"
            )
        return target_df if self.kind == "delete" else target_df.unionByName(self.rows)


def compact_edits(edits: list[Edit]) -> list[Edit]:
    """Compact a table's appends, merges and deletes into at most one delete and one append with the same effect."""
    key_dfs = [
        edit.rows.select(edit.rows.columns[0])
        for edit in edits
        if edit.kind in ROW_REMOVING_MODES
    ]
    append_df = None
    for edit in dropwhile(lambda edit: edit.kind == "delete", edits):
        append_df = edit.onto(append_df)
    delete_edits = [Edit(edits[0].table, "delete", union(key_dfs))] if key_dfs else []
    return delete_edits + (
        [] if append_df is None else [replace(edits[-1], kind="append", rows=append_df)]
    )


@dataclass(frozen=True)
class Change:
    """A set of edits that are committed together.

    ``outcomes`` holds the status of each originating request, ``last_ids`` the highest id issued per
    table, and ``progress`` any checkpoint state that a job must commit with the edits in order to resume.
    """

    edits: list[Edit] = field(default_factory=list)
    outcomes: DataFrame | None = None
    last_ids: Mapping[str, int] = field(default_factory=dict)
    progress: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def replacing(cls, **dfs: DataFrame) -> Change:
        """Create a change that overwrites the given tables."""
        return cls([Edit(name, "replace", df) for name, df in dfs.items()])

    def __add__(self, other: Change) -> Change:
        """Combine this change with a later one, keeping only this change's outcomes."""
        return Change(
            self.edits + other.edits,
            self.outcomes,
            {**self.last_ids, **other.last_ids},
            {**self.progress, **other.progress},
        )


class Tables:
    """A collection of lazily loaded tables, accessed as ``tables.rooms`` or ``tables["rooms"]``."""

    def __init__(
        self,
        loaders: Mapping[str, Callable[[], DataFrame]],
        last_ids: Mapping[str, int],
    ):
        self._openers = dict(loaders)
        self._opened: dict[str, DataFrame] = {}
        self._last_ids = dict(last_ids)

    @classmethod
    def of(cls, **dfs: DataFrame) -> Tables:
        return cls({}, {}).replacing(**dfs)

    def __contains__(self, name: str) -> bool:
        return name in self._openers

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._openers[name]()
        return self._opened[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in self:
            raise AttributeError(f"there is no table {name}")
        return self[name]

    def get(self, name: str) -> DataFrame | None:
        return self[name] if name in self else None

    def last_id(self, name: str) -> int:
        """Return the highest id ever issued for a table, falling back to its maximum key if none is recorded."""
        if name not in self._last_ids:
            self._last_ids[name] = (
                self[name].agg(F.max(STORED_TABLES[name].key)).first()[0] or 0
            )
        return self._last_ids[name]

    def last_ids(self, tables: Iterable[Table] = AUTO_KEY_TABLES) -> dict[str, int]:
        """Look up ``last_id`` for several tables concurrently."""
        names = [table.name for table in tables]
        return dict(
            zip(
                names,
                map_concurrently(self[names[0]].sparkSession, self.last_id, names),
                strict=True,
            )
        )

    def last_id_with(self, name: str, df: DataFrame) -> int:
        """Return the greater of the table's last id and the highest explicit id in ``df``."""
        return df.agg(
            F.greatest(F.max(STORED_TABLES[name].key), F.lit(self.last_id(name)))
        ).first()[0]

    def replacing(self, **dfs: DataFrame) -> Tables:
        """Return a copy with the given tables replaced."""
        return self.after(Change.replacing(**dfs))

    def after(self, change: Change) -> Tables:
        """Return a copy with the change applied lazily. Nothing is written to storage."""

        def apply_edits(name: str) -> DataFrame:
            df = self.get(name)
            for edit in change.edits:
                if edit.table == name:
                    df = edit.onto(df)
            return df

        names = {*self._openers, *(edit.table for edit in change.edits)}
        return Tables(
            {name: partial(apply_edits, name) for name in names},
            {**self._last_ids, **change.last_ids},
        )
