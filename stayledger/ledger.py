"""A versioned output folder that jobs commit changes to, applying each request exactly once."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from itertools import groupby
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.operators.feeds import get_unprocessed_calls
from stayledger.operators.skew import prefilter_by_keys
from stayledger.session import map_concurrently
from stayledger.sources.files import ManagedFolder
from stayledger.sources.scratch import materialise, resolve_output_folder, scratch_scope
from stayledger.sources.snapshots import Part, Snapshot
from stayledger.tables import ROW_REMOVING_MODES, Change, Edit, Tables, compact_edits

_log = logging.getLogger(__name__)

Operator = Callable[[Tables, DataFrame], Change]

# On read, each merge or delete adds a join and each part a file listing, so past these limits recent parts are compacted.
MAX_PENDING_MERGES = 8
MAX_PARTS = 32
# A table with merges or deletes is fully rewritten only once its later commits reach this fraction of the first's rows.
REWRITE_THRESHOLD = 0.5


class AlreadyProcessedError(ValueError):
    """Raised when another job has already applied some of the requests to this folder."""


class Ledger:
    """The versioned tables of an output folder, initialised from the input folder.

    A table is copied from the input on its first edit. After that only changed rows are written, so the cost of a
    batch scales with the change rather than the table size. With ``copy_input=False`` the first edit also writes
    only the changed rows, and the input must stay in place.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None,
        input_dir: str | None = None,
        *,
        copy_input: bool = True,
    ):
        self.spark = spark
        self.folder = resolve_output_folder(spark, output_dir)
        self._copy_input = copy_input
        self._written: dict[str, ManagedFolder] = {}
        self.snapshot = Snapshot.read(self.folder) or Snapshot(self.folder)
        if input_dir is not None:
            self.snapshot = self.snapshot.completed_from(
                Snapshot.of_input(spark, input_dir)
            )
        self.tables = self.snapshot.tables()

    @property
    def version(self) -> int:
        return self.snapshot.version

    @property
    def progress(self) -> Mapping[str, Any]:
        return self.snapshot.progress

    def last_changed(self, table: str) -> int:
        """Return the version of this folder that last modified the table, or 0 if none has."""
        return max(
            (
                part.version
                for part in self.snapshot.parts.get(table, [])
                if not part.borrowed
            ),
            default=0,
        )

    def commit(self, change: Change) -> Tables:
        """Commit a change as the next version and return the updated tables."""
        old_snapshot = self.snapshot
        edits = self._edits_to_write(change)
        parts = dict(old_snapshot.parts)
        for edit, part in zip(
            edits, map_concurrently(self.spark, self._write, edits), strict=True
        ):
            if part.rows != 0:
                parts[edit.table] = (
                    [part]
                    if edit.kind == "replace"
                    else [*parts.get(edit.table, []), part]
                )
        tables_to_compact = {
            edit.table for edit in edits if _exceeds_part_limits(parts[edit.table])
        }
        new_snapshot = Snapshot(
            self.folder,
            old_snapshot.version + 1,
            parts | {name: self._fold(name, parts[name]) for name in tables_to_compact},
            {**old_snapshot.last_ids, **change.last_ids},
            {**old_snapshot.progress, **change.progress},
        )
        new_snapshot.publish()
        _log.info(
            "version %d of %s: %s",
            new_snapshot.version,
            self.folder.path,
            [(edit.kind, edit.table) for edit in edits],
        )
        self.snapshot, self.tables = new_snapshot, new_snapshot.tables()
        return self.tables

    def publish(self, **tables: DataFrame) -> Tables:
        """Overwrite the given tables in a single atomic commit."""
        return self.commit(Change.replacing(**tables))

    def expire(self, keep_versions: int) -> None:
        """Expire all but the latest ``keep_versions`` versions and delete unreferenced parts written by this instance.

        Data from earlier runs is never deleted; ``Snapshot.unneeded_folders`` lists it. Versions are marked as expired
        first, so an interruption at any point leaves every version either intact or rejected on read.
        """
        if keep_versions < 1:
            raise ValueError("at least one version must be kept")
        latest_snapshot = Snapshot.read(self.folder) or self.snapshot
        latest_snapshot.expire_before(latest_snapshot.version - keep_versions + 1)
        for path in self._written.keys() - latest_snapshot.needed_paths():
            self._written[path].delete()
            del self._written[path]

    def apply_requests(
        self,
        outcomes_table: str,
        requests: DataFrame,
        operator: Operator,
        *,
        rivals: Sequence[str] = (),
    ) -> DataFrame:
        """Apply the requests that have no outcome yet, and return the outcomes of all given requests.

        ``outcomes_table`` is committed together with the edits, so reruns and overlapping batches are idempotent.
        ``rivals`` names the outcome tables of other jobs on the same feed; a request found in any of them is an error.
        """
        for other_table in (name for name in rivals if name in self.tables):
            if (
                conflict_count := prefilter_by_keys(
                    self.tables[other_table], requests, "seq"
                )
                .join(requests, "seq", "left_semi")
                .count()
            ):
                raise AlreadyProcessedError(
                    f"{conflict_count} of these requests have an outcome in {other_table}, so none was applied"
                )
        existing_outcomes = self.tables.get(outcomes_table)
        with scratch_scope(self.spark):
            new_requests = requests
            if existing_outcomes is not None:
                new_requests = materialise(
                    get_unprocessed_calls(requests, existing_outcomes)
                )
            if existing_outcomes is None or not new_requests.isEmpty():
                change = operator(self.tables, new_requests)
                self.commit(
                    change + Change([Edit(outcomes_table, "append", change.outcomes)])
                )
        if existing_outcomes is None:
            return self.tables[outcomes_table]
        return self.tables[outcomes_table].join(
            requests.select("seq").distinct(), "seq", "left_semi"
        )

    def apply_file(
        self,
        outcomes_table: str,
        lines: DataFrame,
        operator: Operator,
        *,
        sets: str | None = None,
    ) -> DataFrame:
        """Apply a bulk file unless it has already been applied, and return its outcomes.

        Line numbers restart in every file, so files are identified by a content hash. For a file that updates values
        rather than appending rows, ``sets`` names the target table; the file is reapplied if that table has changed since.
        """
        line_count, digest = lines.agg(
            F.count("*"), F.bit_xor(F.xxhash64(*lines.columns))
        ).first()
        file_key = f"{outcomes_table}:{line_count}:{digest}"
        if file_key not in self.progress or (
            sets and self.last_changed(sets) > self.progress[file_key]
        ):
            with scratch_scope(self.spark):
                change = operator(self.tables, lines)
                outcomes_edit = Edit(outcomes_table, "replace", change.outcomes)
                self.commit(
                    change
                    + Change([outcomes_edit], progress={file_key: self.version + 1})
                )
        if self.last_changed(outcomes_table) == self.progress[file_key]:
            return self.tables[outcomes_table]
        return Snapshot.read(self.folder, self.progress[file_key]).tables()[
            outcomes_table
        ]

    def _edits_to_write(self, change: Change) -> list[Edit]:
        """Return the change's edits, substituting a full overwrite for any table still to be copied from the input."""
        updated_tables = self.tables.after(change)
        edits = []
        for name in dict.fromkeys(edit.table for edit in change.edits):
            if self._copy_input and any(
                part.borrowed for part in self.snapshot.parts.get(name, [])
            ):
                edits.append(Edit(name, "replace", updated_tables[name]))
            else:
                edits += [edit for edit in change.edits if edit.table == name]
        return edits

    def _write(self, edit: Edit) -> Part:
        """Write an edit as a part of the next version, counting its rows if it incrementally changes an existing table."""
        folder = ManagedFolder(
            self.folder / edit.table, f"v{self.version + 1}-{edit.kind}"
        )
        part = self.snapshot.write_part(edit, f"{edit.table}/{folder.name}")
        self._written[part.path] = folder
        if edit.kind == "replace" or edit.table not in self.tables:
            return part
        return replace(part, rows=self._rows_in(edit.table, part))

    def _rows_in(self, table_name: str, part: Part) -> int:
        return (
            self.snapshot.read_parts(table_name, [part]).count()
            if part.rows is None
            else part.rows
        )

    def _fold(self, table_name: str, parts: list[Part]) -> list[Part]:
        """Compact a table's parts into fewer, equivalent parts.

        A commit's parts are left as they are while they hold more rows than all later commits combined. This limits
        write amplification: each row is written only a few times, however large the table is.
        """
        commits = [
            list(group)
            for _, group in groupby(parts, lambda part: (part.borrowed, part.version))
        ]
        row_counts = [
            sum(self._rows_in(table_name, part) for part in commit)
            for commit in commits
        ]
        if (
            any(part.kind in ROW_REMOVING_MODES for part in parts)
            and sum(row_counts[1:]) >= REWRITE_THRESHOLD * row_counts[0]
        ):
            return [
                self._write(
                    Edit(
                        table_name,
                        "replace",
                        self.snapshot.read_parts(table_name, parts),
                        parts[0].filed_by,
                    )
                )
            ]
        retained_parts = commits[0]
        for i, commit in enumerate(commits[1:-1], 1):
            if row_counts[i] <= sum(row_counts[i + 1 :]) or _exceeds_part_limits(
                retained_parts + commit, share=0.5
            ):
                break
            retained_parts = retained_parts + commit
        return retained_parts + map_concurrently(
            self.spark,
            self._write,
            compact_edits(
                self.snapshot.edits(table_name, parts[len(retained_parts) :])
            ),
        )


def _exceeds_part_limits(parts: list[Part], share: float = 1) -> bool:
    return (
        sum(part.kind in ROW_REMOVING_MODES for part in parts)
        > share * MAX_PENDING_MERGES
        or len(parts) > share * MAX_PARTS
    )
