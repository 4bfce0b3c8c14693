"""Change data capture (CDC) for the bookings table. The change with the highest seq wins for each booking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.operators.feeds import filter_ops
from stayledger.operators.skew import prefilter_by_keys
from stayledger.schema import BOOKINGS
from stayledger.sources.scratch import materialise
from stayledger.tables import Change, Edit, Tables


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest insert, update or delete for each booking, with ``last_seq`` and a ``deleted`` flag."""
    return (
        filter_ops(changes, "insert", "update", "delete")
        .groupBy("booking_id")
        .agg(
            *(
                F.max_by(field.name, "seq").alias(field.name)
                for field in BOOKINGS.details
            ),
            F.max("seq").alias("last_seq"),
            F.max_by(F.col("op") == "delete", "seq").alias("deleted"),
        )
    )


def merge_changes(tables: Tables, changes: DataFrame) -> Change:
    """Merge CDC records into the bookings table. The merge is idempotent and handles out-of-order changes.

    ``booking_seqs`` retains the last seq of deleted bookings as a tombstone, so a stale change cannot reinsert them.
    """
    latest_changes = get_latest_changes(changes)
    if "booking_seqs" in tables:
        merged_seqs = prefilter_by_keys(
            tables.booking_seqs, changes, "booking_id"
        ).withColumnRenamed("last_seq", "merged_seq")
        is_newer = F.col("merged_seq").isNull() | (
            F.col("last_seq") > F.col("merged_seq")
        )
        latest_changes = latest_changes.join(merged_seqs, "booking_id", "left").where(
            is_newer
        )
    latest_changes = materialise(latest_changes)
    edits = [
        Edit(
            "bookings", "delete", latest_changes.where("deleted").select("booking_id")
        ),
        Edit(
            "bookings",
            "merge",
            latest_changes.where(~F.col("deleted")).select(*BOOKINGS.columns),
        ),
        Edit("booking_seqs", "merge", latest_changes.select("booking_id", "last_seq")),
    ]
    return Change(
        edits, last_ids={"bookings": tables.last_id_with("bookings", latest_changes)}
    )
