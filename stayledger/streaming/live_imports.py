"""Streaming job that validates bulk import files as they arrive."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.operators.feeds import OK, filter_accepted, is_ok
from stayledger.operators.imports import (
    targets_any_table,
    validate_lines,
    get_table_rows,
)
from stayledger.schema import AS_OF, STORED_TABLES
from stayledger.streaming.base import StreamJob
from stayledger.tables import Change, Edit, union


class ImportValidationStream(StreamJob):
    """Append valid lines to ``staged_<table>`` as typed rows, and invalid lines to ``quarantined_lines``.

    Each line is validated independently. Primary and foreign key checks are deferred to the load step.
    """

    name = "import_validation"
    feed = "import_lines"

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str | None = None,
        *,
        now: datetime = AS_OF,
    ):
        super().__init__(spark, input_dir, output_dir)
        self.now = now

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return validate_lines(stream_df, self.now)

    def change_for(self, batch_df: DataFrame) -> Change:
        staging_edits = [
            Edit(
                f"staged_{name}",
                "append",
                get_table_rows(filter_accepted(batch_df), table),
            )
            for name, table in STORED_TABLES.items()
        ]
        rejected_df = batch_df.where(~is_ok()).select(
            "line_no", "target_table", "payload", "status", "faults"
        )
        return Change(
            [*staging_edits, Edit("quarantined_lines", "append", rejected_df)]
        )

    def result(self) -> DataFrame:
        table_name = F.when(
            targets_any_table(*STORED_TABLES.values()), F.col("target_table")
        ).otherwise("unknown")
        status_dfs = [self.tables.quarantined_lines.select(table_name, "status")]
        status_dfs += [
            self.tables[f"staged_{name}"].select(F.lit(name), F.lit(OK))
            for name in STORED_TABLES
        ]
        lines_df = union(df.toDF("table_name", "status") for df in status_dfs)
        return lines_df.groupBy("table_name", "status").agg(
            F.count("*").alias("line_count")
        )


def stream_import_validation(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    deliveries: int = 3,
    now: datetime = AS_OF,
) -> DataFrame:
    """Stream a bulk file into the staging and quarantine tables, and return line counts per table and status."""
    return ImportValidationStream(spark, input_dir, output_dir, now=now).replay(
        deliveries
    )
