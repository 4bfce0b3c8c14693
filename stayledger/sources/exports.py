"""CSV export of bills for accounting, partitioned by month."""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.ledger import Ledger
from stayledger.tables import Change

BILL_SCHEMA = (
    "booking_id bigint, bill_month date, first_name string, last_name string, address string, "
    "total_charges decimal(18,2)"
)
# Escape quotes by doubling them (RFC 4180), and preserve line breaks and leading/trailing whitespace in values.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable, so cap the number of records per file.
_BILLS_PER_FILE = 1_000_000


class MonthlyExport:
    """Read and write the monthly bill partitions in an output directory.

    Each export writes to new directories, then updates the manifest to point to each month's current partition.
    A month is therefore replaced atomically, and files that accounting has already consumed are never modified.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None):
        self._ledger = Ledger(spark, output_dir)

    def folders(self) -> dict[str, str]:
        """Return the current partition directory for each month (yyyy-MM)."""
        return {
            month: (self._ledger.folder / path).path
            for month, path in self._current().items()
        }

    def write(self, bills_df: DataFrame, months: Sequence[str] | None = None) -> None:
        """Overwrite only the partitions for the given months (yyyy-MM), or all partitions by default."""
        export_df = bills_df.withColumn(
            "month", F.substring(F.col("bill_month").cast("string"), 1, 7)
        )
        if months is not None:
            export_df = export_df.where(F.col("month").isin(list(months)))
        export_path = f"bills/v{self._ledger.version + 1}-{uuid4().hex}"
        target = self._ledger.folder / export_path
        writer = export_df.hint("rebalance", "month").write.partitionBy("month")
        writer.options(
            **_CSV_OPTIONS, quoteAll=True, maxRecordsPerFile=_BILLS_PER_FILE
        ).csv(target.path)

        retained_paths = (
            {}
            if months is None
            else {
                month: path
                for month, path in self._current().items()
                if month not in months
            }
        )
        partition_dirs = [name for name in target.names() if name.startswith("month=")]
        new_paths = {
            name.removeprefix("month="): f"{export_path}/{name}"
            for name in partition_dirs
        }
        self._ledger.commit(Change(progress={"months": retained_paths | new_paths}))

    def read(self) -> DataFrame:
        """Read the bills from all current partitions."""
        reader = self._ledger.spark.read.schema(BILL_SCHEMA).options(
            **_CSV_OPTIONS, multiLine=True, mode="FAILFAST"
        )
        # Names and addresses are non-nullable, so any null from the CSV reader was originally an empty string.
        return reader.csv(list(self.folders().values())).fillna("")

    def _current(self) -> dict[str, str]:
        return self._ledger.progress.get("months", {})
