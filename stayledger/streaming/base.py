"""Base class for streaming jobs: file source setup, exactly-once commits, and replay of a stored feed."""

from __future__ import annotations

from abc import ABC, abstractmethod
from functools import partial
from typing import ClassVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stayledger.functions.times import units_since_epoch
from stayledger.ledger import Ledger
from stayledger.sources.files import Location
from stayledger.sources.parquet import DECLARED_TABLES, read_table, table_location
from stayledger.sources.scratch import materialise, scratch_scope
from stayledger.tables import Change, Tables


class StreamJob(ABC):
    """Apply each micro-batch of a feed as a change to the tables in the output directory.

    Each change is committed atomically with its batch id, which makes writes idempotent: an already committed batch
    that Spark redelivers after a restart is skipped.
    """

    name: ClassVar[str]
    feed: ClassVar[str]
    output_mode: ClassVar[str] = "append"

    def __init__(
        self, spark: SparkSession, input_dir: str, output_dir: str | None = None
    ):
        self.spark = spark
        self.input_dir = input_dir
        self.ledger = Ledger(spark, output_dir, input_dir)
        self._work_folder = self.ledger.folder / "streams" / self.name

    @property
    def tables(self) -> Tables:
        return self.ledger.tables

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operations."""
        return stream_df

    @abstractmethod
    def change_for(self, batch_df: DataFrame) -> Change:
        """Return the change to commit for a micro-batch of the transformed stream."""

    def final_change(self) -> Change:
        """Return the change to commit at the end of the input."""
        return Change()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output for the batches processed so far."""

    def finish(self) -> None:
        """Flush any buffered records. Call only once the feed has permanently ended."""
        with scratch_scope(self.spark):
            change = self.final_change()
            if change.edits:
                self.ledger.commit(change)

    def start(
        self,
        landing_dir: str,
        every: str | None = None,
        max_files: int | None = None,
        keep_versions: int | None = None,
    ) -> StreamingQuery:
        """Stream the Parquet files under a directory, at a trigger interval like ``"1 minute"`` or until caught up.

        ``max_files`` limits the files per micro-batch, so a backlog is processed oldest first in separate commits.
        With ``keep_versions``, older versions expire after each batch, and the data this run wrote for them is deleted.
        """
        reader = self.spark.readStream.schema(DECLARED_TABLES[self.feed].struct).option(
            "recursiveFileLookup", True
        )
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        writer = (
            self.transform(reader.parquet(str(landing_dir)))
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", (self._work_folder / "checkpoint").path)
            .foreachBatch(partial(self._commit_batch, keep_versions=keep_versions))
        )
        return (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        ).start()

    def replay(self, deliveries: int) -> DataFrame:
        """Replay the feed stored in the input directory, split into deliveries in arrival order.

        The query is restarted for each delivery, as it would be in scheduled runs.
        """
        pending_dir = self._work_folder / "pending"
        landing_dir = self._work_folder / "landing"
        source = table_location(self.spark, self.input_dir, self.feed).absolute()
        source_fingerprint = f"{source.path} as of {source.modified_at()}"
        if not pending_dir.exists():
            staging_dir = self._work_folder / f"draft-{uuid4().hex}"
            self._split_feed(deliveries, staging_dir)
            (staging_dir / "origin").write_text(source_fingerprint)
            staging_dir.move_to(pending_dir)
        elif (pending_dir / "origin").read_text() != source_fingerprint:
            raise ValueError(
                f"{self.ledger.folder.path} has replayed another feed; add later files to {landing_dir.path}"
            )

        pending_ids = sorted(
            int(name.removeprefix("delivery="))
            for name in pending_dir.names()
            if name.startswith("delivery=")
        )
        landing_dir.make_folder()
        for delivery_id in pending_ids:
            (pending_dir / f"delivery={delivery_id}").move_to(
                landing_dir / f"delivery-{delivery_id}"
            )
            self.start(landing_dir.path).awaitTermination()
        if not pending_ids:
            self.start(landing_dir.path).awaitTermination()
        self.finish()
        return self.result()

    def _split_feed(self, deliveries: int, target: Location) -> None:
        """Range-partition the feed into deliveries of similar size, by arrival time if present, otherwise by key."""
        feed_df = read_table(self.spark, self.input_dir, self.feed)
        order_col = (
            units_since_epoch(F.col("received_at"))
            if "received_at" in feed_df.columns
            else F.col(feed_df.columns[0])
        )
        quantiles = [i / deliveries for i in range(1, deliveries + 1)]
        upper_bounds = feed_df.agg(
            F.percentile_approx(order_col, quantiles, 100 * deliveries)
        ).first()[0]
        if upper_bounds is None:
            # Write an empty delivery so that the job still publishes its tables.
            feed_df.write.parquet((target / "delivery=0").path)
        else:
            delivery_id = sum(
                ((order_col > bound).cast("int") for bound in upper_bounds[:-1]),
                F.lit(0),
            )
            feed_df.withColumn("delivery", delivery_id).write.parquet(
                target.path, partitionBy="delivery"
            )

    def _commit_batch(
        self, batch_df: DataFrame, batch_id: int, keep_versions: int | None
    ) -> None:
        with scratch_scope(self.spark):
            # Skipped batches must still be computed, otherwise Spark's state store would miss their updates.
            materialised_df = materialise(batch_df)
            progress_key = f"last_batch:{self.name}"
            last_batch_id = self.ledger.progress.get(progress_key)
            if last_batch_id is None or (
                batch_id > last_batch_id and not materialised_df.isEmpty()
            ):
                self.ledger.commit(
                    self.change_for(materialised_df)
                    + Change(progress={progress_key: batch_id})
                )
        if keep_versions is not None:
            self.ledger.expire(keep_versions)
