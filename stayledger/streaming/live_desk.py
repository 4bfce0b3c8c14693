"""Streaming jobs that process the front desk log."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.functions.money import total
from stayledger.operators.billing import CHECK_OUT_BILL_SCHEMA
from stayledger.operators.feeds import get_processed_seqs, get_unprocessed_calls
from stayledger.operators.replay import CHECK_OUT_BILLS, replay
from stayledger.operators.running import with_monotonic_id
from stayledger.schema import DATE, DESK_OPS, LONG, TEXT, TIME
from stayledger.sources.scratch import materialise
from stayledger.streaming.base import StreamJob
from stayledger.tables import Change, Edit

MAX_DELAY = timedelta(hours=24)


def _is_late(max_delay: timedelta) -> Column:
    return F.col("received_at") > F.col("ts") + F.lit(max_delay)


class DeskStream(StreamJob):
    """Base class for desk log jobs. A call is late if it arrives more than ``max_delay`` after its event time."""

    feed = "desk_log"

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str | None = None,
        *,
        max_delay: timedelta = MAX_DELAY,
    ):
        super().__init__(spark, input_dir, output_dir)
        self.max_delay = max_delay


class CommandStream(DeskStream):
    """Process out-of-order calls in event-time order.

    A call is buffered in ``waiting_calls`` until the watermark (latest ``received_at`` minus ``max_delay``) passes
    it, after which no earlier call can arrive on time. Due calls go through the batch replay; their outcomes are
    appended to ``call_outcomes`` and check-out bills to ``check_out_bills``. State lives in the stored tables, so a
    call can reference a booking of any age.
    """

    name = "commands"

    def change_for(self, batch_df: DataFrame) -> Change:
        new_df = calls_df = batch_df
        if "waiting_calls" in self.tables:
            new_df = batch_df.join(
                materialise(get_processed_seqs(batch_df, self.tables.call_outcomes)),
                "seq",
                "left_anti",
            )
            calls_df = new_df.unionByName(self.tables.waiting_calls)
        # The latest on-time call is always still buffered, so the watermark need not be persisted separately.
        max_received_at = calls_df.agg(F.max("received_at").cast(TEXT)).first()[0]
        is_due = F.col("ts") < F.lit(max_received_at).cast(TIME) - F.lit(self.max_delay)
        return Change(
            [Edit("waiting_calls", "append", new_df.where(~is_due).distinct())]
        ) + self._decide(calls_df, is_due)

    def final_change(self) -> Change:
        return (
            self._decide(self.tables.waiting_calls, F.lit(True))
            if "waiting_calls" in self.tables
            else Change()
        )

    def _decide(self, calls_df: DataFrame, is_due: Column) -> Change:
        """Compute the outcomes of the due calls. The replay is skipped if none of them arrived on time."""
        due_df = calls_df.where(is_due)
        if "call_outcomes" not in self.tables:
            base_change = Change(
                [
                    Edit(
                        CHECK_OUT_BILLS,
                        "append",
                        self.spark.createDataFrame([], CHECK_OUT_BILL_SCHEMA).coalesce(
                            1
                        ),
                    )
                ]
            )
        elif due_df.isEmpty():
            return Change()
        else:
            base_change = Change(
                [
                    Edit(
                        "waiting_calls",
                        "delete",
                        self.tables.waiting_calls.where(is_due).select("seq"),
                    )
                ]
            )
        ordered_df = with_monotonic_id(due_df, "place", ["ts", "seq"]).withColumn(
            "late", _is_late(self.max_delay)
        )
        ordered_df = materialise(ordered_df.drop("received_at"))
        on_time_df = ordered_df.where(~F.col("late"))
        late_df = ordered_df.where("late").select(
            "seq", "op", F.lit("LATE").alias("status")
        )
        if on_time_df.isEmpty():
            return base_change + Change([Edit("call_outcomes", "append", late_df)])

        replay_change = replay(self.tables, on_time_df, place="place")
        outcomes_edit = Edit(
            "call_outcomes", "append", late_df.unionByName(replay_change.outcomes)
        )
        return base_change + Change(
            [*replay_change.edits, outcomes_edit], last_ids=replay_change.last_ids
        )

    def result(self) -> DataFrame:
        return self.tables.call_outcomes


class DeskActivityStream(DeskStream):
    """Maintain ``desk_activity``: on-time call counts, amounts and late call counts per day and op.

    Files may arrive in any order, and late calls are never dropped. Calls are deduplicated against ``counted_calls``,
    reading only the seq ranges present in the batch.
    """

    name = "desk_activity"

    def change_for(self, batch_df: DataFrame) -> Change:
        is_late = F.col("late")
        calls_df = batch_df.select(
            "seq", "ts", "op", "amount", _is_late(self.max_delay).alias("late")
        )
        counted_df = self.tables.get("counted_calls")
        new_df = materialise(
            calls_df.distinct()
            if counted_df is None
            else get_unprocessed_calls(calls_df, counted_df)
        )
        metrics_df = new_df.select(
            F.col("ts").cast(DATE).alias("call_date"),
            F.when(F.col("op").isin(*DESK_OPS), F.col("op"))
            .otherwise("other")
            .alias("op"),
            (~is_late).cast(LONG).alias("calls"),
            is_late.cast(LONG).alias("late_calls"),
            F.when(~is_late, F.col("amount")).alias("amount"),
        )
        if "desk_activity" in self.tables:
            metrics_df = metrics_df.unionByName(self.tables.desk_activity)
        aggs = [
            F.sum("calls").alias("calls"),
            F.sum("late_calls").alias("late_calls"),
            total("amount").alias("amount"),
        ]
        activity_edit = Edit(
            "desk_activity", "replace", metrics_df.groupBy("call_date", "op").agg(*aggs)
        )
        return Change(
            [activity_edit, Edit("counted_calls", "append", new_df.select("seq"))]
        )

    def result(self) -> DataFrame:
        return self.tables.desk_activity


def stream_commands(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    deliveries: int = 3,
    max_delay: timedelta = MAX_DELAY,
) -> DataFrame:
    """Stream the desk log and return each call's outcome. Calls delayed by more than ``max_delay`` are marked LATE."""
    return CommandStream(spark, input_dir, output_dir, max_delay=max_delay).replay(
        deliveries
    )


def stream_check_out_bills(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    deliveries: int = 3,
    max_delay: timedelta = MAX_DELAY,
) -> DataFrame:
    """Stream the desk log and return the bill issued at each accepted check-out. Issued bills are never updated."""
    job = CommandStream(spark, input_dir, output_dir, max_delay=max_delay)
    job.replay(deliveries)
    return job.tables[CHECK_OUT_BILLS]


def stream_desk_activity(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    deliveries: int = 3,
) -> DataFrame:
    """Stream the desk log and return the daily call counts and amounts per op."""
    return DeskActivityStream(spark, input_dir, output_dir).replay(deliveries)
