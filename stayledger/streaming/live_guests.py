"""Streaming job that updates guest profiles from patches that may be late or duplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayledger.operators.feeds import is_ok, filter_ops
from stayledger.operators.profiles import merge_out_of_order_patches
from stayledger.streaming.base import StreamJob
from stayledger.tables import Change, Edit


class GuestProfileStream(StreamJob):
    """Merge patches into ``guests``. Rejected patches are written unmodified to ``refused_patches`` with a reason."""

    name = "guest_profiles"
    feed = "guest_requests"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return filter_ops(stream_df, "patch")

    def change_for(self, batch_df: DataFrame) -> Change:
        patch_change = merge_out_of_order_patches(self.tables, batch_df)
        rejections_df = patch_change.outcomes.where(~is_ok()).withColumnRenamed(
            "status", "reason"
        )
        return patch_change + Change(
            [
                Edit(
                    "refused_patches",
                    "merge",
                    batch_df.distinct().join(rejections_df, "seq"),
                )
            ]
        )

    def result(self) -> DataFrame:
        last_seqs_df = self.tables.guest_field_seqs.select("guest_id", "last_seq")
        return self.tables.guests.join(last_seqs_df, "guest_id", "left")


def stream_guest_profiles(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    deliveries: int = 3,
) -> DataFrame:
    """Stream guest patches and return every guest with the seq of the latest applied patch."""
    return GuestProfileStream(spark, input_dir, output_dir).replay(deliveries)
