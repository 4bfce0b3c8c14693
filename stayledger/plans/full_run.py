"""End-to-end pipeline: room inventory, profiles and front-desk requests, then the final tables and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayledger.ledger import Ledger
from stayledger.operators.billing import bills, reservations
from stayledger.operators.replay import replay
from stayledger.operators.revenue import summarize_occupancy_and_revenue
from stayledger.operators.rooms import list_rooms
from stayledger.plans.front_desk import LOG_OUTCOMES
from stayledger.plans.imports import load_selected_tables
from stayledger.plans.profiles import apply_profile_feeds
from stayledger.plans.storage import full_copy
from stayledger.schema import ROOM_TYPES, ROOMS
from stayledger.session import map_concurrently
from stayledger.sources.parquet import read_table
from stayledger.sources.scratch import materialise, scratch_scope
from stayledger.tables import Change, Tables


def run_end_to_end(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load rooms, apply profile requests, replay the desk log, publish, and summarise each room type.

    Each stage commits its changed rows and its outcomes to ``<output>/stages``, so a restarted run can skip
    completed work. The six tables and the reports are then published to ``<output>`` as a single version.
    """
    output_ledger = Ledger(spark, output_dir)
    staging_ledger = Ledger(
        spark, (output_ledger.folder / "stages").path, input_dir, copy_input=False
    )

    load_selected_tables(staging_ledger, input_dir, ROOM_TYPES, ROOMS)
    apply_profile_feeds(staging_ledger, input_dir)
    staging_ledger.apply_requests(
        LOG_OUTCOMES, read_table(spark, input_dir, "desk_log"), replay
    )

    if output_ledger.progress.get("stages_version") != staging_ledger.version:
        with scratch_scope(spark):
            output_ledger.commit(
                _build_final_state(spark, staging_ledger.tables)
                + Change(progress={"stages_version": staging_ledger.version})
            )
    return output_ledger.tables.summary


def _build_final_state(spark: SparkSession, staged_tables: Tables) -> Change:
    """Build a change that writes a full copy of the six tables and the reports derived from them."""
    # Several reports read these two tables, so materialise them to resolve their staged merges only once.
    bookings_df, guests_df = map_concurrently(
        spark, materialise, [staged_tables.bookings, staged_tables.guests]
    )
    tables = staged_tables.replacing(bookings=bookings_df, guests=guests_df)
    reports = {
        "reservations": reservations(tables),
        "billing": bills(tables),
        "vacant_rooms": list_rooms(tables, occupied=False),
        "occupied_rooms": list_rooms(tables, occupied=True),
        "summary": summarize_occupancy_and_revenue(tables),
    }
    return full_copy(tables) + Change.replacing(**reports)
