"""Check physical query plans for scans, filter pushdown, broadcasts and Python execution."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from stayledger.catalog import jobs
from stayledger.operators.imports import validate_lines
from stayledger.operators.replay import _filter_relevant_bookings
from stayledger.operators.skew import lookup_join, prefilter_by_keys
from stayledger.schema import AS_OF
from stayledger.sources.parquet import read_table
from tests.support.settings import settings
from tests.support.small_hotel import make_booking_requests

# The JVM does not JIT-compile methods larger than this; they run interpreted.
MAX_COMPILED_METHOD_BYTES = 8000


def plan_of(frame, mode="simple") -> str:
    return frame.sparkSession._jvm.PythonSQLUtils.explainString(
        frame._jdf.queryExecution(), mode
    )


def capture_plans(spark, job_name, input_dir) -> str:
    """Run a job and return the query plans of every DataFrame it writes or returns."""
    frames = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        frames.append(writer._df)
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", record_and_write):
        frames.append(jobs()[job_name](spark, input_dir))
    return "\n".join(map(plan_of, frames))


def get_scans_by_table(frame) -> dict[str, str]:
    blocks = plan_of(frame, "formatted").split("\n\n")
    return {
        re.search(r"(\w+)\.parquet", block)[1]: block
        for block in blocks
        if "ReadSchema" in block
    }


def test_revenue_scans_each_large_table_once_with_column_pruning_and_pushdown(
    spark, rough_dir
):
    report = jobs()["revenue_by_room_type"](spark, rough_dir)
    scans = get_scans_by_table(report)
    for name in ("guests", "bookings", "services"):
        assert plan_of(report, "formatted").count(f"/{name}.parquet") == 1
    assert "ReadSchema: struct<guest_id:bigint>" in scans["guests"]
    assert (
        "ReadSchema: struct<booking_id:bigint,service_cost:decimal(10,2)>"
        in scans["services"]
    )
    assert "IsNotNull(check_out)" in scans["bookings"]


def test_billing_filter_is_pushed_down_to_both_large_scans(spark, rough_dir):
    scans = get_scans_by_table(
        jobs()["billing"](spark, rough_dir).where("booking_id = 7")
    )
    assert all(
        "EqualTo(booking_id,7)" in scans[name] for name in ("bookings", "services")
    )


def test_billing_shuffles_each_large_table_once_and_broadcasts_only_inventory(
    spark, rough_dir, no_broadcast
):
    plan = plan_of(jobs()["billing"](spark, rough_dir))
    assert (
        plan.count("Exchange hashpartitioning") == plan.count("BroadcastExchange") == 2
    )


def test_top_guests_applies_partial_window_group_limit_before_shuffle(spark, rough_dir):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        plan_of(jobs()["top_guests_by_room_type"](spark, rough_dir)),
    )


def test_small_batch_prefilters_large_table_with_broadcast_semi_join(spark, data_dir):
    requests = read_table(spark, data_dir / "sf0.001", "desk_requests").select(
        "seq", "booking_id"
    )
    bookings = read_table(spark, data_dir / "sf0.1", "bookings")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        joined = lookup_join(requests, bookings, "booking_id", "left", spread_by="seq")
        assert re.search(r"BroadcastHashJoin .*LeftSemi", plan_of(joined))


def test_batch_key_ranges_are_pushed_down_to_scan(
    spark, data_dir, folder, no_broadcast
):
    requests = make_booking_requests("misc", 1, None, *range(70_000, 70_020))
    batch = read_table(spark, folder(desk_requests=requests), "desk_requests")
    filtered = prefilter_by_keys(
        read_table(spark, data_dir / "sf0.1", "services"), batch, "booking_id"
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        pushed_bounds = re.findall(
            r"ThanOrEqual\(booking_id,(\d+)\)", get_scans_by_table(filtered)["services"]
        )
    assert pushed_bounds == ["1", "1", "70000", "70019"]


def test_replay_scans_only_open_bookings_and_referenced_id_ranges(
    spark, data_dir, folder, no_broadcast
):
    log = read_table(
        spark, folder(desk_log=make_booking_requests("cancel", 7)), "desk_log"
    )
    relevant_bookings = _filter_relevant_bookings(
        read_table(spark, data_dir / "sf0.1", "bookings"), log
    )
    pushed_filters = re.findall(
        r"bookings.parquet]\nPushedFilters: (.*)",
        plan_of(relevant_bookings, "formatted"),
    )
    assert (
        len(pushed_filters) == 2
        and "IsNull(check_out)" in pushed_filters[0]
        and "LessThanOrEqual(booking_id,7)" in pushed_filters[1]
    )


def test_requested_booking_ids_are_pushed_down_to_both_large_scans(spark, rough_dir):
    scans = get_scans_by_table(
        jobs()["bills_for_bookings"](spark, rough_dir, booking_ids=["7", 9])
    )
    assert all(
        "In(booking_id, [7,9])" in scans[name] for name in ("bookings", "services")
    )


def test_dataframe_is_sampled_once_across_multiple_joins(
    spark, rough_dir, no_broadcast
):
    services, bookings = (
        read_table(spark, rough_dir, name) for name in ("services", "bookings")
    )
    with patch.object(services, "sample", wraps=services.sample) as sample_spy:
        for how in ("inner", "left_anti"):
            lookup_join(services, bookings, "booking_id", how, spread_by="service_id")
    assert sample_spy.call_count == 1


def test_line_validation_fits_jit_limit_and_filter_does_not_reparse_json(
    spark, rough_dir
):
    validated = validate_lines(read_table(spark, rough_dir, "import_lines"), AS_OF)
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(validated, "codegen"))
    assert max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES
    assert plan_of(validated.where("phone > 0")).count("from_json") == plan_of(
        validated
    ).count("from_json")


@pytest.mark.parametrize(
    "name",
    [
        "double_bookings",
        "nightly_occupancy",
        "similar_guests",
        "services_ordered_together",
        "sql_revenue_function",
    ],
)
def test_pairwise_queries_avoid_cross_joins_and_python_udfs(spark, rough_dir, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|InArrow|InPandas",
        capture_plans(spark, name, rough_dir),
    )
