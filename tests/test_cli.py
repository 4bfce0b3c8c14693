import re
from datetime import timedelta
from pathlib import Path

import pytest

from stayledger.catalog import jobs
from stayledger.cli import main
from stayledger.sources.snapshots import open_tables
from tests.support.folders import read_folder, write_rows
from tests.support.small_hotel import START_TIME, make_request

pytestmark = pytest.mark.usefixtures("spark")


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in jobs())


def test_docs_have_a_section_for_every_job():
    jobs_doc = (Path(__file__).parent.parent / "docs" / "jobs.md").read_text()
    assert set(re.findall("^### (.*)", jobs_doc, re.MULTILINE)) == set(jobs())


def test_prints_report(rough_dir, capsys):
    main(["revenue_pivot", rough_dir, "--names", "LOFT", "tree house"])
    assert "revenue_loft|revenue_tree_house" in capsys.readouterr().out.replace(" ", "")


def test_saves_report_as_parquet(spark, rough_dir, out):
    main(
        [
            "nightly_occupancy",
            rough_dir,
            "--first-night",
            "2024-03-09",
            "--last-night",
            "2024-03-11",
            "--save",
            out,
        ]
    )
    assert spark.read.parquet(out).count() == 3 * 6


def test_write_job_requires_output_dir(spark, rough_dir, out):
    with pytest.raises(SystemExit):
        main(["check_in", rough_dir])
    main(["check_in", rough_dir, "--output-dir", out])
    assert "check_in_outcomes" in open_tables(spark, out)


def test_sql_can_join_tables_and_views(rough_dir, capsys):
    main(
        [
            "sql",
            rough_dir,
            "SELECT count(*) AS n FROM bookings LEFT JOIN billing USING (booking_id)",
        ]
    )
    assert "|700|" in capsys.readouterr().out
    main(["sql", rough_dir, "SELECT Room_Type_Revenue('igloo') AS n"])
    assert "|0.00|" in capsys.readouterr().out


def test_stream_processes_available_files_in_landing_dir(
    spark, rough_dir, tmp_path, out
):
    write_rows(
        tmp_path / "landing" / "first.parquet",
        "bookings",
        read_folder(rough_dir)["bookings"],
    )
    main(
        [
            "follow",
            "revenue",
            rough_dir,
            str(tmp_path / "landing"),
            out,
            "--max-files",
            "10",
        ]
    )
    assert open_tables(spark, out).running_revenue.count() == 6


def test_finish_flushes_stream_using_given_max_delay(spark, empty_dir, tmp_path, out):
    requests = [
        make_request(
            "cancel", ts=START_TIME, received_at=START_TIME + timedelta(hours=hours)
        )
        for hours in (1, 3)
    ]
    write_rows(
        tmp_path / "landing" / "last.parquet",
        "desk_log",
        [*requests, make_request("misc", ts=requests[1]["received_at"])],
    )
    main(
        [
            "follow",
            "commands",
            empty_dir,
            str(tmp_path / "landing"),
            out,
            "--max-delay",
            "2",
            "--finish",
        ]
    )
    statuses = [
        row.status
        for row in open_tables(spark, out).call_outcomes.orderBy("seq").collect()
    ]
    assert statuses == ["BOOKING_NOT_FOUND", "LATE", "BOOKING_NOT_OPEN"]
