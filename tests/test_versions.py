"""Tests for archiving old stays and for comparing and expiring table versions."""

from datetime import datetime
from unittest.mock import patch

import pytest
from stayledger.operators.archive import archive_stays
from stayledger.sql_statements import load_job_sql
from stayledger.tables import Tables
from tests.support.folders import assert_same_rows
from tests.support.settings import settings


@pytest.mark.parametrize(
    "booking",
    ["id % 30000", "IF(id % 4 = 0, 29999, id % 30000)"],
    ids=["even", "house account"],
)
def test_large_archive_does_not_broadcast_archived_ids(spark, capsys, booking):
    bookings = spark.range(30_000, numPartitions=1).selectExpr(
        "id AS booking_id",
        "1001L AS room_num",
        "1L AS guest_id",
        "TIMESTAMP_NTZ '2023-05-01' AS check_in",
        "IF(id < 20000, TIMESTAMP_NTZ '2023-05-02', NULL) AS check_out",
        "0.00 AS misc_charges",
    )
    services = spark.range(60_000).selectExpr(
        "id AS service_id",
        "'tea' AS description",
        "1L AS staff_id",
        f"{booking} AS booking_id",
        "1.00 AS service_cost",
    )
    # The archived stays exceed this broadcast threshold with their month column, but their IDs alone fit under it.
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        tables = Tables.of(bookings=bookings, services=services)
        remaining_services = tables.after(
            archive_stays(tables, datetime(2024, 1, 1))
        ).services
        assert_same_rows(remaining_services, services.where("booking_id >= 20000"))
        remaining_services.explain()
    anti_joins = [
        line for line in capsys.readouterr().out.splitlines() if "LeftAnti" in line
    ]
    assert anti_joins and not any("Broadcast" in line for line in anti_joins)
