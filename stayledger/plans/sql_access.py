"""Jobs that register the reports as SQL views or functions, then run one query against them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayledger.operators.views import publish_revenue_function, publish_views
from stayledger.sources.snapshots import open_tables

ROOM_OVERVIEW_SQL = """
WITH listed AS (
    SELECT room_num, room_type, 'occupied' AS room_state FROM occupied_rooms
    UNION ALL
    SELECT room_num, room_type, 'vacant' AS room_state FROM vacant_rooms
),
booked AS (
    SELECT room_num, count(*) AS reservations, sum(total_charges) AS revenue
    FROM reservations JOIN billing USING (booking_id)
    GROUP BY room_num
)
SELECT room_num, room_type, room_state,
       coalesce(reservations, 0) AS reservations,
       CAST(coalesce(revenue, 0) AS DECIMAL(18, 2)) AS revenue
FROM listed LEFT JOIN booked USING (room_num)
"""

REVENUE_PER_SPELLING_SQL = """
SELECT spelling, room_type_revenue(spelling) AS revenue
FROM (SELECT DISTINCT room_type AS spelling FROM {rooms} WHERE room_type IS NOT NULL)
"""


def sql_views(spark: SparkSession, input_dir: str) -> DataFrame:
    """Register the reservations, bills and room lists as views, and join them into a per-room overview."""
    publish_views(open_tables(spark, input_dir))
    return spark.sql(ROOM_OVERVIEW_SQL)


def sql_revenue_function(spark: SparkSession, input_dir: str) -> DataFrame:
    """Register the SQL function ``room_type_revenue``, and call it on each distinct ``room_type`` in ``rooms``."""
    tables = open_tables(spark, input_dir)
    publish_revenue_function(tables)
    return spark.sql(REVENUE_PER_SPELLING_SQL, rooms=tables.rooms)
