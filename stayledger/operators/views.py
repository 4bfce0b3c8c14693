"""Expose the reports to SQL users as session-scoped temporary views and functions."""

from __future__ import annotations

from stayledger.functions.names import name_key, name_key_sql
from stayledger.operators.billing import bills, reservations
from stayledger.operators.revenue import by_room_type
from stayledger.operators.rooms import list_rooms
from stayledger.schema import MONEY
from stayledger.sources.scratch import materialise
from stayledger.tables import Tables


def publish_views(tables: Tables) -> None:
    """Register the ``reservations``, ``billing``, ``vacant_rooms`` and ``occupied_rooms`` temporary views.

    The room views are sorted by daily rate, descending.
    """
    reservations(tables).createOrReplaceTempView("reservations")
    bills(tables).createOrReplaceTempView("billing")
    list_rooms(tables, occupied=False).orderBy("list_position").createOrReplaceTempView(
        "vacant_rooms"
    )
    list_rooms(tables, occupied=True).orderBy("list_position").createOrReplaceTempView(
        "occupied_rooms"
    )


def publish_revenue_function(tables: Tables) -> None:
    """Register the SQL function ``room_type_revenue(name)``, which returns 0 for an unknown or null name.

    Revenue is materialised once at registration, so each call in a query only joins to one row per room type.
    """
    revenue_df = materialise(
        by_room_type(tables).select(name_key("room_type").alias("type_key"), "revenue")
    )
    revenue_df.createOrReplaceTempView("room_type_revenues")
    revenue_df.sparkSession.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION room_type_revenue(name STRING)
        RETURNS {MONEY.simpleString()}
        RETURN coalesce(
            (SELECT max(revenue) FROM room_type_revenues WHERE type_key = {name_key_sql("name")}), 0
        )
        """)
