"""Room service analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayledger.operators import services, sketches
from stayledger.sources.snapshots import open_tables


def staff_workload(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each employee's services, and rank employees within each job position."""
    return services.staff_workload(open_tables(spark, input_dir))


def service_revenue(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate service orders and charges by room type and service."""
    return services.revenue_by_service(open_tables(spark, input_dir))


def service_cost_outliers(
    spark: SparkSession, input_dir: str, *, factor: float = 5.0
) -> DataFrame:
    """Find likely data entry errors: services charged at more than ``factor`` times their median price."""
    return services.find_cost_outliers(open_tables(spark, input_dir).services, factor)


def services_ordered_together(
    spark: SparkSession, input_dir: str, *, min_support: float = 0.01
) -> DataFrame:
    """Find the pairs of services that co-occur in at least ``min_support`` of all stays."""
    return services.find_frequent_service_pairs(
        open_tables(spark, input_dir).services, min_support
    )


def approx_frequent_services(
    spark: SparkSession, input_dir: str, *, min_share: float = 0.01
) -> DataFrame:
    """Find the free-text service descriptions on at least ``min_share`` of all orders, with estimated counts."""
    return sketches.find_frequent_services(
        open_tables(spark, input_dir).services, min_share
    )
