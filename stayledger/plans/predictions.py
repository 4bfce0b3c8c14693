"""Modelling jobs. Predictive models are trained on earlier data and evaluated on a later holdout period."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.functions.times import timestamp_literal
from stayledger.ledger import Ledger
from stayledger.models import arrivals, cancellations, segments, service_charges
from stayledger.sources.parquet import read_table
from stayledger.sources.snapshots import open_tables


def forecast_arrivals(
    spark: SparkSession, input_dir: str, *, year: int = 2024, history_years: int = 3
) -> DataFrame:
    """Forecast a year's monthly arrivals per room type from the preceding years, alongside the actuals."""
    return arrivals.forecast(open_tables(spark, input_dir), year, history_years)


def predict_service_charges(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    train_before: datetime = datetime(2024, 1, 1),
) -> DataFrame:
    """Train a service charge model on earlier stays, save it as ``service_charge_model``, and score later stays."""
    stays_df = service_charges.get_closed_stays(open_tables(spark, input_dir))
    is_train = F.col("check_out") < timestamp_literal(train_before)
    model = service_charges.train(stays_df.where(is_train))
    published_tables = Ledger(spark, output_dir).publish(service_charge_model=model)
    predictions_df = service_charges.score(
        published_tables.service_charge_model, stays_df.where(~is_train)
    )
    return predictions_df.select(
        "booking_id", F.col("service_charges").alias("actual"), "baseline", "predicted"
    )


def predict_cancellations(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    train_before: datetime = datetime(2025, 9, 1),
) -> DataFrame:
    """Train a cancellation model on earlier check-ins, save it, and score later check-ins."""
    tables = open_tables(spark, input_dir)
    check_ins_df = cancellations.label_check_ins(
        read_table(spark, input_dir, "desk_log")
    )
    is_train = F.col("ts") < timestamp_literal(train_before)
    model = cancellations.train(tables, check_ins_df.where(is_train))
    cancellations.save_model(model, Ledger(spark, output_dir))
    predictions_df = cancellations.score(model, tables, check_ins_df.where(~is_train))
    return predictions_df.select("seq", "booking_id", "cancelled", "risk")


def guest_segments(spark: SparkSession, input_dir: str, *, count: int = 5) -> DataFrame:
    """Cluster guests by stay count, stay length, room rate and service spending."""
    return segments.segment(
        segments.compute_guest_features(open_tables(spark, input_dir)), count
    )
