"""Evaluate the models on held-out data."""

import math
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from stayledger.ledger import Ledger
from stayledger.models import cancellations, service_charges
from stayledger.operators.billing import with_room_rate
from stayledger.plans.predictions import (
    forecast_arrivals,
    guest_segments,
    predict_cancellations,
    predict_service_charges,
)
from stayledger.sources.parquet import read_table
from stayledger.sources.snapshots import open_tables
from tests.support.folders import assert_same_rows, read_folder, rows_of


@pytest.fixture
def large_dir(data_dir):
    return str(data_dir / "sf0.1")


def error_relative_to_baseline(rows, prediction_col):
    return sum(abs(row[prediction_col] - float(row["actual"])) for row in rows) / sum(
        abs(row["baseline"] - float(row["actual"])) for row in rows
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_monthly_mean_baseline(spark, data_dir, scale):
    tables = open_tables(spark, data_dir / scale)
    arrivals = with_room_rate(tables, tables.bookings)
    rows = rows_of(forecast_arrivals(spark, data_dir / scale))
    assert len(rows) == 12 * tables.room_types.count()
    assert (
        sum(row["actual"] for row in rows)
        == arrivals.where(F.year("check_in") == 2024).count()
    )
    assert 3 * sum(row["baseline"] for row in rows) == pytest.approx(
        arrivals.where(F.year("check_in") < 2024).count()
    )
    assert error_relative_to_baseline(rows, "forecast") <= 0.8


def test_forecast_does_not_leak_target_year_data(spark, rough_dir, folder):
    data = read_folder(rough_dir)
    history_dir = folder(
        **data
        | {"bookings": [row for row in data["bookings"] if row["check_in"].year < 2024]}
    )
    assert_same_rows(
        *(
            forecast_arrivals(spark, source).drop("actual")
            for source in (rough_dir, history_dir)
        )
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_service_charge_model_beats_baseline_and_saved_model_scores_without_services(
    spark, data_dir, out, scale
):
    result = predict_service_charges(spark, data_dir / scale, out)
    assert error_relative_to_baseline(rows_of(result), "predicted") <= 0.9

    tables = open_tables(spark, data_dir / scale)
    train_df = service_charges.get_closed_stays(tables).where(
        F.year("check_out") < 2024
    )
    assert result.first().baseline == pytest.approx(
        float(train_df.agg(F.avg("service_charges")).first()[0])
    )
    holdout_df = with_room_rate(
        tables, tables.bookings.where(F.year("check_out") >= 2024)
    )
    rescored = service_charges.score(
        open_tables(spark, out).service_charge_model, holdout_df
    )
    assert_same_rows(
        rescored.select("booking_id", "predicted"),
        result.select("booking_id", "predicted"),
    )


def test_cancellation_risk_ranks_cancelled_bookings_higher(spark, large_dir, out):
    result = predict_cancellations(spark, large_dir, out)
    scored = result.toPandas()
    ranks = scored.risk.rank()
    cancelled = scored.cancelled
    auc = (ranks[cancelled].mean() - (cancelled.sum() + 1) / 2) / (~cancelled).sum()
    assert auc >= 0.62

    model = cancellations.load(Ledger(spark, out))
    holdout_df = cancellations.label_check_ins(
        read_table(spark, large_dir, "desk_log")
    ).where(F.month("ts") >= 9)
    rescored = cancellations.score(
        model, open_tables(spark, large_dir), holdout_df.drop("cancelled")
    )
    assert_same_rows(rescored.select("seq", "risk"), result.select("seq", "risk"))


def test_every_holdout_check_in_is_labeled_and_scored(spark, rough_dir):
    log = read_folder(rough_dir)["desk_log"]
    cutoff = datetime(2025, 4, 15)
    cancelled_ids = {
        request["booking_id"] for request in log if request["op"] == "cancel"
    }
    check_ins = [
        request
        for request in log
        if request["op"] == "check_in" and request["booking_id"] is not None
    ]
    holdout = [request for request in check_ins if request["ts"] >= cutoff]
    rows = rows_of(predict_cancellations(spark, rough_dir, train_before=cutoff))
    assert sorted((row["seq"], row["cancelled"]) for row in rows) == sorted(
        {
            (request["seq"], request["booking_id"] in cancelled_ids)
            for request in holdout
        }
    )
    assert rows and all(0 <= row["risk"] <= 1 for row in rows)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_are_compact(spark, data_dir, scale):
    guests = guest_segments(spark, data_dir / scale).toPandas()
    log_features = np.log1p(
        guests[["stays", "mean_days", "mean_rate", "mean_services"]]
        .clip(lower=0)
        .to_numpy(float)
    )
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    segments = guests.segment.to_numpy()
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert distances[np.arange(len(points)), segments].sum() <= 0.55 * (points**2).sum()
    assert (distances.argmin(axis=1) == segments).mean() >= 0.9


def test_guests_with_identical_features_share_one_segment(spark, rough_dir, folder):
    base_booking = {
        "room_num": 1001,
        "check_in": datetime(2024, 1, 1),
        "check_out": datetime(2024, 1, 3),
    }
    bookings = [
        base_booking | {"booking_id": i, "guest_id": i % 7 + 1} for i in range(14)
    ]
    rows = rows_of(
        guest_segments(
            spark,
            folder(**read_folder(rough_dir) | {"bookings": bookings, "services": []}),
        )
    )
    expected = {
        "stays": 2,
        "mean_days": 3.0,
        "mean_rate": 120.5,
        "mean_services": 0.0,
        "segment": 0,
    }
    assert_same_rows(
        rows, [expected | {"guest_id": guest_id} for guest_id in range(1, 8)]
    )


def test_empty_training_set_gives_neutral_predictions(spark, rough_dir):
    early_cutoff = datetime(1900, 1, 1)
    charges = rows_of(
        predict_service_charges(spark, rough_dir, train_before=early_cutoff)
    )
    assert {(row["baseline"], row["predicted"]) for row in charges} == {(0, 0)}
    assert {
        row["risk"]
        for row in rows_of(
            predict_cancellations(spark, rough_dir, train_before=early_cutoff)
        )
    } == {0.5}
    assert {
        row["forecast"]
        for row in rows_of(forecast_arrivals(spark, rough_dir, year=1960))
    } == {0}


@pytest.mark.parametrize(
    "job",
    [forecast_arrivals, predict_service_charges, predict_cancellations, guest_segments],
)
def test_dirty_and_empty_inputs_give_finite_values(spark, rough_dir, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()
    values = [value for row in rows_of(job(spark, rough_dir)) for value in row.values()]
    assert None not in values
    assert all(math.isfinite(value) for value in values if isinstance(value, float))
