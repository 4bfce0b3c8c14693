"""Predict booking cancellation risk by logistic regression on features available at check-in."""

from __future__ import annotations

from uuid import uuid4

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.ledger import Ledger
from stayledger.operators.feeds import deduplicate_by_seq, filter_ops
from stayledger.operators.rooms import get_rooms_with_type, join_rooms
from stayledger.operators.skew import flag_key_exists
from stayledger.sources.scratch import materialise
from stayledger.tables import Change, Tables


def label_check_ins(log_df: DataFrame) -> DataFrame:
    """Return check-ins that have a booking id, labelled ``cancelled`` if that booking has any cancel event."""
    raw_df = filter_ops(log_df, "check_in").where(F.col("booking_id").isNotNull())
    cancellations_df = filter_ops(log_df, "cancel").select("booking_id").distinct()
    check_ins_df = deduplicate_by_seq(
        raw_df, "ts", "booking_id", "room_num", "guest_id"
    )
    return flag_key_exists(
        check_ins_df,
        cancellations_df,
        "booking_id",
        "cancelled",
        spread_by="seq",
        like=raw_df,
    )


def _feature_columns() -> list[Column]:
    """Return the features: one-hot hour, weekend flag, missing guest and rate flags, and square root of the rate."""
    rate = F.col("daily_cost")
    flags = [
        *(F.hour("ts") == hour for hour in range(24)),
        F.weekday("ts") >= 5,
        F.col("guest_id").isNull(),
        rate.isNull(),
    ]
    return [
        *(flag.cast("double") for flag in flags),
        F.sqrt(F.greatest(rate, F.lit(0))),
    ]


def _with_features(tables: Tables, check_ins_df: DataFrame) -> DataFrame:
    with_rate_df = join_rooms(
        check_ins_df,
        get_rooms_with_type(tables).select("room_num", "daily_cost"),
        "left",
        spread_by="seq",
    )
    return with_rate_df.withColumn("signals", F.array(*_feature_columns()))


def train(tables: Tables, check_ins_df: DataFrame) -> LogisticRegressionModel:
    """Fit the model on labelled check-ins.

    The features have low cardinality, so identical examples are aggregated in one pass and the optimiser iterates
    over the weighted rows. One synthetic example per label keeps the fit defined when a label never occurs.
    """
    counts_df = (
        _with_features(tables, check_ins_df).groupBy("signals", "cancelled").count()
    )
    prior_df = check_ins_df.sparkSession.range(2, numPartitions=1).select(
        F.array_repeat(F.lit(0.0), len(_feature_columns())).alias("signals"),
        (F.col("id") == 1).alias("cancelled"),
        F.lit(1).alias("count"),
    )
    training_df = materialise(counts_df.unionByName(prior_df)).select(
        array_to_vector(F.col("signals")).alias("features"),
        F.col("cancelled").cast("double").alias("label"),
        "count",
    )
    return LogisticRegression(weightCol="count", regParam=0.01, tol=1e-4).fit(
        training_df
    )


def score(
    model: LogisticRegressionModel, tables: Tables, check_ins_df: DataFrame
) -> DataFrame:
    """Add a ``risk`` column to check-ins. Requires ``seq``, ``ts``, ``room_num`` and ``guest_id``."""
    scored_df = model.transform(
        _with_features(tables, check_ins_df).withColumn(
            "features", array_to_vector(F.col("signals"))
        )
    )
    return scored_df.select(
        *check_ins_df.columns, vector_to_array(F.col("probability"))[1].alias("risk")
    )


def save_model(model: LogisticRegressionModel, ledger: Ledger) -> None:
    """Save the model and commit it to the ledger as the current version."""
    path = f"cancellation_model/v{ledger.version + 1}-{uuid4().hex}"
    model.save((ledger.folder / path).path)
    ledger.commit(Change(progress={"cancellation_model": path}))


def load(ledger: Ledger) -> LogisticRegressionModel:
    """Load the most recently saved model."""
    return LogisticRegressionModel.load(
        (ledger.folder / ledger.progress["cancellation_model"]).path
    )
