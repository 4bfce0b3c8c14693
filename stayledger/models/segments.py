"""Segment guests by k-means on stay frequency, length of stay and spend."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.functions.stays import billed_days
from stayledger.models.service_charges import get_closed_stays
from stayledger.sources.scratch import materialise
from stayledger.tables import Tables

_FEATURE_COLUMNS = ["stays", "mean_days", "mean_rate", "mean_services"]
# A feature with a standard deviation below this is constant apart from floating-point noise.
_ZERO_SPREAD_TOLERANCE = 1e-12


def compute_guest_features(tables: Tables) -> DataFrame:
    """Return the stay count and mean days, rate and service charges for each known guest with a closed stay."""
    metrics = {
        "mean_days": billed_days(),
        "mean_rate": F.col("daily_cost"),
        "mean_services": F.col("service_charges"),
    }
    mean_cols = [
        (F.sum(value).cast("double") / F.count("*")).alias(name)
        for name, value in metrics.items()
    ]
    per_guest_df = (
        get_closed_stays(tables)
        .groupBy("guest_id")
        .agg(F.count("*").alias("stays"), *mean_cols)
    )
    return per_guest_df.join(tables.guests, "guest_id", "left_semi")


def segment(features_df: DataFrame, num_segments: int) -> DataFrame:
    """Add a zero-based ``segment``. Features are skewed, so they are log-transformed and standardised first."""
    features_df = materialise(features_df)
    log_cols = [F.log1p(F.greatest(F.col(name), F.lit(0))) for name in _FEATURE_COLUMNS]
    guest_count, *moments = features_df.agg(
        F.count("*"), *(F.array(F.avg(col), F.stddev_pop(col)) for col in log_cols)
    ).first()
    if not guest_count:
        return features_df.withColumn("segment", F.lit(0))
    scaled_cols = [
        (col - mean) / stddev if stddev > _ZERO_SPREAD_TOLERANCE else F.lit(0.0)
        for col, (mean, stddev) in zip(log_cols, moments, strict=True)
    ]
    scaled_df = features_df.withColumn(
        "features", array_to_vector(F.array(*scaled_cols))
    )
    model = KMeans(
        k=num_segments, seed=0, maxIter=30, tol=0.01, predictionCol="segment"
    ).fit(scaled_df)
    return model.transform(scaled_df).drop("features")
