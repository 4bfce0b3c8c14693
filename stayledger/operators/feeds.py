"""Shared helpers for call feeds: filtering, deduplication and status assignment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.operators.skew import prefilter_by_keys

OK = "OK"


def filter_ops(feed: DataFrame, *ops: str) -> DataFrame:
    """Keep calls whose op exactly matches one of ``ops``."""
    return feed.where(F.col("op").isin(*ops))


def exclude_ops(feed: DataFrame, *ops: str) -> DataFrame:
    """Keep calls whose op is null or not in ``ops``."""
    return feed.where(F.col("op").isNull() | ~F.col("op").isin(*ops))


def deduplicate_by_seq(feed: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per call with ``seq`` and the given columns. Assumes rows with the same seq are exact duplicates."""
    return feed.select("seq", *columns).distinct()


def get_unprocessed_calls(feed: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the deduplicated calls that have no outcome yet."""
    return feed.distinct().join(
        prefilter_by_keys(outcomes.select("seq"), feed, "seq"), "seq", "left_anti"
    )


def get_processed_seqs(feed: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the seqs in the feed that already have an outcome."""
    min_seq, max_seq = feed.agg(F.min("seq"), F.max("seq")).first()
    candidate_seqs = prefilter_by_keys(outcomes.select("seq"), feed, "seq").where(
        F.col("seq").between(min_seq, max_seq)
    )
    return candidate_seqs.join(feed.select("seq").hint("merge"), "seq", "left_semi")


def first_matching_status(
    *rules: tuple[str, Column], otherwise: str | None = OK
) -> Column:
    """Return the status of the first rule whose condition is true. Null conditions are treated as false."""
    (status, condition), *remaining_rules = rules
    result = F.when(condition, status)
    for status, condition in remaining_rules:
        result = result.when(condition, status)
    return result.otherwise(otherwise)


def is_ok() -> Column:
    return F.col("status") == OK


def filter_accepted(outcomes: DataFrame) -> DataFrame:
    return outcomes.where(is_ok())
