"""Corpus table readers and column helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.sources.parquet import table_location


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(table_location(spark, data_dir, "documents").path)


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: ``vec_id`` and ``embedding`` (an array of floats)."""
    return spark.read.parquet(table_location(spark, data_dir, "embeddings").path)


def text_or_empty(text: Column | str = "text") -> Column:
    """Return the text column with nulls replaced by the empty string."""
    return F.coalesce(text, F.lit(""))


def row_struct() -> Column:
    """Pack all input columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return F.struct("*").alias("row")


def hint_shuffle_hash(table: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a narrow table that grows with the corpus.

    This avoids both broadcasting the table and sorting the texts on the other side of the join.
    """
    return table.hint("shuffle_hash")
