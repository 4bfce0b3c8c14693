"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input folder. Every stage except the last
preserves its input columns. Null and empty texts have no language, so the first stage drops them; see the
operator that each stage calls for how it handles edge cases in its input.
"""

from __future__ import annotations

import argparse
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from stayledger.llm.corpus import read_documents
from stayledger.llm.exact_dedup import drop_exact_duplicates
from stayledger.llm.jaccard import drop_near_duplicates
from stayledger.llm.language_id import fit_language_model, filter_by_language
from stayledger.llm.packing import pack_documents
from stayledger.llm.queries import END_OF_DOCUMENT, TRAINING_TOKENIZER
from stayledger.llm.repeats import remove_repeated_spans
from stayledger.llm.vocabulary import tokenizer_path
from stayledger.session import session_builder
from stayledger.sources.scratch import materialise, resolve_output_folder


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language model on the labelled documents, then drop those with no letters or mostly in no known language."""
    return filter_by_language(docs, fit_language_model(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (similarity threshold 0.8). Texts without words are kept."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every repeated span of at least 200 bytes, and drop documents that become empty as a result."""
    return remove_repeated_spans(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack the chunks into 4096-token sequences that follow the corpus's source mix."""
    return pack_documents(docs, tokenizer_path(TRAINING_TOKENIZER), END_OF_DOCUMENT)


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", drop_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the folder's documents, materialising each result as Parquet.

    If ``output_dir`` is given, each result is checkpointed there under its stage name, and an interrupted run resumes
    after the last completed stage. An output folder must therefore be used for only one version of one corpus.
    """
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        if output_dir is None:
            docs = materialise(stage(spark, docs, sf_dir))
            continue
        checkpoint_dir = resolve_output_folder(spark, output_dir) / name
        if not checkpoint_dir.exists():
            temp_dir = (
                resolve_output_folder(spark, output_dir) / f"_{name}-{uuid4().hex}"
            )
            stage(spark, docs, sf_dir).write.parquet(temp_dir.path)
            temp_dir.move_to(checkpoint_dir)
        docs = spark.read.parquet(checkpoint_dir.path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a folder's documents into packed training sequences."
    )
    parser.add_argument(
        "sf_dir", metavar="folder", help="folder with documents.parquet"
    )
    parser.add_argument(
        "output_dir", metavar="output", help="folder for the result of each stage"
    )
    run(session_builder().getOrCreate(), **vars(parser.parse_args()))
