"""Jobs that run the corpus operators on a directory of tables with production settings.

Texts and token IDs are reported as lengths and digests, which is sufficient to compare two runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.llm.bpe import encode_and_decode
from stayledger.llm.corpus import read_documents, read_embeddings, text_or_empty
from stayledger.llm.exact_dedup import exact_duplicate_groups
from stayledger.llm.jaccard import near_duplicate_components
from stayledger.llm.language_id import fit_language_model, identify_languages
from stayledger.llm.licenses import scan_licenses
from stayledger.llm.packing import pack_documents
from stayledger.llm.repeats import find_repeated_spans
from stayledger.llm.sharding import assign_shards, shard_for_key
from stayledger.llm.token_counts import token_count
from stayledger.llm.top_k import quantise, top_k_inner_product
from stayledger.llm.vocabulary import tokenizer_path

TRAINING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2

_ID_BYTES = 8


def document_shards(spark: SparkSession, sf_dir: str, shards: int = 24) -> DataFrame:
    """Return each document's shard and slot, plus its shard after resharding to ``shards + 1``."""
    records_df = read_documents(spark, sf_dir).select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + _ID_BYTES).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded_df = assign_shards(
        records_df, "doc_id", shards, tie_breaks=["size", "text_crc32"]
    )
    return sharded_df.withColumn(
        "grown_shard", shard_for_key(F.col("doc_id"), shards + 1)
    )


def bpe_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token IDs and decoded text."""
    tokenizer_file = tokenizer_path(TRAINING_TOKENIZER, tokenizer_dir)
    round_trip_df = read_documents(spark, sf_dir).select(
        "doc_id", encode_and_decode("text", tokenizer_file).alias("coded")
    )
    return round_trip_df.select(
        "doc_id",
        (F.length("coded.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(
    spark: SparkSession, sf_dir: str, k: int = 20, every: int = 20, scale: int = 64
) -> DataFrame:
    """Return the top ``k`` neighbors by quantized inner product for each vector whose ID is divisible by ``every``."""
    vectors_df = read_embeddings(spark, sf_dir).select(
        "vec_id", quantise(F.col("embedding"), scale).alias("vector")
    )
    return top_k_inner_product(
        vectors_df.where(F.col("vec_id") % every == 0), vectors_df, k
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licenses declared in each document and how restrictive they are."""
    return scan_licenses(read_documents(spark, sf_dir))


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the one retained from its exact-duplicate group, which has the largest ID."""
    return exact_duplicate_groups(read_documents(spark, sf_dir)).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def repeated_passages(
    spark: SparkSession, sf_dir: str, min_length: int = 200
) -> DataFrame:
    """Report how much of each document is covered by repeated substrings of at least ``min_length`` bytes."""
    return find_repeated_spans(read_documents(spark, sf_dir), min_length).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in 4096-token sequences that each match the corpus's source mixture."""
    tokenizer_file = tokenizer_path(TRAINING_TOKENIZER, tokenizer_dir)
    chunks_df = pack_documents(
        read_documents(spark, sf_dir), tokenizer_file, END_OF_DOCUMENT
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def near_duplicates(
    spark: SparkSession, sf_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Return each document's five-word shingle count and the smallest ID in its near-duplicate connected component."""
    return near_duplicate_components(read_documents(spark, sf_dir), threshold)


def document_token_counts(
    spark: SparkSession,
    sf_dir: str,
    limit: int = 1024,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document's byte and token counts, and whether the token count exceeds ``limit``."""
    counts_df = read_documents(spark, sf_dir).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        token_count("text", tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)).alias(
            "n_tokens"
        ),
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > limit)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language. A deterministic 25% split is held out of training to measure accuracy."""
    docs_df = read_documents(spark, sf_dir).select("doc_id", "text", "lang")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = fit_language_model(docs_df.where(~is_held_out))
    return identify_languages(docs_df, model).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )
