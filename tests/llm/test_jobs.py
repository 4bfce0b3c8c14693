"""Test the jobs against their reference SQL and on empty input tables."""

from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from stayledger.llm import queries
from stayledger.llm.__main__ import main
from stayledger.llm.batches import rebatch_by_key
from stayledger.llm.statements import statement_of
from tests.llm.support import row_counts

EXPECTED_SCHEMAS = {
    "document_shards": "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, "
    "grown_shard int",
    "bpe_round_trip": "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    "nearest_embeddings": "query_id bigint, rank int, vec_id bigint, score bigint",
    "document_licenses": "doc_id bigint, licenses array<string>, category string, sentence_ids array<string>, "
    "n_unknown int",
    "exact_duplicates": "doc_id bigint, keep_id bigint, group_size bigint, kept boolean, text_sha256 string",
    "repeated_passages": "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string",
    "packed_pieces": "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint",
    "near_duplicates": "doc_id bigint, n_shingles bigint, component_id bigint",
    "document_token_counts": "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean",
    "document_languages": "doc_id bigint, held_out boolean, lang_pred string, score double",
}
TABLES = ("documents", "embeddings")


@pytest.mark.parametrize("name", list(filter(statement_of, EXPECTED_SCHEMAS)))
def test_job_matches_reference_sql(spark, data_dir, name):
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{data_dir}/sf0.01/{table}.parquet").create_view(
                table
            )
        expected = connection.execute(statement_of(name)).fetchall()
    assert row_counts(
        getattr(queries, name)(spark, str(data_dir / "sf0.01"))
    ) == Counter(expected)


@pytest.mark.parametrize("name", EXPECTED_SCHEMAS)
def test_empty_input_returns_no_rows_with_expected_schema(
    spark, sample_dir, tmp_path, name
):
    for table in TABLES:
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{table}.parquet").empty_table(),
            tmp_path / f"{table}.parquet",
        )
    result_df = getattr(queries, name)(spark, str(tmp_path))
    assert ", ".join(map(" ".join, result_df.dtypes)) == EXPECTED_SCHEMAS[name]
    assert not result_df.collect()


def test_cli_saves_result(spark, sample_dir, out):
    main(["document_shards", sample_dir, "--save", out])
    assert row_counts(spark.read.parquet(out)) == row_counts(
        queries.document_shards(spark, sample_dir)
    )


@given(
    st.lists(st.integers(0, 9), min_size=1, max_size=60),
    st.integers(1, 20),
    st.integers(1, 30),
)
def test_rebatch_preserves_rows_keeps_keys_together_and_bounds_size(
    keys, batch_rows, limit
):
    table = pa.table({"key": sorted(keys), "text": ["ab"] * len(keys)})
    batches = [
        batch["key"].to_pylist()
        for batch in rebatch_by_key(table.to_batches(batch_rows), "key", "text", limit)
    ]
    assert sum(batches, []) == sorted(keys)
    assert sum(len(set(batch)) for batch in batches) == len(set(keys))
    assert all(2 * batch.index(batch[-1]) <= limit for batch in batches)
