import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from stayledger.llm.queries import document_shards
from stayledger.llm.sharding import assign_shards, moves, shard_for_key, write_shards
from tests.llm.support import row_counts, documents, edge_case_rows, read_rows
from tests.support.settings import settings

NUM_KEYS = 40_000


def assert_contiguous_slots(sharded_df):
    slots_by_shard = defaultdict(list)
    for shard, slot in sharded_df.select("shard", "slot").collect():
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    weights = {3: 1, 10: 2, 11: 0.5, 40: 4.5}
    counts = dict(
        spark.range(NUM_KEYS)
        .groupBy(shard_for_key(F.col("id"), weights))
        .count()
        .collect()
    )
    assert counts == pytest.approx(
        {shard: NUM_KEYS * weight / 8 for shard, weight in weights.items()}, rel=0.06
    )


@pytest.mark.parametrize(
    "after, side, shard, share",
    [
        (5, "to_shard", 4, 1 / 5),
        ({0: 1, 2: 1, 3: 1}, "from_shard", 1, 1 / 4),
        ({0: 1, 1: 1, 2: 3, 3: 1}, "to_shard", 2, 1 / 2 - 1 / 4),
    ],
)
def test_changing_one_shard_causes_minimal_data_movement(
    spark, after, side, shard, share
):
    moved_counts = dict(
        moves(spark.range(NUM_KEYS), "id", 4, after).groupBy(side).count().collect()
    )
    assert moved_counts == pytest.approx({shard: NUM_KEYS * share}, rel=0.05)


def test_slots_are_contiguous_and_independent_of_partitioning_and_key_type(spark):
    sharded_df = assign_shards(spark.range(3000), "id", 3)
    assert_contiguous_slots(sharded_df)
    expected = row_counts(sharded_df)
    with settings(spark, {"spark.sql.shuffle.partitions": 37}):
        assert (
            row_counts(assign_shards(spark.range(3000).repartition(5), "id", 3))
            == expected
        )
    assert sharded_df.where(
        shard_for_key(F.col("id").cast("int"), 3) != F.col("shard")
    ).isEmpty()


def test_assigns_and_writes_all_edge_case_rows(spark, out):
    docs_df = documents(spark, edge_case_rows(), clashing=True)
    sharded_df = assign_shards(docs_df, "doc_id", 2, tie_breaks=["text"])
    assert_contiguous_slots(sharded_df)
    assert row_counts(sharded_df.drop("shard", "slot")) == row_counts(
        docs_df.drop("shard", "slot")
    )
    assert len(row_counts(sharded_df, "doc_id", "shard")) == len(
        row_counts(docs_df, "doc_id")
    )
    write_shards(sharded_df, out)
    assert row_counts(spark.read.parquet(out), "text", "shard", "slot") == row_counts(
        sharded_df, "text", "shard", "slot"
    )


@pytest.mark.parametrize(
    "shards", [0, {}, {0: 1, 1: 0}, {0: float("inf")}, {0: float("nan")}]
)
def test_rejects_invalid_weights(spark, shards):
    with pytest.raises(ValueError, match="weight"):
        shard_for_key(F.lit(1), shards)


def test_job_assigns_valid_shards_on_sample_data(spark, sample_dir):
    result_df = document_shards(spark, sample_dir)
    assert_contiguous_slots(result_df)
    assert row_counts(result_df, "doc_id", "size", "text_crc32", "law") == Counter(
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "key")
        for doc_id, text in read_rows(sample_dir, "doc_id", "text")
    )
    assert all(
        0 <= shard < 24 and new_shard in (shard, 24)
        for shard, new_shard in row_counts(result_df, "shard", "grown_shard")
    )
