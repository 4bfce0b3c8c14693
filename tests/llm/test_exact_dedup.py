import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from stayledger.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_duplicate_groups,
    sha256,
)
from tests.llm.support import row_counts, documents, edge_case_rows

ROWS = [
    *((n, "the most copied text") for n in range(0, 900, 3)),
    *((n, f"text {n % 200}") for n in range(1, 900, 3)),
    *enumerate(["Same", "same", "same ", "sáme", "sáme"], 1000),
    *edge_case_rows(),
]
parametrize_digests = pytest.mark.parametrize(
    "digest",
    [sha256, lambda text: (F.length(text) % 7).cast("string")],
    ids=["sha256", "colliding"],
)


def expected_groups():
    ids_by_text = defaultdict(list)
    for doc_id, text in ROWS:
        ids_by_text[text or ""].append(doc_id)
    return {
        text: (max(set(ids) - {None}, default=None), len(ids))
        for text, ids in ids_by_text.items()
    }


@parametrize_digests
def test_assigns_every_row_to_its_duplicate_group(spark, no_broadcast, digest):
    groups_df = exact_duplicate_groups(documents(spark, ROWS, clashing=True), digest)
    expected = expected_groups()
    assert row_counts(groups_df, "doc_id", "keep_id", "group_size") == Counter(
        (n, *expected[text or ""]) for n, text in ROWS
    )


@parametrize_digests
def test_keeps_one_complete_row_per_text(spark, digest):
    docs_df = documents(spark, ROWS, clashing=True)
    deduped_df = drop_exact_duplicates(
        docs_df.withColumn("tags", F.create_map(F.lit(1), "doc_id")), digest
    ).drop("tags")
    assert row_counts(deduped_df) <= row_counts(docs_df)
    assert Counter(
        (row.text or "", row.doc_id) for row in deduped_df.collect()
    ) == Counter((text, keep_id) for text, (keep_id, _) in expected_groups().items())


def test_plan_has_partial_aggregation_before_salted_shuffle_and_no_python_udfs(
    spark, sample_dir
):
    deduped_df = drop_exact_duplicates(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    )
    plan = re.sub(
        r"#\d+L?", "", deduped_df._jdf.queryExecution().executedPlan().toString()
    )
    assert re.findall(r"hashpartitioning\((.*?), \d+\)", plan) == [
        "digest",
        "digest, salt, content",
    ]
    assert "partial_max_by" in plan.rpartition("hashpartitioning")[2]
    assert not re.search("Python|Arrow|Pandas", plan)
