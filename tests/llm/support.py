"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "row content digest salt key owner spans rest size count offset queue ids verdict score lang_pred shard slot "
    "component_id start length _slice a.b"
).split()
SYLLABLES = {
    "north": "th wh ing ed ly sh and er".split(),
    "south": "ción ñ os ar ez que ja ó".split(),
    "east": "sch ung ß ü keit pf ei tz".split(),
}


def words(count: int, seed: int, language: str = "north") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(count)
    ]


def prose(count: int, seed: int, language: str = "north") -> str:
    return " ".join(words(count, seed, language))


def edge_case_rows() -> list[tuple]:
    """Return rows with null, empty, blank and very long texts; null, extreme and duplicate IDs; and a duplicate row."""
    duplicate_text = prose(60, seed=901)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n"),
        (9004, prose(40_000, seed=902)),
        (9005, duplicate_text),
        (9005, duplicate_text),
        (9006, prose(50, seed=903)),
        (9006, prose(50, seed=904)),
        (None, prose(50, seed=905)),
        (None, None),
        (2**63 - 1, "12 34"),
        (-(2**63), "é😀\x00"),
    ]


def documents(spark, rows, *, clashing: bool = False):
    """Build a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    table = pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, (*row, len(row[1] or "")))) for row in padded_rows],
        SCHEMA,
    )
    df = spark.createDataFrame(table).repartition(3)
    return (
        df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})
        if clashing
        else df
    )


def read_rows(input_dir, *columns: str, table: str = "documents") -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{input_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def row_counts(df, *columns: str) -> Counter:
    """Collect a DataFrame into a Counter of row tuples."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))
