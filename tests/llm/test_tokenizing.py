"""Encoding, decoding and counting give exactly what the ``tokenizers`` library gives."""

import json
import random
import string
from collections import Counter
from functools import cache
from hashlib import sha256
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stayledger.llm import token_counts
from stayledger.llm.bpe import decode, encode, encode_batch, encode_and_decode
from stayledger.llm.queries import (
    COUNTING_TOKENIZER,
    TRAINING_TOKENIZER,
    bpe_round_trip,
    document_token_counts,
)
from stayledger.llm.token_counts import _count_batch, token_count
from stayledger.llm.vocabulary import load_vocabulary, tokenizer_path
from tests.llm.support import row_counts, documents, edge_case_rows, prose, read_rows

load_reference_tokenizer = cache(Tokenizer.from_file)

# Made-up fragments at whose joints splitting, normalising or merging could go wrong.
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　",
    *"a The aaaaaaa 's 'LL ' <|endoftext|> <|startoftext|> <| |> É é ΟΔΟΣ İ ß × 1 234 . !!!! = ̸".split(),
    *"日本語 😀 \x00 ’ ÿ µ -----".split(),
]
TEXTS = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=12
).map("".join)


def reference_encode(texts, file):
    encodings = load_reference_tokenizer(file).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def reference_decode(ids, file):
    return load_reference_tokenizer(file).decode(ids, skip_special_tokens=False)


def assert_batch_matches_reference(texts, file):
    expected = reference_encode(texts, file)
    vocabulary = load_vocabulary(file)
    assert encode_batch(pa.array(texts), vocabulary).to_pylist() == expected
    assert _count_batch(pa.array(texts), vocabulary).to_pylist() == list(
        map(len, expected)
    )


@settings(deadline=None, max_examples=200)
@given(st.lists(TEXTS, min_size=1, max_size=20))
def test_any_batch_of_texts(tokenizer_file, texts):
    assert_batch_matches_reference(texts, tokenizer_file)


def test_every_latin_character_within_and_beside_a_word(tokenizer_file):
    assert_batch_matches_reference(
        [f"{c}a{c}B {c} {c}{c}\n{c}" for c in map(chr, range(0x250))], tokenizer_file
    )


def test_very_long_pre_tokens(tokenizer_file):
    assert_batch_matches_reference(
        ["a" * 100_001, "-" * 777, " " * 5000, prose(1500, seed=1).replace(" ", "")],
        tokenizer_file,
    )


@settings(deadline=None)
@given(st.lists(TEXTS | st.text("aeinrst", max_size=60), min_size=1, max_size=20))
def test_cutting_every_sequence_at_every_step_changes_no_count(tokenizer_file, texts):
    with patch.multiple(token_counts, _LONG_SEQUENCE=0, _STEPS_BETWEEN_CUTS=1):
        assert_batch_matches_reference(texts, tokenizer_file)


def test_an_unbroken_word_with_thousands_of_ranks_is_counted_in_few_steps(
    tokenizer_file,
):
    draw = random.Random(0)
    tokens = sorted(
        token
        for token in load_reference_tokenizer(tokenizer_file).get_vocab()
        if token.isascii() and token.isalpha()
    )
    texts = [
        "".join(draw.choices(parts, k=20_000))
        for parts in (string.ascii_lowercase, "acgt", tokens)
    ]
    with patch.object(
        token_counts, "places_in_runs", wraps=token_counts.places_in_runs
    ) as once_a_step:
        assert_batch_matches_reference(texts, tokenizer_file)
    assert once_a_step.call_count < 1024


def test_the_column_functions_handle_odd_rows(spark, tokenizer_file):
    coded = documents(spark, edge_case_rows(), clashing=True).select(
        "text",
        encode("text", tokenizer_file).alias("ids"),
        token_count("text", tokenizer_file).alias("n"),
        encode_and_decode("text", tokenizer_file).alias("trip"),
    )
    rows = coded.withColumn("decoded", decode("ids", tokenizer_file)).collect()
    assert Counter(row.text for row in rows) == Counter(
        text for _, text in edge_case_rows()
    )
    for row, ids in zip(
        rows, reference_encode([row.text for row in rows], tokenizer_file)
    ):
        assert row.ids == np.frombuffer(
            row.trip.ids, "<u4"
        ).tolist() == ids and row.n == len(ids)
        assert row.decoded == row.trip.decoded == reference_decode(ids, tokenizer_file)
        assert (
            row.decoded == (row.text or "")
            or load_vocabulary(tokenizer_file).folds_text
        )


def test_decoding_skips_unknown_ids_and_mends_broken_characters(spark, tokenizer_file):
    cut_short = reference_encode(["𠀋"], tokenizer_file)[0][:-1]
    sequences = [None, [], [None, 70_000, -1, 300], cut_short]
    frame = spark.createDataFrame([(ids,) for ids in sequences], "ids array<int>")
    decoded = frame.select(decode("ids", tokenizer_file))
    assert [text for text, in decoded.collect()] == [
        reference_decode(ids, tokenizer_file) for ids in ([], [], [300], cut_short)
    ]


@pytest.mark.parametrize(
    "spoil, complaint",
    [
        (lambda file: file.update(normalizer={"type": "NFKC"}), "text splitting"),
        (lambda file: file["model"].update(dropout=0.1), "model"),
        (lambda file: file["model"]["merges"].reverse(), "ranked before"),
    ],
)
def test_a_file_that_would_be_encoded_differently_is_refused(
    tmp_path, spoil, complaint
):
    file = json.loads(Path(tokenizer_path(COUNTING_TOKENIZER)).read_text("utf-8"))
    spoil(file)
    (tmp_path / "spoiled.json").write_text(json.dumps(file))
    with pytest.raises(ValueError, match=complaint):
        load_vocabulary(str(tmp_path / "spoiled.json"))


def test_the_round_trip_job_on_the_sample(spark, sample_dir):
    doc_ids, texts = zip(*read_rows(sample_dir, "doc_id", "text"))
    file = tokenizer_path(TRAINING_TOKENIZER)
    assert row_counts(bpe_round_trip(spark, sample_dir)) == Counter(
        (
            doc_id,
            len(ids),
            sha256(np.array(ids, "<u4")).hexdigest(),
            sha256(reference_decode(ids, file).encode()).hexdigest(),
        )
        for doc_id, ids in zip(doc_ids, reference_encode(texts, file))
    )


def test_the_counting_job_on_the_sample(spark, sample_dir):
    doc_ids, texts = zip(*read_rows(sample_dir, "doc_id", "text"))
    assert row_counts(document_token_counts(spark, sample_dir)) == Counter(
        (doc_id, len(text.encode()), len(ids), len(ids) > 1024)
        for doc_id, text, ids in zip(
            doc_ids, texts, reference_encode(texts, tokenizer_path(COUNTING_TOKENIZER))
        )
    )
