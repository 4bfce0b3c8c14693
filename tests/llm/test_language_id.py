import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stayledger.llm import language_id
from stayledger.llm.byte_network import PADDING, ByteNetwork
from stayledger.llm.corpus import read_documents
from stayledger.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from stayledger.llm.queries import document_languages
from tests.llm.support import (
    SYLLABLES,
    row_counts,
    documents,
    edge_case_rows,
    prose,
    read_rows,
)

# The classes are imbalanced: nearly all documents are labelled with the same language.
LABELLED_DOCS = [
    (n, prose(40, n, lang), lang)
    for n, lang in enumerate(["north"] * 200 + ["south", "east"] * 6)
]
MIXED_LANGUAGE_TEXT = " ".join(prose(100, 1, lang) for lang in SYLLABLES)


@pytest.fixture(scope="module")
def model(spark):
    docs_df = documents(
        spark,
        [*LABELLED_DOCS, *edge_case_rows(), (1, "12 34", "digits")],
        clashing=True,
    )
    return fit_language_model(docs_df, steps=200)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    filter_banks = [rng.normal(size=(width, PADDING + 1, 3)) for width in (1, 3)]
    network = ByteNetwork(filter_banks, rng.normal(size=(6, 2)), rng.normal(size=2))
    windows = rng.integers(PADDING - 6, PADDING + 1, (9, 4))
    labels = np.array([0, 1, 1, 0])

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(4), labels]).mean()

    for param, gradient in zip(
        network.parameters(), network.gradients(windows, labels)
    ):
        loss_before = compute_loss()
        delta = 1e-7 * rng.normal(size=param.shape)
        param += delta
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_learns_rare_languages_and_classifies_on_full_text(spark, model):
    rows = [
        (n, prose(6, 1000 + n, lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * 20)
    ]
    rows.append((99, f"{prose(2000, 1, 'east')} {prose(9000, 2, 'south')}", "south"))
    predictions_df = identify_languages(documents(spark, rows), model)
    assert model.languages == ("east", "north", "south")
    assert predictions_df.where(
        "lang_pred = lang AND score BETWEEN 0.7 AND 1"
    ).count() == len(rows)


def test_edge_cases_preserve_columns_and_texts_without_letters_are_undetermined(
    spark, model
):
    docs_df = documents(spark, edge_case_rows(), clashing=True)
    predictions_df = identify_languages(docs_df, model)
    assert row_counts(predictions_df.drop("lang_pred", "score")) == row_counts(
        docs_df.drop("lang_pred", "score")
    )
    undetermined = row_counts(
        predictions_df.where("lang_pred = 'und'"), "text", "score"
    )
    assert undetermined.keys() == {(text, 0) for text in (None, "", " \t\n", "12 34")}
    assert len(row_counts(predictions_df, "text", "lang_pred", "score")) == len(
        row_counts(docs_df, "text")
    )


def test_filter_drops_unidentified_and_excluded_languages(spark, model):
    rows = [
        (1, prose(30, 1, "north")),
        (2, prose(30, 2, "east")),
        (3, MIXED_LANGUAGE_TEXT),
        (4, "12 34"),
        (5, None),
    ]
    docs_df = documents(spark, rows, clashing=True)
    assert row_counts(filter_by_language(docs_df, model)) == row_counts(
        docs_df.where("doc_id <= 2")
    )
    assert row_counts(
        filter_by_language(docs_df, model, languages=["east"])
    ) == row_counts(docs_df.where("doc_id = 2"))


def test_untrained_model_predicts_undetermined_and_drops_only_texts_without_letters(
    spark,
):
    docs_df = documents(spark, [(1, "words"), (2, "123", "digits")])
    untrained_model = fit_language_model(docs_df)
    assert row_counts(
        identify_languages(docs_df, untrained_model), "lang_pred", "score"
    ) == Counter({("und", 0): 2})
    assert row_counts(
        filter_by_language(docs_df, untrained_model), "doc_id"
    ) == Counter([(1,)])


def test_training_sample_is_bounded_balanced_and_order_independent(spark, monkeypatch):
    samples = []
    monkeypatch.setattr(
        language_id,
        "train",
        lambda *arrays, **_: samples.append([a.tolist() for a in arrays]),
    )
    for rows in (LABELLED_DOCS, LABELLED_DOCS[::-1]):
        fit_language_model(
            documents(spark, [*rows, (0, prose(9000, 3, "east"), "east")]),
            sample_rows=24,
        )
    _, offsets, labels = samples[0]
    assert samples[0] == samples[1]
    assert (
        len(labels) <= 24
        and min(Counter(labels).values()) >= 4
        and np.diff(offsets).max() == 1024
    )


def test_training_sample_ignores_duplicates_and_texts_without_letters(
    spark, monkeypatch
):
    samples = []
    monkeypatch.setattr(
        language_id,
        "train",
        lambda *arrays, **_: samples.append([a.tolist() for a in arrays]),
    )
    noise_rows = [
        *[LABELLED_DOCS[-1]] * 5000,
        *((n, str(n), "south") for n in range(5000)),
    ]
    for rows in (LABELLED_DOCS, LABELLED_DOCS + noise_rows):
        assert fit_language_model(documents(spark, rows), sample_rows=24).languages == (
            "east",
            "north",
            "south",
        )
    assert samples[0] == samples[1]


def test_held_out_accuracy_without_label_leakage(spark, data_dir, tmp_path):
    input_dir = str(data_dir / "sf0.01")
    labels = dict(read_rows(input_dir, "doc_id", "lang"))
    predictions = row_counts(document_languages(spark, input_dir))
    assert {(n, held_out) for n, held_out, *_ in predictions} == {
        (n, zlib.crc32(b"%d" % n) % 4 == 2) for n in labels
    }
    assert (
        np.mean(
            [
                labels[n] == predicted
                for n, held_out, predicted, _ in predictions
                if held_out
            ]
        )
        >= 0.98
    )

    is_held_out = F.col("doc_id").isin(
        [n for n, held_out, *_ in predictions if held_out]
    )
    corrupted_cols = {
        "lang": F.when(is_held_out, "xx").otherwise(F.col("lang")),
        "source": F.lit("elsewhere"),
    }
    read_documents(spark, input_dir).withColumns(corrupted_cols).repartition(
        3
    ).write.parquet(f"{tmp_path}/documents.parquet")
    assert row_counts(document_languages(spark, str(tmp_path))) == predictions
