"""Language identification with a byte-level convolutional network trained on the corpus's own labels.

Training uses a bounded sample. Inference lowercases each full text, splits it into fixed-length windows, runs them
through the network in batches, and averages their probabilities weighted by byte count. A score is therefore
roughly the fraction of the text that is confidently in the predicted language.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.llm.batches import map_in_batches
from stayledger.llm.byte_network import ByteNetwork, extract_windows, train
from stayledger.llm.corpus import row_struct, text_or_empty
from stayledger.llm.ragged import (
    get_string_buffers,
    lengths_to_parent_indices,
    concat_ranges,
)

UNDETERMINED = "und"

_MAX_LANGUAGES = 1000
_EXCERPT_BYTES = 1024
_BATCH_BYTES = 4 << 20
# Sized so that the activations for one chunk fit in the CPU cache.
_INFERENCE_CHUNK_BYTES = 8192


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. Without labelled training text, ``languages`` is empty and ``network`` is None."""

    languages: tuple[str, ...]
    network: ByteNetwork | None
    window: int


def fit_language_model(
    docs: DataFrame,
    *,
    sample_rows: int = 8000,
    window: int = 128,
    widths: tuple[int, ...] = (2, 3, 4),
    filters_per_width: int = 16,
    steps: int = 1200,
) -> LanguageModel:
    """Train on the rows that have a non-null ``lang`` and at least one letter in ``text``.

    Samples up to ``sample_rows`` rows, roughly balanced across languages, and takes a 1 KiB excerpt from anywhere in
    each text. Rows and offsets are chosen by hashing the text, so the model doesn't depend on ids, row order,
    partitioning or duplicate counts. Increase the filters and steps for more than a handful of languages.
    """
    labelled_docs = docs.select("text", "lang").where(
        F.col("lang").isNotNull() & _has_letter()
    )
    lang_counts = dict(
        labelled_docs.groupBy("lang")
        .agg(F.approx_count_distinct("text"))
        .take(_MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > _MAX_LANGUAGES:
        raise ValueError(f"lang has more than {_MAX_LANGUAGES} different values")
    sample = (
        sorted(_sample_excerpts(labelled_docs, lang_counts, sample_rows).collect())
        if lang_counts
        else []
    )
    if not sample:
        return LanguageModel((), None, window)
    languages = sorted({row.lang for row in sample})
    labels = np.array([languages.index(row.lang) for row in sample])
    data, offsets = get_string_buffers(pa.array([bytes(row.excerpt) for row in sample]))
    network = train(
        data,
        offsets,
        labels,
        window=window,
        widths=widths,
        filters_per_width=filters_per_width,
        steps=steps,
    )
    return LanguageModel(tuple(languages), network, window)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` (0 to 1) to every row, replacing any existing columns with those names.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages. Ties
    go to the language that sorts first. Predictions depend only on the text, so identical texts get identical results.
    """
    row = (
        F.col("row")
        .withField("lang_pred", F.col("lang_pred"))
        .withField("score", F.col("score"))
    )
    return _score_documents(docs, model).select(row.alias("row")).select("row.*")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: list[str] | None = None,
) -> DataFrame:
    """Keep the rows, unchanged, predicted as one of ``languages`` (default: any) with at least ``min_score``.

    Texts without letters are always dropped. If the model has no languages, all other rows are kept.
    """
    if not model.languages:
        return docs.where(_has_letter())
    is_allowed = F.col("lang_pred").isin(
        list(model.languages) if languages is None else languages
    )
    return (
        _score_documents(docs.where(_has_letter()), model)
        .where(is_allowed & (F.col("score") >= min_score))
        .select("row.*")
    )


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _sample_excerpts(
    labelled_docs: DataFrame, lang_counts: dict[str, int], sample_rows: int
) -> DataFrame:
    """Sample excerpts by text hash, stratified by language. ``lang_counts`` holds approximate distinct text counts."""
    lang_count = F.create_map(
        *(F.lit(item) for entry in lang_counts.items() for item in entry)
    )[F.col("lang")]
    hash_rank = F.pmod(F.xxhash64("text"), lang_count)
    start = F.pmod(
        F.hash("text"),
        F.greatest(F.octet_length("text") - _EXCERPT_BYTES + 1, F.lit(1)),
    )
    excerpt = F.substring(F.lower("text").cast("binary"), start + 1, _EXCERPT_BYTES)
    return (
        labelled_docs.where(hash_rank < sample_rows / len(lang_counts))
        .select(hash_rank.alias("place"), "lang", excerpt.alias("excerpt"))
        .distinct()
        .orderBy("place", "lang", "excerpt")
        .limit(sample_rows)
        .select("lang", "excerpt")
    )


def _score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each input row as a ``row`` struct with its ``lang_pred`` and ``score``."""
    text = F.when(
        _has_letter() & F.lit(bool(model.languages)), F.lower("text")
    ).otherwise("")
    prediction = map_in_batches(
        partial(_predict, model=model),
        text,
        "lang_pred string, score double",
        _BATCH_BYTES,
    )
    return docs.select(row_struct(), prediction.alias("verdict")).select(
        "row", "verdict.*"
    )


def _predict(texts: pa.Array, model: LanguageModel) -> pa.StructArray:
    data, offsets = get_string_buffers(texts)
    lengths = np.diff(offsets)
    window_counts = -(-lengths // model.window)
    text_indices = lengths_to_parent_indices(window_counts)
    starts = offsets[text_indices] + concat_ranges(0, window_counts) * model.window
    ends = np.minimum(starts + model.window, offsets[text_indices + 1])
    window_weights = (ends - starts) / lengths[text_indices]

    # Column 0 is UNDETERMINED. It stays 0, so argmax selects it only for empty texts.
    scores = np.zeros((len(texts), 1 + len(model.languages)))
    batch_size = max(1, _INFERENCE_CHUNK_BYTES // model.window)
    for batch_start in range(0, len(text_indices), batch_size):
        batch = slice(batch_start, batch_start + batch_size)
        probabilities = model.network.probabilities(
            extract_windows(data, starts[batch], ends[batch], model.window)
        )
        np.add.at(
            scores[:, 1:],
            text_indices[batch],
            probabilities * window_weights[batch, None],
        )
    lang_preds = pa.array([UNDETERMINED, *model.languages]).take(scores.argmax(axis=1))
    return pa.StructArray.from_arrays(
        [lang_preds, pa.array(scores.max(axis=1).clip(0, 1))], ["lang_pred", "score"]
    )
