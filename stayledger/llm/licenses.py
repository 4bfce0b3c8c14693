"""Sentence-based licence detection in a single pass, using only built-in functions and no shuffle.

Each text is split into sentences, which are normalised and mapped to the ids of the known licence sentences they
contain. The id sequence is then matched against ordered rules. Matching ignores line wrapping, comment markers and
spelling variants, but is sensitive to missing, added or reordered clauses. Merely mentioning a licence doesn't count.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.llm.corpus import text_or_empty
from stayledger.llm.license_rules import (
    CATEGORIES,
    Rule,
    Rulebook,
    build_default_rulebook,
)

# Ids for a sentence with a keyword but no matching pattern, and for one without a keyword. Rules cannot span either.
UNKNOWN, _PROSE = "unknown", "prose"

# Sentence-ending punctuation, excluding the period in "v. 2.0", initials and company suffixes.
_SENTENCE_END_PATTERN = r"""[.!?](?<!\b(?:[a-z]|co|corp|inc|llc|ltd)\.)["')]?\s"""
# Require a word so that clause numbers and comment markers aren't treated as sentences.
_WORD_PATTERN = r"\p{L}{2}"
# One licence in an SPDX expression, including any parentheses and WITH exception.
_SPDX_OPERAND_PATTERN = (
    r"[ \t(]*+[\w.:+-]++(?: or later)?+(?: with [\w.:+-]++)?+(?: *+\))*+"
)
_NORMALISATIONS = (
    ("licenc", "licens"),
    # Give each licence in a compound SPDX expression its own tag.
    (
        rf"((?:spdx-license-identifier:|\G(?!^)){_SPDX_OPERAND_PATTERN})[ \t]++(?:and|or) (?!later)",
        "$1 spdx-license-identifier: ",
    ),
    (r"(?<=\d)\.0\b", ""),
    (r"(?<=\d)\+", " or later"),
    (r"[^\p{L}\p{N}]+", " "),
    (r"(?:\bversion |\bv ?|(?<=gpl)v?)(?=\d)", " "),
    ("  +", " "),
)


def scan_licenses(docs: DataFrame, rulebook: Rulebook | None = None) -> DataFrame:
    """Detect licences in the full text of each document, returning one row per input row.

    The output has ``doc_id``, the distinct ``licenses`` in order of appearance, their most restrictive ``category``,
    the recognised ``sentence_ids``, and ``n_unknown``, the number of unrecognised sentences that look like legal
    terms and may need review. Texts without a licence, including null or empty ones, get an empty list and a null
    category. Duplicate input rows produce duplicate output rows.
    """
    rulebook = rulebook or build_default_rulebook()
    lowercased = docs.select("doc_id", F.lower(text_or_empty()).alias("text"))
    sentence_ids = F.when(
        _has_license_keyword(F.col("text"), rulebook),
        _classify_sentences(F.col("text"), rulebook),
    ).otherwise(F.array())
    matched = lowercased.select("doc_id", sentence_ids.alias("ids")).withColumn(
        "rules", _match_rules(F.col("ids"), rulebook)
    )
    return matched.select(
        "doc_id",
        F.array_distinct("rules.license").alias("licenses"),
        F.get(F.lit(list(CATEGORIES)), F.array_max("rules.strictness")).alias(
            "category"
        ),
        F.filter("ids", lambda name: ~name.isin(UNKNOWN, _PROSE)).alias("sentence_ids"),
        F.size(F.filter("ids", lambda name: name == UNKNOWN)).alias("n_unknown"),
    )


def _classify_sentences(text: Column, rulebook: Rulebook) -> Column:
    patterns = [
        (rf"\b(?:{pattern})\b", F.lit(name))
        for name, pattern in rulebook.sentences.items()
    ]

    def classify(sentence: Column) -> Column:
        normalised = reduce(
            lambda acc, step: F.regexp_replace(acc, *step), _NORMALISATIONS, sentence
        )
        return F.when(
            _has_license_keyword(sentence, rulebook),
            _scan_patterns(normalised, patterns),
        ).otherwise(F.lit([_PROSE]))

    sentences = F.filter(
        F.split(text, _SENTENCE_END_PATTERN),
        lambda sentence: sentence.rlike(_WORD_PATTERN),
    )
    ids_per_sentence = F.transform(sentences, classify)
    return F.flatten(
        F.transform(
            ids_per_sentence,
            lambda ids: F.when(F.size(ids) > 0, ids).otherwise(F.lit([UNKNOWN])),
        )
    )


def _match_rules(sentence_ids: Column, rulebook: Rulebook) -> Column:
    def to_regex(rule: Rule) -> str:
        tokens = [token.partition("?") for token in rule.sentences.split()]
        return "".join(
            f"(?:<{re.escape(name)}>){quantifier}" for name, quantifier, _ in tokens
        )

    def to_struct(rule: Rule) -> Column:
        strictness = CATEGORIES.index(rule.category)
        return F.struct(
            F.lit(rule.license).alias("license"), F.lit(strictness).alias("strictness")
        )

    id_sequence = F.array_join(
        F.transform(sentence_ids, lambda name: F.concat(F.lit("<"), name, F.lit(">"))),
        "",
    )
    collapsed = F.regexp_replace(id_sequence, f"(?:<{_PROSE}>)++", " ")
    return _scan_patterns(
        collapsed, [(to_regex(rule), to_struct(rule)) for rule in rulebook.rules]
    )


def _scan_patterns(
    text: Column, pattern_values: Iterable[tuple[str, Column]]
) -> Column:
    """Map each regex match, left to right, to its value. At a given position, earlier patterns take precedence."""

    def lookup_value(match: Column) -> Column:
        return F.coalesce(
            *(
                F.when(match.rlike(f"^(?:{pattern})$"), value)
                for pattern, value in pattern_values
            )
        )

    combined_pattern = "|".join(f"(?:{pattern})" for pattern, _ in pattern_values)
    return F.transform(
        F.regexp_extract_all(text, F.lit(combined_pattern), 0), lookup_value
    )


def _has_license_keyword(text: Column, rulebook: Rulebook) -> Column:
    return reduce(or_, map(text.contains, rulebook.cues))
