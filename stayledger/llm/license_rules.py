"""Patterns for known licence sentences, and rules that map sentence sequences to licences.

Patterns match normalised sentences: lowercase, "licence" spelled "license", version numbers without a prefix or a
trailing ".0", and each run of non-alphanumeric characters replaced by a single space.
"""

from __future__ import annotations

from typing import NamedTuple

# Licence categories, ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "restricted",
    "reserved",
)


class Rule(NamedTuple):
    license: str  # SPDX identifier, or the licence family name if no version is stated
    category: str
    sentences: (
        str  # sentence ids in the required order; a trailing "?" marks one as optional
    )


class Rulebook(NamedTuple):
    cues: tuple[
        str, ...
    ]  # keyword prefilter (case-insensitive); sentences containing none are skipped
    sentences: dict[str, str]  # sentence id to regex; the first match takes precedence
    rules: tuple[Rule, ...]  # the first match takes precedence


_LICENSE_KEYWORDS = (
    *(
        "licen",
        "right",
        "permi",
        "warrant",
        "liab",
        "redistribut",
        "domain",
        "advertising",
    ),
    *("commons", "gpl", "gfdl", "bsd", "apache", "cc0", "cc by", "cc-by"),
)

# Phrases that identify the sentences of common licence texts and notices.
_SENTENCE_PATTERNS = {
    "denial": r"(?:not|never|no longer) (?:licensed|released|distributed|published|available) under",
    "copyright": r"copyright (?:c )?\d{4}",
    "rights_reserved": r"all rights reserved",
    "mit_permission": r"permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit_condition": r"the above copyright notice and this permission notice shall be included in all copies",
    "mit_as_is": r"the software is provided as is without warranty of any kind",
    "isc_permission": r"permission to use copy modify and (?:or )?distribute this software for any purpose with or "
    r"without fee is hereby granted",
    "isc_condition": r"provided that the above copyright notice and this permission notice appear in all copies",
    "isc_as_is": r"the software is provided as is and (?:\w+ ){1,8}disclaims? all warranties",
    "bsd_permission": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": r"redistributions of source code must retain the above copyright notice",
    "bsd_binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": r"all advertising materials mentioning features or use of this software must display",
    "bsd_no_endorsement": r"be used to endorse or promote products derived from this software without specific prior "
    r"written permission",
    "bsd_as_is": r"as is and any express(?:ed)? or implied warranties",
    "zlib_as_is": r"this software is provided as is without any express or implied warranty",
    "zlib_liability": r"in no event will the authors? be held liable for any damages",
    "zlib_permission": r"permission is granted to anyone to use this software for any purpose including commercial",
    "boost_permission": r"permission is hereby granted free of charge to any person or organization obtaining a copy",
    "boost_condition": r"the copyright notices in the software and this entire statement",
    "apache_title": r"apache license 2 january 2004",
    "apache_terms": r"terms and conditions for use reproduction and distribution",
    "gnu_verbatim": r"everyone is permitted to copy and distribute verbatim copies of this license document",
    "cc0_title": r"creative commons legal code cc0 1 universal",
    "unlicense_release": r"this is free and unencumbered software released into the public domain",
    "public_domain": r"(?:released into|dedicated to|placed in(?:to)?) the public domain",
}

_BSD_COMMON_CLAUSES = "bsd_permission bsd_source bsd_binary"
_TEXT_RULES = (
    Rule(
        "BSD-4-Clause",
        "permissive",
        f"{_BSD_COMMON_CLAUSES} bsd_advertising bsd_no_endorsement? bsd_as_is?",
    ),
    Rule(
        "BSD-3-Clause",
        "permissive",
        f"{_BSD_COMMON_CLAUSES} bsd_no_endorsement bsd_as_is?",
    ),
    Rule("BSD-2-Clause", "permissive", f"{_BSD_COMMON_CLAUSES} bsd_as_is"),
    Rule("MIT", "permissive", "mit_permission mit_condition mit_as_is?"),
    Rule("MIT-0", "permissive", "mit_permission mit_as_is"),
    Rule("ISC", "permissive", "isc_permission isc_condition isc_as_is?"),
    Rule("0BSD", "permissive", "isc_permission isc_as_is"),
    Rule("Zlib", "permissive", "zlib_as_is zlib_liability zlib_permission"),
    Rule("BSL-1.0", "permissive", "boost_permission boost_condition mit_as_is?"),
    Rule("Apache-2.0", "permissive", "apache_title apache_terms"),
    Rule("CC0-1.0", "public_domain", "cc0_title"),
    Rule("Unlicense", "public_domain", "unlicense_release"),
    Rule("LicenseRef-Public-Domain", "public_domain", "public_domain"),
)

# Grant phrases that precede a licence name, such as "licensed under the".
_GRANT_PATTERN = (
    r"(?:(?:licensed|released|distributed|published|available|provided|modify it|modify this document|to you) under"
    r"|subject to|governed by|spdx license identifier) (?:the terms of )?(?:the |an? )?"
)

# GNU licences as (identifier, category, name pattern, versions).
_GNU_LICENSES = (
    ("AGPL", "copyleft", "affero general public license|agpl", ("3.0",)),
    (
        "LGPL",
        "weak_copyleft",
        "(?:lesser|library) general public license|lgpl",
        ("2.1", "2.0", "3.0"),
    ),
    ("GPL", "copyleft", "general public license|gpl", ("1.0", "2.0", "3.0")),
    ("GFDL", "copyleft", "free documentation license|gfdl", ("1.1", "1.2", "1.3")),
)
# Creative Commons elements with their long names, the category of each combination, and the supported versions.
_CC_ELEMENTS = {
    "BY": "attribution",
    "NC": "non ?commercial",
    "ND": "no ?deriv(?:ative)?s",
    "SA": "share ?alike",
}
_CC_CATEGORIES = {
    "BY-NC-ND": "restricted",
    "BY-NC-SA": "restricted",
    "BY-NC": "restricted",
    "BY-ND": "restricted",
    "BY-SA": "copyleft",
    "BY": "permissive",
}
_CC_VERSIONS = ("2.5", "2.0", "3.0", "4.0")


def _normalize_version(version: str) -> str:
    return version.removesuffix(".0").replace(".", " ")


def _named_license_patterns() -> list[tuple[str, str, str]]:
    """Return (identifier, category, pattern) for licences referenced by name, with more specific names first."""
    patterns = [
        ("Apache-2.0", "permissive", "apache (?:software )?(?:license )?2"),
        ("Apache", "permissive", "apache (?:software )?license"),
        ("MIT-0", "permissive", "mit 0"),
        ("MIT", "permissive", "mit"),
        ("ISC", "permissive", "isc"),
        ("Zlib", "permissive", "zlib"),
        ("BSL-1.0", "permissive", "boost software license|bsl 1(?! 1)"),
        ("0BSD", "permissive", "0bsd"),
        ("BSD-4-Clause", "permissive", "bsd 4 clause|(?:4 clause|original) bsd"),
        ("BSD-3-Clause", "permissive", "bsd 3 clause|(?:3 clause|new|modified) bsd"),
        ("BSD-2-Clause", "permissive", "bsd 2 clause|(?:2 clause|simplified) bsd"),
        ("BSD", "permissive", "bsd"),
        ("MPL-2.0", "weak_copyleft", "(?:mozilla public license|mpl) 2"),
        ("MPL-1.1", "weak_copyleft", "(?:mozilla public license|mpl) 1 1"),
        ("EPL-2.0", "weak_copyleft", "(?:eclipse public license|epl) 2"),
        ("EPL-1.0", "weak_copyleft", "(?:eclipse public license|epl) 1"),
        ("CC0-1.0", "public_domain", "cc0|creative commons (?:cc0|zero)"),
        ("Unlicense", "public_domain", "unlicense"),
    ]
    for family, category, aliases, versions in _GNU_LICENSES:
        name_pattern = f"(?:gnu )?(?:{aliases})"
        for version in versions:
            versioned = f"{name_pattern} (?:as published by the free software foundation )?(?:either )?{_normalize_version(version)}"
            or_later = (
                f"{versioned} (?:of the license )?or (?:at your option )?(?:any )?later"
            )
            patterns += [
                (f"{family}-{version}-or-later", category, or_later),
                (f"{family}-{version}-only", category, versioned),
            ]
        patterns.append((family, category, name_pattern))
    for elements, category in _CC_CATEGORIES.items():
        element_patterns = (
            f"(?:{element.lower()}|{_CC_ELEMENTS[element]})"
            for element in elements.split("-")
        )
        name_pattern = f"(?:cc|creative commons) {' '.join(element_patterns)}"
        patterns += [
            (f"CC-{elements}-{v}", category, f"{name_pattern} {_normalize_version(v)}")
            for v in _CC_VERSIONS
        ]
        patterns.append((f"CC-{elements}", category, name_pattern))
    return patterns


def _gnu_title_patterns() -> list[tuple[str, str, str]]:
    """Identifier, category and pattern of the dated headings with which the whole GNU texts begin."""
    date_pattern = r"(?:\d+ )?[a-z]+ \d{4}"
    return [
        (
            f"{family}-{version}-only",
            category,
            f"gnu (?:{aliases}) {_normalize_version(version)} {date_pattern}",
        )
        for family, category, aliases, versions in _GNU_LICENSES
        for version in versions
    ]


def build_default_rulebook() -> Rulebook:
    """Build rules for common open-source and Creative Commons licences, plus a standalone "all rights reserved"."""
    named_licenses = _named_license_patterns()
    gnu_titles = _gnu_title_patterns()
    grant_patterns = {
        f"grant_{name}": f"{_GRANT_PATTERN}(?:{pattern})"
        for name, _, pattern in named_licenses
    }
    title_patterns = {f"title_{name}": pattern for name, _, pattern in gnu_titles}
    rules = [
        *_TEXT_RULES,
        *(
            Rule(name, category, f"title_{name} copyright? gnu_verbatim")
            for name, category, _ in gnu_titles
        ),
        *(
            Rule(name, category, f"grant_{name}")
            for name, category, _ in named_licenses
        ),
    ]
    # Directly before a grant, "all rights reserved" is part of the copyright notice and isn't reported separately.
    rules = [
        rule._replace(sentences=f"rights_reserved? {rule.sentences}") for rule in rules
    ]
    reserved_rule = Rule(
        "LicenseRef-All-Rights-Reserved", "reserved", "rights_reserved"
    )
    return Rulebook(
        _LICENSE_KEYWORDS,
        _SENTENCE_PATTERNS | title_patterns | grant_patterns,
        (*rules, reserved_rule),
    )
