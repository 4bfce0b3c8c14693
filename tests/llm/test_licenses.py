"""License detection tests. The notices are synthetic, based on the standard wording of each license."""

from collections import Counter

import pytest

from stayledger.llm.license_rules import Rule, Rulebook
from stayledger.llm.licenses import scan_licenses
from stayledger.llm.queries import document_licenses
from tests.llm.support import row_counts, documents, edge_case_rows, prose, read_rows

ALL_RIGHTS_RESERVED_ID = "LicenseRef-All-Rights-Reserved"
COPYRIGHT_NOTICE = "Copyright (c) 2020 A. N. Example.\nAll rights reserved.\n"
BSD = [
    """/* Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:""",
    " * 1. Redistributions of source code must retain the above copyright notice.",
    " * 2. Redistributions in binary form must reproduce the above\n *    copyright notice.",
    """ * 3. Neither the name of the holder nor the names of its contributors may be used to endorse or
 *    promote products derived from this software without specific prior written permission.""",
    ' * THIS SOFTWARE IS PROVIDED BY THE HOLDER "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED.',
]
MIT = [
    "# Permission is hereby granted, free of charge, to any person obtaining\n# a copy of this software, to use it.",
    "# The above copyright notice and this permission notice shall be included in all copies of the Software.",
    "# THE SOFTWARE IS PROVIDED “AS IS”, WITHOUT WARRANTY OF ANY KIND.",
]
GPL = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
Public License as published by the Free Software Foundation, either version 2 of the License, or (at your option) any
later version."""
ADVERTISING_CLAUSE = " * 3. All advertising materials mentioning features or use of this software must display our name."
ISC = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    'granted{}. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES.'
)
ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"
ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be
held liable for any damages. Permission is granted to anyone to use this software for any purpose, including
commercial applications."""
BOOST = """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software.
The copyright notices in the Software and this entire statement must be included."""
APACHE_TEXT = "Apache License\n Version 2.0, January 2004\n\nTERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"
GNU_TEXT = """GNU {}\n\n Copyright (C) 2007 A Foundation, Inc.
 Everyone is permitted to copy and distribute verbatim copies\n of this license document."""

CASES = {
    "four clauses": (
        "\n".join([*BSD[:3], ADVERTISING_CLAUSE, *BSD[3:]]),
        ["BSD-4-Clause"],
        "permissive",
    ),
    "three clauses": (
        COPYRIGHT_NOTICE + "\n".join(BSD),
        ["BSD-3-Clause"],
        "permissive",
    ),
    "stops within the holder's name": (
        COPYRIGHT_NOTICE + "\n".join(BSD).replace("the holder", "A. N. Example Inc."),
        ["BSD-3-Clause"],
        "permissive",
    ),
    "two clauses": ("\n".join(BSD[:3] + BSD[4:]), ["BSD-2-Clause"], "permissive"),
    "clauses out of order": ("\n".join([BSD[0], BSD[2], BSD[1], *BSD[3:]]), [], None),
    "a foreign clause": (
        "\n".join([*BSD[:3], "3. No licence is given for weapons.", BSD[4]]),
        [],
        None,
    ),
    "full text": ("\n".join(MIT), ["MIT"], "permissive"),
    "without its condition": ("\n".join(MIT[::2]), ["MIT-0"], "permissive"),
    "sentences far apart": (f"{MIT[0]} {prose(30, seed=1)}. {MIT[1]}", [], None),
    "with a proviso": (ISC.format(ISC_CONDITION), ["ISC"], "permissive"),
    "without the proviso": (ISC.format(""), ["0BSD"], "permissive"),
    "disclaimer first": (COPYRIGHT_NOTICE + ZLIB, ["Zlib"], "permissive"),
    "to organisations too": (BOOST, ["BSL-1.0"], "permissive"),
    "heading and terms": (APACHE_TEXT, ["Apache-2.0"], "permissive"),
    "dated heading": (
        GNU_TEXT.format("GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007"),
        ["GPL-3.0-only"],
        "copyleft",
    ),
    "minor version in a heading": (
        GNU_TEXT.format("LESSER GENERAL PUBLIC LICENSE\nVersion 2.1, February 1999"),
        ["LGPL-2.1-only"],
        "weak_copyleft",
    ),
    "a heading that is only cited": (
        "See the GNU General Public License, Version 2, June 1991.",
        [],
        None,
    ),
    "or later": (GPL, ["GPL-2.0-or-later"], "copyleft"),
    "one version": (
        "It is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0-only"],
        "copyleft",
    ),
    "abbreviated": ("Released under LGPLv2.1+", ["LGPL-2.1-or-later"], "weak_copyleft"),
    "no version": ("DISTRIBUTED UNDER THE GPL", ["GPL"], "copyleft"),
    "british": (
        "Licenced under the Apache Licence, Version 2.0.",
        ["Apache-2.0"],
        "permissive",
    ),
    "a stop within": (
        "Subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "weak_copyleft",
    ),
    "tag": (
        "// SPDX-License-Identifier: BSD-3-Clause\nint x;",
        ["BSD-3-Clause"],
        "permissive",
    ),
    "expression": (
        "# SPDX-License-Identifier: (MIT OR Apache-2.0) AND GPL-2.0-or-later\nfor Linux or BSD",
        ["MIT", "Apache-2.0", "GPL-2.0-or-later"],
        "copyleft",
    ),
    "long name": (
        "Available under a Creative Commons Attribution-ShareAlike 3.0 deed",
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    "two licences": (
        "no full stop\nLicensed under CC BY-NC 4.0\nReleased under the MIT License.",
        ["CC-BY-NC-4.0", "MIT"],
        "restricted",
    ),
    "an expression with brackets and an exception": (
        "/* SPDX-License-Identifier: ((GPL-2.0+ WITH Linux-syscall-note) OR BSD-3-Clause) AND ( MIT ) */",
        ["GPL-2.0-or-later", "BSD-3-Clause", "MIT"],
        "copyleft",
    ),
    "prose after a tag": (
        "/* SPDX-License-Identifier: MIT */ see how this and GPL differ",
        ["MIT"],
        "permissive",
    ),
    "many tags on one line": (
        f"/* SPDX-License-Identifier: ISC */ {'f(x);' * 100}" * 3000,
        ["ISC"],
        "permissive",
    ),
    "only a reservation": (COPYRIGHT_NOTICE, [ALL_RIGHTS_RESERVED_ID], "reserved"),
    "deep in a long text": (
        f"{prose(9, seed=2)}. " * 20_000 + "All rights reserved.",
        [ALL_RIGHTS_RESERVED_ID],
        "reserved",
    ),
    "denied": ("This file is not licensed under the MIT License.", [], None),
    "only mentioned": (
        "The MIT License is short. She has a licence to fish.",
        [],
        None,
    ),
}


@pytest.fixture(scope="module")
def scanned(spark):
    docs_df = documents(
        spark, [(n, text) for n, (text, _, _) in enumerate(CASES.values())]
    )
    return dict(zip(CASES, sorted(scan_licenses(docs_df).collect())))


@pytest.mark.parametrize("case", CASES)
def test_detects_licenses_and_category(scanned, case):
    assert (scanned[case].licenses, scanned[case].category) == CASES[case][1:]


def test_reports_matched_sentences_and_unknown_count(scanned):
    assert scanned["three clauses"].sentence_ids[:4] == [
        "copyright",
        "rights_reserved",
        "bsd_permission",
        "bsd_source",
    ]
    assert [
        scanned[case].n_unknown
        for case in ("three clauses", "a foreign clause", "only mentioned")
    ] == [0, 1, 2]


def test_edge_case_rows_have_no_license(spark):
    licenses_df = scan_licenses(documents(spark, edge_case_rows(), clashing=True))
    license_counts_df = licenses_df.selectExpr("doc_id", "size(licenses)", "category")
    assert row_counts(license_counts_df) == Counter(
        (doc_id, 0, None) for doc_id, _ in edge_case_rows()
    )


def test_supports_custom_rules(spark):
    rules = Rulebook(
        ("staff",),
        {"a": "staff only", "b": "ask the staff"},
        (Rule("House", "restricted", "a b"),),
    )
    docs_df = documents(
        spark, [(1, "Staff only! Ask the staff."), (2, "Ask the staff. Staff only!")]
    )
    assert row_counts(scan_licenses(docs_df, rules), "doc_id", "category") == Counter(
        [(1, "restricted"), (2, None)]
    )


def test_job_detects_exactly_the_licenses_in_sample_data(spark, data_dir):
    license_by_phrase = {
        "Apache License": "Apache-2.0",
        "MIT License": "MIT",
        "General Public License": "GPL-3.0-only",
        "CC BY-NC": "CC-BY-NC-4.0",
        "All rights reserved": ALL_RIGHTS_RESERVED_ID,
    }
    rows = read_rows(data_dir / "sf0.01", "doc_id", "text")
    expected = {
        (doc_id, name)
        for doc_id, text in rows
        for phrase, name in license_by_phrase.items()
        if phrase in text
    }
    licenses_df = document_licenses(spark, str(data_dir / "sf0.01")).selectExpr(
        "doc_id", "explode(licenses)"
    )
    assert expected and row_counts(licenses_df) == Counter(expected)
