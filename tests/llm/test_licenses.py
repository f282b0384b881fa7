import pytest
from pyspark.sql import functions as F

from tabmill.llm import licenses
from tabmill.llm.license_rules import CATEGORIES, RULES, SENTENCE_PATTERNS
from tabmill.llm.licenses import scan_licenses
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import get_physical_plan

# The copyright holders in these notices are fictional.
MIT = """# Copyright (c) 2020 Example Co.
#
# Permission is hereby granted, free of charge, to any person obtaining a
# copy of this software, to deal in it, subject to the following conditions:
#
# The above copyright notice and this permission notice shall be included
# in all copies or substantial portions of the Software."""
BSD = """/* Copyright 1999 Example, Inc. All rights reserved.
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
SOURCE_CLAUSE = (
    " * 1. Redistributions of source code must retain the above copyright notice.\n"
)
BINARY_CLAUSE = " * 2. Redistributions in binary form must reproduce the above\n *    copyright notice.\n"
ENDORSEMENT_CLAUSE = """ * 3. Neither the name of Example, Inc. nor the names of its contributors may be used to endorse or
 *    promote products derived from this software without specific prior written permission."""
GNU = """// You can redistribute it and/or modify it under the terms of the GNU Lesser General Public
// License as published by the Free Software Foundation; either version 2.1 of the License,
// or (at your option) any later version."""

CASES = [
    (MIT, ["MIT"], "permissive"),
    (BSD + SOURCE_CLAUSE + BINARY_CLAUSE, ["BSD-2-Clause"], "permissive"),
    (
        BSD + SOURCE_CLAUSE + BINARY_CLAUSE + ENDORSEMENT_CLAUSE,
        ["BSD-3-Clause"],
        "permissive",
    ),
    (BSD + BINARY_CLAUSE + SOURCE_CLAUSE, ["All-Rights-Reserved"], "proprietary"),
    (GNU, ["LGPL-2.1-or-later"], "copyleft"),
    (
        "Text***\nThis work is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0-only"],
        "copyleft",
    ),
    ("Released under GPLv2+", ["GPL-2.0-or-later"], "copyleft"),
    ("Distributed under the GPL. Version 2 of the game is out.", ["GPL"], "copyleft"),
    ("Some words. RELEASED UNDER THE MIT LICENCE.\nMore words.", ["MIT"], "permissive"),
    ("Licensed under the Apache License, Version 2.0.", ["Apache-2.0"], "permissive"),
    ("SPDX-License-Identifier: MIT OR Apache-2.0", ["Apache-2.0", "MIT"], "permissive"),
    ("SPDX-License-Identifier: AGPL-3.0-or-later", ["AGPL-3.0-or-later"], "copyleft"),
    (
        "This form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "non_commercial"),
    (
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
        ["CC-BY-SA"],
        "copyleft",
    ),
    (
        "Released under the MIT License. Prose. Shared under CC BY-ND 3.0.",
        ["CC-BY-ND-3.0", "MIT"],
        "no_derivatives",
    ),
    ("This file is in the public domain.", ["Public-Domain"], "public_domain"),
    (
        "Long prose. " * 20_000 + "All rights reserved.",
        ["All-Rights-Reserved"],
        "proprietary",
    ),
    ("This is not licensed under the MIT License.", [], "unknown"),
    ("The GNU General Public License is popular.", [], "unknown"),
    ("The fish was released under the bridge near MIT. A reliable domain.", [], "none"),
    ("This file is subject to the MPL 2.0.", ["MPL-2.0"], "copyleft"),
    ("Use of this data is governed by the ODbL.", ["ODbL-1.0"], "copyleft"),
    ("Released\nunder MIT.", ["MIT"], "permissive"),
    ("Photo: CC BY 4.0", [], "unknown"),
    (
        "Prices are subject to change sooner or later. The town is governed by 3 councils.",
        [],
        "none",
    ),
    *((text, [], "none") for text in EDGE_CASE_TEXTS),
]

# These notices are synthetic test data.
GRANTS = [
    *(
        f"{verb}{recipient} under MIT"
        for verb in (
            "Licensed",
            "Released",
            "Distributed",
            "Published",
            "Available",
            "Provided",
            "Shared",
        )
        for recipient in ("", " to you")
    ),
    "Example licenses this file to you under MIT",
    "You may modify it under MIT",
    "Governed by MIT",
    "SUBJECT TO MIT",
    "SPDX-License-Identifier: MIT",
    "Licence: MIT",
]
CLAUSES = {
    "copyright": "© 2020 Example",
    "reserved": "All rights reserved",
    "as_is": 'The work is provided "as is"',
    "no_liability": "In no event shall Example be liable",
    "mit:notice": "The copyright notice and this permission notice shall be included in all copies",
    "isc:permission": "Permission to use, copy, modify and distribute this software for any purpose",
    "bsd:source": "Redistributions of source code must retain the copyright notice",
    "bsd:binary": "Redistributions in binary form must reproduce the copyright notice",
    "dedication": "Placed in the public domain",
} | {
    name: pattern
    for name, pattern in SENTENCE_PATTERNS.items()
    if pattern.replace(" ", "").isalpha()
}
WORD_SEPARATORS = [
    " ",
    "  ",
    "\t",
    "\xa0",
    "\n",
    "\r\n",
    "\n# ",
    "\n * ",
    "\n// ",
    " -->\n<!-- ",
]


@pytest.fixture(scope="module")
def findings(spark):
    rows = [*enumerate(text for text, _, _ in CASES), (0, MIT)]
    rows.append((None, "Prose. Licensing is hard. All rights reserved."))
    scanned_df = scan_licenses(documents(spark, rows))
    assert "Exchange" not in get_physical_plan(
        scanned_df
    ) and "Python" not in get_physical_plan(scanned_df)
    results = scanned_df.collect()
    assert len(results) == len(rows)
    return {row.doc_id: row for row in results}


@pytest.mark.parametrize("case", range(len(CASES)))
def test_detects_licenses_and_assigns_strictest_category(findings, case):
    assert (findings[case].licenses, findings[case].category) == CASES[case][1:]


def test_evidence_includes_known_and_unknown_legal_sentences(findings):
    result = findings[None]
    assert result.n_unknown == 1
    assert result.evidence == [
        (1, ["unknown"], "Licensing is hard."),
        (2, ["reserved"], "All rights reserved."),
    ]


def test_prefilter_keeps_known_phrases_regardless_of_line_wrapping(spark, monkeypatch):
    assert {
        name
        for name in SENTENCE_PATTERNS
        if not name.startswith(("grant:", "gnu:", "cc:", "or_later"))
    } == set(CLAUSES)
    phrases = [*(("grant:MIT", text) for text in GRANTS), *CLAUSES.items()]
    names, texts = zip(
        *[
            (name, text.replace(" ", sep))
            for name, text in phrases
            for sep in WORD_SEPARATORS
        ]
    )
    docs_df = documents(spark, enumerate(texts))
    prefiltered_rows = sorted(scan_licenses(docs_df).collect())
    monkeypatch.setattr(licenses, "_has_keyword", lambda text: F.lit(True))
    assert prefiltered_rows == sorted(scan_licenses(docs_df).collect())
    assert [row.evidence[0].identifiers for row in prefiltered_rows] == [
        [name] for name in names
    ]


def test_empty_input_returns_no_findings(spark):
    assert scan_licenses(documents(spark, [])).collect() == []


def test_rules_use_known_patterns_and_do_not_shadow_later_rules():
    for index, rule in enumerate(RULES):
        assert rule.category in CATEGORIES and set(rule.sentences) <= set(
            SENTENCE_PATTERNS
        )
        assert all(
            later_rule.sentences[: len(rule.sentences)] != rule.sentences
            for later_rule in RULES[index + 1 :]
        )
