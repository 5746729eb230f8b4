"""Tests for license expression parsing and license scanning. All notices are synthetic."""

import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from gradehouse.llm.license_catalogue import (
    LICENSES,
    LICENSE_ALIASES,
    LICENSE_EXCERPTS,
    Obligation,
    get_license,
)
from gradehouse.llm.license_expressions import MalformedExpression, parse
from gradehouse.llm.license_scan import (
    RESTRICTIVE_OBLIGATIONS,
    drop_restricted,
    scan_licenses,
)
from tests.llm.corpora import assert_extra_columns_preserved, documents, random_text
from tests.support.builders import plan_of

IDENTIFIERS = ["MIT", "CC0-1.0", "MPL-2.0", "GPL-3.0-only", "CC-BY-NC-4.0", "Made-Up"]
EXPRESSIONS = st.recursive(
    st.sampled_from(IDENTIFIERS),
    lambda inner: st.builds(
        "{} {} {}".format, inner, st.sampled_from(["and", "or"]), inner
    )
    | st.builds("({})".format, inner),
)

# Each case is (input text, expected license expression, expected allowed flag).
CASES = [
    (None, None, True),
    ("", None, True),
    ("They submit licenses. Licence: pending. A driving license = freedom", None, True),
    ("Released under the MIT License.", "MIT", True),
    (
        "Licensed under the Apache\n * License, Version 2.0 (the License)",
        "Apache-2.0",
        True,
    ),
    (
        "It is licensed under the GNU General Public License, version 3.",
        "GPL-3.0-only",
        False,
    ),
    ("See the GNU Lesser General Public Licence v2.1", "LGPL-2.1-only", True),
    (
        "You can modify it under the terms of the GNU General Public License as published by the"
        " Free Software Foundation; either version 2 of the License, or any later version.",
        "GPL-2.0-or-later",
        False,
    ),
    ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0", False),
    ("Creative Commons Attribution 3.0", "CC-BY-3.0", True),
    ("© Exemple. Tous droits réservés.", "LicenseRef-All-Rights-Reserved", False),
    (
        "All rights reserved Redistribution and use in source and binary forms",
        "BSD-3-Clause",
        True,
    ),
    ("Available under the GNU GPL v2 or the MIT license", "GPL-2.0-only OR MIT", True),
    (
        "Has parts under the GNU GPL v2 and the MIT license",
        "GPL-2.0-only AND MIT",
        False,
    ),
    ("/* SPDX-License-Identifier: gpl-2.0+ or mit */ int x;", "GPL-2.0+ OR MIT", True),
    (
        "<!-- SPDX-License-Identifier: GPL-2.0-only WITH Classpath-exception-2.0 -->",
        "GPL-2.0-only WITH Classpath-exception-2.0",
        True,
    ),
    (
        "SPDX-License-Identifier: GPL-2.0-only WITH Made-Up",
        "GPL-2.0-only WITH Made-Up",
        False,
    ),
    ('{"name": "é", "license": "(MIT OR SSPL-1.0)"}', "(MIT OR SSPL-1.0)", True),
    ('license = "MIT/Apache-2.0"\nLicense: ISC', "ISC AND (MIT OR Apache-2.0)", True),
    ("SPDX-License-Identifier: LicenseRef-Made-Up", "LicenseRef-Made-Up", False),
    ("SPDX-License-Identifier: (MIT OR\nISC)", "LicenseRef-Unreadable", False),
    ("SPDX-License-Identifier:", "LicenseRef-Unreadable", False),
    ("ends in mit", None, True),
    ("license begins the next text", None, True),
]


@given(
    EXPRESSIONS,
    st.sampled_from(
        [RESTRICTIVE_OBLIGATIONS, Obligation.ATTRIBUTION, Obligation.COPYLEFT]
    ),
)
def test_expression_evaluation_matches_python_boolean_logic(text, forbidden):
    def to_bool_literal(match):
        return str(not get_license(match[0]).duties & forbidden)

    expression = parse(text)

    expected = eval(re.sub("|".join(IDENTIFIERS), to_bool_literal, text))
    assert (not expression.duties(forbidden) & forbidden) == expected
    assert parse(expression.text) == expression


def test_with_has_highest_precedence_and_weakens_copyleft_only_for_its_operand():
    gpl_with_exception = "GPL-3.0-only WITH GCC-exception-3.1"

    assert (
        parse(f"MIT AND {gpl_with_exception}").duties()
        == Obligation.ATTRIBUTION | Obligation.WEAK_COPYLEFT
    )
    assert (
        Obligation.COPYLEFT in parse(f"GPL-2.0-only AND {gpl_with_exception}").duties()
    )
    assert parse("(" * 50_000 + "0BSD" + ")" * 50_000).duties() == Obligation(0)


@pytest.mark.parametrize(
    "text",
    ["", "OR MIT", "MIT AND", "(MIT", "()", "(MIT ISC)", "(MIT) WITH x", "MIT WITH (x)"]
    + ["MIT WITH x WITH y", "MIT AND OR ISC"],
)
def test_rejects_malformed_expressions(text):
    with pytest.raises(MalformedExpression):
        parse(text)


def test_aliases_and_excerpts_map_to_known_licenses():
    assert {
        identifier.lower()
        for identifier in (LICENSE_ALIASES | LICENSE_EXCERPTS).values()
    } <= set(LICENSES)


def test_detects_license_expressions_from_tags_and_notices(spark):
    docs_df = documents(spark, [(doc_id, case[0]) for doc_id, case in enumerate(CASES)])

    report_df = scan_licenses(docs_df.coalesce(1))

    rows = sorted(report_df.collect())
    assert [
        (CASES[row.doc_id][0], row.expression, row.allowed) for row in rows
    ] == CASES
    assert all(0 < row.score <= 1 if row.expression else row.score == 0 for row in rows)
    assert rows[6].labels == ["lgpl"] and rows[6].duties == [
        "attribution",
        "weak_copyleft",
    ]
    assert rows[6].score < rows[3].score < rows[14].score
    assert "Exchange" not in plan_of(report_df)


def test_automaton_matches_brute_force_search(spark):
    rng = random.Random(5)
    phrases = sorted(LICENSE_ALIASES | LICENSE_EXCERPTS)
    fragments = [
        *rng.sample(phrases, 60),
        *"MIT License general public é 2 0 xmit".split() * 8,
    ]
    texts = [
        "".join(
            word + rng.choice([" ", " ", "\n", "_", ", ", "", " "])
            for word in " ".join(rng.choices(fragments, k=rng.randrange(12))).split()
        )
        for _ in range(300)
    ]

    def brute_force_search(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        spans = (
            (start, stop)
            for start in range(len(words))
            for stop in range(start + 1, len(words) + 1)
        )
        ngrams = ((start, stop, " ".join(words[start:stop])) for start, stop in spans)
        return len(words), {
            ngram
            for ngram in ngrams
            if ngram[2] in LICENSE_ALIASES or ngram[2] in LICENSE_EXCERPTS
        }

    rows = scan_licenses(documents(spark, list(enumerate(texts)))).collect()

    assert sum(len(row.findings) for row in rows) > 300
    for row in rows:
        actual = {
            (finding.start, finding.stop, finding.phrase) for finding in row.findings
        }
        assert (row.n_words, actual) == brute_force_search(texts[row.doc_id])


def test_scans_long_text_without_truncation(spark):
    text = f"{'License: MIT ' * 20_000}{random_text(100_000, 1)} Released under the GNU AGPL"

    (row,) = scan_licenses(documents(spark, [(1, text)])).collect()

    assert row.expression == "AGPL-1.0-or-later AND MIT"
    assert row.findings[-1].stop == row.n_words == 140_005


def test_drops_only_high_confidence_restricted_license_matches(spark):
    rows = [
        (1, "Licensed under CC BY-ND"),
        (2, "An essay on the GNU GPL"),
        (None, None),
    ]
    docs_df = documents(spark, rows * 2)

    allowed_df = drop_restricted(docs_df)

    assert sorted((row.doc_id for row in allowed_df.collect()), key=str) == [
        2,
        2,
        None,
        None,
    ]
    assert_extra_columns_preserved(allowed_df, docs_df)
    assert drop_restricted(docs_df, Obligation.NON_COMMERCIAL).count() == 6
    assert scan_licenses(documents(spark, [])).collect() == []
