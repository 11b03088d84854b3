"""Tests for license scanning. The notices and tags are synthetic and do not apply to this repository."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from deadhead.llm.license_expressions import is_permitted, licenses_in, parse_expression
from deadhead.llm.licenses import scan_licenses
from deadhead.llm.queries import license_scan
from tests.builders import values
from tests.llm.corpus import (
    in_order,
    make_edge_case_rows,
    table,
    add_conflicting_columns,
)

LICENSE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
TEXT_FRAGMENTS = [
    "GNU General\nPublic ",
    "Apache_",
    "CC-",
    "cc ",
    "BY",
    "by ",
    "MIT ",
    "sub",
    "License",
    "license.",
    " ",
    "é",
]
TEXT_FRAGMENTS += ["\N{NO-BREAK SPACE}", "MİT ", "2", "\x7f", "😀"]
SPDX_TAG = "SPDX-License-Identifier:"


def reference_license_scan(text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
    )
    matches = [
        (start, label)
        for start in range(len(words))
        for phrase, label in LICENSE_PHRASES.items()
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_phrase_positions_match_brute_force_scan(spark, tmp_path):
    rows = [
        (n, "".join(random.Random(n).choices(TEXT_FRAGMENTS, k=n))) for n in range(200)
    ] + make_edge_case_rows()
    table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = values(license_scan(spark, tmp_path))
    assert [row[:6] for row in actual] == in_order(
        (doc_id, *reference_license_scan(text or "")) for doc_id, text, *_ in rows
    )
    assert sum(row[2] for row in actual) > 50
    for *_, base_labels, labels, score, _ in actual:
        assert set(base_labels.split(",")) <= set(labels.split(","))
        assert 0 < score <= 1 if labels else score == 0


def test_spdx_tags_and_longest_notice_matches_determine_permitted_flag(spark):
    cases = [
        (f"é 😀\n/* {SPDX_TAG} (GPL-2.0+ OR MIT) */", ["gpl-2.0+", "mit"], 1.0, True),
        (
            f"# {SPDX_TAG} MIT\n# {SPDX_TAG} GPL-3.0-only WITH GCC-exception-3.1",
            ["gpl-3.0-only", "mit"],
            1.0,
            False,
        ),
        (f"{SPDX_TAG} (MIT OR", [], 0.0, None),
        ("Licensed under CC BY 4.0.", ["cc-by"], 0.75, True),
        ("Licensed under CC BY-NC 4.0.", ["cc-by", "cc-by-nc"], 0.875, False),
        (
            "All rights reserved. BSD License",
            ["all-rights-reserved", "bsd"],
            0.875,
            True,
        ),
        ("All rights reserved.", ["all-rights-reserved"], 0.875, False),
        (f"{SPDX_TAG} MIT\nGNU General Public License", ["gpl", "mit"], 1.0, False),
        (
            f"{SPDX_TAG} MIT or GPL-2.0\nGNU General Public License",
            ["gpl", "gpl-2.0", "mit"],
            1.0,
            True,
        ),
        (f"{SPDX_TAG} MIT and see the notes", ["mit"], 1.0, True),
        (f"{SPDX_TAG} MIT AND Homegrown", ["homegrown", "mit"], 1.0, False),
        (f"{SPDX_TAG} see the notes", [], 0.0, None),
        (None, [], 0.0, None),
    ]
    docs = add_conflicting_columns(
        table(spark, [(n, case[0]) for n, case in enumerate(cases)]), "labels", "fields"
    )
    assert [
        row[1:]
        for row in values(
            scan_licenses(docs), "doc_id", "text", "labels", "score", "permitted"
        )
    ] == cases


@pytest.mark.parametrize(
    ("expression", "postfix"),
    [
        ("A OR B AND C WITH E", "a b c e with and or"),
        ("(A OR B) AND C. Or so", "a b or c and"),
        ("A and B and C\nOR D", "a b and c and"),
        ("A) trailing", "a"),
        *((invalid, "") for invalid in ("", "A OR", "(A", "()", "OR A")),
        *(
            (invalid, "")
            for invalid in ("(A OR B) WITH E", "A WITH E WITH F", "A WITH (E)")
        ),
    ],
)
def test_parser_handles_precedence_parentheses_and_syntax_errors(expression, postfix):
    assert parse_expression(expression) == postfix.split()


def test_exception_is_not_a_license_but_can_be_allowlisted_with_one():
    postfix = parse_expression("GPL-2.0 WITH Classpath-exception-2.0")
    assert licenses_in(postfix) == {"gpl-2.0"}
    assert not is_permitted(postfix, {"classpath-exception-2.0"})
    assert is_permitted(postfix, {"gpl-2.0 with classpath-exception-2.0"})


def combine(parts):
    (left, left_permitted), operator, (right, right_permitted) = parts
    return f"({left} {operator} {right})", (all if operator == "AND" else any)(
        [left_permitted, right_permitted]
    )


@settings(database=None, deadline=None, derandomize=True)
@given(
    st.recursive(
        st.sampled_from(
            [("Yes", True), ("No", False), ("Yes WITH E", True), ("No WITH Yes", False)]
        ),
        lambda children: st.tuples(
            children, st.sampled_from(["AND", "OR"]), children
        ).map(combine),
        max_leaves=12,
    )
)
def test_postfix_evaluation_matches_expression_tree(case):
    expression, expected = case
    assert is_permitted(parse_expression(expression), {"yes"}) == expected
