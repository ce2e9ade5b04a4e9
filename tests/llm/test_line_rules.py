"""Tests for line cleaning rules and text metrics."""

import random

import pytest

from clerkwork.llm.line_rules import TEXT_METRICS, clean_lines
from tests.llm.support import (
    make_docs_df,
    get_query_plan,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows

BODY = prose(random.Random(1), 80)
EXPECTED_RESULTS = {
    "A whole sentence.": None,
    '  She said "stop!"\r': None,
    "Really?!": None,
    "": None,
    "The items are:": None,
    "A paragraph may break off. " * 8 + "Like this": None,
    "It quotes the words all rights reserved, at length. " * 4: None,
    "Home | News | Contact.": "navigation",
    "» Back to top": "navigation",
    "© 2020 Example. All Rights Reserved.": "boilerplate",
    "This site uses cookies!": "boilerplate",
    "a heading": "punctuation",
    "word " * 50: "punctuation",
    "BUY!! NOW!! CHEAP### pills$$$ here.": "punctuation",
}


def test_lines_match_expected_rules(spark):
    result_df = clean_lines(
        make_docs_df(spark, enumerate(EXPECTED_RESULTS))
    ).selectExpr("text", "get(removed_lines, 0).rule")
    assert_rows(result_df, EXPECTED_RESULTS.items())


def test_rejects_document_when_too_much_text_is_removed(spark):
    menu = " | ".join(f"entry {n}" for n in range(200))
    docs = make_docs_df(spark, [(1, f"Log in\n{BODY}"), (2, f"{BODY}\n{menu}")])
    accepted_row, rejected_row = clean_lines(docs).sort("doc_id").collect()
    assert (accepted_row.kept, accepted_row.clean_text, accepted_row.removed_lines) == (
        True,
        BODY,
        [(1, "navigation")],
    )
    assert (rejected_row.kept, rejected_row.base_failed, rejected_row.clean_text) == (
        False,
        False,
        BODY,
    )


@pytest.mark.parametrize("filler, kept", [(0, True), (1, False)])
def test_removal_limit_is_inclusive(spark, filler, kept):
    docs = make_docs_df(spark, [(1, f"{BODY}\n" + "x" * (len(BODY) - 1 + filler))])
    assert (
        clean_lines(docs, {"crosses": lambda line: line.startswith("xx")}).first().kept
        is kept
    )


def test_computes_text_metrics(spark):
    ngram = "a b c d e f g h"
    expected = {
        None: (0, 0, 0, 0, 0, True),
        "": (0, 0, 0, 0, 0, True),
        "é🙂\xa0x\v<b>\f#|": (3, 9, 4, 0, 0, True),
        "a\n \n \na\na \na": (4, 4, 0, 2, 0, True),
        f"{ngram} x {ngram} y": (18, 18, 0, 0, 16, True),
        f"{ngram} {ngram} "
        + " ".join(map(str, range(100, 138))): (54, 130, 0, 0, 16, False),
        "la la.\n" * 200_000: (400_000, 1_000_000, 0, 199_999, 400_000, True),
    }
    result_df = clean_lines(make_docs_df(spark, enumerate(expected))).select(
        "doc_id", *TEXT_METRICS, "base_failed"
    )
    assert_rows(
        result_df,
        [(doc_id, *metrics) for doc_id, metrics in enumerate(expected.values())],
    )


def test_handles_edge_case_rows_and_conflicting_columns_without_shuffle(spark, capsys):
    docs = with_conflicting_columns(
        make_docs_df(spark, [(None, BODY), (None, BODY), (1, None)]),
        "KEPT",
        "lines",
        "measures",
    )
    result_df = clean_lines(docs)
    assert_rows(
        result_df.select("doc_id", "lines", "kept"),
        [(None, "mine", True)] * 2 + [(1, "mine", False)],
    )
    assert "Exchange" not in get_query_plan(result_df, capsys)
