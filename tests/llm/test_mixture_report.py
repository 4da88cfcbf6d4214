"""Shares of languages before and after sources are mixed."""

from __future__ import annotations

import pytest

from graphloom.llm.mixture_report import language_shares


def test_shares_follow_the_root_of_a_source(spark):
    rows = [("a b c\nd", "big", "x"), ("a b c d", "big", "y"), ("e f", "small", "x"), (None, "small", "y"), (" ", None, None),
            ("one", None, None), ("e f g h i j k l", "big", "y")]
    docs = spark.createDataFrame(rows, "text string, source string, lang string")
    got = {(r.source, r.lang): r for r in language_shares(docs).collect()}
    assert {k: r.tokens for k, r in got.items()} == {("big", "x"): 4, ("big", "y"): 12, ("small", "x"): 2, (None, None): 1}
    roots = 4 + 2**0.5 + 1
    assert got["big", "y"].share_before == pytest.approx(12 / 19) and got["big", "y"].share_after == pytest.approx(3 / roots)
    assert got["small", "x"].share_after == pytest.approx(2**0.5 / roots)
    assert language_shares(docs.limit(0)).count() == 0
