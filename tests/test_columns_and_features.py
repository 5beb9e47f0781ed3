"""Column helpers on hand-worked values, and features that must not see a row's own label."""

from __future__ import annotations

import pytest

from tidemark.functions.columns import sentinel_to_number
from tidemark.functions.text import normalize_punctuation


def test_sentinel_to_number(spark):
    rows = spark.createDataFrame([("4",), (" 5 ",), ("Others",), ("others",), ("n/a",), (None,)], "t string")
    assert [r[0] for r in rows.select(sentinel_to_number("t")).collect()] == [4, 5, 999, None, None, None]


@pytest.mark.parametrize("text,want", [
    ("Hi...there (you)!", "Hi . there ( you ) ! "), ("a\nb", "a\nb"), ("a  \n b", "a b"), ("[x];y:z-", "[x];y:z-"), ("", ""), (None, None),
])
def test_normalize_punctuation(spark, text, want):
    assert spark.createDataFrame([(text,)], "t string").select(normalize_punctuation("t")).first()[0] == want
