"""Texts and times at their extremes. All inputs are made up for the tests."""

import datetime as dt

import pytest

from postwatch.functions import text as T
from postwatch.functions.time import window_grid

LONG = 30_000


@pytest.mark.parametrize("token, matches", [
    ('"' + "a" * LONG, False), ('"' + "a" * LONG + '"@b.c', True), ("a." * LONG + "a@b", True),
    ("a@" + "b." * LONG + "b", True), ("a@[" + "1" * LONG + "]", True), ("a@[" + "1" * LONG, False), ("a" * LONG, False),
    ('"' + "\\\\a" * LONG + '"@b', True),
])
def test_long_addresses_match_without_deep_recursion(spark, token, matches):
    df = spark.createDataFrame([(token,)], "t string")
    assert df.selectExpr("t").filter(df.t.rlike(T.EMAIL_PATTERN)).count() == int(matches)


def test_window_grid_spans_decades(spark):
    rows = [(dt.datetime(1970, 1, 1, 0, 0, 5, tzinfo=dt.timezone.utc),), (dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc),)]
    grid = window_grid(spark.createDataFrame(rows, "ts timestamp"), 30)
    assert grid.count() == 1_717_200_000 // 30 + 1
