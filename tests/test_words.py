"""Word metrics and token searches against plain-Python versions of the rules."""

import pytest
from pyspark.sql import functions as F

from postwatch.operators import words as W
from postwatch.plans import queries as Q
from postwatch.profiles import COARSE, FINE
from tests import brute
from tests.conftest import data_folder
from tests.helpers import assert_same_rows, rows_of, spark_rows

import pandas as pd


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_word_counts_coarse(spark, folder):
    path = data_folder(folder)
    expected = brute.word_counts(path, 30, True, False, 5, 30)
    assert_same_rows(spark_rows(Q.word_counts(spark, path)), rows_of(pd.DataFrame(expected)))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_word_counts_fine(spark, folder):
    path = data_folder(folder)
    expected = brute.word_counts(path, 3, False, True, 4, 30)
    assert_same_rows(spark_rows(Q.word_counts_fine(spark, path)), rows_of(pd.DataFrame(expected)))


def test_post_tokens(spark):
    path = data_folder("odd")
    posts = brute.read_posts(path)
    expected = []
    for pid, ts, text in zip(posts.id, posts.ts, posts.self_text):
        for pos, w in brute.kept_tokens(text, True, 4, 30):
            expected.append((pid, ts, pos, w))
    got = spark_rows(Q.post_tokens(spark, path))
    assert_same_rows(got, rows_of(pd.DataFrame(expected)))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_email_tokens(spark, folder):
    path = data_folder(folder)
    expected = brute.pattern_tokens(path, brute.EMAIL)
    assert_same_rows(spark_rows(Q.email_tokens(spark, path)), rows_of(pd.DataFrame(expected)))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_url_tokens(spark, folder):
    path = data_folder(folder)
    expected = brute.pattern_tokens(path, brute.URL)
    assert_same_rows(spark_rows(Q.url_tokens(spark, path)), rows_of(pd.DataFrame(expected)))


def _posts(spark, texts):
    """Posts with made-up texts (addresses and URLs included) for the test."""
    rows = [(f"p{i}", "2024-01-01 00:00:00", "c", False, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "id string, ts string, community string, nsfw boolean, self_text string") \
        .withColumn("ts", F.col("ts").cast("timestamp"))


def test_token_lengths_by_profile(spark):
    df = _posts(spark, ["abc abcd abcde " + "x" * 30 + " " + "y" * 31, "ab\U0001F600c"])
    coarse = {r.word for r in W.tokenize_posts(df, COARSE).collect()}
    fine = {r.word for r in W.tokenize_posts(df, FINE).collect()}
    assert coarse == {"abcde", "x" * 30, "ab\U0001F600c"}
    assert fine == {"abcd", "abcde", "x" * 30, "ab\U0001F600c"}


def test_tokens_split_addresses_and_keep_newlines(spark):
    df = _posts(spark, ["name@example.com", "(tools line\nbreak", "  Hello\n hello\t"])
    words = [r.word for r in W.tokenize_posts(df, COARSE.with_(min_word_len=1)).orderBy("id", "position").collect()]
    assert words == ["name", "example", "com", "(tools", "line\nbreak", "hello\n", "hello"]


def test_case_mapping_is_full_unicode(spark):
    df = _posts(spark, ["İstanbul ΟΔΟΣ"])
    words = [r.word for r in W.tokenize_posts(df, FINE).orderBy("position").collect()]
    assert words == ["i̇stanbul", "οδος"]


def test_null_text_gives_no_tokens(spark):
    df = _posts(spark, [None, ""])
    assert W.tokenize_posts(df, FINE).count() == 0


# Made-up addresses for the test.
@pytest.mark.parametrize(
    "token,is_email",
    [
        ("a.b@example.com", True),
        ("a@localhost", True),
        ('"quoted name"@example.com', False),  # contains a space, never one token
        ('"q"@example.com', True),
        ("a@[10.0.0.1]", True),
        ("a..b@example.com", False),
        ("a@", False),
        ("a@example.com.", False),
        ("a@example.com)", False),
        ("ünï@exämple.com", True),
    ],
)
def test_email_pattern(spark, token, is_email):
    df = _posts(spark, [token])
    assert (W.email_tokens(df).count() == 1) is is_email


@pytest.mark.parametrize(
    "token,is_url",
    [
        ("https://example.com/a?b=1", True),
        ("file:///tmp/x", True),
        ("ftp://host/path;x", True),
        ("HTTP://example.com", False),
        ("www.example.com", False),
        ("http://example.com.", False),
        ("http://example.com?", False),
        ("http://exämple.com", False),
    ],
)
def test_url_pattern(spark, token, is_url):
    df = _posts(spark, [token])
    assert (W.url_tokens(df).count() == 1) is is_url


def test_frequent_words_bounds(spark):
    path = data_folder("sf0.01")
    got = Q.approx_top_words_hourly(spark, path).toPandas()
    posts = brute.read_posts(path)
    from collections import Counter

    per_hour: dict = {}
    for ts, text in zip(posts.ts, posts.self_text):
        h = brute.window_start(ts, 3600)
        per_hour.setdefault(h, Counter()).update(w for _, w in brute.kept_tokens(text, True, 4, 30))
    reported = {(brute.window_start(r.window_start.tz_localize("UTC") if r.window_start.tzinfo is None else r.window_start, 3600), r.word): r["count"] for _, r in got.iterrows()}
    for h, c in per_hour.items():
        n = sum(c.values())
        for w, f in c.items():
            if f >= 0.001 * n:
                assert (h, w) in reported
            if f < 0.0005 * n:
                assert (h, w) not in reported
    for (h, w), cnt in reported.items():
        n = sum(per_hour[h].values())
        assert abs(cnt - per_hour[h][w]) <= 0.0001 * n
