"""Every message of both full feeds unpacks to the rows of the metric it carries."""

import json
import re

import pytest

from postwatch.plans import queries as Q
from tests.conftest import data_folder


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def _unpack(feed, tag, label, number):
    out = []
    for r in feed:
        if r.type == tag:
            for item in json.loads(r.value)["data"]["data"]:
                out.append((r.window_start, item[label], item[number]))
    return sorted(out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_coarse_feed_unpacks_to_its_metrics(spark, folder):
    path = data_folder(folder)
    feed = Q.full_coarse_feed(spark, path).collect()
    assert all(r.key is None for r in feed)
    assert _unpack(feed, "REDDIT_MENTIONS_BATCH", "subreddit", "count") == _rows(
        Q.community_mentions(spark, path), "window_start", "community", "count")
    assert _unpack(feed, "REDDIT_POSTS_PROPORTION", "subreddit", "count") == _rows(
        Q.posts_distribution(spark, path), "window_start", "label", "count")
    assert _unpack(feed, "WORD_COUNT_BATCH", "word", "count") == _rows(
        Q.word_counts(spark, path), "window_start", "word", "count")
    assert _unpack(feed, "NSFW_COUNT_BATCH", "key", "value") == _rows(
        Q.nsfw_counts(spark, path), "window_start", "label", "count")
    rate = sorted((r.window_start, json.loads(r.value)["data"]["count"]) for r in feed if r.type == "COUNT_STREAM")
    assert rate == _rows(Q.post_rate(spark, path), "window_start", "count")
    ppm = sorted((r.window_start, json.loads(r.value)["data"]["count"], json.loads(r.value)["data"]["time"])
                 for r in feed if r.type == "POSTS_PER_MINUTE")
    assert ppm == _rows(Q.posts_per_minute(spark, path), "window_start", "count", "time")
    for r in feed:
        v = json.loads(r.value)
        if r.type == "REDDIT_MENTIONS_BATCH":
            items = v["data"]["data"]
            assert items[0]["subreddit"] == "__OTHERS__"
            rest = [(-i["count"], i["subreddit"]) for i in items[1:]]
            assert rest == sorted(rest)
        if r.type == "WORD_COUNT_BATCH":
            items = [(-i["count"], i["word"]) for i in v["data"]["data"]]
            assert items == sorted(items)
        if r.type == "REDDIT_POSTS_PROPORTION":
            assert v["data"]["duration"] == 30
            ns = [int(re.search(r"with (\d+)", i["subreddit"]).group(1)) for i in v["data"]["data"]]
            assert ns == sorted(ns) and len(ns) == len(set(ns))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fine_feed_unpacks_to_its_metrics(spark, folder):
    path = data_folder(folder)
    feed = Q.full_fine_feed(spark, path).collect()
    assert _unpack(feed, "REDDIT_MENTIONS_BATCH", "subreddit", "count") == _rows(
        Q.community_mentions_fine(spark, path), "window_start", "community", "count")
    assert _unpack(feed, "REDDIT_POSTS_PROPORTION", "subreddit", "count") == _rows(
        Q.posts_distribution_fine(spark, path), "window_start", "label", "count")
    assert _unpack(feed, "WORD_COUNT_BATCH", "word", "count") == _rows(
        Q.word_counts_fine(spark, path), "window_start", "word", "count")
    assert _unpack(feed, "NSFW_COUNT_BATCH", "key", "value") == _rows(
        Q.nsfw_counts_fine(spark, path), "window_start", "label", "count")
    rate = sorted((r.window_start, json.loads(r.value)["data"]) for r in feed if r.type == "COUNT_STREAM")
    expected = _rows(Q.post_rate_fine(spark, path), "window_start", "count")
    assert rate == [(w, {"count": str(c), "duration": "3"}) for w, c in expected]
    assert {r.key for r in feed if r.type == "COUNT_STREAM"} == {"stream"}
    assert {r.key for r in feed if r.type != "COUNT_STREAM"} == {"__data__"}
