"""Ten hand-made posts with answers worked out by hand for both profiles."""

import datetime as dt

import pytest


from postwatch.functions.time import flatten_window
from postwatch.operators import counts as C
from postwatch.operators import dedup as D
from postwatch.operators import words as W
from postwatch.plans.feeds import metrics_pipeline
from postwatch.profiles import COARSE, FINE

T0 = dt.datetime(2024, 1, 1)

# Invented posts: ids, communities and texts are made up for the test.
GOLDEN = [
    ("p01", 0, "alpha", False, "Spark spark, data"),
    ("p02", 1, "alpha", False, "data: SPARK) tools"),
    ("p03", 2, "beta", False, "(tools tools"),
    ("p04", 2.999, "gamma", True, "spark data"),
    ("p05", 3, "alpha", False, ""),
    ("p06", 10, "delta", False, "line\nbreak line\nbreak"),
    ("p07", 29.999, "delta", False, None),
    ("p08", 30, "beta", False, "hello\n hello"),
    ("p09", 31, "beta", False, "hello"),
    ("p10", 125, "gamma", True, "hidden hidden"),
]


@pytest.fixture(scope="module")
def posts(spark):
    rows = [(i, T0 + dt.timedelta(seconds=t), T0 + dt.timedelta(seconds=t + 1), c, n, None, None, x)
            for i, t, c, n, x in GOLDEN]
    return spark.createDataFrame(
        rows, "id string, ts timestamp, arrived_at timestamp, community string, nsfw boolean, "
              "title string, author string, self_text string")


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def table(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in flatten_window(df).collect())


def test_coarse_mentions(posts):
    got = table(C.community_mentions(posts, COARSE), "window_start", "community", "count")
    assert got == sorted([
        (at(0), "__OTHERS__", 1), (at(0), "alpha", 3), (at(0), "delta", 2),
        (at(30), "__OTHERS__", 0), (at(30), "beta", 2),
        (at(60), "__OTHERS__", 0), (at(90), "__OTHERS__", 0), (at(120), "__OTHERS__", 0),
    ])


def test_fine_mentions(posts):
    got = table(C.community_mentions(posts, FINE), "window_start", "community", "count")
    assert got == sorted([
        (at(0), "__Others__", 2), (at(0), "alpha", 2), (at(3), "__Others__", 1), (at(9), "__Others__", 1),
        (at(27), "__Others__", 1), (at(30), "beta", 2), (at(123), "__Others__", 1),
    ])


def test_distributions(posts):
    coarse = table(C.posts_distribution(posts, COARSE), "window_start", "n_posts", "label", "count")
    assert coarse == sorted([
        (at(0), 1, "SR's with 1 Post", 1), (at(0), 2, "SR's with 2Posts", 1), (at(0), 3, "SR's with 3Posts", 1),
        (at(30), 2, "SR's with 2Posts", 1),
    ])
    fine = table(C.posts_distribution(posts, FINE), "window_start", "n_posts", "count")
    assert fine == sorted([(at(0), 1, 2), (at(0), 2, 1), (at(3), 1, 1), (at(9), 1, 1), (at(27), 1, 1),
                           (at(30), 2, 1), (at(123), 1, 1)])


def test_words(posts):
    coarse = table(W.word_counts(posts, COARSE), "window_start", "word", "count")
    assert coarse == sorted([(at(0), "spark", 3), (at(0), "line\nbreak", 2), (at(0), "tools", 2), (at(30), "hello", 2)])
    fine = table(W.word_counts(posts, FINE), "window_start", "word", "count")
    assert fine == sorted([(at(0), "spark", 4), (at(0), "data", 3), (at(0), "tools", 2),
                           (at(9), "line\nbreak", 2), (at(30), "hello", 3), (at(123), "hidden", 2)])


def test_nsfw_counts_and_rates(posts):
    coarse = table(C.nsfw_counts(posts, COARSE), "window_start", "label", "count")
    assert coarse == sorted([(at(0), "NOT_NSFW", 6), (at(0), "NSFW", 1), (at(30), "NOT_NSFW", 2), (at(120), "NSFW", 1)])
    rate = table(C.post_rate(posts, FINE), "window_start", "count")
    assert rate == [(at(0), 4), (at(3), 1), (at(9), 1), (at(27), 1), (at(30), 2), (at(123), 1)]
    coarse_rate = table(C.post_rate(posts, COARSE), "window_start", "count")
    assert len(coarse_rate) == 42 and sum(c for _, c in coarse_rate) == 10
    ppm = table(C.posts_per_minute(posts), "window_start", "count", "time")
    assert ppm == [(at(0), 9, "00:01"), (at(60), 0, "00:02"), (at(120), 1, "00:03")]
    share = table(C.nsfw_share(posts, 30, True), "window_start", "value", "total", "share")
    assert [(s[0], s[1], s[2]) for s in share] == [(at(0), 1, 7), (at(30), 0, 2), (at(60), 0, 0), (at(90), 0, 0), (at(120), 1, 1)]
    assert share[0][3] == pytest.approx(1 / 7) and share[2][3] is None


def test_coarse_feed_has_every_window(posts):
    import json

    feed = metrics_pipeline(posts, COARSE).collect()
    by_type = {}
    for r in feed:
        by_type.setdefault(r.type, {})[r.window_start] = json.loads(r.value)
    assert set(by_type) == {"COUNT_STREAM", "POSTS_PER_MINUTE", "REDDIT_MENTIONS_BATCH",
                            "REDDIT_POSTS_PROPORTION", "WORD_COUNT_BATCH", "NSFW_COUNT_BATCH"}
    mentions = by_type["REDDIT_MENTIONS_BATCH"]
    assert mentions[at(0)]["data"]["data"] == [
        {"subreddit": "__OTHERS__", "count": 1}, {"subreddit": "alpha", "count": 3}, {"subreddit": "delta", "count": 2}]
    assert mentions[at(60)]["data"] == {"duration": 30, "data": [{"subreddit": "__OTHERS__", "count": 0}]}
    assert by_type["WORD_COUNT_BATCH"][at(90)]["data"]["data"] == []
    assert by_type["NSFW_COUNT_BATCH"][at(120)]["data"]["data"] == [{"key": "NSFW", "value": 1}]
    assert by_type["COUNT_STREAM"][at(0)] == {"type": "COUNT_STREAM", "data": {"count": 4, "duration": 3}}
    assert all(r.key is None for r in feed)


def test_fine_feed_quotes_rate_and_keys(posts):
    import json

    feed = metrics_pipeline(posts, FINE).collect()
    rate = [r for r in feed if r.type == "COUNT_STREAM"]
    assert {r.key for r in rate} == {"stream"}
    assert json.loads(min(rate, key=lambda r: r.window_start).value)["data"] == {"count": "4", "duration": "3"}
    assert {r.key for r in feed if r.type != "COUNT_STREAM"} == {"__data__"}
    assert not any(r.type == "POSTS_PER_MINUTE" for r in feed)


def test_first_within_hour(spark):
    # Invented repeats of one post id arriving at 0, 30 min, 61 min, 90 min and 200 min.
    minutes = [0, 30, 61, 90, 200, 200]
    rows = [("x", T0, T0 + dt.timedelta(minutes=m), "c", False, f"t{i}", None, None) for i, m in enumerate(minutes)]
    df = spark.createDataFrame(rows, "id string, ts timestamp, arrived_at timestamp, community string, "
                                     "nsfw boolean, title string, author string, self_text string")
    kept = sorted(r.arrived_at for r in D.first_within(df, 1.0).collect())
    assert kept == [T0, T0 + dt.timedelta(minutes=61), T0 + dt.timedelta(minutes=200)]


def test_fine_share_windows(posts):
    got = table(C.nsfw_share(posts, 3, False), "window_start", "value", "total")
    assert got == [(at(0), 1, 4), (at(3), 0, 1), (at(9), 0, 1), (at(27), 0, 1), (at(30), 0, 2), (at(123), 1, 1)]


def test_sliding_windows_count_a_post_in_each(posts):
    from postwatch.operators.windows import windowed_counts

    got = table(windowed_counts(posts.filter("id = 'p01'"), [], 30, slide=10), "window_start", "count")
    assert got == [(at(-20), 1), (at(-10), 1), (at(0), 1)]


def test_repeated_keys_and_token_length(spark, posts):
    from postwatch.operators.counts import repeated_keys

    counts = C.community_counts(posts, 30)
    assert {r.community for r in repeated_keys(counts).collect()} == {"alpha", "delta", "beta"}
    tokens = W.tokenize_posts(posts, FINE.with_(min_word_len=1))
    assert {r.word for r in W.filter_token_length(tokens, 5, 5).collect()} == {"spark", "tools", "hello"}


def test_first_within_keeps_what_the_rule_keeps(spark):
    import os

    from tests.conftest import data_folder

    posts = spark.read.parquet(os.path.join(data_folder("odd"), "posts.parquet"))
    want, last = [], {}
    for r in sorted(posts.select("id", "arrived_at").distinct().collect(), key=lambda r: (str(r.id), r.arrived_at)):
        if r.id not in last or r.arrived_at - last[r.id] > dt.timedelta(hours=1):
            last[r.id] = r.arrived_at
            want.append((str(r.id), r.arrived_at))
    assert sorted((str(r.id), r.arrived_at) for r in D.first_within(posts, 1.0).collect()) == sorted(want)


def test_first_within_flood_of_copies(spark):
    # Invented flood: one post re-delivered every 10 minutes for 5 hours, plus two other posts.
    rows = [("hot", T0, T0 + dt.timedelta(minutes=10 * i), "c", False, "t", None, None) for i in range(31)]
    rows += [("a", T0, T0, "c", False, None, None, None), ("b", T0, T0 + dt.timedelta(hours=2), "c", True, "x", None, "y")]
    df = spark.createDataFrame(rows, "id string, ts timestamp, arrived_at timestamp, community string, "
                                     "nsfw boolean, title string, author string, self_text string")
    got = sorted((r.id, r.arrived_at) for r in D.first_within(df, 1.0).collect())
    hot = [T0 + dt.timedelta(minutes=m) for m in (0, 70, 140, 210, 280)]
    assert got == sorted([("hot", t) for t in hot] + [("a", T0), ("b", T0 + dt.timedelta(hours=2))])
