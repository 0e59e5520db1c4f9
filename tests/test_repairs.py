"""Purged archives, refilled topics, related communities and doubtful flags against plain versions of their rules."""

import json
import math
import os
import threading
from collections import defaultdict
from datetime import datetime
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from postwatch.operators.affinity import related_communities
from postwatch.operators.flags import nsfw_scores
from postwatch.plans import queries as Q
from postwatch.plans.repairs import missing_messages
from postwatch.schema import ARCHIVE_DDL
from postwatch.sources.sinks import write_purged
from postwatch.sources.tables import read_listing_captures, read_posts
from tests.brute import kept_tokens
from tests.conftest import data_folder
from tests.helpers import assert_same_rows, spark_rows
from tests.test_audits import plain_time, readable

ODD = data_folder("odd")
POST = ["id", "ts", "community", "nsfw", "title", "author", "self_text"]


def rows(name):
    return pq.read_table(os.path.join(ODD, f"{name}.parquet")).to_pylist()


def test_removed_texts_and_authors_disappear_from_every_copy(spark, scratch):
    tables = {"posts": ("arrived_at", rows("posts")), "listing_captures": ("captured_at", rows("listing_captures"))}
    every = [r for _, table in tables.values() for r in table]
    no_text = {r["id"] for r in every if r["self_text"] in ("[removed]", "[deleted]")}
    no_author = {r["id"] for r in every if r["author"] == "[deleted]"}
    want = []
    for name, (seen, table) in tables.items():
        for r in table:
            r = r | ({"self_text": "[removed]"} if r["id"] in no_text else {}) | ({"author": "[deleted]"} if r["id"] in no_author else {})
            want.append((name, r["id"], plain_time(r[seen]), plain_time(r["ts"]), *[r[c] for c in POST[2:]]))
    got = Q.purge_removed_posts(spark, ODD)
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, want)) and no_text and no_author
    once, twice = os.path.join(scratch, "once"), os.path.join(scratch, "twice")
    write_purged(read_posts(spark, ODD), read_listing_captures(spark, ODD), once)
    write_purged(read_posts(spark, once), read_listing_captures(spark, once), twice)
    for read in (read_posts, read_listing_captures):
        assert read(spark, once).columns == read(spark, ODD).columns
        assert_same_rows(spark_rows(read(spark, twice)), spark_rows(read(spark, once)))


@pytest.mark.parametrize("topic", [None, "made up fine"])
def test_topics_are_refilled_with_what_their_feed_has(spark, topic):
    messages, posts = spark.read.parquet(os.path.join(ODD, "metric_messages.parquet")), read_posts(spark, ODD)
    if topic:  # the same outages in a topic of the other profile
        messages = messages.withColumn("topic", F.lit(topic))
    feeds = {False: Q.full_coarse_feed(spark, ODD).collect(), True: Q.full_fine_feed(spark, ODD).collect()}
    have = defaultdict(set)
    for m in rows("metric_messages"):
        if readable(m):
            have[topic or m["topic"], m["type"]].add(plain_time(m["window_start"]))
    want = {(t, kind, m.window_start): (m.window_end, m.key, json.loads(m.value)) for (t, kind), starts in have.items()
            for m in feeds["fine" in t] if m.type == kind and min(starts) <= m.window_start <= max(starts) and m.window_start not in starts}
    missing = missing_messages(messages, posts)
    got = missing.collect()
    assert len(got) == len(want) > 0
    assert {(r.topic, r.type, r.window_start): (r.window_end, r.key, json.loads(r.value)) for r in got} == want
    sent = missing.withColumn("offset", F.lit(10**9).cast("long"))
    assert missing_messages(messages.unionByName(sent.select(*messages.columns)), posts).count() == 0


def test_refilled_messages_are_written_to_their_topics(spark):
    posts, messages = read_posts(spark, ODD), spark.read.parquet(os.path.join(ODD, "metric_messages.parquet"))
    assert_same_rows(spark_rows(Q.refill_metric_gaps(spark, ODD)), spark_rows(missing_messages(messages, posts)))


@pytest.mark.parametrize("broad", [1, 3, 20, 1000])
def test_related_communities_equal_a_comparison_of_all_pairs(spark, broad):
    authors = defaultdict(set)
    for p in rows("posts"):
        if p["author"] not in (None, "[deleted]"):
            authors[p["community"]].add(p["author"])
    related = defaultdict(list)
    for a, b in permutations(authors, 2):
        if both := len(authors[a] & authors[b]):
            related[a].append((-both / len(authors[a] | authors[b]), b, both))
    want = [(a, i, b, both, -s) for a, found in related.items() for i, (s, b, both) in enumerate(sorted(found)[:5], 1)]
    got = related_communities(read_posts(spark, ODD), broad=broad)
    assert sorted(map(tuple, got.collect())) == sorted(want) and want


def test_authors_of_many_communities_do_not_multiply_the_work(spark):
    # Made-up posts: each of 400 authors writes in about half of 500 communities, no two in the same ones.
    wrote = np.random.default_rng(5).random((500, 400)) < np.linspace(0.3, 0.7, 500)[:, None]
    posts = spark.createDataFrame(pd.DataFrame([(f"c{c:03}", f"a{a}") for c, a in np.argwhere(wrote)], columns=["community", "author"]))
    sizes, shared = wrote.sum(1), wrote.astype(int) @ wrote.T.astype(int)
    similarity = shared / (sizes[:, None] + sizes - shared)
    np.fill_diagonal(similarity, -1)
    want = [(f"c{a:03}", i, f"c{b:03}", shared[a, b], similarity[a, b])
            for a in range(500) for i, b in enumerate(np.argsort(-similarity[a], kind="stable")[:5], 1)]
    late = threading.Timer(90, spark.sparkContext.cancelAllJobs)
    late.start()
    try:
        got = related_communities(posts, broad=100).collect()
    finally:
        late.cancel()
    assert sorted(map(tuple, got)) == want


def test_flags_are_scored_by_the_other_posts(spark):
    posts = Q.dedup_posts(spark, ODD).collect()
    words = {p.id: {w for _, w in kept_tokens(" ".join(x for x in (p.title, p.self_text) if x is not None), True, 4, 30)} for p in posts}
    group = defaultdict(lambda: [0, 0])
    for p in posts:
        for key in [("all",), ("community", p.community), *(("word", w) for w in words[p.id])]:
            group[key][0] += p.nsfw
            group[key][1] += 1
    odds = lambda x: math.log(x / (1 - x))

    def score(p):
        flagged, n = group["all",]
        overall = (flagged - p.nsfw + 1) / (n + 1)
        share = lambda key, weight: (group[key][0] - p.nsfw + weight * overall) / (group[key][1] - 1 + weight)
        moved = sum(odds(share(("word", w), 5)) - odds(overall) for w in words[p.id]) / max(len(words[p.id]), 1)
        return 1 / (1 + math.exp(-odds(share(("community", p.community), 2)) - moved))

    got = {r.id: r for r in Q.suspect_nsfw_flags(spark, ODD).collect()}
    assert got.keys() == {p.id for p in posts}
    for p in posts:
        r = got[p.id]
        assert r.score == pytest.approx(score(p), abs=1e-5) and r.suspect == (p.nsfw != (r.score >= 0.5))
    ranked = sorted(posts, key=lambda p: got[p.id].score)
    below = clean = 0
    for p in ranked:
        below, clean = below + clean * p.nsfw, clean + (not p.nsfw)
    assert below / (clean * (len(posts) - clean)) > 0.85
    assert abs(sum(r.score for r in got.values()) / len(got) - (1 - clean / len(posts))) < 0.05


def test_a_flag_does_not_support_itself(spark):
    # Made-up posts; the last has no text and a community of its own.
    at = datetime(2024, 6, 1)
    made = [(str(i), at, at, "ab"[i % 2], i % 3 == 0, "some words", None, f"words of post{i % 4}") for i in range(9)] + [("9", at, at, "c", True, None, None, "")]
    scores = lambda posts: {r.id: r.score for r in nsfw_scores(spark.createDataFrame(posts, ARCHIVE_DDL)).collect()}
    before = scores(made)
    for i, post in enumerate(made):
        after = scores([*made[:i], (*post[:4], not post[4], *post[5:]), *made[i + 1:]])
        assert after[str(i)] == before[str(i)]
    assert scores([]) == {} and all(0 < s < 1 for s in scores(made[:1]).values())
