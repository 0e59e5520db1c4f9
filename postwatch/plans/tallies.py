"""Partial counts of posts, from which every metric of a profile follows.

A tally counts posts per window and label, eligible posts per window and
community, and kept words per window.  Tallies of parts of the input add up
to the tally of the whole, in any order.  So a stream can tally each
micro-batch on its own, however late its posts are.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postwatch.functions.time import hhmm, window_grid, window_of
from postwatch.operators import counts as C
from postwatch.operators.messages import merge_metrics
from postwatch.operators.words import profile_words
from postwatch.plans import feeds
from postwatch.profiles import Profile
from postwatch.schema import (
    COUNT_STREAM,
    NSFW,
    NSFW_COUNT_BATCH,
    POSTS_PER_MINUTE,
    REDDIT_MENTIONS_BATCH,
    REDDIT_POSTS_PROPORTION,
    WORD_COUNT_BATCH,
)

LABEL, COMMUNITY, WORD = "label", "community", "word"
KEYS = ["kind", "start", "key"]


def tally(posts: DataFrame, profile: Profile, ts: str = "ts", **counts: Column) -> DataFrame:
    """``kind, start, key`` and ``n``, the rows counted: one row per window and label, community or word.

    ``counts`` may name other aggregates to take in place of ``n``.
    """
    aggregates = [c.alias(n) for n, c in (counts or {"n": F.count(F.lit(1))}).items()]
    eligible = C.eligible_posts(posts, profile)

    def part(kind: str, rows: DataFrame, seconds: int, key: Column) -> DataFrame:
        keyed = rows.withColumns({"key": key, "start": window_of(ts, seconds)["start"]})
        return keyed.groupBy(F.lit(kind).alias("kind"), "start", "key").agg(*aggregates)

    return merge_metrics(
        part(LABEL, C.label_nsfw(posts), profile.rate_window, F.col("label")),
        part(COMMUNITY, eligible, profile.keyed_window, F.col("community")),
        part(WORD, eligible, profile.keyed_window, F.explode(profile_words(profile))),
    )


def merge_tallies(tallies: DataFrame) -> DataFrame:
    return tallies.groupBy(*KEYS).agg(F.sum("n").alias("n"))


def tallied_messages(tallies: DataFrame, profile: Profile, metrics: Iterable[str] | None = None) -> DataFrame:
    """The messages that ``plans.feeds.metrics_pipeline`` makes of the posts, from their merged tally."""
    posts = tallies.filter(F.col("kind") == LABEL).withColumnRenamed("start", "ts")
    size = profile.keyed_window

    def grid(seconds: int, always: bool = False) -> DataFrame | None:
        return window_grid(posts.select("ts"), seconds) if always or profile.fill_empty else None

    def per_window(seconds: int, every_window: bool) -> DataFrame:
        rows = posts.select(window_of("ts", seconds), "n", F.when(F.col("key") == NSFW, F.col("n")).otherwise(0).alias("hit"))
        if every_window:
            rows = rows.unionByName(grid(seconds, True).select("window", F.lit(0).alias("n"), F.lit(0).alias("hit")))
        return rows.groupBy("window").agg(F.sum("n").cast("long").alias("count"), F.sum("hit").cast("long").alias("hit"))

    def keyed(kind: str) -> DataFrame:
        rows = tallies.filter((F.col("kind") == kind) & (F.col("n") > 0))
        return rows.select(window_of("start", size), F.col("key").alias(kind), F.col("n").alias("count"))

    def rate() -> DataFrame:
        counts = per_window(profile.rate_window, profile.fill_empty)
        return feeds.pack_rate(counts.withColumn("duration", F.lit(profile.rate_window)), profile)

    def minutes() -> DataFrame:
        counts = per_window(60, True).withColumns({"duration": F.lit(60), "time": hhmm(F.col("window.end"))})
        return feeds.pack_minutes(counts, profile)

    def nsfw() -> DataFrame:
        lists = per_window(size, profile.fill_empty).select(
            "window", C.nsfw_label_list(F.col("hit"), F.col("count") - F.col("hit")).alias("data"))
        return feeds.pack_nsfw(lists, profile)

    packers = {
        COUNT_STREAM: rate,
        POSTS_PER_MINUTE: minutes,
        REDDIT_MENTIONS_BATCH: lambda: feeds.pack_mentions(
            C.folded_mentions(keyed(COMMUNITY), profile, grid(size, True) if profile.fold_always else None), profile, grid(size)),
        REDDIT_POSTS_PROPORTION: lambda: feeds.pack_distribution(C.distribution_of(keyed(COMMUNITY), profile), profile, grid(size)),
        WORD_COUNT_BATCH: lambda: feeds.pack_words(keyed(WORD).filter(F.col("count") >= profile.min_word_count), profile, grid(size)),
        NSFW_COUNT_BATCH: nsfw,
    }
    return merge_metrics(*[packers[m]() for m in metrics or feeds.OFFERED[profile.name]])
