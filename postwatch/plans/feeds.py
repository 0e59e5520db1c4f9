"""Metric feeds: run a chosen set of metrics over one post input into one message stream.

Each metric is computed by the operators in ``postwatch.operators``, packed
one message per window and merged with UNION ALL.  The profile decides
window sizes, filters, fold rows, message keys and whether empty windows get
a message.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwatch.functions.time import window_grid
from postwatch.operators import counts as C
from postwatch.operators import words as W
from postwatch.operators.messages import collect_window, list_payload, merge_metrics, to_messages
from postwatch.profiles import COARSE, Profile
from postwatch.schema import (
    COUNT_STREAM,
    NSFW_COUNT_BATCH,
    POSTS_PER_MINUTE,
    REDDIT_MENTIONS_BATCH,
    REDDIT_POSTS_PROPORTION,
    WORD_COUNT_BATCH,
)


def _grid(posts: DataFrame, profile: Profile, seconds: int) -> DataFrame | None:
    return window_grid(posts.select("ts"), seconds) if profile.fill_empty else None


def rate_messages(posts: DataFrame, profile: Profile) -> DataFrame:
    return pack_rate(C.post_rate(posts, profile), profile)


def pack_rate(rate: DataFrame, profile: Profile) -> DataFrame:
    if profile.quoted_rate:
        payload = F.struct(
            F.col("count").cast("string").alias("count"), F.col("duration").cast("string").alias("duration")
        )
    else:
        payload = F.struct("count", "duration")
    return to_messages(rate, COUNT_STREAM, payload, profile.rate_key)


def minute_messages(posts: DataFrame, profile: Profile) -> DataFrame:
    return pack_minutes(C.posts_per_minute(posts), profile)


def pack_minutes(ppm: DataFrame, profile: Profile) -> DataFrame:
    return to_messages(ppm, POSTS_PER_MINUTE, F.struct("count", "duration", "time"), profile.rate_key)


def mentions_messages(posts: DataFrame, profile: Profile) -> DataFrame:
    return pack_mentions(C.community_mentions(posts, profile), profile, _grid(posts, profile, profile.keyed_window))


def pack_mentions(rows: DataFrame, profile: Profile, grid: DataFrame | None) -> DataFrame:
    packed = collect_window(
        rows,
        {"subreddit": F.col("community"), "count": F.col("count")},
        [F.when(F.col("community") == profile.fold_label, 0).otherwise(1), -F.col("count"), F.col("community")],
        grid,
    )
    return to_messages(packed, REDDIT_MENTIONS_BATCH, list_payload(profile.keyed_window), profile.list_key)


def distribution_messages(posts: DataFrame, profile: Profile) -> DataFrame:
    """One list per window of how many communities had exactly n posts, by n ascending."""
    return pack_distribution(C.posts_distribution(posts, profile), profile, _grid(posts, profile, profile.keyed_window))


def pack_distribution(rows: DataFrame, profile: Profile, grid: DataFrame | None) -> DataFrame:
    packed = collect_window(
        rows,
        {"subreddit": F.col("label"), "count": F.col("count")},
        [F.col("n_posts")],
        grid,
    )
    return to_messages(packed, REDDIT_POSTS_PROPORTION, list_payload(profile.keyed_window), profile.list_key)


def word_messages(posts: DataFrame, profile: Profile) -> DataFrame:
    return pack_words(W.word_counts(posts, profile), profile, _grid(posts, profile, profile.keyed_window))


def pack_words(rows: DataFrame, profile: Profile, grid: DataFrame | None) -> DataFrame:
    packed = collect_window(
        rows,
        {"word": F.col("word"), "count": F.col("count")},
        [-F.col("count"), F.col("word")],
        grid,
    )
    return to_messages(packed, WORD_COUNT_BATCH, list_payload(profile.keyed_window), profile.list_key)


def nsfw_messages(posts: DataFrame, profile: Profile) -> DataFrame:
    return pack_nsfw(C.nsfw_lists(posts.select("ts", "nsfw"), profile.keyed_window, _grid(posts, profile, profile.keyed_window)), profile)


def pack_nsfw(packed: DataFrame, profile: Profile) -> DataFrame:
    return to_messages(packed, NSFW_COUNT_BATCH, list_payload(profile.keyed_window), profile.list_key)


METRICS: dict[str, Callable[[DataFrame, Profile], DataFrame]] = {
    COUNT_STREAM: rate_messages,
    POSTS_PER_MINUTE: minute_messages,
    REDDIT_MENTIONS_BATCH: mentions_messages,
    REDDIT_POSTS_PROPORTION: distribution_messages,
    WORD_COUNT_BATCH: word_messages,
    NSFW_COUNT_BATCH: nsfw_messages,
}

# Metrics each profile offers; the record-at-a-time processor has no per-minute count.
OFFERED = {
    "coarse": (COUNT_STREAM, POSTS_PER_MINUTE, REDDIT_MENTIONS_BATCH, REDDIT_POSTS_PROPORTION,
               WORD_COUNT_BATCH, NSFW_COUNT_BATCH),
    "fine": (COUNT_STREAM, REDDIT_MENTIONS_BATCH, REDDIT_POSTS_PROPORTION, WORD_COUNT_BATCH,
             NSFW_COUNT_BATCH),
}

# Metrics switched on in each processor as deployed.
SWITCHED_ON = {
    "coarse": (POSTS_PER_MINUTE, NSFW_COUNT_BATCH),
    "fine": (WORD_COUNT_BATCH, NSFW_COUNT_BATCH),
}


def metrics_pipeline(
    posts: DataFrame,
    profile: Profile = COARSE,
    metrics: Iterable[str | Callable[[DataFrame, Profile], DataFrame]] | None = None,
) -> DataFrame:
    """Runs the chosen metrics over one input and returns one merged message table.

    ``metrics`` holds tags of built-in metrics or any callable
    ``(posts, profile) -> messages``; the default is every metric the
    profile offers.
    """
    chosen = OFFERED[profile.name] if metrics is None else tuple(metrics)
    if not chosen:
        raise ValueError("choose at least one metric")
    parts = []
    for m in chosen:
        if callable(m):
            parts.append(m(posts, profile))
        else:
            if m not in OFFERED[profile.name]:
                raise ValueError(f"{m} is not offered by the {profile.name} profile")
            parts.append(METRICS[m](posts, profile))
    return merge_metrics(*parts)
