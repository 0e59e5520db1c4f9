"""Metric messages from a post stream: chained windowed aggregates in append mode.

Each list metric counts per (window, key) in one or two stateful stages and packs
the window's rows into one list in the last, so every message is emitted
once, after the watermark closes its window.  The streams of several
metrics are merged with UNION ALL and written by one query.

Where a profile reports every window, each metric has a message for every
window that holds any post, counted by that metric or not; windows without
posts are filled in by ``postwatch.streaming.coarse``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postwatch.functions.time import hhmm, window_of
from postwatch.operators import counts as C
from postwatch.operators.messages import list_payload, merge_metrics, to_messages
from postwatch.operators.words import profile_words
from postwatch.profiles import FINE, Profile
from postwatch.schema import (
    COUNT_STREAM,
    NSFW_COUNT_BATCH,
    POSTS_PER_MINUTE,
    REDDIT_MENTIONS_BATCH,
    REDDIT_POSTS_PROPORTION,
    WORD_COUNT_BATCH,
)


def _eligible(profile: Profile) -> Column:
    return ~F.col("nsfw") if profile.drop_nsfw else F.lit(True)


def _items(keep: Column, order: list[Column], **item: Column) -> Column:
    """Aggregate: the rows of a window that fulfil ``keep``, as ``item`` structs sorted by ``order``."""
    keys = [o.alias(f"_k{i}") for i, o in enumerate(order)]
    fields = F.struct(*[c.alias(n) for n, c in item.items()]).alias("item")
    return F.transform(F.sort_array(F.collect_list(F.when(keep, F.struct(*keys, fields)))), lambda x: x["item"])


def _list_messages(lists: DataFrame, tag: str, profile: Profile) -> DataFrame:
    rows = lists if profile.fill_empty else lists.filter(F.size("data") > 0)
    return to_messages(rows, tag, list_payload(profile.keyed_window), profile.list_key)


def mentions_stream(stream: DataFrame, profile: Profile) -> DataFrame:
    n = F.col("n")
    counts = stream.groupBy(window_of("ts", profile.keyed_window), "community").agg(F.count_if(_eligible(profile)).alias("n"))
    packed = counts.groupBy("window").agg(
        _items(n >= 2, [-n, F.col("community")], subreddit=F.col("community"), count=n).alias("named"),
        F.count_if(n == 1).alias("singles"),
    )
    fold = F.array(F.struct(F.lit(profile.fold_label).alias("subreddit"), F.col("singles").alias("count")))
    if not profile.fold_always:
        fold = F.filter(fold, lambda x: x["count"] > 0)
    return _list_messages(packed.select("window", F.concat(fold, "named").alias("data")), REDDIT_MENTIONS_BATCH, profile)


def distribution_stream(stream: DataFrame, profile: Profile) -> DataFrame:
    n = F.col("n")
    # A sum, where mentions count: of two equal stateful aggregates in one plan, Spark 4.1 never emits the second's windows.
    counts = stream.groupBy(window_of("ts", profile.keyed_window), "community").agg(
        F.sum(F.when(_eligible(profile), 1).otherwise(0)).alias("n")
    )
    sizes = counts.groupBy("window", "n").agg(F.count(F.lit(1)).alias("count"))
    label = C.distribution_label(n, profile.bucket_prefix)
    packed = sizes.groupBy("window").agg(_items(n > 0, [n], subreddit=label, count=F.col("count")).alias("data"))
    return _list_messages(packed, REDDIT_POSTS_PROPORTION, profile)


def word_stream(stream: DataFrame, profile: Profile) -> DataFrame:
    # A post without words keeps its window open to a message where every window has one.
    explode = F.explode_outer if profile.fill_empty else F.explode
    words = stream.select(
        window_of("ts", profile.keyed_window), explode(F.when(_eligible(profile), profile_words(profile))).alias("word")
    )
    count, word = F.col("count"), F.col("word")
    counts = words.groupBy("window", "word").agg(F.count("word").alias("count"))
    keep = count >= profile.min_word_count
    packed = counts.groupBy("window").agg(_items(keep, [-count, word], word=word, count=count).alias("data"))
    return _list_messages(packed, WORD_COUNT_BATCH, profile)


def nsfw_stream(stream: DataFrame, profile: Profile) -> DataFrame:
    return _list_messages(C.nsfw_lists(stream.select("ts", "nsfw"), profile.keyed_window), NSFW_COUNT_BATCH, profile)


def rate_stream(stream: DataFrame, profile: Profile) -> DataFrame:
    size = profile.rate_window
    counts = stream.groupBy(window_of("ts", size)).agg(F.count(F.lit(1)).alias("count"))
    if profile.quoted_rate:
        payload = F.struct(F.col("count").cast("string").alias("count"), F.lit(str(size)).alias("duration"))
    else:
        payload = F.struct(F.col("count"), F.lit(size).alias("duration"))
    return to_messages(counts, COUNT_STREAM, payload, profile.rate_key)


def minute_stream(stream: DataFrame, profile: Profile) -> DataFrame:
    counts = stream.groupBy(window_of("ts", 60)).agg(F.count(F.lit(1)).alias("count"))
    payload = F.struct(F.col("count"), F.lit(60).alias("duration"), hhmm(F.col("window.end")).alias("time"))
    return to_messages(counts, POSTS_PER_MINUTE, payload, profile.rate_key)


STREAM_METRICS = {
    COUNT_STREAM: rate_stream,
    POSTS_PER_MINUTE: minute_stream,
    REDDIT_MENTIONS_BATCH: mentions_stream,
    REDDIT_POSTS_PROPORTION: distribution_stream,
    WORD_COUNT_BATCH: word_stream,
    NSFW_COUNT_BATCH: nsfw_stream,
}


def metrics_stream(
    stream: DataFrame,
    profile: Profile = FINE,
    metrics: Iterable[str] = (WORD_COUNT_BATCH, NSFW_COUNT_BATCH),
    delay_seconds: int = 86_400,
) -> DataFrame:
    """One merged, append-mode message stream of the chosen metrics.

    Rows later than ``delay_seconds`` behind the newest ``ts`` seen are
    dropped; every window's message is final when emitted.
    """
    watermarked = stream.withWatermark("ts", f"{delay_seconds} seconds")
    return merge_metrics(*[STREAM_METRICS[m](watermarked, profile) for m in metrics])
