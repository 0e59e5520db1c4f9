"""Filling what metric topics lost in an outage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwatch.functions.time import window_of
from postwatch.operators.messages import parse_messages
from postwatch.plans.tallies import KEYS, LABEL, tallied_messages, tally
from postwatch.profiles import COARSE, FINE, Profile
from postwatch.schema import COUNT_STREAM, NOT_NSFW, POSTS_PER_MINUTE
from postwatch.session import checkpoint_root

DAY = 86_400


def missing_messages(messages: DataFrame, posts: DataFrame) -> DataFrame:
    """The messages that a topic lacks between the first and the last readable one of a type, made anew from ``posts``.

    Topics with ``fine`` in their name carry the fine profile's feed, all
    others the coarse one's.  The missing windows and their counts are
    checkpointed on the way, as every metric uses them.
    """
    checkpoint_root(posts.sparkSession)
    readable = parse_messages(messages).filter("valid").select("topic", "type", "window_start").distinct()
    fine = F.col("topic").contains("fine")
    return _missing(readable.filter(~fine), posts, COARSE).unionByName(_missing(readable.filter(fine), posts, FINE))


def _missing(readable: DataFrame, posts: DataFrame, profile: Profile) -> DataFrame:
    wanted = _windows_between(readable, posts, profile).join(readable, ["topic", "type", "window_start"], "left_anti").checkpoint()
    # Only minutes with a missing message are counted again; every window lies within one.
    minute = window_of("ts", 60)["start"]
    minutes = wanted.select(window_of("window_start", 60)["start"].alias("minute")).distinct()
    tallies = tally(posts.withColumn("minute", minute).join(minutes, "minute", "left_semi"), profile).checkpoint()
    if profile.fill_empty:
        # Empty windows have messages too, from the first post of the archive to the last.
        ends = posts.agg(F.array(F.min("ts"), F.max("ts")).alias("ends")).select(F.explode("ends").alias("ts")).filter("ts is not null")
        ends = ends.select(F.lit(LABEL).alias("kind"), window_of("ts", profile.rate_window)["start"].alias("start"),
                           F.lit(NOT_NSFW).alias("key"), F.lit(0).cast("long").alias("n"))
        tallies = tallies.select(*KEYS, "n").unionByName(ends)
    return tallied_messages(tallies, profile).join(wanted, ["type", "window_start"]).select(
        "topic", "type", "window_start", "window_end", "key", "value")


def _windows_between(readable: DataFrame, posts: DataFrame, profile: Profile) -> DataFrame:
    """All windows from the first to the last readable message of each topic and type, as far as there are posts."""
    begin = posts.agg(F.date_trunc("minute", F.min("ts"))).scalar()
    ranges = readable.groupBy("topic", "type").agg(
        F.greatest(F.min("window_start"), begin).alias("first"), F.least(F.max("window_start"), posts.agg(F.max("ts")).scalar()).alias("last"))
    seconds = F.when(F.col("type") == COUNT_STREAM, profile.rate_window).when(F.col("type") == POSTS_PER_MINUTE, 60).otherwise(profile.keyed_window)
    day = lambda t: F.floor(F.unix_seconds(t) / DAY)
    days = ranges.filter("first <= last").select("*", seconds.alias("seconds"), F.explode(F.sequence(day("first"), day("last"))).alias("day"))
    starts = F.sequence(F.col("day") * DAY, F.col("day") * DAY + DAY - F.col("seconds"), F.col("seconds").cast("long"))
    windows = days.select("topic", "type", "first", "last", F.explode(starts).alias("at"))
    return windows.withColumn("window_start", F.timestamp_seconds("at")).filter("window_start between first and last").select(
        "topic", "type", "window_start")
