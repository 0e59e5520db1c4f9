"""Correcting metric messages that late posts made wrong."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwatch.functions.time import window_of
from postwatch.operators.lateness import with_lateness
from postwatch.plans.tallies import KEYS, WORD, tallied_messages, tally
from postwatch.profiles import COARSE, Profile
from postwatch.session import job_folder


def _stored(table: DataFrame, path: str) -> DataFrame:
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def _touched_windows(posts: DataFrame, size: int, trigger_seconds: int, delay_seconds: int) -> DataFrame:
    """The windows of every minute that holds a late post, with the arrival of their first late one as ``closed_at``.

    A watermark never falls, so the posts of a window that arrive from then on are all late.
    """
    rows = with_lateness(posts.select("ts", "arrived_at"), size, trigger_seconds, delay_seconds)
    closed = rows.filter("late").groupBy(F.col("window.start").alias("start")).agg(F.min("arrived_at").alias("closed_at"))
    minute = window_of("start", 60)
    step = F.make_dt_interval(secs=F.lit(size))
    windows = closed.withColumn("minute", minute).withColumn(
        "window_start", F.explode(F.sequence("minute.start", F.col("minute.end") - step, step)))
    own = F.when(F.col("window_start") == F.col("start"), F.col("closed_at"))
    return windows.groupBy("window_start").agg(F.min(own).alias("closed_at"))


def late_corrections(posts: DataFrame, profile: Profile = COARSE, delay_seconds: int = 30, trigger_seconds: int = 3) -> DataFrame:
    """The messages that differ once late posts are counted, each with the ``sent_value`` it replaces.

    Only minutes that hold a late post are counted again; every window of a
    profile lies within one.  Posts are tallied once, with and
    without the late ones, so a window whose posts were all late still has its
    empty message.

    The touched windows and the tally are stored in the job's folder when this
    is called.  So every metric reads the same counts, and Spark knows how
    small the table of windows is before it plans the join with whole posts.
    """
    folder = job_folder(posts.sparkSession, "late-corrections")
    size = profile.keyed_window
    touched = _stored(_touched_windows(posts, size, trigger_seconds, delay_seconds), os.path.join(folder, "windows"))
    again = posts.withColumn("window_start", window_of("ts", size)["start"]).join(touched, "window_start")
    on_time = F.col("closed_at").isNull() | F.col("arrived_at").isNull() | (F.col("arrived_at") < F.col("closed_at"))
    both = tally(again, profile, n=F.count(F.lit(1)), sent=F.count_if(on_time))
    # A word that is too rare with the late posts is too rare without them.
    both = both.filter((F.col("kind") != WORD) | (F.col("n") >= profile.min_word_count))
    both = _stored(both, os.path.join(folder, "tally"))
    true = tallied_messages(both.select(*KEYS, "n"), profile)
    sent = tallied_messages(both.select(*KEYS, F.col("sent").alias("n")), profile)
    sent = sent.select("type", "window_start", F.col("value").alias("sent_value"))
    # Both sides sort their lists by the same rule, so equal data give equal text.
    return true.join(sent, ["type", "window_start"]).filter("value <> sent_value").select(
        "type", "window_start", "window_end", "key", "value", "sent_value"
    )
