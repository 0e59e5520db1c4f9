"""Micro-batch metrics on the arrival clock.

The micro-batch processor windows posts by the batch in which they arrive,
with windows that begin when the job starts, not at epoch multiples.  Live,
the clock is Spark's batch time (``current_timestamp()`` in a stream); over
the record archive, the broker timestamp of each record stands in for it and
the first record's timestamp stands in for the job start.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postwatch.functions.time import MICROS, window_grid, window_of
from postwatch.operators import counts as C
from postwatch.operators.messages import collect_window, list_payload, merge_metrics, to_messages
from postwatch.operators.windows import windowed_counts
from postwatch.profiles import COARSE
from postwatch.schema import NSFW_COUNT_BATCH, POSTS_PER_MINUTE, POST_FIELDS
from postwatch.sources import records as REC
from postwatch.sources import tables as TB


def assign_time(df: DataFrame, mode: str, column: str | None = None) -> DataFrame:
    """Sets ``ts`` from the chosen clock: ``arrival`` (batch time), ``record`` (broker time) or a column."""
    if mode == "arrival":
        clock: Column = F.current_timestamp()
    elif mode == "record":
        clock = F.col("record_ts") if "record_ts" in df.columns else F.col("timestamp")
    elif mode == "column" and column:
        clock = F.col(column)
    else:
        raise ValueError("mode is arrival, record, or column with a column name")
    return df.withColumn("ts", clock)


def arrival_messages(posts: DataFrame, offset_us: int, every_window: bool = True) -> DataFrame:
    """POSTS_PER_MINUTE (60 s) and NSFW_COUNT_BATCH (30 s) messages, windows offset by ``offset_us``."""
    ppm = C.posts_per_minute(posts, offset_us=offset_us)
    minute = to_messages(ppm, POSTS_PER_MINUTE, F.struct("count", "duration", "time"), None)
    size = COARSE.keyed_window
    counts = windowed_counts(C.label_nsfw(posts.select("ts", "nsfw")), ["label"], size, offset_us=offset_us)
    grid = window_grid(posts.select("ts"), size, offset_us=offset_us) if every_window else None
    packed = collect_window(counts, {"key": F.col("label"), "value": F.col("count")}, [F.col("label")], grid)
    nsfw = to_messages(packed, NSFW_COUNT_BATCH, list_payload(size), None)
    return merge_metrics(minute, nsfw)


def live_arrival_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Replay of the live micro-batch metrics over the record archive.

    Decoded records are timed by their broker timestamp; windows begin at
    the first record's timestamp (decodable or not: the job starts when it
    reads its first record), as a job started then would have them.
    """
    raw = TB.read_post_records(spark, folder)
    start = raw.agg(F.min(F.unix_micros("timestamp"))).first()[0]
    timed = assign_time(REC.decode_posts(raw), "record")
    return arrival_messages(timed.select(*POST_FIELDS), int(start or 0))


def live_arrival_stream(records: DataFrame, started_at: float | None = None) -> tuple[DataFrame, DataFrame]:
    """The live form over a record stream: batch time as the clock, windows from ``started_at``.

    Returns the per-minute counts and the NSFW counts; run each in update
    mode with a processing-time trigger (the micro-batch processor used 3
    seconds), so each trigger updates the open windows.
    """
    start_us = int((time.time() if started_at is None else started_at) * MICROS)
    posts = assign_time(REC.decode_posts(records), "arrival")
    minute = posts.groupBy(window_of("ts", 60, start_us)).agg(F.count(F.lit(1)).alias("count"))
    nsfw = C.label_nsfw(posts).groupBy(window_of("ts", 30, start_us), "label").agg(F.count(F.lit(1)).alias("count"))
    return minute, nsfw
