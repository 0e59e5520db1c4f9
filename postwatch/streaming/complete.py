"""Complete metric feeds from a stream: no post is late, and every message is written once.

A watermark closes windows by the clock, and drops posts that come later.
Here each micro-batch is tallied on its own, and its tally is kept.  Whoever
runs the job declares the end of the input; only then are the tallies added
up and the messages written.

Both steps can stop at any point and be run again.  A micro-batch writes to
folders of its own, which a retry replaces, so one checkpoint covers the
tally and the quarantined records alike.  Messages count as written once a
commit record names their folder.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postwatch.functions.time import flatten_window, window_of
from postwatch.operators.counts import folded_mentions
from postwatch.operators.messages import collect_window
from postwatch.plans.tallies import COMMUNITY, merge_tallies, tallied_messages, tally
from postwatch.profiles import COARSE, FINE, Profile
from postwatch.sources.records import decode_posts, decode_records, quarantine_records
from postwatch.sources.tables import read_if_written
from postwatch.streaming.jobs import run_available

_COMMITS = "folder string, at timestamp"


def _write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    rows.write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))


def tally_posts(stream: DataFrame, state: str, checkpoint: str, profile: Profile = COARSE) -> StreamingQuery:
    """Tallies every available post into ``state``, then stops; a later call goes on from there."""

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_batch(tally(batch, profile), state, batch_id)

    return run_available(stream, checkpoint, foreach_batch=write)


def tally_records(
    records: DataFrame, state: str, quarantine: str, checkpoint: str, profile: Profile = FINE
) -> StreamingQuery:
    """As ``tally_posts`` for raw records, in windows over their broker time; those that don't decode go to ``quarantine``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_records(batch).drop("id", "ts", "title", "author").persist()
        try:
            _write_batch(quarantine_records(decoded), quarantine, batch_id)
            _write_batch(tally(decode_posts(decoded), profile, ts="record_ts"), state, batch_id)
        finally:
            decoded.unpersist()

    return run_available(records, checkpoint, foreach_batch=write)


def read_tally(spark: SparkSession, state: str) -> DataFrame:
    """The merged tally of all micro-batches so far."""
    return merge_tallies(spark.read.parquet(state))


def _committed(spark: SparkSession, sink: str) -> str | None:
    """The folder whose messages count: the first one committed."""
    commits = read_if_written(spark, os.path.join(sink, "commits"), _COMMITS)
    first = commits and commits.orderBy("at", "folder").first()
    return first["folder"] if first else None


def publish(spark: SparkSession, state: str, sink: str, profile: Profile, metrics: Iterable[str] | None = None) -> None:
    """Declares the input complete and writes the messages of all its windows to ``sink``.

    Does nothing if they are written already.  Call it from one place at a time.
    """
    if _committed(spark, sink) is not None:
        return
    folder = f"messages-{uuid.uuid4().hex}"
    tallied_messages(read_tally(spark, state), profile, metrics).write.parquet(os.path.join(sink, folder))
    commit = spark.range(1).select(F.lit(folder).alias("folder"), F.current_timestamp().alias("at"))
    commit.coalesce(1).write.mode("append").parquet(os.path.join(sink, "commits"))


def published(spark: SparkSession, sink: str) -> DataFrame:
    """The messages written by ``publish``; fails before it is done."""
    folder = _committed(spark, sink)
    if folder is None:
        raise FileNotFoundError(f"no messages are committed in {sink}")
    return spark.read.parquet(os.path.join(sink, folder))


def mention_lists(tallies: DataFrame, profile: Profile = FINE) -> DataFrame:
    """Each window's mentions as one list of (community, count), by count descending, then name."""
    counts = tallies.filter(F.col("kind") == COMMUNITY).select(
        window_of("start", profile.keyed_window), F.col("key").alias("community"), F.col("n").alias("count"))
    item = {"community": F.col("community"), "count": F.col("count")}
    return flatten_window(collect_window(folded_mentions(counts, profile, None), item, [-F.col("count"), F.col("community")]))
