"""The coarse metric feed as a stream: a message for every window, empty ones included.

Spark emits nothing for a window without rows, but the micro-batch
processor publishes every window.  Windows are closed by the watermark in
append mode; each micro-batch then writes the messages of the windows it
closed, plus an empty message for every window between the last window
written before and the newest one it closed.  Each micro-batch writes
only its own ``batch_id`` folder, so a replay after a failure rewrites the
same messages and no window is repeated.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postwatch.functions.time import hhmm, window_grid
from postwatch.operators.messages import list_payload, merge_metrics, to_messages
from postwatch.plans.feeds import SWITCHED_ON
from postwatch.profiles import COARSE
from postwatch.schema import COUNT_STREAM, LIST_TAGS, POSTS_PER_MINUTE, REDDIT_MENTIONS_BATCH
from postwatch.sources.tables import read_if_written
from postwatch.streaming.feeds import metrics_stream
from postwatch.streaming.jobs import run_available


def _window_seconds(tag: str) -> int:
    return {COUNT_STREAM: COARSE.rate_window, POSTS_PER_MINUTE: 60}.get(tag, COARSE.keyed_window)


def _empty_payload(tag: str) -> Column:
    """What a message of type ``tag`` says about a window without posts."""
    size = _window_seconds(tag)
    if tag in LIST_TAGS:
        return list_payload(size)
    fields = [F.lit(0).alias("count"), F.lit(size).alias("duration")]
    return F.struct(*fields, hhmm(F.col("window.end")).alias("time")) if tag == POSTS_PER_MINUTE else F.struct(*fields)


def _empty_messages(batch: DataFrame, tag: str, last: datetime | None) -> DataFrame:
    """Messages for the windows without posts up to the newest window of ``batch``."""
    known = batch.filter(F.col("type") == tag).select("window_start")
    if last is not None:
        known = known.unionByName(batch.sparkSession.range(1).select(F.lit(last).alias("window_start")))
    grid = window_grid(known, _window_seconds(tag), ts="window_start").withColumn("window_start", F.col("window.start"))
    fold = F.struct(F.lit(COARSE.fold_label).alias("subreddit"), F.lit(0).alias("count"))
    data = F.array(fold) if tag == REDDIT_MENTIONS_BATCH else F.array()
    empty = grid.join(known, "window_start", "left_anti").select("window", data.alias("data"))
    return to_messages(empty, tag, _empty_payload(tag), COARSE.list_key)


def _newest(messages: DataFrame) -> dict[str, datetime]:
    """Per type, the start of its newest window."""
    return {r.type: r.last for r in messages.groupBy("type").agg(F.max("window_start").alias("last")).collect()}


def coarse_feed_stream(
    stream: DataFrame,
    sink: str,
    checkpoint: str,
    delay_seconds: int = 30,
    metrics: Iterable[str] = SWITCHED_ON["coarse"],
):
    """Runs the chosen coarse metrics over all available posts into ``sink``, then stops.

    The newest window of each type is read from the sink once, when a run
    starts, and remembered from then on.
    """
    metrics = tuple(metrics)
    last: dict[str, datetime] | None = None

    def write(batch: DataFrame, batch_id: int) -> None:
        nonlocal last
        if last is None:
            written = read_if_written(batch.sparkSession, sink)
            last = {} if written is None else _newest(written.filter(F.col("batch_id") < batch_id))
        batch = batch.persist()
        try:
            filled = merge_metrics(batch, *(_empty_messages(batch, tag, last.get(tag)) for tag in metrics))
            filled.write.mode("overwrite").parquet(os.path.join(sink, f"batch_id={batch_id}"))
            last |= _newest(batch)
        finally:
            batch.unpersist()

    return run_available(metrics_stream(stream, COARSE, metrics, delay_seconds), checkpoint, foreach_batch=write)


def read_feed(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink).select("type", "window_start", "window_end", "key", "value")
