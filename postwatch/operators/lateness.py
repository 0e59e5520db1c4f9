"""Event-time lateness: which rows a watermarked stream keeps, computed over a table.

A stream read in ``arrived_at`` order, in triggers of ``trigger_seconds`` of
arrival time, carries a watermark per trigger: the largest ``ts`` among rows
of all earlier triggers minus the allowed delay (none for the first
trigger).  A row is dropped when its window ends at or before its
trigger's watermark.  These functions give the same rows as the stream
without running it, so backfills and audits can report late posts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from postwatch.functions.time import window_index, window_of
from postwatch.operators.windows import with_max_before


def trigger_watermarks(
    posts: DataFrame, trigger_seconds: int = 3, delay_seconds: int = 30, lag_triggers: int = 1
) -> DataFrame:
    """One row per trigger holding rows: ``trigger`` and its ``watermark`` (null for the first).

    ``lag_triggers`` 1 takes the largest ``ts`` of all earlier triggers.
    Spark's streaming aggregate checks late rows against the watermark of
    the micro-batch before (and closes windows with the current one), which
    is ``lag_triggers`` 2 when every trigger is one micro-batch.

    The table has one row per non-empty trigger, so its size is the arrival
    span over the trigger length, not the row count.
    """
    per_trigger = posts.groupBy(window_index("arrived_at", trigger_seconds).alias("trigger")).agg(
        F.max("ts").alias("newest"), F.min("arrived_at").alias("began")
    )
    for _ in range(lag_triggers):
        # What was newest never falls, so its maximum over earlier triggers is its value one trigger before.
        per_trigger = with_max_before(per_trigger, [], "began", [], before=F.col("newest")).select(
            "trigger", "began", F.col("before").alias("newest")
        )
    return per_trigger.select("trigger", (F.col("newest") - F.make_interval(secs=F.lit(delay_seconds))).alias("watermark"))


def with_lateness(
    posts: DataFrame,
    window_seconds: int = 30,
    trigger_seconds: int = 3,
    delay_seconds: int = 30,
    lag_triggers: int = 1,
) -> DataFrame:
    """Adds ``window``, ``watermark`` and ``late`` to every post row.

    The trigger table is joined on its number; adaptive execution broadcasts
    it once its measured size is under the broadcast threshold and shuffles
    otherwise.
    """
    marks = trigger_watermarks(posts, trigger_seconds, delay_seconds, lag_triggers)
    rows = posts.withColumn("trigger", window_index("arrived_at", trigger_seconds)).withColumn(
        "window", window_of("ts", window_seconds)
    )
    joined = rows.join(marks, "trigger", "left")
    late = F.coalesce(F.col("window.end") <= F.col("watermark"), F.lit(False))
    return joined.withColumn("late", late).drop("trigger")


def final_counts(
    posts: DataFrame,
    window_seconds: int = 30,
    trigger_seconds: int = 3,
    delay_seconds: int = 30,
    lag_triggers: int = 1,
    report: Observation | None = None,
) -> DataFrame:
    """Kept rows per (window, community): what the watermarked stream emits once, final.

    ``report`` learns, once the result is computed, the numbers of ``kept`` and ``late`` rows.
    """
    rows = with_lateness(posts, window_seconds, trigger_seconds, delay_seconds, lag_triggers)
    if report is not None:
        rows = rows.observe(report, F.count_if(~F.col("late")).alias("kept"), F.count_if("late").alias("late"))
    kept = rows.filter(~F.col("late"))
    return kept.groupBy("window", "community").agg(F.count(F.lit(1)).alias("count"))


def late_posts(
    posts: DataFrame,
    window_seconds: int = 30,
    trigger_seconds: int = 3,
    delay_seconds: int = 30,
    lag_triggers: int = 1,
) -> DataFrame:
    """Rows dropped as late, with the watermark that rejected them."""
    late = with_lateness(posts, window_seconds, trigger_seconds, delay_seconds, lag_triggers).filter(F.col("late"))
    return late.select("id", "ts", "arrived_at", "community", "watermark")


