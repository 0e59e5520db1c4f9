"""Time-series history of rate and per-minute readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwatch.functions import json as J
from postwatch.operators.messages import newest_per_window
from postwatch.schema import COUNT_STREAM, POSTS_PER_MINUTE
from postwatch.sources.tables import read_if_written

HISTORY_KEY = ["topic", "type", "window_start"]
HISTORY_PARTITIONS = ["type", "day"]


def utc_day(ts: F.Column) -> F.Column:
    """Calendar date of ``ts`` in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def history_rows(messages: DataFrame) -> DataFrame:
    """One reading per (topic, type, window_start) of COUNT_STREAM and POSTS_PER_MINUTE.

    A message counts when its value is a JSON object whose ``data`` holds
    ``count`` and ``duration`` as integers or digit strings; the greatest
    offset wins.  ``day`` is the UTC date of ``window_start``.
    """
    m = messages.filter(F.col("type").isin(COUNT_STREAM, POSTS_PER_MINUTE))
    parsed = J.with_parsed(
        m.select("topic", "type", "window_start", "window_end", "offset", "value"), F.col("value")
    ).drop("value")
    parsed = parsed.filter(J.is_object(F.col("v"))).select(
        "topic", "type", "window_start", "window_end", "offset",
        J.as_integer(J.field(F.col("v"), "$.data.count")).alias("count"),
        J.as_integer(J.field(F.col("v"), "$.data.duration")).cast("int").alias("duration"),
        F.when(
            F.col("type") == F.lit(POSTS_PER_MINUTE),
            F.variant_get(J.field(F.col("v"), "$.data.time"), "$", "string"),
        ).alias("time"),
    ).filter(F.col("count").isNotNull() & F.col("duration").isNotNull())
    best = newest_per_window(parsed, HISTORY_KEY)
    return best.select(
        *HISTORY_KEY, "window_end", "count", "duration", "time", utc_day(F.col("window_start")).alias("day")
    )


def append_history(spark: SparkSession, rows: DataFrame, path: str) -> int:
    """Appends readings not yet in the history table at ``path``; returns the rows added.

    The table is partitioned by ``type`` and ``day``.  Rows whose key is
    already stored are left out, so a rerun over the same messages adds
    nothing.  Only the days that the new rows span are read from the table.
    """
    existing = read_if_written(spark, path)
    new = rows
    if existing is not None:
        first, last = rows.agg(F.min("day"), F.max("day")).first()
        spanned = existing.filter(F.col("day").between(F.lit(first), F.lit(last)))
        new = rows.join(spanned.select(*HISTORY_KEY, "day"), [*HISTORY_KEY, "day"], "left_anti")
    new = new.persist()
    try:
        added = new.count()
        if added:
            new.write.mode("append").partitionBy(*HISTORY_PARTITIONS).parquet(path)
    finally:
        new.unpersist()
    return added
