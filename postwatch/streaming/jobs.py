"""Streaming forms of the metrics.

Each builder takes a streaming DataFrame of posts and returns a streaming
DataFrame; the ``run_*`` helpers start a query with a checkpoint under the
session's ``spark.checkpoint.dir`` and wait for it.  Windows, watermarks and
state are Spark's own: ``groupBy(window(...))`` backed by the state store,
``withWatermark`` for lateness, and ``applyInPandasWithState`` for the one
rule the built-ins cannot state (keep a post once per hour of arrival).
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from postwatch import session
from postwatch.functions.time import window_of
from postwatch.operators import counts as C
from postwatch.operators.dedup import ARCHIVE_COLUMNS, TIE_BREAK
from postwatch.profiles import FINE, Profile
from postwatch.schema import ARCHIVE_DDL
from postwatch.sources.captures import CAPTURE_ORDER, POST_VALUES


# ------------------------------------------------------------ folders

checkpoint_root = session.checkpoint_root
job_folder = session.job_folder


# ------------------------------------------------------------ sources

def read_posts_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = 1, schema: str = ARCHIVE_DDL
) -> DataFrame:
    """Posts landing as Parquet files in ``path``, oldest file first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


# ------------------------------------------------------------ builders

def running_counts(stream: DataFrame, seconds: int = 3) -> DataFrame:
    """Growing count of every window; run in update mode to emit changed windows per trigger."""
    return stream.groupBy(window_of("ts", seconds)).agg(F.count(F.lit(1)).alias("count"))


def final_window_counts(
    stream: DataFrame, keys: list[str], seconds: int = 30, delay_seconds: int = 30
) -> DataFrame:
    """Counts per (window, *keys) emitted once each, when the watermark passes the window end.

    Run in append mode; rows whose window has already closed are dropped and
    reported by ``numRowsDroppedByWatermark`` in the query progress.
    """
    return (
        stream.withWatermark("ts", f"{delay_seconds} seconds")
        .groupBy(window_of("ts", seconds), *keys)
        .agg(F.count(F.lit(1)).alias("count"))
    )


def chained_mentions(stream: DataFrame, profile: Profile = FINE, delay_seconds: int = 0) -> DataFrame:
    """Mentions as three chained stateful aggregates in the same window, append mode.

    Stage 1 counts posts per (window, community); stage 2 folds one-post
    communities into the fold row; stage 3 packs the window into one list,
    count descending then community ascending.  Each stage emits a window
    once the watermark passes its end, so every list is final.
    """
    source = C.eligible_posts(stream.withWatermark("ts", f"{delay_seconds} seconds"), profile)
    per_community = source.groupBy(window_of("ts", profile.keyed_window), "community").agg(
        F.count(F.lit(1)).alias("n")
    )
    single = F.col("n") == 1
    folded = per_community.groupBy(
        "window", F.when(single, F.lit(profile.fold_label)).otherwise(F.col("community")).alias("community")
    ).agg(F.sum(F.when(single, F.lit(1)).otherwise(F.col("n"))).cast("long").alias("count"))
    packed = folded.groupBy("window").agg(
        F.collect_list(F.struct((-F.col("count")).alias("k"), "community", "count")).alias("items")
    )
    return packed.select(
        "window",
        F.transform(
            F.sort_array("items"), lambda x: F.struct(x["community"].alias("community"), x["count"].alias("count"))
        ).alias("data"),
    )


def _first_within_state(hours: float) -> Callable:
    horizon = int(hours * 3600 * 1_000_000)

    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        last = state.get[0] if state.exists else None
        rows = pd.concat(list(batches), ignore_index=True)
        rows["_us"] = rows["arrived_at"].astype("datetime64[us]").astype("int64")
        rows = rows.sort_values(["_us", *TIE_BREAK], kind="mergesort", na_position="first")
        keep = []
        for i, t in enumerate(rows["_us"]):
            if last is None or t - last > horizon:
                keep.append(i)
                last = t
        state.update((int(last),))
        state.setTimeoutTimestamp(max((int(last) + horizon) // 1000 + 1, state.getCurrentWatermarkMs() + 1))
        yield rows.iloc[keep][ARCHIVE_COLUMNS]

    return step


def first_within(stream: DataFrame, hours: float = 1.0, delay_seconds: int = 0) -> DataFrame:
    """Drops a post whose id was emitted within the last ``hours`` of arrival time.

    State per id is the arrival time of its last emitted row; it times out
    when the watermark on ``arrived_at`` passes that time plus ``hours``, so
    state lives only for the hour it can matter.  Run in append mode.
    """
    schema = stream.select(*ARCHIVE_COLUMNS).schema
    return (
        stream.select(*ARCHIVE_COLUMNS)
        .withWatermark("arrived_at", f"{delay_seconds} seconds")
        .groupBy("id")
        .applyInPandasWithState(
            _first_within_state(hours), schema, "last_us long", "append", GroupStateTimeout.EventTimeTimeout
        )
    )


# ------------------------------------------------------------ sinks and runs

def run_available(
    df: DataFrame,
    checkpoint: str,
    *,
    output_mode: str = "append",
    path: str | None = None,
    file_format: str = "parquet",
    foreach_batch: Callable[[DataFrame, int], None] | None = None,
    timeout_seconds: float | None = None,
) -> StreamingQuery:
    """Processes everything available now from the last checkpointed offset, then stops.

    With ``path`` the rows go to Spark's file sink, which records committed
    files in its own log and so writes each row exactly once across
    restarts; with ``foreach_batch`` each micro-batch goes to that function.
    """
    w = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if foreach_batch is not None:
        w = w.foreachBatch(foreach_batch)
    elif path is not None:
        w = w.format(file_format).option("path", path)
    else:
        raise ValueError("give path or foreach_batch")
    q = w.trigger(availableNow=True).start()
    q.awaitTermination(timeout_seconds)
    if q.exception() is not None:
        raise q.exception()
    return q


def batch_upserts(path: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch writer that stores each micro-batch under ``batch_id=<n>``.

    A micro-batch replayed after a failure overwrites its own folder, so
    the folder holds every update exactly once; ``latest_state`` reads the
    final value per key from it.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))

    return write


def latest_state(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Per key, the row written by the newest micro-batch of a ``batch_upserts`` folder."""
    rows = spark.read.parquet(path)
    cols = [c for c in rows.columns if c not in keys and c != "batch_id"]
    newest = F.max_by(F.struct(*cols), F.col("batch_id")).alias("m")
    return rows.groupBy(*keys).agg(newest).select(*keys, "m.*")


def closing_row(spark: SparkSession, after_ts, schema: str = ARCHIVE_DDL) -> DataFrame:
    """One SFW post three days after ``after_ts`` that moves the watermark past every real window.

    Append-mode windows close only when a later row arrives; a replay that
    ends with this row emits all of its windows.  The row's own window never
    closes, so it never appears in the output.
    """
    row = spark.range(1).select(
        F.lit("__end_of_input__").alias("id"),
        (F.lit(after_ts).cast("timestamp") + F.expr("INTERVAL 3 DAYS")).alias("ts"),
        (F.lit(after_ts).cast("timestamp") + F.expr("INTERVAL 3 DAYS")).alias("arrived_at"),
        F.lit("__end_of_input__").alias("community"),
        F.lit(False).alias("nsfw"),
        F.lit(None).cast("string").alias("title"),
        F.lit(None).cast("string").alias("author"),
        F.lit(None).cast("string").alias("self_text"),
    )
    return row.select([F.col(f.name).cast(f.dataType) for f in spark.createDataFrame([], schema).schema])


def labelled_counts(stream: DataFrame, seconds: int = 3) -> DataFrame:
    """Posts per (window, NSFW label) with no watermark: every row counts, none is late."""
    return C.label_nsfw(stream).groupBy(window_of("ts", seconds), "label").agg(F.count(F.lit(1)).alias("count"))


def _first_capture_state(hold_ms: int) -> Callable:
    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        first = None
        if state.exists:
            (seen_ms,) = state.get
        else:
            for rows in batches:
                first = pd.concat([rows] if first is None else [first, rows]).sort_values(CAPTURE_ORDER).head(1)
            seen_ms = int(first["captured_at"].astype("datetime64[ms]").astype("int64").iloc[0])
            state.update((seen_ms,))
        state.setTimeoutTimestamp(max(seen_ms + hold_ms, state.getCurrentWatermarkMs() + 1))
        if first is not None:
            yield first

    return step


def new_posts_stream(captures: DataFrame, community: str = "all", hold_hours: float = 24.0) -> DataFrame:
    """Each post of a stream of listing captures once, when first seen.

    An id is remembered for ``hold_hours`` of capture time after it was
    first seen (the state then expires with the watermark), which must
    exceed the time a post stays in the listing.  Of several captures in
    the micro-batch that brings a new id, the earliest counts.
    """
    rows = captures if community == "all" else captures.filter(F.col("community") == F.lit(community))
    seconds = int(hold_hours * 3600)
    rows = rows.select(*CAPTURE_ORDER, *POST_VALUES)
    return (
        rows.withWatermark("captured_at", f"{seconds} seconds")
        .groupBy("id")
        .applyInPandasWithState(
            _first_capture_state(seconds * 1000), rows.schema, "seen_ms long", "append", GroupStateTimeout.EventTimeTimeout
        )
        .select(*POST_VALUES, F.col("captured_at").alias("first_seen"))
    )


def metric_headers() -> Column:
    """Kafka headers naming a message's type and window start, so readers can drop repeats."""
    return F.array(
        F.struct(F.lit("type").alias("key"), F.col("type").cast("binary").alias("value")),
        F.struct(
            F.lit("window_start").alias("key"),
            F.date_format("window_start", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").cast("binary").alias("value"),
        ),
    )


def write_metrics_stream(
    messages: DataFrame,
    checkpoint: str,
    *,
    bootstrap_servers: str | None = None,
    topic: str | None = None,
    path: str | None = None,
) -> StreamingQuery:
    """Writes a message stream to one metric topic, or to a folder, from a checkpoint.

    The folder sink writes each message exactly once across restarts.
    Spark's Kafka sink is at-least-once, so each record carries its type
    and window start as headers for readers to drop a repeat.  Returns the
    running query.
    """
    w = messages.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    if bootstrap_servers:
        records = messages.select(
            F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
            metric_headers().alias("headers"),
        )
        w = (
            records.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
            .format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic)
        )
    elif path:
        w = w.format("parquet").option("path", path)
    else:
        raise ValueError("give bootstrap_servers and topic, or path")
    return w.start()


class LateRowCounter(StreamingQueryListener):
    """Totals the rows each query's stateful operators dropped as later than the watermark.

    Register it with ``spark.streams.addListener`` before starting the
    queries; ``dropped(query_id)`` then holds the total over every
    micro-batch, not only the recent ones a query keeps in memory.
    """

    def __init__(self) -> None:
        self._dropped: dict[str, int] = {}

    def onQueryStarted(self, event) -> None:
        self._dropped.setdefault(str(event.id), 0)

    def onQueryProgress(self, event) -> None:
        p = event.progress
        n = sum(op.numRowsDroppedByWatermark for op in p.stateOperators)
        self._dropped[str(p.id)] = self._dropped.get(str(p.id), 0) + n

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass

    def dropped(self, query_id) -> int:
        return self._dropped.get(str(query_id), 0)
