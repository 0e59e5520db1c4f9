"""Writing job outputs: routed metric tables, the latest snapshot, dashboard frames, posts and rejects.

Writers that may run again over the same input are idempotent: a snapshot
write produces a new version from the old one plus the new rows, and a
micro-batch write replaces only the folder of its own batch id.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwatch.operators import messages as M
from postwatch.operators.removals import erase_removed, removed_parts
from postwatch.schema import KNOWN_TAGS
from postwatch.sources import records as REC
from postwatch.sources.tables import LISTING_CAPTURES, POSTS, read_if_written, table_path


def write_routed(messages: DataFrame, folder: str) -> None:
    """One Parquet table per known tag under ``folder/<TAG>``, and the set-aside messages under ``folder/set_aside``."""
    for tag in KNOWN_TAGS:
        M.metric_rows(messages, tag).write.mode("overwrite").parquet(os.path.join(folder, tag))
    M.set_aside_metrics(messages).write.mode("overwrite").parquet(os.path.join(folder, "set_aside"))


def write_frames(frames: DataFrame, path: str) -> None:
    """Appends dashboard frames as JSON-text lines (one frame per line)."""
    frames.select(F.col("frame").alias("value")).write.mode("append").text(path)


def _versions(spark: SparkSession, path: str) -> list[int]:
    table = read_if_written(spark, path)
    return [] if table is None else sorted(r.version for r in table.select("version").distinct().collect())


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of a snapshot table written by ``upsert_snapshot``."""
    versions = _versions(spark, path)
    if not versions:
        raise FileNotFoundError(path)
    return spark.read.parquet(path).filter(F.col("version") == versions[-1]).drop("version")


def upsert_snapshot(spark: SparkSession, latest: DataFrame, path: str) -> int:
    """Merges ``latest`` (one row per topic and type) into the snapshot table at ``path``.

    Per (topic, type) the row with the greatest (window_end, offset) wins,
    old or new.  The merged table is written as the next version (a
    partition of ``path``), so readers of the current version are never
    disturbed and a rerun with the same rows yields the same snapshot.
    Returns the version written.
    """
    versions = _versions(spark, path)
    rows = latest.select("topic", "type", "window_start", "window_end", "offset", "value")
    if versions:
        rows = rows.unionByName(read_snapshot(spark, path))
    best = F.max_by(F.struct("window_start", "window_end", "offset", "value"), F.struct("window_end", "offset"))
    merged = rows.groupBy("topic", "type").agg(best.alias("m")).select(
        "topic", "type", "m.window_start", "m.window_end", "m.offset", "m.value"
    )
    version = (versions[-1] + 1) if versions else 1
    merged.withColumn("version", F.lit(version)).write.mode("append").partitionBy("version").parquet(path)
    return version


def write_ingest_batch(raw: DataFrame, posts_path: str, rejects_path: str, batch_id: int) -> None:
    """Decodes one batch of raw records: posts to ``posts_path``, rejects to ``rejects_path``.

    Both go under ``batch_id=<n>`` and replace that folder, so a batch
    replayed after a failure leaves each record in exactly one place once.
    """
    raw = raw.persist()
    try:
        part = f"batch_id={batch_id}"
        REC.decode_posts(raw).write.mode("overwrite").parquet(os.path.join(posts_path, part))
        REC.quarantine_records(raw).write.mode("overwrite").parquet(os.path.join(rejects_path, part))
    finally:
        raw.unpersist()


def write_recovered(raw: DataFrame, posts_path: str, rejects_path: str, run: str) -> None:
    """Appends recovered posts to the post table and writes the rest of the quarantine.

    Both go under ``batch_id=<run>``; running the repair again under the same
    name replaces what it wrote and appends nothing twice.
    """
    part = f"batch_id={run}"
    REC.recover_posts(raw).write.mode("overwrite").parquet(os.path.join(posts_path, part))
    REC.still_rejected(raw).write.mode("overwrite").parquet(os.path.join(rejects_path, part))


def write_metrics(
    messages: DataFrame,
    *,
    path: str | None = None,
    bootstrap_servers: str | None = None,
    topic: str | None = None,
) -> None:
    """Writes a batch of metric messages to one topic (key and value as bytes) or appends them to a folder."""
    if bootstrap_servers:
        records = messages.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
        REC.write_records(records, topic=topic, bootstrap_servers=bootstrap_servers)
    elif path:
        messages.write.mode("append").parquet(path)
    else:
        raise ValueError("give path, or bootstrap_servers and topic")


def write_to_topics(messages: DataFrame, *, path: str | None = None, bootstrap_servers: str | None = None) -> None:
    """Sends each message to the topic that its column ``topic`` names, on a broker or as a folder ``topic=<name>`` of ``path``."""
    if bootstrap_servers:
        records = messages.select("topic", F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
        records.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).save()
    elif path:
        messages.write.mode("append").partitionBy("topic").parquet(path)
    else:
        raise ValueError("give path or bootstrap_servers")


def write_purged(posts: DataFrame, captures: DataFrame, folder: str) -> None:
    """Writes both tables to an archive folder of their own, without the texts and authors that either shows as removed.

    ``folder`` must be another one than the tables are read from.
    """
    removed = removed_parts(posts, captures)
    erase_removed(posts, removed).write.mode("overwrite").parquet(table_path(folder, POSTS))
    erase_removed(captures, removed).write.mode("overwrite").parquet(table_path(folder, LISTING_CAPTURES))
