"""Streaming ingest of raw post records into the typed post table and the quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from postwatch.sources.sinks import write_ingest_batch
from postwatch.streaming.jobs import run_available


def ingest_stream(
    raw: DataFrame, posts_path: str, rejects_path: str, checkpoint: str, timeout_seconds: float | None = None
) -> StreamingQuery:
    """Decodes every available record into posts and rejects, then stops.

    Offsets are checkpointed; a restart continues after the last committed
    batch, and a batch retried after a failure rewrites only its own
    folders, so no record is lost or repeated.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        write_ingest_batch(batch, posts_path, rejects_path, batch_id)

    return run_available(raw, checkpoint, foreach_batch=write, timeout_seconds=timeout_seconds)
