"""Checkpointed stream runs that survive a stop and a restart.

Each function processes every file available in a landing folder from the
last checkpointed offset, then stops; calling it again after more files land
continues where it stopped.  Outputs are written so that a micro-batch
retried after a failure never counts or publishes anything twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postwatch.functions.time import flatten_window
from postwatch.profiles import FINE
from postwatch.schema import NSFW_COUNT_BATCH, WORD_COUNT_BATCH
from postwatch.streaming import jobs as S
from postwatch.streaming.feeds import metrics_stream


def run_label_counts(spark: SparkSession, landing: str, checkpoint: str, out: str, max_files_per_trigger: int = 2) -> None:
    """Counts posts per (3 s window, NSFW label) over the newly landed files.

    No watermark is kept, so no row is late.  Each micro-batch's updated
    counts go under its batch id (``batch_upserts``), and a replayed batch
    overwrites its own folder.
    """
    stream = S.read_posts_stream(spark, landing, max_files_per_trigger)
    S.run_available(S.labelled_counts(stream, 3), checkpoint, output_mode="update", foreach_batch=S.batch_upserts(out))


def label_counts(spark: SparkSession, out: str) -> DataFrame:
    """The current count per (window, label) written by ``run_label_counts``."""
    state = S.latest_state(spark, out, ["window", "label"])
    return flatten_window(state).select("window_start", "window_end", "label", "count")


def run_rate(spark: SparkSession, landing: str, checkpoint: str, out: str, max_files_per_trigger: int = 2) -> None:
    """Counts posts per 3 s window over the newly landed files, writing every changed count at each trigger."""
    stream = S.read_posts_stream(spark, landing, max_files_per_trigger)
    S.run_available(S.running_counts(stream, 3), checkpoint, output_mode="update", foreach_batch=S.batch_upserts(out))


def rate(spark: SparkSession, out: str) -> DataFrame:
    """The current count of each window written by ``run_rate``."""
    return flatten_window(S.latest_state(spark, out, ["window"]))


def publish_fine_metrics(spark: SparkSession, landing: str, checkpoint: str, sink: str, delay_seconds: int = 86_400) -> None:
    """Writes fine word-count and NSFW-count messages of the newly landed files to ``sink``.

    Spark's file sink logs the files of every committed micro-batch and
    ignores uncommitted ones on read, so a batch retried after a failure or
    a restart never shows twice.
    """
    stream = S.read_posts_stream(spark, landing, None)
    messages = metrics_stream(stream, FINE, (WORD_COUNT_BATCH, NSFW_COUNT_BATCH), delay_seconds)
    S.run_available(messages, checkpoint, path=sink, file_format="parquet")


def published_metrics(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink).select("type", "window_start", "window_end", "key", "value")
