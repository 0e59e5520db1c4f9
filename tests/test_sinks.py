"""Writers: routed tables, snapshot upserts, frames and the streaming ingest."""

import json
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from postwatch.operators import messages as M
from postwatch.operators.history import append_history, history_rows
from postwatch.plans import queries as Q
from postwatch.schema import KNOWN_TAGS
from postwatch.sources import records as REC
from postwatch.sources import sinks as K
from postwatch.streaming.ingest import ingest_stream
from tests.conftest import data_folder
from tests.helpers import assert_same_rows, spark_rows


def _messages(spark, name="odd"):
    return spark.read.parquet(os.path.join(data_folder(name), "metric_messages.parquet"))


def test_routed_tables_and_side_table_cover_every_message(spark, scratch):
    msgs = _messages(spark)
    K.write_routed(msgs, scratch)
    for tag in KNOWN_TAGS:
        assert os.path.isdir(os.path.join(scratch, tag))
    side = spark.read.parquet(os.path.join(scratch, "set_aside"))
    routed = M.parse_messages(msgs).filter("valid").count()
    assert routed + side.count() == msgs.count()
    assert {r.reason for r in side.select("reason").distinct().collect()} <= {"error", "unknown_tag", "unreadable", "no_list"}


def test_snapshot_upsert_is_idempotent(spark, scratch):
    msgs = _messages(spark, "sf0.1")
    latest = M.latest_metrics(msgs)
    path = os.path.join(scratch, "snapshot")
    early = M.latest_metrics(msgs.filter(F.col("offset") < 100))
    K.upsert_snapshot(spark, early, path)
    K.upsert_snapshot(spark, latest, path)
    K.upsert_snapshot(spark, latest, path)
    snap = K.read_snapshot(spark, path)
    assert_same_rows(spark_rows(snap), spark_rows(latest))


def test_frames_are_written_one_per_line(spark, scratch):
    frames = Q.dashboard_feed(spark, data_folder("odd"))
    K.write_frames(frames, os.path.join(scratch, "frames"))
    lines = [r.value for r in spark.read.text(os.path.join(scratch, "frames")).collect()]
    assert len(lines) == frames.count()
    assert all(json.loads(x)["type"] == "[Kafka] Add message" for x in lines)


def test_history_rerun_adds_nothing(spark, scratch):
    rows = history_rows(_messages(spark, "sf0.1"))
    path = os.path.join(scratch, "history")
    first = append_history(spark, rows.filter(F.col("type") == "COUNT_STREAM"), path)
    second = append_history(spark, rows, path)
    third = append_history(spark, rows, path)
    assert first > 0 and second == rows.count() - first and third == 0
    stored = spark.read.parquet(path)
    assert stored.count() == rows.count()
    assert {d.split("=")[0] for d in os.listdir(path) if "=" in d} == {"type"}


def test_streaming_ingest_partitions_records_across_a_restart(spark, scratch):
    src = os.path.join(data_folder("odd"), "post_records.parquet")
    table = pq.read_table(src)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), os.path.join(landing, "part-0.parquet"))

    def raw():
        return REC.read_records(spark, ["submissions", "submissions-replay"], path=landing, streaming=True)

    posts, rejects, ck = (os.path.join(scratch, p) for p in ("posts", "rejects", "ck"))
    ingest_stream(raw(), posts, rejects, ck)
    pq.write_table(table.slice(half), os.path.join(landing, "part-1.parquet"))
    ingest_stream(raw(), posts, rejects, ck)
    got_posts = spark.read.parquet(posts).drop("batch_id")
    got_rejects = spark.read.parquet(rejects).drop("batch_id")
    assert_same_rows(spark_rows(got_posts), spark_rows(Q.ingest_post_records(spark, data_folder("odd"))))
    assert_same_rows(
        spark_rows(got_rejects.select("topic", "partition", "offset", "reason")),
        spark_rows(Q.quarantine_records(spark, data_folder("odd")).select("topic", "partition", "offset", "reason")),
    )


def test_batch_metric_and_record_writers_append(spark, scratch):
    from postwatch.plans.feeds import metrics_pipeline
    from postwatch.profiles import FINE

    posts = spark.read.parquet(os.path.join(data_folder("sf0.001"), "posts.parquet"))
    msgs = metrics_pipeline(posts, FINE)
    path = os.path.join(scratch, "metrics")
    K.write_metrics(msgs, path=path)
    assert_same_rows(spark_rows(spark.read.parquet(path)), spark_rows(msgs))
    records = REC.publish_posts(posts)
    out = os.path.join(scratch, "records")
    REC.write_records(records, path=out)
    REC.write_records(records, path=out)
    assert spark.read.parquet(out).count() == 2 * posts.count()
