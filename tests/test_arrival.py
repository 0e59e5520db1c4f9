"""Arrival-clock metrics: windows begin at the job start and every decoded record counts once."""

import json
import os

from pyspark.sql import functions as F

from postwatch.plans import arrival as AR
from postwatch.plans import queries as Q
from postwatch.sources import records as REC
from postwatch.streaming import jobs as S
from tests.conftest import data_folder


def test_replay_counts_every_record_once(spark):
    path = data_folder("sf0.01")
    msgs = AR.live_arrival_metrics(spark, path).collect()
    decoded = Q.ingest_post_records(spark, path)
    n = decoded.count()
    first = spark.read.parquet(os.path.join(path, "post_records.parquet")).agg(F.min("timestamp")).first()[0]
    minute = [m for m in msgs if m.type == "POSTS_PER_MINUTE"]
    nsfw = [m for m in msgs if m.type == "NSFW_COUNT_BATCH"]
    assert sum(json.loads(m.value)["data"]["count"] for m in minute) == n
    assert sum(i["value"] for m in nsfw for i in json.loads(m.value)["data"]["data"]) == n
    assert min(m.window_start for m in minute) <= first < min(m.window_end for m in minute)
    assert all(((m.window_start - first).total_seconds() % 60) == 0 for m in minute)
    assert all(((m.window_start - first).total_seconds() % 30) == 0 for m in nsfw)
    starts = sorted(m.window_start for m in minute)
    assert all((b - a).total_seconds() == 60 for a, b in zip(starts, starts[1:]))


def test_live_stream_counts_every_record(spark, scratch):
    path = data_folder("sf0.001")
    landing = os.path.join(scratch, "records")
    spark.read.parquet(os.path.join(path, "post_records.parquet")).write.parquet(landing)
    raw = REC.read_records(spark, ["submissions", "submissions-replay"], path=landing, streaming=True)
    minute, _ = AR.live_arrival_stream(raw)
    out = os.path.join(scratch, "out")
    S.run_available(minute, os.path.join(scratch, "ck"), output_mode="update", foreach_batch=S.batch_upserts(out))
    total = S.latest_state(spark, out, ["window"]).agg(F.sum("count")).first()[0]
    assert total == Q.ingest_post_records(spark, path).count()
