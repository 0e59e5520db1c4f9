"""Streams replayed from files give the same rows as the batch forms of the same rules."""

import json
import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from postwatch.functions.time import flatten_window
from postwatch.operators import counts as C
from postwatch.operators import dedup as D
from postwatch.operators import lateness as L
from postwatch.operators import messages as M
from postwatch.plans.feeds import OFFERED, SWITCHED_ON, metrics_pipeline
from postwatch.profiles import COARSE, FINE
from postwatch.sources.captures import new_posts_feed
from postwatch.streaming import jobs as S
from postwatch.streaming.coarse import coarse_feed_stream, read_feed
from postwatch.streaming.feeds import metrics_stream
from tests.conftest import data_folder
from tests.helpers import assert_same_rows, spark_rows
from tests.replay import write_triggers

TRIGGER = 600


def _source(name="sf0.001"):
    return os.path.join(data_folder(name), "posts.parquet")


def _close(spark, posts, landing):
    last = posts.agg(F.max("ts")).first()[0]
    S.closing_row(spark, last).write.mode("append").parquet(landing)


def test_final_counts_stream_equals_batch(spark, scratch):
    posts = spark.read.parquet(_source())
    landing = os.path.join(scratch, "landing")
    write_triggers(pq.read_table(_source()), landing, "arrived_at", TRIGGER)
    _close(spark, posts, landing)
    stream = S.read_posts_stream(spark, landing, 1)
    counter = S.LateRowCounter()
    spark.streams.addListener(counter)
    q = S.run_available(
        S.final_window_counts(stream, ["community"], 30, 30), os.path.join(scratch, "ck"),
        path=os.path.join(scratch, "out"),
    )
    got = flatten_window(spark.read.parquet(os.path.join(scratch, "out")))
    expected = flatten_window(L.final_counts(posts, 30, TRIGGER, 30, lag_triggers=2))
    assert_same_rows(spark_rows(got), spark_rows(expected))
    late = L.late_posts(posts, 30, TRIGGER, 30, lag_triggers=2).count()
    dropped = sum(p["stateOperators"][0]["numRowsDroppedByWatermark"] for p in q.recentProgress)
    assert dropped == late
    deadline = time.time() + 30
    while counter.dropped(q.id) != late and time.time() < deadline:
        time.sleep(0.2)
    spark.streams.removeListener(counter)
    assert counter.dropped(q.id) == late


def test_running_counts_final_state(spark, scratch):
    posts = spark.read.parquet(_source())
    landing = os.path.join(scratch, "landing")
    write_triggers(pq.read_table(_source()), landing, "arrived_at", TRIGGER)
    out = os.path.join(scratch, "out")
    S.run_available(
        S.running_counts(S.read_posts_stream(spark, landing, 1), 3), os.path.join(scratch, "ck"),
        output_mode="update", foreach_batch=S.batch_upserts(out),
    )
    got = flatten_window(S.latest_state(spark, out, ["window"]))
    expected = flatten_window(C.post_rate(posts, FINE)).drop("duration")
    assert_same_rows(spark_rows(got), spark_rows(expected))


def test_chained_mentions_stream_equals_batch(spark, scratch):
    posts = spark.read.parquet(_source())
    landing = os.path.join(scratch, "landing")
    write_triggers(pq.read_table(_source()), landing, "ts", TRIGGER)
    _close(spark, posts, landing)
    out = os.path.join(scratch, "out")
    S.run_available(
        S.chained_mentions(S.read_posts_stream(spark, landing, 1), FINE, 0), os.path.join(scratch, "ck"), path=out
    )
    got = flatten_window(spark.read.parquet(out))
    rows = C.community_mentions(posts, FINE)
    expected = flatten_window(M.collect_window(
        rows, {"community": F.col("community"), "count": F.col("count")}, [-F.col("count"), F.col("community")]
    ))
    assert_same_rows(spark_rows(got), spark_rows(expected))


@pytest.mark.parametrize("name", ["odd"])
def test_first_within_stream_equals_batch(spark, scratch, name):
    posts = spark.read.parquet(_source(name))
    landing = os.path.join(scratch, "landing")
    write_triggers(pq.read_table(_source(name)), landing, "arrived_at", 1800)
    out = os.path.join(scratch, "out")
    S.run_available(S.first_within(S.read_posts_stream(spark, landing, 1), 1.0, 0), os.path.join(scratch, "ck"), path=out)
    got = spark.read.parquet(out)
    expected = D.first_within(posts, 1.0)
    key = ["id", "arrived_at"]
    assert_same_rows(spark_rows(got.select(*key)), spark_rows(expected.select(*key)))
    assert expected.count() == expected.select(*key).distinct().count()


def _parsed(messages):
    return sorted((r.type, r.window_start, r.window_end, r.key, json.dumps(json.loads(r.value), sort_keys=True))
                  for r in messages.collect())


def test_every_coarse_metric_streams_with_empty_windows(spark, scratch):
    posts = spark.read.parquet(_source())
    landing, sink, checkpoint = (os.path.join(scratch, p) for p in ("landing", "sink", "ck"))
    write_triggers(pq.read_table(_source()), landing, "ts", 6 * 3600)
    run = lambda: coarse_feed_stream(S.read_posts_stream(spark, landing, 2), sink, checkpoint, 0, OFFERED["coarse"])
    run()
    _close(spark, posts, landing)
    run()
    got = _parsed(read_feed(spark, sink))
    assert got == _parsed(metrics_pipeline(posts, COARSE))


def test_every_fine_metric_streams(spark, scratch):
    posts = spark.read.parquet(_source())
    landing, sink = (os.path.join(scratch, p) for p in ("landing", "sink"))
    write_triggers(pq.read_table(_source()), landing, "ts", 6 * 3600)
    _close(spark, posts, landing)
    stream = metrics_stream(S.read_posts_stream(spark, landing, None), FINE, OFFERED["fine"])
    S.run_available(stream, os.path.join(scratch, "ck"), path=sink)
    assert _parsed(spark.read.parquet(sink)) == _parsed(metrics_pipeline(posts, FINE))


def test_new_posts_stream_takes_the_earliest_capture_in_any_row_order(spark, scratch):
    captures = spark.read.parquet(os.path.join(data_folder("sf0.01"), "listing_captures.parquet"))
    landing, out = (os.path.join(scratch, p) for p in ("landing", "out"))
    captures.coalesce(1).sortWithinPartitions(F.desc("captured_at"), F.desc("position")).write.parquet(landing)
    stream = spark.readStream.schema(captures.schema).parquet(landing)
    S.run_available(S.new_posts_stream(stream), os.path.join(scratch, "ck"), path=out)
    assert_same_rows(spark_rows(spark.read.parquet(out)), spark_rows(new_posts_feed(captures)))


def test_new_posts_stream_keeps_each_id_once(spark, scratch):
    src = os.path.join(data_folder("sf0.01"), "listing_captures.parquet")
    captures = spark.read.parquet(src)
    landing = os.path.join(scratch, "landing")
    write_triggers(pq.read_table(src), landing, "captured_at", 600)
    schema = captures.schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
    out = os.path.join(scratch, "out")
    S.run_available(S.new_posts_stream(stream), os.path.join(scratch, "ck"), path=out)
    got = spark.read.parquet(out)
    assert got.count() == got.select("id").distinct().count() == captures.select("id").distinct().count()
    first = new_posts_feed(captures).select("id", "first_seen")
    assert_same_rows(spark_rows(got.select("id", "first_seen")), spark_rows(first))


def test_metric_stream_to_folder(spark, scratch):
    posts = spark.read.parquet(_source())
    landing = os.path.join(scratch, "landing")
    write_triggers(pq.read_table(_source()), landing, "ts", 3600)
    _close(spark, posts, landing)
    q = S.write_metrics_stream(
        metrics_stream(S.read_posts_stream(spark, landing, None), FINE), os.path.join(scratch, "ck"),
        path=os.path.join(scratch, "sink"),
    )
    q.processAllAvailable()
    q.stop()
    got = spark.read.parquet(os.path.join(scratch, "sink"))
    exp = metrics_pipeline(posts, FINE, SWITCHED_ON["fine"])
    assert_same_rows(spark_rows(got.select("type", "window_start", "key")), spark_rows(exp.select("type", "window_start", "key")))
