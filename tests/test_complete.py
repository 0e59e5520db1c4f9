"""Complete feeds equal the batch feeds, however the stream is cut and wherever it stops."""

import json
import os
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from postwatch.plans import queries as Q
from postwatch.plans.feeds import metrics_pipeline
from postwatch.profiles import COARSE, FINE
from postwatch.schema import RECORDS_DDL
from postwatch.sources.records import decode_posts, decode_records, quarantine_records, read_records
from postwatch.streaming import complete as CP
from postwatch.streaming import jobs as S
from tests.conftest import data_folder
from tests.helpers import assert_same_rows, spark_rows
from tests.replay import write_triggers


class Stop(Exception):
    """Stands for a failure of the machine that runs the job."""


def parsed(messages):
    return sorted((r.type, r.window_start, r.window_end, r.key, json.dumps(json.loads(r.value), sort_keys=True)) for r in messages.collect())


@pytest.fixture(scope="module")
def expected(spark):
    return parsed(metrics_pipeline(spark.read.parquet(os.path.join(data_folder("odd"), "posts.parquet")), COARSE))


@pytest.mark.parametrize("seconds, files", [(86_400, 1), (7_200, 1), (3_600, 5)])
def test_coarse_feed_is_complete_under_any_cut_and_stop(spark, scratch, monkeypatch, expected, seconds, files):
    table = pq.read_table(os.path.join(data_folder("odd"), "posts.parquet"))
    landing, state, checkpoint, sink = (os.path.join(scratch, p) for p in ("landing", "state", "ck", "sink"))
    table = table.sort_by("arrived_at")
    half = len(table) // 2
    n = write_triggers(table.slice(0, half), landing, "arrived_at", seconds)
    run = lambda: CP.tally_posts(S.read_posts_stream(spark, landing, files), state, checkpoint)
    run()
    write_triggers(table.slice(half), landing, "arrived_at", seconds, first_index=n)
    write = CP._write_batch

    def write_and_stop(*args):
        write(*args)
        raise Stop  # the batch is written, but not committed

    with monkeypatch.context() as m:
        m.setattr(CP, "_write_batch", write_and_stop)
        with pytest.raises(Exception, match="Stop"):
            run()
    run()
    with monkeypatch.context() as m:
        m.setattr(CP.F, "current_timestamp", lambda: (_ for _ in ()).throw(Stop()))  # messages are there, their commit is not
        with pytest.raises(Stop):
            CP.publish(spark, state, sink, COARSE)
    with pytest.raises(FileNotFoundError):
        CP.published(spark, sink)
    CP.publish(spark, state, sink, COARSE)
    first = CP.published(spark, sink)
    CP.publish(spark, state, sink, COARSE)
    assert parsed(first) == parsed(CP.published(spark, sink)) == expected


def test_records_reach_messages_or_quarantine_once_after_a_failure_between_the_two(spark, scratch, monkeypatch):
    folder = os.path.join(data_folder("odd"), "post_records.parquet")
    records = spark.read.parquet(folder)
    landing, state, quarantine, checkpoint, sink = (os.path.join(scratch, p) for p in ("landing", "state", "quarantine", "ck", "sink"))
    write_triggers(pq.read_table(folder), landing, "timestamp", 6 * 3600)
    stream = lambda: read_records(spark, ["submissions", "submissions-replay"], path=landing, streaming=True, max_files_per_trigger=2)
    write = CP._write_batch

    def write_rejects_only(rows, path, batch_id):
        if path == state and batch_id == 1:
            raise Stop
        write(rows, path, batch_id)

    with monkeypatch.context() as m:
        m.setattr(CP, "_write_batch", write_rejects_only)
        with pytest.raises(Exception, match="Stop"):
            CP.tally_records(stream(), state, quarantine, checkpoint)
    CP.tally_records(stream(), state, quarantine, checkpoint)
    CP.publish(spark, state, sink, FINE)
    got = parsed(CP.published(spark, sink))
    assert got == parsed(metrics_pipeline(decode_posts(records).withColumn("ts", F.col("record_ts")), FINE))
    rejects = quarantine_records(records)
    assert_same_rows(spark_rows(spark.read.parquet(quarantine).select(*rejects.columns)), spark_rows(rejects))
    rate = {r.window_start: r["count"] for r in Q.record_time_rate(spark, data_folder("odd")).collect()}
    data = {(kind, start): json.loads(value)["data"] for kind, start, _, _, value in got}
    assert {start: int(d["count"]) for (kind, start), d in data.items() if kind == "COUNT_STREAM"} == rate
    assert {start: sum(i["value"] for i in d["data"]) for (kind, start), d in data.items() if kind == "NSFW_COUNT_BATCH"} == rate


def test_records_are_read_and_parsed_once(spark, scratch):
    # Made-up records; the third has no flag, the fourth one that isn't a flag, and the last has no value.
    text = ['{"id": "a", "community": "c", "nsfw": true, "ts": "2024-06-01T10:00:00Z", "self_text": "some words"}',
            '{"id": "a", "community": "c", "nsfw": false, "ts": "2024-06-01T10:00:00Z", "self_text": null}',
            '{"id": "b", "community": "c", "ts": "2024-06-01T10:00:00Z"}', '{"id": "b", "community": "c", "nsfw": "maybe", "ts": "2024-06-01T10:00:00Z"}', None]
    records = spark.createDataFrame([(None, v and v.encode(), "t", 0, i, datetime(2024, 6, 1)) for i, v in enumerate(text)], RECORDS_DDL)
    landing, state, quarantine, checkpoint = (os.path.join(scratch, p) for p in ("landing", "state", "quarantine", "ck"))
    records.write.parquet(landing)
    run = CP.tally_records(read_records(spark, ["t"], path=landing, streaming=True), state, quarantine, checkpoint)
    assert sum(p.numInputRows for p in run.recentProgress) == len(text)
    rejects = spark.read.parquet(quarantine)
    assert {r.offset: (r.value and r.value.decode(), r.reason) for r in rejects.collect()} == {
        2: (text[2], "missing_field"), 3: (text[3], "bad_field"), 4: (None, "null_value")}
    tallied = {(r.kind, r.key): r.n for r in CP.read_tally(spark, state).collect()}
    assert tallied == {("label", "NSFW"): 1, ("label", "NOT_NSFW"): 1, ("community", "c"): 2, ("word", "some"): 1, ("word", "words"): 1}
    # Decoding in two steps gives the same rows.
    assert_same_rows(spark_rows(decode_posts(decode_records(records))), spark_rows(decode_posts(records)))


def test_mention_lists_count_posts_that_are_days_late(spark, scratch):
    table = pq.read_table(os.path.join(data_folder("odd"), "posts.parquet"))
    landing, state = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    # The oldest posts come last, in files of their own.
    write_triggers(table.sort_by([("ts", "descending")]), landing, "ts", 43_200)
    for name in os.listdir(landing):
        age = os.stat(os.path.join(landing, name)).st_mtime
        os.utime(os.path.join(landing, name), (2 * os.stat(landing).st_mtime - age - 10**6,) * 2)
    CP.tally_posts(S.read_posts_stream(spark, landing, 1), state, os.path.join(scratch, "ck"), FINE)
    got = CP.mention_lists(CP.read_tally(spark, state))
    assert_same_rows(spark_rows(got), spark_rows(Q.chained_mentions(spark, data_folder("odd"))))
