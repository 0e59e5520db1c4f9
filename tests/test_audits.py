"""Gaps, repeats, trends, corrections and recovered records against plain versions of their rules."""

import json
import os
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from postwatch.operators import audits as A
from postwatch.operators.lateness import with_lateness
from postwatch.plans import queries as Q
from postwatch.plans.corrections import late_corrections
from postwatch.plans.feeds import metrics_pipeline
from postwatch.profiles import COARSE
from postwatch.schema import KNOWN_TAGS, LIST_TAGS
from postwatch.sources import records as REC
from postwatch.sources.sinks import write_recovered
from postwatch.streaming import jobs as S
from postwatch.streaming.topics import without_repeats
from tests.brute import kept_tokens
from tests.conftest import data_folder
from tests.helpers import assert_same_rows, spark_rows
from tests.replay import write_triggers

ODD = data_folder("odd")


def rows(name):
    return pq.read_table(os.path.join(ODD, f"{name}.parquet")).to_pylist()


def plain_time(t):
    return t.replace(tzinfo=None) if t else t


def readable(m):
    try:
        v = json.loads(m["value"] or "")
    except ValueError:
        return False
    if not isinstance(v, dict):
        return False
    data = v.get("data")
    return m["type"] not in LIST_TAGS or isinstance(data, dict) and isinstance(data.get("data"), list)


def test_feed_gaps_equal_a_walk_along_each_topic(spark):
    by_metric = defaultdict(list)
    for m in rows("metric_messages"):
        if m["type"] in KNOWN_TAGS:
            by_metric[m["topic"], m["type"]].append(m)
    want = []
    for key, messages in by_metric.items():
        covered = sorted((m["window_start"], m["window_end"]) for m in messages if readable(m) and m["window_end"] > m["window_start"])
        end = None
        for start, stop in covered:
            if end is not None and start > end:
                bad = sum(not readable(m) and end <= m["window_start"] < start for m in messages)
                want.append((*key, plain_time(end), plain_time(start), bad))
            end = stop if end is None else max(end, stop)
    got = Q.metric_feed_gaps(spark, ODD)
    assert sorted(map(tuple, got.collect())) == sorted(want) and want
    messages = spark.read.parquet(os.path.join(ODD, "metric_messages.parquet"))
    again = A.metric_feed_gaps(messages.union(messages)).drop("unreadable")
    assert_same_rows(spark_rows(again), spark_rows(got.drop("unreadable")))


def test_listing_gaps_equal_a_walk_along_each_listing(spark):
    captures = defaultdict(list)
    for r in rows("listing_captures"):
        captures[r["listing"], r["capture_id"]].append(r)
    # Captures of made-up listings, so that some have gaps, equal times and a return of old posts.
    at = lambda m: datetime(2024, 6, 1, tzinfo=timezone.utc) + timedelta(minutes=m)
    made = [("x", i, at(a), p, at(t)) for i, a, posts in [(1, 0, [("a", 0), ("b", 1)]), (2, 2000, [("b", 1), ("c", 3)]), (3, 2000, [("d", 9), ("e", 8)]), (4, 4000, [("a", 0)]), (5, 9000, [("f", 2)])]
            for p, t in posts] + [("y", 1, at(5), "a", at(1)), ("y", 2, at(6), "z", at(2))]
    source = spark.read.parquet(os.path.join(ODD, "listing_captures.parquet")).select("listing", "capture_id", "captured_at", "id", "ts")
    extra = spark.createDataFrame(made, source.schema)
    for listing, capture, seen, post, ts in made:
        captures[listing, capture].append({"captured_at": seen, "id": post, "ts": ts})
    want, known = [], defaultdict(lambda: (set(), None, None))
    for _, listing, capture in sorted((min(r["captured_at"] for r in rs), *key) for key, rs in captures.items()):
        rs = captures[listing, capture]
        ids, previous, newest = known[listing]
        seen, shown = min(r["captured_at"] for r in rs), {r["id"] for r in rs}
        if previous is not None and not ids & shown:
            want.append((listing, capture, *map(plain_time, (seen, previous, newest, min(r["ts"] for r in rs)))))
        known[listing] = ids | shown, seen, max([r["ts"] for r in rs] + ([newest] if newest else []))
    got = A.listing_gaps(source.union(extra))
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert {w[:2] for w in want} >= {("x", 3), ("x", 5), ("y", 2)}
    last = source.union(extra).withColumns({"capture_id": F.col("capture_id") + 10**6, "captured_at": F.col("captured_at") + F.expr("interval 90 days")})
    assert A.listing_gaps(source.union(extra).union(last)).count() == len(want)


def test_topic_reader_drops_repeats_across_restarts_and_keeps_revisions(spark, scratch):
    path = os.path.join(ODD, "metric_messages.parquet")
    table = pq.read_table(path)
    extra = table.slice(0, 1).to_pylist()[0]  # one window, reported again and again
    contents = [("k", "a"), ("k", "a"), (None, "a"), (None, None), (None, None), ("", None), ("k", "a"), ("k", "a")]
    made = [extra | {"topic": "made up", "offset": i, "key": k, "value": v} for i, (k, v) in enumerate(contents)]
    table = pa.concat_tables([table, pa.Table.from_pylist(made, table.schema)])
    want, last = [], {}
    for m in sorted(table.to_pylist(), key=lambda m: (m["topic"], m["offset"])):
        report, content = (m["topic"], m["type"], m["window_start"], m["window_end"]), (m["key"], m["value"])
        if last.get(report, ()) != content:
            want.append((m["topic"], m["offset"]))
        last[report] = content
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    table = table.sort_by("offset")
    step = -(-len(table) // 4)
    schema = spark.read.parquet(path).schema
    for i in range(4):  # a run for each file, as after a restart
        write_triggers(table.slice(i * step, step), landing, "window_start", 10**9, first_index=i)
        S.run_available(without_repeats(spark.readStream.schema(schema).parquet(landing)), os.path.join(scratch, "ck"), path=out)
    got = spark.read.parquet(out)
    assert sorted((r.topic, r.offset) for r in got.collect()) == want
    assert [o for t, o in want if t == "made up"] == [0, 2, 3, 5, 6] and len(want) < len(table)
    kept = spark.createDataFrame(table.to_pandas(), schema).join(got.select("topic", "offset"), ["topic", "offset"])
    assert_same_rows(spark_rows(got.select(*kept.columns)), spark_rows(kept))


def test_topic_reader_handles_the_windows_of_an_hour_together(spark, scratch):
    # Made-up messages: 1,200 windows of one hour, each sent three times; every second one is revised and then sent as at first.
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    start = F.timestamp_seconds(F.lit(1_717_200_000) + F.col("id") % 1200 * 3)
    value = F.when((F.col("id") % 2 == 0) & F.col("id").between(1200, 2399), "revised").otherwise("first")
    messages = spark.range(3600).select(
        F.lit("made up").alias("topic"), F.col("id").alias("offset"), F.lit("COUNT_STREAM").alias("type"), start.alias("window_start"),
        (start + F.expr("interval 3 seconds")).alias("window_end"), F.lit(None).cast("string").alias("key"), value.alias("value"))
    for part in (F.col("offset") < 1800, F.col("offset") >= 1800):
        messages.filter(part).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(messages.schema).parquet(landing)
        run = S.run_available(without_repeats(stream), os.path.join(scratch, "ck"), path=out)
        assert run.lastProgress["stateOperators"][0]["numRowsTotal"] == 1
    assert sorted(r.offset for r in spark.read.parquet(out).collect()) == [*range(1200), *range(1200, 3600, 2)]


def test_trending_words_equal_a_plain_count(spark):
    counts = Counter()
    for p in rows("posts"):
        hour = plain_time(p["ts"]).replace(minute=0, second=0, microsecond=0)
        counts.update((hour, w) for _, w in kept_tokens(p["self_text"], True, 4, 30))
    totals = Counter()
    for (hour, _), n in counts.items():
        totals[hour] += n
    share = lambda hour, w: counts[hour, w] / totals[hour] if (hour, w) in counts else 0.0
    hour = timedelta(hours=1)
    got = {(r.window_start, r.word): r for r in Q.trending_words(spark, ODD).collect()}
    assert got.keys() == counts.keys()
    for (start, word), r in got.items():
        before = share(start - hour, word)
        assert (r.window_end, r["count"], r.share, r.previous_share) == (start + hour, counts[start, word], share(start, word), before)
        assert r.growth == (pytest.approx(r.share / before) if before else None)


def test_corrections_turn_the_sent_feed_into_the_true_one(spark):
    posts = spark.read.parquet(os.path.join(ODD, "posts.parquet"))
    # List order doesn't count when messages are compared.
    data = lambda value: json.dumps((d := json.loads(value)["data"]) | ({"data": sorted(map(str, d["data"]))} if "data" in d else {}), sort_keys=True)
    feed = lambda df: {(r.type, r.window_start): data(r.value) for r in df.collect()}
    true = feed(Q.full_coarse_feed(spark, ODD))
    late = Q.late_posts(spark, ODD)
    on_time = posts.join(late.select("id", "ts", "arrived_at").distinct(), ["id", "ts", "arrived_at"], "left_anti")
    sent = feed(metrics_pipeline(on_time, COARSE))
    got = {(r.type, r.window_start): r for r in Q.late_metric_corrections(spark, ODD).collect()}
    inside = {k for k in true if k in sent}  # windows before the first or after the last timely post were sent as empty ones
    assert {k for k in got if k in inside} == {k for k in inside if true[k] != sent[k]} and got
    assert all(data(r.value) == true[k] != data(r.sent_value) for k, r in got.items())
    assert all(data(r.sent_value) == sent[k] for k, r in got.items() if k in inside)
    starts = {r.ts.replace(microsecond=0) - timedelta(seconds=r.ts.second % 3) for r in late.collect()}
    assert starts == {start for kind, start in got if kind == "COUNT_STREAM"}
    assert late_corrections(posts.withColumn("arrived_at", F.col("ts"))).count() == 0


def test_corrections_read_the_posts_only_to_count_them(spark):
    # Made-up posts, one a second, every tenth of which arrives two minutes late; ids repeat, and some values are missing.
    start = datetime(2024, 6, 1, tzinfo=timezone.utc)
    made = [(f"p{i % 50}", start + timedelta(seconds=i), start + timedelta(seconds=i + 120 * (i % 10 == 0)), None if i % 7 == 0 else f"c{i % 3}", i % 5 == 0,
             None if i % 4 == 0 else f"common words {i % 6}rare") for i in range(400)]
    made.append(("no arrival", start + timedelta(seconds=5), None, "c1", False, "common words"))
    posts = spark.createDataFrame(made, "id string, ts timestamp, arrived_at timestamp, community string, nsfw boolean, self_text string")
    path = os.path.join(S.job_folder(spark, "made-up"), "posts")
    posts.write.parquet(path)
    posts = spark.read.parquet(path)
    got = late_corrections(posts)
    assert not {*got.inputFiles()} & {*posts.inputFiles()}
    values = lambda df: {(r.type, r.window_start): r.value for r in df.collect()}
    true, sent = values(metrics_pipeline(posts)), values(metrics_pipeline(with_lateness(posts).filter("not late")))
    assert {(r.type, r.window_start): (r.value, r.sent_value) for r in got.collect()} == {k: (true[k], sent[k]) for k in true if true[k] != sent[k]} != {}
    assert late_corrections(posts.limit(0)).count() == 0


# Made-up records: the flag, the time, and what they are recovered as.
FLAGS = {"true": True, '"TRUE"': True, '"Yes"': True, '"1"': True, "1": True, "0": False, '"no"': False, '"0"': False, '" yes"': None, "2": None, "1.0": None, '"on"': None, "[]": None}
TIMES = {'"2024-06-01T10:00:00Z"': "2024-06-01 10:00:00", '"2024-06-01 10:00"': "2024-06-01 10:00:00", '"2024-06-01T10:00:30.25"': "2024-06-01 10:00:30.25",
         "1717236000": "2024-06-01 10:00:00", "-62135596800": "0001-01-01 00:00:00", "-62135596801": None, "253402300800": None, '"1717236000"': None, '"yesterday"': None,
         '"2024-02-30 10:00"': None, '"2024-06-01  10:00"': None, '"2024-06-01"': None, "1717236000.5": None, '"2024-06-01T10:00.5"': None, '"0000-12-31T23:30:00Z"': None}


def test_rejected_records_are_recovered_by_their_flag_and_time(spark, scratch):
    values = [(f'{{"id": "a", "community": "c", "nsfw": {f}, "ts": {t}}}', FLAGS[f], TIMES[t]) for f in FLAGS for t in TIMES]
    values += [('{"id": "", "community": "c", "nsfw": 1, "ts": 1}', None, None), ('{"id": 7, "community": "c", "nsfw": 1, "ts": 1}', None, None), ("{}", None, None), (None, None, None)]
    raw = spark.createDataFrame([(v and v.encode(), "t", 0, i, datetime(2024, 6, 1)) for i, (v, _, _) in enumerate(values)],
                                "value binary, topic string, partition int, offset long, timestamp timestamp")
    proper = {r.offset for r in REC.decode_posts(raw).select("offset").collect()}
    want = sorted((i, f, t) for i, (_, f, t) in enumerate(values) if f is not None and t and i not in proper)
    got = REC.recover_posts(raw)
    assert sorted(map(tuple, got.select("offset", "nsfw", F.col("ts").cast("string")).collect())) == want
    posts, rejects = os.path.join(scratch, "posts"), os.path.join(scratch, "rejects")
    for _ in range(2):  # the second run appends nothing
        write_recovered(raw, posts, rejects, "repair")
    assert spark.read.parquet(posts).count() == len(want)
    assert spark.read.parquet(rejects).count() == len(values) - len(want) - len(proper)


def test_no_record_is_both_recovered_and_ingested(spark):
    place = ["topic", "partition", "offset"]
    recovered, ingested = Q.recover_rejected_posts(spark, ODD), Q.ingest_post_records(spark, ODD)
    assert recovered.columns == ingested.columns and recovered.count() > 0
    assert recovered.join(ingested, place).count() == 0
    bad = Q.quarantine_records(spark, ODD).filter("reason = 'bad_field'")
    assert recovered.join(bad, place, "left_anti").count() == 0
