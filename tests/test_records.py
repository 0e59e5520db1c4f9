"""Decoding raw post records: a Python classifier built from the rules is the expectation."""

import datetime as dt
import json
import os
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from postwatch.plans import queries as Q
from postwatch.sources import records as REC
from tests.conftest import data_folder
from tests.helpers import assert_same_rows, rows_of, spark_rows

ISO = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})")


def parse_instant(s: str):
    if not ISO.fullmatch(s):
        return None
    m = re.fullmatch(r"(.{19})(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})", s)
    base, frac, zone = m.group(1), m.group(2) or "", m.group(3)
    micros = int((frac[1:] + "000000")[:6]) if frac else 0
    try:
        t = dt.datetime.strptime(base, "%Y-%m-%dT%H:%M:%S")
        if zone == "Z":
            off = dt.timedelta(0)
        else:
            sign = 1 if zone[0] == "+" else -1
            hh, mm = int(zone[1:3]), int(zone[4:6])
            if hh > 18 or mm > 59:
                return None
            off = sign * dt.timedelta(hours=hh, minutes=mm)
    except ValueError:
        return None
    return t.replace(microsecond=micros) - off


def classify(value):
    if value is None:
        return "null_value", None
    try:
        text = bytes(value).decode("utf-8")
        obj = json.loads(text)
    except (UnicodeDecodeError, ValueError):
        return "not_json", None
    if not isinstance(obj, dict):
        return "not_object", None
    for k in ("id", "community", "nsfw", "ts"):
        if obj.get(k) is None:
            return "missing_field", None
    ok = (
        isinstance(obj["id"], str) and obj["id"] != ""
        and isinstance(obj["community"], str) and obj["community"] != ""
        and isinstance(obj["nsfw"], bool)
        and isinstance(obj["ts"], str) and parse_instant(obj["ts"]) is not None
    )
    if not ok:
        return "bad_field", None
    return None, obj


def expected(folder):
    raw = pd.read_parquet(os.path.join(folder, "post_records.parquet"))
    good, bad = [], []
    for r in raw.itertuples(index=False):
        reason, obj = classify(r.value)
        if reason:
            bad.append((r.topic, r.partition, r.offset, reason))
            continue
        text = lambda k: obj.get(k) if isinstance(obj.get(k), str) else None
        ts = pd.Timestamp(parse_instant(obj["ts"])).to_datetime64().astype("datetime64[us]")
        rts = r.timestamp.tz_convert("UTC").tz_localize(None).to_datetime64().astype("datetime64[us]")
        good.append((obj["id"], ts, obj["community"], obj["nsfw"], text("title"), text("author"),
                     text("self_text"), r.topic, r.partition, r.offset, rts))
    return good, bad, len(raw)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decode_and_quarantine_partition_the_records(spark, folder):
    path = data_folder(folder)
    good, bad, total = expected(path)
    posts = Q.ingest_post_records(spark, path)
    rejects = Q.quarantine_records(spark, path)
    assert_same_rows(spark_rows(posts), rows_of(pd.DataFrame(good)))
    assert_same_rows(
        spark_rows(rejects.select("topic", "partition", "offset", "reason")), rows_of(pd.DataFrame(bad))
    )
    assert posts.count() + rejects.count() == total


def test_quarantine_keeps_bytes_and_error_message(spark):
    path = data_folder("odd")
    raw = {(r.topic, r.partition, r.offset): r.value for r in
           pd.read_parquet(os.path.join(path, "post_records.parquet")).itertuples(index=False)}
    for r in Q.quarantine_records(spark, path).collect():
        orig = raw[(r.topic, r.partition, r.offset)]
        assert (None if r.value is None else bytes(r.value)) == (None if orig is None else bytes(orig))
        assert json.loads(r.message) == {"type": "ERROR", "data": {"error": r.reason}}


def test_reject_summary_sums_to_quarantine(spark):
    path = data_folder("odd")
    summary = Q.reject_summary(spark, path)
    total = summary.agg(F.sum("records")).first()[0]
    assert total == Q.quarantine_records(spark, path).count()
    assert {r.reason for r in summary.collect()} <= set(REC.REASONS)


# Made-up records for the test, several deliberately corrupted.
@pytest.mark.parametrize(
    "value,reason",
    [
        (b"{bad", "not_json"),
        (b"[1]", "not_object"),
        (b"{}", "missing_field"),
        (b"", "not_json"),
        (None, "null_value"),
        (b"null", "not_object"),
        (b'"text"', "not_object"),
        (b'{"id": "a", "community": "c", "nsfw": "true", "ts": "2024-06-01T00:00:00Z"}', "bad_field"),
        (b'{"id": "a", "community": "c", "nsfw": 1, "ts": "2024-06-01T00:00:00Z"}', "bad_field"),
        (b'{"id": "a", "community": "c", "nsfw": true, "ts": 1717200000}', "bad_field"),
        (b'{"id": "a", "community": "c", "nsfw": true, "ts": "2024-06-01 00:00:00"}', "bad_field"),
        (b'{"id": "a", "community": "c", "nsfw": true, "ts": "yesterday"}', "bad_field"),
        (b'{"id": "", "community": "c", "nsfw": true, "ts": "2024-06-01T00:00:00Z"}', "bad_field"),
        (b'{"id": "a", "community": null, "nsfw": true, "ts": "2024-06-01T00:00:00Z"}', "missing_field"),
        (b'{"id": "a", "community": "c", "nsfw": true, "ts": "2024-06-01T00:00:00+00:00"}', None),
        (b'{"ts": "2024-06-01T00:00:00.5Z", "nsfw": false, "community": "c", "id": "\\u00e9\\ud83d\\ude00"}', None),
        (b'{"id": "a", "community": "c", "nsfw": true, "ts": "2024-02-30T00:00:00Z"}', "bad_field"),
    ],
)
def test_reasons(spark, value, reason):
    raw = spark.createDataFrame(
        [(None, value, "submissions", 0, 1, dt.datetime(2024, 6, 1))],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp",
    )
    got = REC.with_decoding(raw).select("reason").first().reason
    assert got == reason


def test_publish_round_trip(spark):
    path = data_folder("odd")
    posts = spark.read.parquet(os.path.join(path, "posts.parquet"))
    published = REC.publish_posts(posts)
    assert published.filter(F.col("key").isNotNull()).count() == 0
    for r in published.limit(200).collect():
        obj = json.loads(r.value)
        assert set(obj) == {"id", "ts", "community", "nsfw", "title", "author", "self_text"}
        assert obj["ts"].endswith("Z")
    raw = published.select(
        "key", F.col("value").cast("binary").alias("value"), F.lit("submissions").alias("topic"),
        F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
    )
    back = REC.decode_posts(raw).select("id", "ts", "community", "nsfw", "title", "author", "self_text")
    keep = posts.filter((F.col("id") != "") & (F.col("community") != "")).select(
        "id", "ts", "community", "nsfw", "title", "author", "self_text"
    )
    assert_same_rows(spark_rows(back), spark_rows(keep))


def test_field_map_reads_other_wire_names(spark):
    # A made-up record using other field names.
    value = b'{"id": "a", "created": "2024-06-01T00:00:00Z", "subreddit": "c", "over_18": false, "selftext": "x"}'
    raw = spark.createDataFrame(
        [(None, value, "submissions", 0, 1, dt.datetime(2024, 6, 1))],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp",
    )
    names = {"ts": "created", "community": "subreddit", "nsfw": "over_18", "self_text": "selftext"}
    post = REC.decode_posts(raw, names).first()
    assert (post.id, post.community, post.nsfw, post.self_text) == ("a", "c", False, "x")
    assert REC.quarantine_records(raw, names).count() == 0
    assert REC.quarantine_records(raw).first().reason == "missing_field"
