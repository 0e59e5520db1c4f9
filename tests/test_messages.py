"""Jobs over the metric feed against a plain-Python reading of the messages."""

import json
import os
import re
from collections import defaultdict

import pandas as pd
import pytest

from postwatch.plans import queries as Q
from tests.conftest import data_folder
from tests.helpers import assert_same_rows, rows_of, spark_rows

KNOWN = {"COUNT_STREAM", "POSTS_PER_MINUTE", "REDDIT_MENTIONS_BATCH", "REDDIT_POSTS_PROPORTION",
         "WORD_COUNT_BATCH", "NSFW_COUNT_BATCH"}
LISTS = {"REDDIT_MENTIONS_BATCH": ("subreddit", "count"), "REDDIT_POSTS_PROPORTION": ("subreddit", "count"),
         "WORD_COUNT_BATCH": ("word", "count"), "NSFW_COUNT_BATCH": ("key", "value")}
FOLDERS = ["sf0.1", "odd"]


def load(folder):
    m = pd.read_parquet(os.path.join(data_folder(folder), "metric_messages.parquet"))
    for c in ("window_start", "window_end"):
        m[c] = m[c].dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
    out = []
    for r in m.itertuples(index=False):
        try:
            obj = json.loads(r.value) if r.value is not None else None
        except ValueError:
            obj = None
        out.append((r, obj))
    return out


def integer(x):
    if isinstance(x, bool):
        return None
    if isinstance(x, int):
        return x
    if isinstance(x, str) and re.fullmatch("[0-9]+", x):
        return int(x)
    return None


def valid(r, obj):
    if r.type not in KNOWN or not isinstance(obj, dict):
        return False
    if r.type in LISTS:
        return isinstance(obj.get("data"), dict) and isinstance(obj["data"].get("data"), list)
    return True


def data_of(obj):
    return obj.get("data") if isinstance(obj.get("data"), dict) else {}


def newest(msgs, keyf):
    best = {}
    for r, obj in msgs:
        k = keyf(r)
        if k not in best or r.offset > best[k][0].offset:
            best[k] = (r, obj)
    return list(best.values())


def band(c):
    return "0-50" if c < 50 else "50-80" if c < 80 else "80-100" if c < 100 else "100+"


@pytest.mark.parametrize("folder", FOLDERS)
def test_message_rate_bands(spark, folder):
    msgs = [(r, o) for r, o in load(folder) if r.type == "COUNT_STREAM" and valid(r, o)
            and integer(data_of(o).get("count")) is not None]
    exp = [(r.topic, r.window_start, r.window_end, integer(data_of(o)["count"]), band(integer(data_of(o)["count"])))
           for r, o in newest(msgs, lambda r: (r.topic, r.window_start))]
    assert_same_rows(spark_rows(Q.message_rate_bands(spark, data_folder(folder))), rows_of(pd.DataFrame(exp)))


@pytest.mark.parametrize("folder", FOLDERS)
def test_message_recent_minutes(spark, folder):
    msgs = [(r, o) for r, o in load(folder) if r.type == "POSTS_PER_MINUTE" and valid(r, o)
            and integer(data_of(o).get("count")) is not None]
    per_topic = defaultdict(list)
    for r, o in newest(msgs, lambda r: (r.topic, r.window_start)):
        per_topic[r.topic].append((r, o))
    exp = []
    for topic, items in per_topic.items():
        last = sorted(items, key=lambda x: x[0].window_start)[-3:]
        for i, (r, o) in enumerate(last, start=1):
            t = data_of(o).get("time")
            exp.append((topic, r.window_start, r.window_end, integer(data_of(o)["count"]),
                        t if isinstance(t, str) else (None if t is None else json.dumps(t)), i))
    assert_same_rows(spark_rows(Q.message_recent_minutes(spark, data_folder(folder))), rows_of(pd.DataFrame(exp)))


def _items(folder, tags):
    msgs = [(r, o) for r, o in load(folder) if r.type in tags and valid(r, o)]
    out = []
    for r, o in newest(msgs, lambda r: (r.topic, r.type, r.window_start)):
        lab, num = LISTS[r.type]
        for e in o["data"]["data"]:
            e = e if isinstance(e, dict) else {}
            label = e.get(lab) if isinstance(e.get(lab), str) else None
            out.append((r, label, integer(e.get(num))))
    return out


def _ranked(groups, limit):
    exp = []
    for (topic, ws, we), items in groups.items():
        items.sort(key=lambda x: (-x[1], x[0].encode("utf-32-be")))
        for i, (name, cnt) in enumerate(items, start=1):
            if limit and i > limit:
                break
            exp.append((topic, ws, we, name, cnt, i))
    return exp


@pytest.mark.parametrize("folder", FOLDERS)
def test_message_top_communities(spark, folder):
    groups = defaultdict(list)
    for r, label, cnt in _items(folder, {"REDDIT_MENTIONS_BATCH"}):
        if label is not None and cnt is not None and label not in ("__OTHERS__", "__Others__"):
            groups[(r.topic, r.window_start, r.window_end)].append((label, cnt))
    exp = _ranked(groups, 5)
    assert_same_rows(spark_rows(Q.message_top_communities(spark, data_folder(folder))), rows_of(pd.DataFrame(exp)))


@pytest.mark.parametrize("folder", FOLDERS)
def test_message_top_words(spark, folder):
    groups = defaultdict(list)
    for r, label, cnt in _items(folder, {"WORD_COUNT_BATCH"}):
        if label is not None and cnt is not None:
            groups[(r.topic, r.window_start, r.window_end)].append((label, cnt))
    exp = _ranked(groups, 0)
    assert_same_rows(spark_rows(Q.message_top_words(spark, data_folder(folder))), rows_of(pd.DataFrame(exp)))


@pytest.mark.parametrize("folder", FOLDERS)
def test_message_nsfw_share(spark, folder):
    msgs = [(r, o) for r, o in load(folder) if r.type == "NSFW_COUNT_BATCH" and valid(r, o)]
    exp = []
    for r, o in newest(msgs, lambda r: (r.topic, r.window_start)):
        value = total = 0
        for e in o["data"]["data"]:
            e = e if isinstance(e, dict) else {}
            v = integer(e.get("value")) or 0
            total += v
            if isinstance(e.get("key"), str) and e["key"].lower() == "nsfw":
                value += v
        exp.append((r.topic, r.window_start, r.window_end, value, total, value / total if total else None))
    assert_same_rows(spark_rows(Q.message_nsfw_share(spark, data_folder(folder))), rows_of(pd.DataFrame(exp)))


@pytest.mark.parametrize("folder", FOLDERS)
def test_message_category_shares(spark, folder):
    groups = defaultdict(list)
    for r, label, cnt in _items(folder, {"REDDIT_MENTIONS_BATCH", "REDDIT_POSTS_PROPORTION"}):
        if label is not None and cnt is not None:
            groups[(r.topic, r.type, r.window_start, r.window_end)].append((label, cnt))
    exp = []
    for (topic, typ, ws, we), items in groups.items():
        s = sum(c for _, c in items)
        exp += [(topic, typ, ws, we, n, c, c / s if s else None) for n, c in items]
    assert_same_rows(spark_rows(Q.message_category_shares(spark, data_folder(folder))), rows_of(pd.DataFrame(exp)))


@pytest.mark.parametrize("folder", FOLDERS)
def test_route_metrics(spark, folder):
    exp = []
    for r, o in load(folder):
        if not valid(r, o):
            continue
        d = data_of(o)
        dur = integer(d.get("duration"))
        if r.type in LISTS:
            lab, num = LISTS[r.type]
            for i, e in enumerate(d["data"], start=1):
                e = e if isinstance(e, dict) else {}
                exp.append((r.topic, r.offset, r.type, r.window_start, r.window_end, i,
                            e.get(lab) if isinstance(e.get(lab), str) else None, integer(e.get(num)), dur))
        else:
            t = d.get("time") if r.type == "POSTS_PER_MINUTE" else None
            exp.append((r.topic, r.offset, r.type, r.window_start, r.window_end, 1,
                        t if (t is None or isinstance(t, str)) else json.dumps(t), integer(d.get("count")), dur))
    assert_same_rows(spark_rows(Q.route_metrics(spark, data_folder(folder))), rows_of(pd.DataFrame(exp)))


@pytest.mark.parametrize("folder", FOLDERS)
def test_latest_metrics(spark, folder):
    best = {}
    for r, o in load(folder):
        if valid(r, o):
            k = (r.topic, r.type)
            if k not in best or (r.window_end, r.offset) > (best[k].window_end, best[k].offset):
                best[k] = r
    exp = [(r.topic, r.type, r.window_start, r.window_end, r.offset, r.value) for r in best.values()]
    assert_same_rows(spark_rows(Q.latest_metrics(spark, data_folder(folder))), rows_of(pd.DataFrame(exp)))


@pytest.mark.parametrize("folder", FOLDERS)
def test_changed_metrics(spark, folder):
    groups = defaultdict(list)
    for r, o in load(folder):
        if valid(r, o):
            groups[(r.topic, r.type)].append((r, o))
    exp = []
    for items in groups.values():
        items.sort(key=lambda x: (x[0].window_start, x[0].offset))
        prev = object()
        for r, o in items:
            d = o.get("data", None)
            canon = json.dumps(d, sort_keys=True) if "data" in o else None
            if canon != prev:
                exp.append((r.topic, r.offset, r.type, r.window_start, r.value))
            prev = canon
    assert_same_rows(spark_rows(Q.changed_metrics(spark, data_folder(folder))), rows_of(pd.DataFrame(exp)))


@pytest.mark.parametrize("folder", FOLDERS)
def test_metric_history(spark, folder):
    msgs = []
    for r, o in load(folder):
        if r.type in ("COUNT_STREAM", "POSTS_PER_MINUTE") and isinstance(o, dict):
            d = data_of(o)
            if integer(d.get("count")) is not None and integer(d.get("duration")) is not None:
                msgs.append((r, o))
    exp = []
    for r, o in newest(msgs, lambda r: (r.topic, r.type, r.window_start)):
        d = data_of(o)
        t = d.get("time") if r.type == "POSTS_PER_MINUTE" else None
        exp.append((r.topic, r.type, r.window_start, r.window_end, integer(d["count"]), integer(d["duration"]),
                    t if (t is None or isinstance(t, str)) else json.dumps(t), r.window_start.date()))
    got = Q.metric_history(spark, data_folder(folder))
    assert_same_rows(spark_rows(got), rows_of(pd.DataFrame(exp)))


@pytest.mark.parametrize("folder", FOLDERS)
def test_dashboard_feed(spark, folder):
    msgs = load(folder)
    by_key = {(r.topic, r.offset): r.value for r, _ in msgs}
    rows = Q.dashboard_feed(spark, data_folder(folder)).collect()
    assert len(rows) == sum(1 for r, _ in msgs if r.value is not None)
    for row in rows:
        frame = json.loads(row.frame)
        assert frame == {"type": "[Kafka] Add message", "message": by_key[(row.topic, row.offset)]}
