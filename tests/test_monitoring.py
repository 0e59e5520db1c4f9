"""Arrival lag and listing edit history against plain-Python computations."""

import os

import numpy as np
import pandas as pd

from postwatch.plans import queries as Q
from tests.conftest import data_folder


def test_arrival_lag_hourly(spark):
    path = data_folder("sf0.01")
    posts = pd.read_parquet(os.path.join(path, "posts.parquet"))
    lag = (posts.arrived_at - posts.ts).dt.total_seconds()
    hour = posts.ts.dt.floor("h").dt.tz_localize(None)
    got = Q.arrival_lag_hourly(spark, path).toPandas().set_index("window_start")
    for h, group in lag.groupby(hour):
        row = got.loc[h]
        assert row.posts == len(group)
        assert row.early == (group < 0).sum()
        assert row.over_delay == (group > 30).sum()
        assert row.max_lag_s == group.max()
        for q, col in ((0.5, "p50_lag_s"), (0.95, "p95_lag_s"), (0.99, "p99_lag_s")):
            rank = (group <= row[col]).mean()
            assert abs(rank - q) <= 1 / 10000 + 1 / len(group) + 1e-9 or np.isclose(row[col], np.quantile(group, q, method="inverted_cdf"))
    assert len(got) == hour.nunique()


def test_listing_edit_history(spark):
    path = data_folder("sf0.01")
    caps = pd.read_parquet(os.path.join(path, "listing_captures.parquet"))
    keys = ["id", "title", "author", "self_text"]
    expected = caps.fillna({"title": "\0", "author": "\0", "self_text": "\0"}).groupby(keys).size()
    got = Q.listing_edit_history(spark, path).toPandas()
    assert len(got) == len(expected)
    assert got.captures.sum() == len(caps)
    per_id = got.groupby("id").version.agg(["min", "max", "count"])
    assert (per_id["min"] == 1).all() and (per_id["max"] == per_id["count"]).all()
    assert set(got.id) == set(caps.id)
