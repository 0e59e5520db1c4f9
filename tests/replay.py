"""Replay an archive table as a stream: one Parquet file per trigger, in arrival order."""

from __future__ import annotations

import os
import time

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq


def trigger_numbers(table: pa.Table, column: str, seconds: int) -> np.ndarray:
    us = pc.cast(table[column], pa.timestamp("us", tz="UTC")).cast(pa.int64()).to_numpy()
    return us // (seconds * 1_000_000)


def write_triggers(table: pa.Table, landing: str, column: str = "arrived_at", seconds: int = 3,
                   first_index: int = 0) -> int:
    """Writes one file per non-empty trigger with increasing modification times; returns the count."""
    os.makedirs(landing, exist_ok=True)
    trig = trigger_numbers(table, column, seconds)
    order = np.argsort(trig, kind="stable")
    table, trig = table.take(pa.array(order)), trig[order]
    bounds = np.flatnonzero(np.diff(trig)) + 1
    starts = np.concatenate([[0], bounds])
    ends = np.concatenate([bounds, [len(trig)]])
    t0 = time.time() - 10 * len(starts) - 100
    for i, (a, b) in enumerate(zip(starts, ends)):
        n = first_index + i
        path = os.path.join(landing, f"part-{n:06d}.parquet")
        pq.write_table(table.slice(a, b - a), path)
        os.utime(path, (t0 + n, t0 + n))
    return len(starts)


def write_file(table: pa.Table, landing: str, index: int) -> None:
    path = os.path.join(landing, f"part-{index:06d}.parquet")
    pq.write_table(table, path)
    t = time.time() - 50
    os.utime(path, (t, t))
