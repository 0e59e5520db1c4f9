"""Reading metric topics that were written at least once."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout


def _changed() -> Callable:
    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches), ignore_index=True).sort_values("offset", kind="stable")
        last = dict(state.get[0]) if state.exists else {}
        before = rows.groupby("_window")["_content"].shift()
        before = before.where(before.notna(), rows["_window"].map(last))
        last.update(zip(rows["_window"], rows["_content"]))
        state.update((last,))
        yield rows[rows["_content"] != before].drop(columns=["_hour", "_window", "_content"])

    return step


def without_repeats(messages: DataFrame) -> DataFrame:
    """Drops a message of a stream that only repeats the one before it for the same window.

    A message is a repeat if key and value both equal those of the last one
    of its topic, type and window, a null equalling only a null.  Other
    content is a revision and stays.  Each topic must arrive in offset order;
    within a micro-batch any order will do.  State is one digest per
    window and outlives restarts.  The windows of a metric that start in the same hour are
    handled together, as a call for each window would take most of the time.
    Run in append mode.
    """
    part = lambda c: F.coalesce(F.sha2(F.col(c).cast("binary"), 256), F.lit("-"))
    micros = lambda c: F.coalesce(F.unix_micros(F.col(c).cast("timestamp")).cast("string"), F.lit("-"))
    keyed = messages.select(
        "*",
        F.floor(F.unix_micros(F.col("window_start").cast("timestamp")) / 3_600_000_000).alias("_hour"),
        F.concat_ws(" ", micros("window_start"), micros("window_end")).alias("_window"),
        F.concat(part("key"), part("value")).alias("_content"))
    return keyed.groupBy("topic", "type", "_hour").applyInPandasWithState(
        _changed(), messages.schema, "last map<string, string>", "append", GroupStateTimeout.NoTimeout
    )
