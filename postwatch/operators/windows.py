"""Windowed counting, empty-window filling and running maxima."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postwatch.functions.time import window_grid, window_index, window_of


def windowed_counts(
    df: DataFrame,
    keys: Sequence[str | Column],
    seconds: int,
    ts: str = "ts",
    name: str = "count",
    offset_us: int = 0,
    slide: int | None = None,
) -> DataFrame:
    """Rows per (window, *keys); one row per group holding at least one row.

    Planned as a partial aggregate in every task and a final one after the
    shuffle, so a hot key costs one row per task, not one task for the key.
    """
    return df.groupBy(window_of(ts, seconds, offset_us, slide), *keys).agg(F.count(F.lit(1)).alias(name))


def counts_with_empty_windows(
    df: DataFrame,
    seconds: int,
    ts: str = "ts",
    span: DataFrame | None = None,
    name: str = "count",
    offset_us: int = 0,
) -> DataFrame:
    """Rows per window for every window from the earliest to the latest ``ts`` of ``span``.

    Data rows weigh 1 and grid rows 0, and both are summed in one aggregate,
    so filling the empty windows adds no join and no second shuffle.
    ``span`` (default ``df``) sets the range of windows.
    """
    span = df if span is None else span
    data = df.select(window_of(ts, seconds, offset_us), F.lit(1).alias("weight"))
    grid = window_grid(span, seconds, ts, offset_us).select("window", F.lit(0).alias("weight"))
    return (
        data.unionByName(grid)
        .groupBy("window")
        .agg(F.sum("weight").cast("long").alias(name))
    )


def with_max_before(df: DataFrame, keys: Sequence[str], time: str, order: Sequence[str | Column], **values: Column) -> DataFrame:
    """Adds, for each of ``values``, its maximum over the rows of the same ``keys`` that come before.

    Rows are ordered by ``time``, then ``order``.  Each day is ordered on
    its own, and the maximum of all earlier days comes from a table with one
    row a day, so no key's whole history is in one task.  Null for the first
    row of a key, and where all earlier values are null.
    """
    day = F.coalesce(window_index(time, 86_400), F.lit(-(1 << 40)))
    rows = df.withColumn("_day", day)
    own = Window.partitionBy(*keys, "_day").orderBy(time, *order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(*keys, "_day").agg(*[F.max(c).alias(f"_{n}") for n, c in values.items()])
    days = days.select(
        *[F.col(k).alias(f"_key{i}") for i, k in enumerate([*keys, "_day"])], *[F.max(f"_{n}").over(earlier).alias(f"_{n}") for n in values]
    )
    same = F.lit(True)
    for i, k in enumerate([*keys, "_day"]):
        same = same & F.col(k).eqNullSafe(F.col(f"_key{i}"))
    joined = rows.select("*", *[F.max(c).over(own).alias(n) for n, c in values.items()]).join(days, same)
    return joined.select(*df.columns, *[F.greatest(n, f"_{n}").alias(n) for n in values])
