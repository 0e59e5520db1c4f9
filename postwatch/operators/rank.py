"""Rankings, shares and bands over metric tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_within(
    df: DataFrame,
    group: Sequence[str],
    key: str,
    count: str = "count",
    pinned: str | None = None,
    limit: int = 0,
) -> DataFrame:
    """Adds ``position``: per group, count descending then ``key`` ascending by code point.

    A ``pinned`` key takes position 1 whatever its count.  A positive
    ``limit`` keeps positions 1..limit; Spark plans that as a
    ``WindowGroupLimit`` below the shuffle, so each task keeps at most
    ``limit`` rows per group before the exchange.
    """
    order: list[Column] = []
    if pinned is not None:
        order.append(F.when(F.col(key) == F.lit(pinned), 0).otherwise(1))
    order += [F.col(count).desc(), F.col(key).asc()]
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn("position", F.row_number().over(w).cast("int"))
    if limit and limit > 0:
        ranked = ranked.filter(F.col("position") <= limit)
    return ranked


def shares_within(df: DataFrame, group: Sequence[str], count: str = "count") -> DataFrame:
    """Adds ``share``: the row's count over its group's total, null when that total is 0."""
    total = F.sum(count).over(Window.partitionBy(*group))
    return df.withColumn("share", F.try_divide(F.col(count).cast("double"), total))


# Rate gauge edges: the ranges 0-50, 50-80 and 80-100 posts per window.
RATE_EDGES = (50, 80, 100)


def rate_band(count: Column, edges: Sequence[int] = RATE_EDGES) -> Column:
    """'0-50', '50-80', '80-100' for the gauge ranges (lower edge included), '100+' above."""
    bounds = [0, *edges]
    expr = None
    for lo, hi in zip(bounds, bounds[1:]):
        label = F.lit(f"{lo}-{hi}")
        expr = F.when(count < hi, label) if expr is None else expr.when(count < hi, label)
    return expr.otherwise(F.lit(f"{bounds[-1]}+"))


def latest_n(df: DataFrame, group: Sequence[str], order: str, n: int = 3) -> DataFrame:
    """The ``n`` rows with the greatest ``order`` per group, ``position`` 1 for the oldest."""
    w = Window.partitionBy(*group).orderBy(F.col(order).desc())
    newest = df.withColumn("_recency", F.row_number().over(w)).filter(F.col("_recency") <= n)
    w2 = Window.partitionBy(*group).orderBy(F.col(order).asc())
    return newest.withColumn("position", F.row_number().over(w2).cast("int")).drop("_recency")
