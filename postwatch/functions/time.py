"""Time windows.

Windows are tumbling, ``[start, end)``, aligned to the epoch and computed in
UTC.  Operators carry Spark's ``window`` struct between stages (it holds the
event-time marker that chained streaming aggregates need) and flatten it to
``window_start`` / ``window_end`` at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS = 1_000_000


def window_of(ts: str | Column, seconds: int, offset_us: int = 0, slide: int | None = None) -> Column:
    """Window struct of ``seconds`` over ``ts``; windows start ``offset_us`` after epoch multiples.

    With ``slide`` shorter than ``seconds`` the windows overlap and a row
    falls in several; by default they tumble.
    """
    if slide is not None and slide != seconds:
        return F.window(
            ts, f"{seconds} seconds", f"{slide} seconds", f"{offset_us % (slide * MICROS)} microseconds"
        ).alias("window")
    if offset_us:
        return F.window(ts, f"{seconds} seconds", startTime=f"{offset_us % (seconds * MICROS)} microseconds").alias("window")
    return F.window(ts, f"{seconds} seconds").alias("window")


def window_from_index(idx: Column, seconds: int, offset_us: int = 0) -> Column:
    """The window struct whose start is ``idx * seconds`` (plus the offset) after the epoch."""
    us = seconds * MICROS
    off = offset_us % us
    return F.struct(
        F.timestamp_micros(idx * F.lit(us) + F.lit(off)).alias("start"),
        F.timestamp_micros((idx + 1) * F.lit(us) + F.lit(off)).alias("end"),
    ).alias("window")


def window_index(ts: str | Column, seconds: int, offset_us: int = 0) -> Column:
    """Window number of ``ts`` (epoch-aligned unless an offset is given)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    us = seconds * MICROS
    shifted = F.unix_micros(ts) - F.lit(offset_us % us)
    # An exact multiple of the window length divides without rounding.
    return ((shifted - F.pmod(shifted, F.lit(us))) / F.lit(us)).cast("long")


def window_grid(df: DataFrame, seconds: int, ts: str = "ts", offset_us: int = 0) -> DataFrame:
    """Every window from the one holding the earliest ``ts`` to the one holding the latest.

    The bounds are one global min/max of the raw ``ts`` (partial per task,
    one row to merge), so the grid costs a pruned scan of one column; grids
    of different window sizes over the same input share that aggregate, and
    Spark reuses its exchange within one plan.  The grid's size is the time
    span divided by the window length and does not grow with the row count.
    Days are listed first and dealt to tasks, which list the windows of each
    day, so no array holds more than one day.  An empty input gives no windows.
    """
    per_day = max(1, 86_400 // seconds)
    bounds = df.agg(F.min(ts).alias("lo"), F.max(ts).alias("hi"))
    lo, hi = (window_index(F.col(c), seconds, offset_us).alias(c) for c in ("lo", "hi"))
    day = lambda c: F.floor(F.col(c) / F.lit(per_day))
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    days = bounds.select(lo, hi).select("lo", "hi", F.explode(F.sequence(day("lo"), day("hi"))).alias("day"))
    first = F.col("day") * per_day
    windows = F.sequence(F.greatest("lo", first), F.least("hi", first + (per_day - 1)))
    return days.repartition(tasks, "day").select(F.explode(windows).alias("idx")).select(
        window_from_index(F.col("idx"), seconds, offset_us)
    )


def flatten_window(df: DataFrame) -> DataFrame:
    """Replace the ``window`` struct by ``window_start`` and ``window_end`` in front."""
    rest = [c for c in df.columns if c != "window"]
    return df.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *rest,
    )


def hhmm(ts: Column) -> Column:
    """``HH:mm`` of ``ts`` in UTC, whatever the session time zone."""
    secs = F.pmod(F.unix_seconds(ts), F.lit(86400))
    return F.format_string("%02d:%02d", F.floor(secs / 3600), F.floor(F.pmod(secs, F.lit(3600)) / 60))
