"""Keeping a post once per hour of arrival time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postwatch.session import checkpoint_root

ARCHIVE_COLUMNS = ["id", "ts", "arrived_at", "community", "nsfw", "title", "author", "self_text"]
TIE_BREAK = ["nsfw", "title", "author", "self_text", "ts", "community"]


def _kept_times(times: DataFrame, horizon: int) -> DataFrame:
    """Of distinct rows (_key, _us), those more than ``horizon`` after the last kept one of their key.

    A row after a gap of more than ``horizon`` is kept whatever came before
    it.  Every other kept row is the first one more than ``horizon`` after a
    kept row.  Such links are found within spans as long as the horizon, and
    followed in jumps that double in length, so no task ever holds all times
    of one key.
    """
    checkpoint_root(times.sparkSession)
    times = times.withColumn("_span", F.floor(F.col("_us") / max(horizon, 1)))
    order = Window.partitionBy("_key").orderBy("_span")
    # A row for each key and span that holds any time.
    spans = times.groupBy("_key", "_span").agg(F.min("_us").alias("_first"), F.max("_us").alias("_last")).select(
        "*",
        (F.col("_first") - F.lag("_last").over(order) <= horizon).alias("_follows"),
        (F.lead("_first").over(order) - F.col("_last") <= horizon).alias("_goes_on"),
        F.min("_first").over(Window.partitionBy("_key").orderBy(F.desc("_span")).rangeBetween(Window.unboundedPreceding, -2)).alias("_later"))
    starts = spans.where(~F.coalesce("_follows", F.lit(False))).select("_key", F.col("_first").alias("_us"))
    links = _links(times.join(spans.where("_follows or _goes_on"), ["_key", "_span"]), horizon).checkpoint()
    found = starts
    while not links.isEmpty():
        reached = found.join(links, ["_key", "_us"]).select("_key", F.col("_next").alias("_us"))
        found = found.union(reached).distinct().checkpoint()
        onward = links.select("_key", F.col("_us").alias("_next"), F.col("_next").alias("_after"))
        links = links.join(onward, ["_key", "_next"]).select("_key", "_us", F.col("_after").alias("_next")).checkpoint()
    return found


def _links(times: DataFrame, horizon: int) -> DataFrame:
    """For each time in a span that goes on, the first time of its key more than ``horizon`` later."""
    none = F.lit(None).cast("long")
    asked = times.where("_goes_on").select(
        "_key", (F.col("_span") + 1).alias("_span"), (F.col("_us") + horizon).alias("_at"), "_us", "_later", none.alias("_time"))
    given = times.where("_follows").select("_key", "_span", F.col("_us").alias("_at"), none.alias("_us"), none.alias("_later"), F.col("_us").alias("_time"))
    # Backwards in time, the last time seen is the next one; at equal times the question comes first.
    back = Window.partitionBy("_key", "_span").orderBy(F.desc("_at"), F.desc_nulls_last("_us")).rowsBetween(Window.unboundedPreceding, 0)
    following = asked.union(given).withColumn("_next", F.min("_time").over(back))
    return following.where("_us is not null").select("_key", "_us", F.coalesce("_next", "_later").alias("_next")).where("_next is not null")


def first_within(posts: DataFrame, hours: float = 1.0) -> DataFrame:
    """Rows not preceded, within ``hours`` of arrival, by an emitted row of the same id.

    A row is emitted unless an earlier emitted row of its id arrived at most
    ``hours`` before it; dropped rows do not extend that span.  Rows of equal
    arrival time are taken in the order nsfw, title, author, self_text, ts,
    community (nulls first).

    The times to keep follow from ids and arrival times alone.  These are
    worked out without texts, and then joined with the rows.  Jobs run as soon
    as this is called; their small tables go to the checkpoint folder.
    """
    horizon = int(hours * 3600 * 1_000_000)
    key = F.coalesce(F.concat(F.lit("="), F.col("id").cast("string")), F.lit(""))
    rows = posts.select(*ARCHIVE_COLUMNS).select("*", key.alias("_key"), F.unix_micros("arrived_at").alias("_us"))
    kept = _kept_times(rows.select("_key", "_us").where("_us is not null").distinct(), horizon)
    chosen = rows.join(kept, ["_key", "_us"])
    first = F.min(F.struct(*TIE_BREAK, F.struct(*ARCHIVE_COLUMNS).alias("row"))).alias("m")
    return chosen.groupBy("_key", "_us").agg(first).select("m.row.*")
