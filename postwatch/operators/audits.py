"""Audits of what was received: gaps in metric topics and in polled listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwatch.operators.messages import parse_messages
from postwatch.operators.windows import with_max_before
from postwatch.schema import KNOWN_TAGS


def metric_feed_gaps(messages: DataFrame) -> DataFrame:
    """Stretches of time between readable messages of a (topic, type) that none of them covers.

    ``unreadable`` counts the messages that start in such a stretch and can't
    be read.  In order of time, a stretch begins at the latest end so far, and
    the next readable message ends it.
    """
    known = parse_messages(messages.filter(F.col("type").isin(*KNOWN_TAGS)))
    rows = known.select("topic", "type", "window_start", "window_end", "valid").filter("not valid or window_end > window_start")
    # At equal times readable messages come first: they cover their own start.
    end = F.when(F.col("valid"), F.col("window_end"))
    rows = with_max_before(rows, ["topic", "type"], "window_start", [F.desc("valid")], gap_start=end)
    rows = rows.filter("gap_start < window_start or (gap_start = window_start and not valid)")
    gaps = rows.groupBy("topic", "type", "gap_start").agg(
        F.min(F.when(F.col("valid"), F.col("window_start"))).alias("gap_end"), F.count_if(~F.col("valid")).alias("unreadable"))
    return gaps.filter("gap_end is not null").select("topic", "type", "gap_start", "gap_end", "unreadable")


def listing_gaps(captures: DataFrame) -> DataFrame:
    """Captures of a listing that repeat no post of an earlier one, so that posts between them may be missing.

    A capture has a gap before it when all of its ids are new to the
    listing.  So each id is counted at its first capture, and the counts are compared
    with the ids of the captures.
    """
    capture = ["listing", "capture_id"]
    whole = captures.groupBy(*capture).agg(F.min("captured_at").alias("captured_at"), F.min("ts").alias("oldest_shown"), F.max("ts").alias("newest"))
    ids = captures.select(*capture, "id").distinct().join(whole.select(*capture, "captured_at"), capture)
    first = ids.groupBy("listing", "id").agg(F.min(F.struct("captured_at", "capture_id")).alias("first"))
    new = first.groupBy("listing", F.col("first.capture_id").alias("capture_id")).agg(F.count(F.lit(1)).alias("new"))
    shown = ids.groupBy(*capture).agg(F.count(F.lit(1)).alias("shown"))
    ordered = with_max_before(whole, ["listing"], "captured_at", ["capture_id"],
                              previous_captured_at=F.col("captured_at"), newest_seen=F.col("newest"))
    return ordered.filter("previous_captured_at is not null").join(new, capture).join(shown, capture).filter("new = shown").select(
        "listing", "capture_id", "captured_at", "previous_captured_at", "newest_seen", "oldest_shown"
    )
