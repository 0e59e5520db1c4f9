"""Feeds with each post once: from overlapping listing captures and from the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Columns that order captures; the first one gives a post its values.
CAPTURE_ORDER = ["captured_at", "position", "capture_id"]
POST_VALUES = ["id", "ts", "community", "nsfw", "title", "author", "self_text"]


def new_posts_feed(captures: DataFrame, community: str = "all") -> DataFrame:
    """One row per post id with the values of its earliest capture.

    Earliest means smallest ``captured_at``, then ``position``, then
    ``capture_id``; ``first_seen`` is that capture time.  With a community
    name only rows of that community (exact match) count.  The choice is a
    ``min`` over a struct whose leading fields are the ordering, so it is a
    partial aggregate per task followed by one shuffle on ``id``.
    """
    rows = captures if community == "all" else captures.filter(F.col("community") == F.lit(community))
    first = F.min(
        F.struct(*CAPTURE_ORDER, *[c for c in POST_VALUES if c != "id"])
    ).alias("m")
    return rows.groupBy("id").agg(first).select(
        "id", "m.ts", "m.community", "m.nsfw", "m.title", "m.author", "m.self_text",
        F.col("m.captured_at").alias("first_seen"),
    )


def dedup_posts(posts: DataFrame) -> DataFrame:
    """One row per id: the earliest delivered version (smallest ``arrived_at``).

    Ties fall to nsfw false first, then title, author and self_text, nulls
    first, by code point; ``ts`` and ``community`` settle any tie left.
    """
    order = ["arrived_at", "nsfw", "title", "author", "self_text", "ts", "community"]
    first = F.min(F.struct(*order)).alias("m")
    return posts.groupBy("id").agg(first).select(
        "id", "m.ts", "m.arrived_at", "m.community", "m.nsfw", "m.title", "m.author", "m.self_text"
    )
