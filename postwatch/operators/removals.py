"""Erasing what authors or moderators removed from every stored copy of a post."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What the source shows in place of a removed text or author.
TEXT_MARKERS = ("[removed]", "[deleted]")
AUTHOR_MARKER = "[deleted]"


def removed_parts(*copies: DataFrame) -> DataFrame:
    """``id, text_removed, author_removed`` for each post that any of the tables shows without its text or author."""
    text = F.coalesce(F.col("self_text").isin(*TEXT_MARKERS), F.lit(False))
    author = F.coalesce(F.col("author") == AUTHOR_MARKER, F.lit(False))
    marks = [c.select("id", text.alias("text_removed"), author.alias("author_removed")) for c in copies]
    marks = [m.filter("id is not null and (text_removed or author_removed)") for m in marks]
    every = marks[0]
    for m in marks[1:]:
        every = every.unionByName(m)
    return every.groupBy("id").agg(F.bool_or("text_removed").alias("text_removed"), F.bool_or("author_removed").alias("author_removed"))


def erase_removed(copies: DataFrame, removed: DataFrame) -> DataFrame:
    """``copies`` with removed texts and authors overwritten; all rows, repeats included, and all columns stay.

    Text and author are judged apart.  A row without an id is left as it is.
    """
    marks = removed.select(F.col("id").alias("_id"), "text_removed", "author_removed")
    joined = copies.join(marks, copies["id"] == marks["_id"], "left")
    cleaned = {
        "self_text": F.when(marks["text_removed"], F.lit(TEXT_MARKERS[0])).otherwise(copies["self_text"]),
        "author": F.when(marks["author_removed"], F.lit(AUTHOR_MARKER)).otherwise(copies["author"]),
    }
    return joined.select(*[cleaned[c].alias(c) if c in cleaned else copies[c] for c in copies.columns])
