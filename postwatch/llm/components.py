"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwatch.llm.storage import stored


def connected(links: DataFrame) -> DataFrame:
    """node and root, the smallest node of its component, for each node of links (a, b).

    Rounds of two steps: each node ties its larger neighbours, then its smaller ones, to the
    smallest node it knows. This keeps components and ends in stars, after a number of rounds
    that grows with the logarithm of the longest path. Each round is written, so nothing
    is computed twice and no link reaches the driver.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .distinct(), "links")
    before = None
    while (now := edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()) != before:
        both = edges.union(edges.select("v", "u"))
        low = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = large.join(large.groupBy("u").agg(F.min("v").alias("m")), "u")
        small = small.select(F.col("v").alias("u"), F.col("m").alias("v")).union(small.select("u", "m"))
        edges, before = stored(small.where("u != v").distinct(), "links"), now
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return stars.union(stars.select("root", "root").distinct())
