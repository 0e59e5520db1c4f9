"""Checking NSFW flags against what other posts suggest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postwatch.functions.text import kept_words
from postwatch.profiles import FINE

#: How many posts of average kind are added to a community's and to a word's own posts.
COMMUNITY_WEIGHT, WORD_WEIGHT = 2, 5


def _log_odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def nsfw_scores(posts: DataFrame) -> DataFrame:
    """``posts``, one row per id, with ``score``, the probability that a post is NSFW as its community and words have it.

    The score starts from the flags in the community and moves by the mean
    evidence of the words in title and text.  A post's own flag is taken
    out of every count, so it can't support itself.  Without known words the
    community decides alone, and a community's only post gets about the overall share.
    """
    flag = F.col("nsfw").cast("long")
    counts = [F.sum(flag).alias("flagged"), F.count(F.lit(1)).alias("posts")]
    all_posts = posts.agg(F.struct(*counts).alias("all")).scalar()
    words = F.array_distinct(kept_words(F.concat_ws(" ", "title", "self_text"), FINE.trim_tokens, FINE.min_word_len, FINE.max_word_len))
    rows = posts.select("id", "community", flag.alias("own"), words.alias("words"), all_posts.alias("all"))
    overall = (F.col("all.flagged") - F.col("own") + 1) / (F.col("all.posts") + 1)
    rows = rows.select("id", "community", "own", "words", overall.alias("overall"))

    def share(weight: int) -> Column:
        return (F.col("flagged") - F.col("own") + weight * F.col("overall")) / (F.col("posts") - 1 + weight)

    used = rows.select("id", "own", "overall", F.explode("words").alias("word"))
    known = used.groupBy("word").agg(F.sum("own").alias("flagged"), F.count(F.lit(1)).alias("posts")).filter("posts > 1")
    # Whole millionths add up to the same sum in any order.
    evidence = F.round((_log_odds(share(WORD_WEIGHT)) - _log_odds(F.col("overall"))) * 1_000_000).cast("long")
    evidence = used.join(known, "word").groupBy("id").agg(F.sum(evidence).alias("evidence"))

    communities = posts.groupBy("community").agg(*counts)
    rows = rows.select("id", "community", "own", "overall", F.size("words").alias("words"))
    rows = rows.join(communities, "community").join(evidence, "id", "left")
    moved = F.coalesce(F.col("evidence") / F.col("words") / 1_000_000, F.lit(0.0))
    odds = F.exp(_log_odds(share(COMMUNITY_WEIGHT)) + moved)
    return rows.select("id", "community", F.col("own").cast("boolean").alias("nsfw"), (odds / (1 + odds)).alias("score"))


def suspect_nsfw_flags(posts: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``nsfw_scores`` with ``suspect``: the flag contradicts the score."""
    return nsfw_scores(posts).withColumn("suspect", F.col("nsfw") != (F.col("score") >= threshold))
