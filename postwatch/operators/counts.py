"""Count metrics over time windows.

All operators take the typed post table (``ts``, ``community``, ``nsfw``,
``self_text`` ...) and return lazy DataFrames that still carry Spark's
``window`` struct; ``flatten_window`` turns it into ``window_start`` and
``window_end``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwatch.functions.time import hhmm, window_grid, window_of
from postwatch.operators.windows import counts_with_empty_windows, windowed_counts
from postwatch.profiles import COARSE, Profile
from postwatch.schema import NOT_NSFW, NSFW


def project_posts(posts: DataFrame, *cols: str) -> DataFrame:
    """``ts`` and the columns a metric needs; the scan then reads only those."""
    return posts.select("ts", *cols)


def repeated_keys(counts: DataFrame, min_count: int = 2, count: str = "count") -> DataFrame:
    """Drops keys seen fewer than ``min_count`` times in their window (a HAVING clause)."""
    return counts.filter(F.col(count) >= min_count)


def sfw_posts(posts: DataFrame) -> DataFrame:
    """Posts whose NSFW flag is false."""
    return posts.filter(~F.col("nsfw"))


def label_nsfw(posts: DataFrame) -> DataFrame:
    """Adds ``label``: NSFW when the flag is true, else NOT_NSFW."""
    return posts.withColumn("label", F.when(F.col("nsfw"), F.lit(NSFW)).otherwise(F.lit(NOT_NSFW)))


def eligible_posts(posts: DataFrame, profile: Profile) -> DataFrame:
    """Posts counted by mentions, distribution and words under ``profile``."""
    return sfw_posts(posts) if profile.drop_nsfw else posts


def post_rate(posts: DataFrame, profile: Profile = COARSE) -> DataFrame:
    """Posts per rate window (3 s), a raw count never divided by the duration.

    ``coarse`` reports every window between the first and the last post,
    empty ones with 0; ``fine`` only windows holding posts.
    """
    size = profile.rate_window
    if profile.fill_empty:
        counts = counts_with_empty_windows(posts.select("ts"), size)
    else:
        counts = windowed_counts(posts.select("ts"), [], size)
    return counts.withColumn("duration", F.lit(size))


def posts_per_minute(posts: DataFrame, ts: str = "ts", offset_us: int = 0) -> DataFrame:
    """Posts per 60 s window for every minute of the range, with the window end as ``HH:mm``."""
    counts = counts_with_empty_windows(posts.select(ts), 60, ts=ts, offset_us=offset_us)
    return counts.withColumn("duration", F.lit(60)).withColumn("time", hhmm(F.col("window.end")))


def community_counts(posts: DataFrame, seconds: int = 30) -> DataFrame:
    """Posts per (window, community); names compared exactly."""
    return windowed_counts(posts, ["community"], seconds)


def community_mentions(posts: DataFrame, profile: Profile = COARSE) -> DataFrame:
    """Communities with two or more posts per window, the rest folded into one row.

    The fold row counts the one-post communities of the window.  In
    ``coarse`` it is present in every window from the first post to the last
    (NSFW posts included in that range), 0 when there are none; in ``fine``
    it exists only when above 0.
    """
    size = profile.keyed_window
    counts = community_counts(eligible_posts(posts, profile).select("ts", "community"), size)
    return folded_mentions(counts, profile, window_grid(posts.select("ts"), size) if profile.fold_always else None)


def folded_mentions(counts: DataFrame, profile: Profile, grid: DataFrame | None) -> DataFrame:
    """Mentions from post counts per (window, community); ``grid`` holds the windows that must have a fold row."""
    named = counts.filter(F.col("count") >= 2)
    singles = counts.filter(F.col("count") == 1).select("window", F.lit(1).alias("weight"))
    if grid is not None:
        singles = singles.unionByName(grid.select("window", F.lit(0).alias("weight")))
    folded = singles.groupBy("window").agg(F.sum("weight").cast("long").alias("count"))
    folded = folded.select("window", F.lit(profile.fold_label).alias("community"), "count")
    return named.unionByName(folded)


def distribution_label(n: F.Column, prefix: str) -> F.Column:
    """``<prefix>1 Post`` for one post, else ``<prefix><n>Posts`` (no space)."""
    return F.when(n == 1, F.lit(prefix + "1 Post")).otherwise(
        F.concat(F.lit(prefix), n.cast("string"), F.lit("Posts"))
    )


def posts_distribution(posts: DataFrame, profile: Profile = COARSE) -> DataFrame:
    """How many communities had exactly ``n_posts`` eligible posts in each window."""
    counts = community_counts(
        eligible_posts(posts, profile).select("ts", "community"), profile.keyed_window
    )
    return distribution_of(counts, profile)


def distribution_of(counts: DataFrame, profile: Profile) -> DataFrame:
    """The distribution from post counts per (window, community)."""
    return (
        counts.groupBy("window", F.col("count").alias("n_posts"))
        .agg(F.count(F.lit(1)).alias("count"))
        .select("window", "n_posts", distribution_label(F.col("n_posts"), profile.bucket_prefix).alias("label"), "count")
    )


def nsfw_counts(posts: DataFrame, profile: Profile = COARSE) -> DataFrame:
    """Posts per (window, NSFW label); a label with no posts in a window has no row."""
    labelled = label_nsfw(posts.select("ts", "nsfw"))
    return windowed_counts(labelled, ["label"], profile.keyed_window)


def nsfw_label_list(nsfw: F.Column, not_nsfw: F.Column) -> F.Column:
    """``[{key, value}]`` of the two labels in name order, a label with no posts left out."""
    items = F.array(
        F.struct(F.lit(NOT_NSFW).alias("key"), not_nsfw.cast("long").alias("value")),
        F.struct(F.lit(NSFW).alias("key"), nsfw.cast("long").alias("value")),
    )
    return F.filter(items, lambda x: x["value"] > 0)


def nsfw_lists(posts: DataFrame, seconds: int, grid: DataFrame | None = None) -> DataFrame:
    """Per window, the NSFW-count list in one aggregate (both labels counted conditionally).

    With only two labels there is no need to count per (window, label) and
    pack in a second shuffle.  Windows of ``grid`` without posts get an
    empty list.
    """
    data = posts.select(window_of("ts", seconds), F.col("nsfw").cast("int").alias("hit"), F.lit(1).alias("weight"))
    if grid is not None:
        data = data.unionByName(grid.select("window", F.lit(0).alias("hit"), F.lit(0).alias("weight")))
    counts = data.groupBy("window").agg(F.sum("hit").alias("n"), F.sum("weight").alias("all"))
    return counts.select("window", nsfw_label_list(F.col("n"), F.col("all") - F.col("n")).alias("data"))


def nsfw_share(posts: DataFrame, seconds: int, every_window: bool, target: str = NSFW) -> DataFrame:
    """NSFW posts (``value``) against all posts (``total``) per window, with ``share``.

    The target label is matched without regard to case.  With
    ``every_window`` the windows between the first and the last post that
    hold nothing appear with 0 and a null share.
    """
    labelled = label_nsfw(posts.select("ts", "nsfw"))
    hit = (F.lower(F.col("label")) == F.lit(target.lower())).cast("long")
    data = labelled.select(window_of("ts", seconds), hit.alias("hit"), F.lit(1).alias("weight"))
    if every_window:
        grid = window_grid(posts.select("ts"), seconds).select(
            "window", F.lit(0).cast("long").alias("hit"), F.lit(0).alias("weight")
        )
        data = data.unionByName(grid)
    return data.groupBy("window").agg(
        F.sum("hit").cast("long").alias("value"),
        F.sum("weight").cast("long").alias("total"),
    ).withColumn("share", F.try_divide(F.col("value").cast("double"), F.col("total")))


def community_hourly_counts(posts: DataFrame) -> DataFrame:
    """Posts and NSFW posts per (hour, community) over the whole archive."""
    return posts.groupBy(window_of("ts", 3600), "community").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("nsfw")).alias("nsfw_posts"),
    )
