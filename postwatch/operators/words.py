"""Word metrics and whole-token pattern searches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwatch.functions.text import (
    EMAIL_PATTERN,
    URL_PATTERN,
    kept_words,
    kept_words_with_position,
    utf16_length,
    whitespace_tokens,
)
from postwatch.functions.time import window_of
from postwatch.operators.counts import eligible_posts
from postwatch.profiles import COARSE, Profile


def tokenize_posts(posts: DataFrame, profile: Profile = COARSE, *keep: str) -> DataFrame:
    """One row per kept token: ``keep`` columns, ``position`` and ``word``.

    The text is lower-cased with full Unicode case mapping, stripped of
    U+0000..U+0020 at both ends and split at space, tab, ':', ')', '@', '.'
    and ','.  ``fine`` strips every piece again.  ``position`` is the 1-based
    index among all pieces before the length filter, which keeps lengths
    ``min_word_len..max_word_len`` in UTF-16 code units.  Null text gives no
    rows.
    """
    cols = list(keep) or ["id", "ts"]
    tokens = kept_words_with_position(
        F.col("self_text"), profile.trim_tokens, profile.min_word_len, profile.max_word_len
    )
    return posts.select(*cols, F.inline(tokens))


def filter_token_length(tokens: DataFrame, min_len: int, max_len: int, word: str = "word") -> DataFrame:
    """Token rows whose length in UTF-16 code units is ``min_len..max_len`` inclusive."""
    return tokens.filter(utf16_length(F.col(word)).between(min_len, max_len))


def word_counts(posts: DataFrame, profile: Profile = COARSE, seconds: int | None = None) -> DataFrame:
    """Occurrences of each word per window; only words seen ``min_word_count`` times or more.

    Tokens are exploded in the scan's task and counted with a partial
    aggregate before the shuffle, so each task ships one row per distinct
    (window, word) it saw.
    """
    seconds = profile.keyed_window if seconds is None else seconds
    eligible = eligible_posts(posts, profile).select("ts", "self_text")
    words = eligible.select(window_of("ts", seconds), F.explode(profile_words(profile)).alias("word"))
    return (
        words.groupBy("window", "word")
        .agg(F.count(F.lit(1)).alias("count"))
        .filter(F.col("count") >= profile.min_word_count)
    )


def profile_words(profile: Profile, text: str = "self_text") -> F.Column:
    """The kept words of ``text`` under ``profile`` as an array."""
    return kept_words(F.col(text), profile.trim_tokens, profile.min_word_len, profile.max_word_len)


def _pattern_tokens(posts: DataFrame, pattern: str) -> DataFrame:
    matches = F.filter(whitespace_tokens(F.col("self_text")), lambda t: t.rlike(pattern))
    tokens = posts.select("id", F.explode(matches).alias("token"))
    return (
        tokens.groupBy("id", "token")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def email_tokens(posts: DataFrame) -> DataFrame:
    """Per post id, the whitespace-separated tokens that are, in full, an e-mail address."""
    return _pattern_tokens(posts, EMAIL_PATTERN)


def url_tokens(posts: DataFrame) -> DataFrame:
    """Per post id, the whitespace-separated tokens that are, in full, a lower-case-scheme URL."""
    return _pattern_tokens(posts, URL_PATTERN)


def frequent_words(
    posts: DataFrame, profile: Profile, seconds: int = 3600, min_share: float = 0.001
) -> DataFrame:
    """Words at or above ``min_share`` of a window's kept tokens, with their counts.

    Counts are exact: a partial aggregate per task and a final one per
    (window, word) keep memory per task bounded by the task's distinct words,
    and the per-window token totals come from the same aggregated rows, so
    no extra scan is needed.  Exact counts satisfy any error bound a sketch
    would be held to.
    """
    words = posts.select(window_of("ts", seconds), F.explode(profile_words(profile)).alias("word"))
    counts = words.groupBy("window", "word").agg(F.count(F.lit(1)).alias("count"))
    totals = counts.groupBy("window").agg(F.sum("count").alias("tokens"))
    return (
        counts.join(totals, "window")
        .filter(F.col("count") >= F.col("tokens") * F.lit(min_share))
        .select("window", "word", "count")
    )


def trending_words(posts: DataFrame, profile: Profile, seconds: int = 3600) -> DataFrame:
    """Each word's share of a window's kept words against its share in the window before.

    ``previous_share`` is 0 for a word that the window directly before doesn't
    have, and ``growth`` is null then.  A window's shares are also added to the
    window after it, so both meet in one aggregate and no join of words is needed.
    """
    words = posts.select(window_of("ts", seconds), F.explode(profile_words(profile)).alias("word"))
    counts = words.groupBy("window", "word").agg(F.count(F.lit(1)).alias("count"))
    totals = counts.groupBy("window").agg(F.sum("count").alias("total"))
    shares = counts.join(totals, "window").select(
        F.col("window.start").alias("start"), "word", "count", (F.col("count") / F.col("total")).alias("share"))
    step = F.make_interval(secs=F.lit(seconds))
    after = shares.select((F.col("start") + step).alias("start"), "word", F.col("share").alias("before"))
    both = shares.unionByName(after, allowMissingColumns=True).groupBy("start", "word").agg(
        F.max("count").alias("count"), F.max("share").alias("share"), F.coalesce(F.max("before"), F.lit(0.0)).alias("previous_share"))
    return both.filter("count is not null").select(
        F.col("start").alias("window_start"), (F.col("start") + step).alias("window_end"), "word", "count", "share", "previous_share",
        F.try_divide("share", "previous_share").alias("growth"))
