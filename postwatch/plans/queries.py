"""Jobs over the archive folder: each takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds the tables ``posts``, ``post_records``, ``listing_captures``
and ``metric_messages`` as Parquet.  Every job reads whole tables; window
structs are flattened to ``window_start`` / ``window_end`` and columns are in
their documented order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postwatch.functions.time import flatten_window, window_grid, window_of
from postwatch.operators import affinity as AFF
from postwatch.operators import audits as AUDIT
from postwatch.operators import counts as C
from postwatch.operators import dedup as DEDUP
from postwatch.operators import flags as FLAG
from postwatch.operators import lateness as LATE
from postwatch.operators.history import history_rows
from postwatch.operators import messages as M
from postwatch.operators import rank as R
from postwatch.operators import words as W
from postwatch.operators.windows import windowed_counts
from postwatch.plans.corrections import late_corrections
from postwatch.plans.feeds import SWITCHED_ON, metrics_pipeline
from postwatch.plans.repairs import missing_messages
from postwatch.profiles import COARSE, FINE
from postwatch.schema import (
    COUNT_STREAM,
    NSFW_COUNT_BATCH,
    POSTS_PER_MINUTE,
    REDDIT_MENTIONS_BATCH,
    REDDIT_POSTS_PROPORTION,
    WORD_COUNT_BATCH,
)
from postwatch.sources import captures as CAP
from postwatch.session import job_folder
from postwatch.sources import records as REC
from postwatch.sources import sinks as SINK
from postwatch.sources import tables as TB
from postwatch.functions import json as J

WINDOW = ["window_start", "window_end"]


def _posts(spark: SparkSession, folder: str) -> DataFrame:
    return TB.read_posts(spark, folder)


# ------------------------------------------------------------ count metrics

def post_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Posts per 3 s window, every window of the range (coarse)."""
    return flatten_window(C.post_rate(_posts(spark, folder), COARSE)).select(*WINDOW, "count", "duration")


def post_rate_fine(spark: SparkSession, folder: str) -> DataFrame:
    """Posts per 3 s window, windows holding posts only (fine)."""
    return flatten_window(C.post_rate(_posts(spark, folder), FINE)).select(*WINDOW, "count", "duration")


def posts_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Posts per minute with an HH:mm label, every minute of the range."""
    return flatten_window(C.posts_per_minute(_posts(spark, folder))).select(
        *WINDOW, "count", "duration", "time"
    )


def arrival_posts_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Posts per minute on the arrival clock (``arrived_at``)."""
    return flatten_window(C.posts_per_minute(_posts(spark, folder), ts="arrived_at")).select(
        *WINDOW, "count", "time"
    )


def community_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Posts per community per 30 s window, every row counted."""
    return flatten_window(C.community_counts(_posts(spark, folder), 30)).select(*WINDOW, "community", "count")


def community_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Coarse mentions: SFW, 30 s, one-post communities folded into __OTHERS__ in every window."""
    return flatten_window(C.community_mentions(_posts(spark, folder), COARSE))


def community_mentions_fine(spark: SparkSession, folder: str) -> DataFrame:
    """Fine mentions: all posts, 3 s, __Others__ only when above 0."""
    return flatten_window(C.community_mentions(_posts(spark, folder), FINE))


def posts_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Coarse posts-per-community distribution with dashboard labels."""
    return flatten_window(C.posts_distribution(_posts(spark, folder), COARSE))


def posts_distribution_fine(spark: SparkSession, folder: str) -> DataFrame:
    """Fine posts-per-community distribution."""
    return flatten_window(C.posts_distribution(_posts(spark, folder), FINE))


def nsfw_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Posts per NSFW label per 30 s window."""
    return flatten_window(C.nsfw_counts(_posts(spark, folder), COARSE))


def nsfw_counts_fine(spark: SparkSession, folder: str) -> DataFrame:
    """Posts per NSFW label per 3 s window."""
    return flatten_window(C.nsfw_counts(_posts(spark, folder), FINE))


def nsfw_share(spark: SparkSession, folder: str) -> DataFrame:
    """NSFW count, total and share per 30 s window, every window of the range."""
    return flatten_window(C.nsfw_share(_posts(spark, folder), 30, every_window=True))


def nsfw_share_fine(spark: SparkSession, folder: str) -> DataFrame:
    """NSFW count, total and share per 3 s window holding posts."""
    return flatten_window(C.nsfw_share(_posts(spark, folder), 3, every_window=False))


def community_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Posts and NSFW posts per hour and community."""
    return flatten_window(C.community_hourly_counts(_posts(spark, folder)))


def peak_rate_windows(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` busiest 3 s windows: a per-task top-k, then one merge of k rows per task."""
    counts = flatten_window(windowed_counts(_posts(spark, folder).select("ts"), [], 3))
    top = counts.orderBy(F.col("count").desc(), F.col("window_start").asc()).limit(k)
    ranked = R.rank_within(top.withColumn("_all", F.lit(0)), ["_all"], "window_start")
    return ranked.select("position", *WINDOW, "count")


# ------------------------------------------------------------ rankings and shares

def mention_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Each coarse mentions row's share of its window's mention total."""
    m = flatten_window(C.community_mentions(_posts(spark, folder), COARSE))
    return R.shares_within(m, ["window_start"]).select(*WINDOW, "community", "count", "share")


def distribution_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Each distribution row's share of the window's communities."""
    d = flatten_window(C.posts_distribution(_posts(spark, folder), COARSE))
    return R.shares_within(d, ["window_start"]).select(*WINDOW, "n_posts", "label", "count", "share")


def ranked_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Coarse mentions in bar-chart order: __OTHERS__ first, then count descending, name ascending."""
    m = flatten_window(C.community_mentions(_posts(spark, folder), COARSE))
    return R.rank_within(m, ["window_start"], "community", pinned=COARSE.fold_label)


def top_communities(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` busiest named communities per coarse window, fold row dropped by label."""
    m = flatten_window(C.community_mentions(_posts(spark, folder), COARSE))
    named = m.filter(F.col("community") != F.lit(COARSE.fold_label))
    return R.rank_within(named, ["window_start"], "community", limit=k)


def top_communities_share(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Top communities with the share of the window's SFW posts each holds.

    A window's SFW posts are the sum of its mention counts (each folded
    community holds one post), so the total comes from the same rows, with
    no second scan or join.
    """
    m = flatten_window(C.community_mentions(_posts(spark, folder), COARSE))
    with_total = m.withColumn("window_posts", F.sum("count").over(Window.partitionBy("window_start")))
    named = with_total.filter(F.col("community") != F.lit(COARSE.fold_label))
    top = R.rank_within(named, ["window_start"], "community", limit=k)
    return top.select(
        *WINDOW, "community", "count", "position", "window_posts",
        F.try_divide(F.col("count").cast("double"), F.col("window_posts")).alias("share"),
    )


def recent_minutes(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """The last ``n`` per-minute readings, position 1 for the oldest."""
    ppm = flatten_window(C.posts_per_minute(_posts(spark, folder)))
    newest = ppm.orderBy(F.col("window_start").desc()).limit(n)
    ranked = R.latest_n(newest.withColumn("_all", F.lit(0)), ["_all"], "window_start", n)
    return ranked.select(*WINDOW, "count", "time", "position")


def rate_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Each coarse 3 s count placed in the gauge ranges."""
    rate = flatten_window(C.post_rate(_posts(spark, folder), COARSE))
    return rate.select(*WINDOW, "count", R.rate_band(F.col("count")).alias("band"))


# ------------------------------------------------------------ words

def word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Coarse word counts per 30 s window."""
    return flatten_window(W.word_counts(_posts(spark, folder), COARSE))


def word_counts_fine(spark: SparkSession, folder: str) -> DataFrame:
    """Fine word counts per 3 s window."""
    return flatten_window(W.word_counts(_posts(spark, folder), FINE))


def post_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every kept token of every post under the fine rules, with its piece position."""
    return W.tokenize_posts(_posts(spark, folder), FINE, "id", "ts")


def word_count_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Coarse word counts packed per 30 s window, every window of the range."""
    posts = _posts(spark, folder)
    rows = W.word_counts(posts, COARSE)
    packed = M.collect_window(
        rows,
        {"word": F.col("word"), "count": F.col("count")},
        [-F.col("count"), F.col("word")],
        window_grid(posts.select("ts"), COARSE.keyed_window),
    )
    return flatten_window(packed)


def ranked_words(spark: SparkSession, folder: str, max_count: int = 0) -> DataFrame:
    """Fine words ranked per window by count, then word; ``max_count`` 0 keeps all."""
    wc = flatten_window(W.word_counts(_posts(spark, folder), FINE))
    return R.rank_within(wc, ["window_start"], "word", limit=max_count)


def email_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-token e-mail addresses per post id."""
    return W.email_tokens(_posts(spark, folder))


def url_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-token URLs per post id."""
    return W.url_tokens(_posts(spark, folder))


def approx_top_words_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Words at 0.1% or more of an hour's fine tokens, with their counts."""
    return flatten_window(W.frequent_words(_posts(spark, folder), FINE, 3600, 0.001))


def trending_words(spark: SparkSession, folder: str) -> DataFrame:
    """Each fine word's share of an hour's words against its share in the hour before."""
    return W.trending_words(_posts(spark, folder), FINE)


# ------------------------------------------------------------ feeds

def coarse_metric_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Per-minute and NSFW-count messages for every window (coarse, as switched on)."""
    return metrics_pipeline(_posts(spark, folder), COARSE, SWITCHED_ON["coarse"])


def fine_metric_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Word-count and NSFW-count messages per 3 s window (fine, as switched on)."""
    return metrics_pipeline(_posts(spark, folder), FINE, SWITCHED_ON["fine"])


def full_coarse_feed(spark: SparkSession, folder: str) -> DataFrame:
    """All six coarse message types over one input."""
    return metrics_pipeline(_posts(spark, folder), COARSE)


def full_fine_feed(spark: SparkSession, folder: str) -> DataFrame:
    """All five fine message types over one input."""
    return metrics_pipeline(_posts(spark, folder), FINE)


# ------------------------------------------------------------ reading the metric feed

def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return TB.read_metric_messages(spark, folder)


def _valid(spark: SparkSession, folder: str, *tags: str) -> DataFrame:
    m = _messages(spark, folder).filter(F.col("type").isin(*tags))
    return M.parse_messages(m).filter("valid")


def message_rate_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Rate gauge bands from COUNT_STREAM messages, newest offset per topic and window."""
    p = _valid(spark, folder, COUNT_STREAM).withColumn(
        "count", J.as_integer(J.field(F.col("v"), "$.data.count"))
    ).filter(F.col("count").isNotNull())
    best = M.newest_per_window(p.select("topic", "window_start", "window_end", "offset", "count"),
                               ["topic", "window_start"])
    return best.select("topic", *WINDOW, "count", R.rate_band(F.col("count")).alias("band"))


def message_recent_minutes(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """Per topic, the last ``n`` POSTS_PER_MINUTE readings, oldest first."""
    p = _valid(spark, folder, POSTS_PER_MINUTE).select(
        "topic", "window_start", "window_end", "offset",
        J.as_integer(J.field(F.col("v"), "$.data.count")).alias("count"),
        F.variant_get(J.field(F.col("v"), "$.data.time"), "$", "string").alias("time"),
    ).filter(F.col("count").isNotNull())
    best = M.newest_per_window(p, ["topic", "window_start"])
    return R.latest_n(best, ["topic"], "window_start", n).select(
        "topic", *WINDOW, "count", "time", "position"
    )


def _list_items(spark: SparkSession, folder: str, *tags: str) -> DataFrame:
    """Items of the newest valid list message per (topic, type, window_start)."""
    p = _valid(spark, folder, *tags).select("topic", "type", "window_start", "window_end", "offset", "value")
    best = M.newest_per_window(p, ["topic", "type", "window_start"])
    return M.route_metrics(best.select("topic", "offset", "type", "window_start", "window_end", "value"))


def message_top_communities(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Top ``k`` named communities of each mentions message."""
    items = _list_items(spark, folder, REDDIT_MENTIONS_BATCH).filter(
        F.col("item").isNotNull() & F.col("count").isNotNull()
        & ~F.col("item").isin(COARSE.fold_label, FINE.fold_label)
    ).select("topic", *WINDOW, F.col("item").alias("community"), "count")
    return R.rank_within(items, ["topic", "window_start"], "community", limit=k)


def message_top_words(spark: SparkSession, folder: str, max_count: int = 0) -> DataFrame:
    """Words of each word-count message ranked by count, then word."""
    items = _list_items(spark, folder, WORD_COUNT_BATCH).filter(
        F.col("item").isNotNull() & F.col("count").isNotNull()
    ).select("topic", *WINDOW, F.col("item").alias("word"), "count")
    return R.rank_within(items, ["topic", "window_start"], "word", limit=max_count)


def message_nsfw_share(spark: SparkSession, folder: str) -> DataFrame:
    """NSFW value, total and share of each NSFW-count message."""
    p = _valid(spark, folder, NSFW_COUNT_BATCH)
    best = M.newest_per_window(p.select("topic", "window_start", "window_end", "offset", "v"),
                               ["topic", "window_start"])
    return M.nsfw_item_share(best).select("topic", *WINDOW, "value", "total", "share")


def message_category_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Each mentions or distribution item's share of its message total."""
    items = _list_items(spark, folder, REDDIT_MENTIONS_BATCH, REDDIT_POSTS_PROPORTION).filter(
        F.col("item").isNotNull() & F.col("count").isNotNull()
    )
    shared = R.shares_within(items, ["topic", "type", "window_start"])
    return shared.select("topic", "type", *WINDOW, "item", "count", "share")


def route_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of every routable metric message."""
    return M.route_metrics(_messages(spark, folder)).select(
        "topic", "offset", "type", *WINDOW, "position", "item", "count", "duration"
    )


def latest_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Newest valid message per topic and type."""
    return M.latest_metrics(_messages(spark, folder))


def changed_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Valid messages whose data differs from the one before."""
    return M.changed_metrics(_messages(spark, folder))


def metric_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every rate and per-minute reading per topic, newest offset per window, with its day."""
    return history_rows(_messages(spark, folder))


def metric_feed_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Outages: every stretch of time for which a metric of a topic has no readable message."""
    return AUDIT.metric_feed_gaps(_messages(spark, folder))


def refill_metric_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Sends each metric topic the messages it lacks, made anew from the archive, and returns them."""
    missing = missing_messages(_messages(spark, folder), _posts(spark, folder))
    topics = job_folder(spark, "refilled-topics")
    SINK.write_to_topics(missing, path=topics)
    return spark.read.schema(missing.schema).parquet(topics).select(*missing.columns)


def dashboard_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard frames of every non-null metric message."""
    return M.dashboard_frames(_messages(spark, folder))


# ------------------------------------------------------------ records and listings

def _records(spark: SparkSession, folder: str) -> DataFrame:
    return TB.read_post_records(spark, folder)


def ingest_post_records(spark: SparkSession, folder: str) -> DataFrame:
    """Typed posts decoded from every raw post record."""
    return REC.decode_posts(_records(spark, folder))


def quarantine_records(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records that do not decode, with reason and ERROR message."""
    return REC.quarantine_records(_records(spark, folder))


def recover_rejected_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Posts of quarantined records whose flag or time was only written in another form."""
    return REC.recover_posts(_records(spark, folder))


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined records per topic and reason."""
    return REC.reject_summary(_records(spark, folder))


def record_time_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded records per 3 s window of the broker timestamp."""
    posts = REC.decode_posts(_records(spark, folder))
    counts = windowed_counts(posts.select("record_ts"), [], 3, ts="record_ts")
    return flatten_window(counts).withColumn("duration", F.lit(3))


def publish_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Keyless JSON records of every post row."""
    return REC.publish_posts(_posts(spark, folder))


def new_posts_feed(spark: SparkSession, folder: str, community: str = "all") -> DataFrame:
    """Each post of the listing captures once, as first seen."""
    return CAP.new_posts_feed(TB.read_listing_captures(spark, folder), community)


def listing_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Captures of a listing that came too late to repeat any post already seen."""
    return AUDIT.listing_gaps(TB.read_listing_captures(spark, folder))


def dedup_posts(spark: SparkSession, folder: str) -> DataFrame:
    """One row per post id, the first delivered version."""
    return CAP.dedup_posts(_posts(spark, folder))


def purge_removed_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrites the archive and the captures without removed texts and authors, and returns the rows of both."""
    cleaned = job_folder(spark, "purged")
    SINK.write_purged(_posts(spark, folder), TB.read_listing_captures(spark, folder), cleaned)
    rows = lambda table, name, seen: table.select(
        F.lit(name).alias("source"), "id", F.col(seen).alias("seen_at"), "ts", "community", "nsfw", "title", "author", "self_text")
    return rows(_posts(spark, cleaned), TB.POSTS, "arrived_at").unionByName(
        rows(TB.read_listing_captures(spark, cleaned), TB.LISTING_CAPTURES, "captured_at"))


# ------------------------------------------------------------ communities and flags

def related_communities(spark: SparkSession, folder: str) -> DataFrame:
    """For each community the five others whose authors overlap most with its own."""
    return AFF.related_communities(_posts(spark, folder))


def suspect_nsfw_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Each post's probability of being NSFW as other posts suggest, and whether its flag contradicts it."""
    return FLAG.suspect_nsfw_flags(CAP.dedup_posts(_posts(spark, folder)))


# ------------------------------------------------------------ stream semantics over the archive

def final_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per (30 s window, community) the rows a 30 s-delay watermarked stream keeps."""
    return flatten_window(LATE.final_counts(_posts(spark, folder), 30, 3, 30))


def late_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows a 30 s-delay watermarked stream drops as late, with the rejecting watermark."""
    return LATE.late_posts(_posts(spark, folder), 30, 3, 30)


def late_metric_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Coarse messages that late posts made wrong, with the value that was sent."""
    return late_corrections(_posts(spark, folder), COARSE)


def stream_new_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Posts not already emitted for their id within the last hour of arrival."""
    return DEDUP.first_within(_posts(spark, folder), 1.0)


def running_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Final state of the running 3 s counts: each window's last update."""
    counts = windowed_counts(_posts(spark, folder).select("ts"), [], 3)
    return flatten_window(counts)


def chained_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Fine mentions packed per 3 s window, count descending then community ascending."""
    rows = C.community_mentions(_posts(spark, folder), FINE)
    packed = M.collect_window(
        rows, {"community": F.col("community"), "count": F.col("count")}, [-F.col("count"), F.col("community")]
    )
    return flatten_window(packed)


# ------------------------------------------------------------ monitoring

def arrival_lag_hourly(spark: SparkSession, folder: str, delay_seconds: int = 30) -> DataFrame:
    """Per hour of ``ts``: posts, arrival lag quantiles and how many a watermark delay would drop.

    Lag is ``arrived_at - ts`` in seconds (negative under clock skew).  The
    quantiles come from ``percentile_approx`` (one bounded sketch per hour,
    merged across tasks); ``over_delay`` counts posts arriving more than
    ``delay_seconds`` after their time, the ones a watermark of that delay
    risks dropping.
    """
    posts = _posts(spark, folder)
    lag = (F.unix_micros("arrived_at") - F.unix_micros("ts")) / F.lit(1_000_000.0)
    rows = posts.select(window_of("ts", 3600), lag.alias("lag"))
    q = F.percentile_approx("lag", F.array(F.lit(0.5), F.lit(0.95), F.lit(0.99)), 10000)
    agg = rows.groupBy("window").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("lag") < 0).alias("early"),
        F.count_if(F.col("lag") > delay_seconds).alias("over_delay"),
        q.alias("q"),
        F.max("lag").alias("max_lag_s"),
    )
    return flatten_window(agg).select(
        *WINDOW, "posts", "early", "over_delay",
        F.col("q")[0].alias("p50_lag_s"), F.col("q")[1].alias("p95_lag_s"), F.col("q")[2].alias("p99_lag_s"),
        "max_lag_s",
    )


def listing_edit_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct version (title, author, self_text) of a post across listing captures.

    One row per (id, version) with the first and last capture showing it and
    how many captures did; ``version`` numbers the versions of an id by first
    appearance, so a post edited once has versions 1 and 2.
    """
    caps = TB.read_listing_captures(spark, folder)
    versions = caps.groupBy("id", "title", "author", "self_text").agg(
        F.min("captured_at").alias("first_seen"),
        F.max("captured_at").alias("last_seen"),
        F.count(F.lit(1)).alias("captures"),
    )
    order = Window.partitionBy("id").orderBy("first_seen", "title", "author", "self_text")
    return versions.withColumn("version", F.row_number().over(order).cast("int")).select(
        "id", "version", "title", "author", "self_text", "first_seen", "last_seen", "captures"
    )
