"""Raw post records: reading topics, decoding posts, quarantining the rest, publishing.

Records use Spark's Kafka source layout (``key, value, topic, partition,
offset, timestamp``).  ``read_records`` subscribes to a broker when one is
given and otherwise reads a folder with the same columns, in batch or as a
stream.  Decoding parses each value once into a VARIANT and checks the
required fields by kind, so a number sent as text or a date without a zone
never passes as a post.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postwatch.functions import json as J
from postwatch.schema import ERROR, POST_FIELDS, RECORDS_DDL

# ISO-8601 instant: date, 'T', time, optional fraction, then Z or an offset.
ISO_INSTANT = "\\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})\\z"

# A time without a zone, which is taken as UTC: seconds and fraction may be missing.
PLAIN_TIME = "\\A[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\\.[0-9]+)?)?\\z"

# The first and the last second of the years 0001 to 9999.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799

REQUIRED = ("id", "community", "nsfw", "ts")

REASONS = ("null_value", "not_json", "not_object", "missing_field", "bad_field")


def read_records(
    spark: SparkSession,
    topics: Sequence[str],
    *,
    bootstrap_servers: str | None = None,
    path: str | None = None,
    streaming: bool = False,
    starting_offsets: str = "earliest",
    file_format: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Records of ``topics`` from a broker or from a folder in the same layout."""
    if bootstrap_servers:
        reader = spark.readStream if streaming else spark.read
        return (
            reader.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", ",".join(topics))
            .option("startingOffsets", starting_offsets)
            .load()
        )
    if path is None:
        raise ValueError("give bootstrap_servers or path")
    if streaming:
        reader = spark.readStream.schema(RECORDS_DDL).format(file_format)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        df = reader.load(path)
    else:
        df = spark.read.format(file_format).load(path)
    return df.filter(F.col("topic").isin(*topics))


def _text(value: Column) -> Column:
    return value.cast("string")


def _path(name: str, field_map: dict[str, str] | None) -> str:
    return "$." + ((field_map or {}).get(name, name))


def _fields(v: Column, field_map: dict[str, str] | None = None) -> dict[str, Column]:
    return {name: J.field(v, _path(name, field_map)) for name in REQUIRED}


def with_decoding(raw: DataFrame, field_map: dict[str, str] | None = None) -> DataFrame:
    """Adds ``v`` (the parsed value) and ``reason`` (null when the record decodes).

    ``field_map`` maps post columns to the JSON field names of the wire
    format when they differ (for example ``{"community": "subreddit"}``).
    """
    text = _text(F.col("value"))
    df = J.with_parsed(raw, F.when(F.is_valid_utf8(text), text))
    f = _fields(F.col("v"), field_map)
    kinds = {k: J.kind(c) for k, c in f.items()}
    missing = F.lit(False)
    for c in f.values():
        missing = missing | c.isNull() | (J.kind(c) == F.lit("VOID"))
    id_ok = (kinds["id"] == "STRING") & (F.length(J.as_string(f["id"])) > 0)
    community_ok = (kinds["community"] == "STRING") & (F.length(J.as_string(f["community"])) > 0)
    nsfw_ok = kinds["nsfw"] == "BOOLEAN"
    ts_text = J.as_string(f["ts"])
    ts_ok = (kinds["ts"] == "STRING") & ts_text.rlike(ISO_INSTANT) & ts_text.try_cast("timestamp").isNotNull()
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(F.col("v").isNull(), F.lit("not_json"))
        .when(~J.is_object(F.col("v")), F.lit("not_object"))
        .when(missing, F.lit("missing_field"))
        .when(~(F.coalesce(id_ok & community_ok & nsfw_ok & ts_ok, F.lit(False))), F.lit("bad_field"))
    )
    return df.withColumn("reason", reason)


def decode_records(raw: DataFrame, field_map: dict[str, str] | None = None) -> DataFrame:
    """Every record once: a typed post where it decodes, else its ``value`` and the ``reason``.

    ``decode_posts`` and ``quarantine_records`` also take the result in place
    of raw records, so a job that needs both can keep it and parse each value
    only once.
    """
    if {"record_ts", "reason"} <= {*raw.columns}:
        return raw  # they are decoded already
    d = with_decoding(raw, field_map)
    v = F.col("v")
    ts = J.as_string(J.field(v, _path("ts", field_map))).try_cast("timestamp")
    # A rejected record may hold anything in place of the flag.
    nsfw = F.try_variant_get(J.field(v, _path("nsfw", field_map)), "$", "boolean")
    return _typed_posts(d, ts, nsfw, field_map, F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"), F.col("reason"))


def decode_posts(raw: DataFrame, field_map: dict[str, str] | None = None) -> DataFrame:
    """Typed posts of the records that decode, with the record's position and broker time.

    Text fields are taken when they are JSON strings (escapes decoded,
    nothing trimmed), else null.
    """
    return decode_records(raw, field_map).filter(F.col("reason").isNull()).drop("value", "reason")


def _typed_posts(d: DataFrame, ts: Column, nsfw: Column, field_map: dict[str, str] | None, *more: Column) -> DataFrame:
    v = F.col("v")

    def text(name: str) -> Column:
        return J.as_string(J.field(v, _path(name, field_map)))

    return d.select(
        text("id").alias("id"),
        ts.alias("ts"),
        text("community").alias("community"),
        nsfw.alias("nsfw"),
        text("title").alias("title"),
        text("author").alias("author"),
        text("self_text").alias("self_text"),
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("record_ts"),
        *more,
    )


def lenient_flag(v: Column) -> Column:
    """A flag written as true or false, yes or no, or 1 or 0, as text in any case too; else null."""
    word = F.when(J.kind(v).isin("BOOLEAN", "STRING", *J.INTEGER_TYPES), F.variant_get(v, "$", "string"))
    return F.when(word.rlike("\\A(?i:true|yes|1)\\z"), True).when(word.rlike("\\A(?i:false|no|0)\\z"), False)


def lenient_time(v: Column) -> Column:
    """An instant written with a zone, without one (UTC), or as whole epoch seconds; else null."""
    text = J.as_string(v)
    seconds = F.when(J.kind(v).isin(*J.INTEGER_TYPES), F.variant_get(v, "$", "bigint"))
    known = (
        F.when(text.rlike(ISO_INSTANT), text.try_cast("timestamp"))
        # A zone is only understood after seconds.
        .when(text.rlike(PLAIN_TIME), F.concat(text, F.when(F.length(text) == len("0000-00-00T00:00"), ":00Z").otherwise("Z")).try_cast("timestamp"))
        .when(seconds.between(FIRST_SECOND, LAST_SECOND), F.timestamp_seconds(seconds))
    )
    return F.when(F.unix_seconds(known).between(FIRST_SECOND, LAST_SECOND), known)


def _with_recovery(raw: DataFrame, field_map: dict[str, str] | None) -> DataFrame:
    """Adds ``found``, the ts and nsfw of rejected records that can be read after all; null for all others."""
    d = with_decoding(raw, field_map)
    f = _fields(F.col("v"), field_map)
    named = (F.length(J.as_string(f["id"])) > 0) & (F.length(J.as_string(f["community"])) > 0)
    ts, nsfw = lenient_time(f["ts"]), lenient_flag(f["nsfw"])
    readable = (F.col("reason") == "bad_field") & named & ts.isNotNull() & nsfw.isNotNull()
    return d.withColumn("found", F.when(readable, F.struct(ts.alias("ts"), nsfw.alias("nsfw"))))


def recover_posts(raw: DataFrame, field_map: dict[str, str] | None = None) -> DataFrame:
    """Posts of records that were rejected only because their flag or time is written in another form."""
    found = _with_recovery(raw, field_map).filter(F.col("found").isNotNull())
    return _typed_posts(found, F.col("found.ts"), F.col("found.nsfw"), field_map)


def still_rejected(raw: DataFrame, field_map: dict[str, str] | None = None) -> DataFrame:
    """The quarantine without the records that ``recover_posts`` recovers."""
    d = _with_recovery(raw, field_map).filter(F.col("reason").isNotNull() & F.col("found").isNull())
    return d.select("topic", "partition", "offset", "value", "reason", error_message(F.col("reason")).alias("message"))


def error_message(reason: Column) -> Column:
    """``{"type": "ERROR", "data": {"error": reason}}``."""
    return F.to_json(F.struct(F.lit(ERROR).alias("type"), F.struct(reason.alias("error")).alias("data")))


def quarantine_records(raw: DataFrame, field_map: dict[str, str] | None = None) -> DataFrame:
    """Every record that does not decode, unchanged, with a reason and an ERROR message."""
    d = decode_records(raw, field_map).filter(F.col("reason").isNotNull())
    return d.select(
        "topic", "partition", "offset", "value", "reason", error_message(F.col("reason")).alias("message")
    )


def reject_summary(raw: DataFrame) -> DataFrame:
    """Quarantined records per (topic, reason)."""
    return quarantine_records(raw).groupBy("topic", "reason").agg(F.count(F.lit(1)).alias("records"))


def post_json(posts: DataFrame) -> Column:
    """JSON text of the seven post fields; nulls written as null, ts as UTC ISO-8601 with 'Z'."""
    return F.to_json(
        F.struct(*[F.col(c) for c in POST_FIELDS]),
        {
            "ignoreNullFields": "false",
            "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
            "timeZone": "UTC",
        },
    )


def publish_posts(posts: DataFrame) -> DataFrame:
    """Keyless JSON records of every post row, ready for the post topic."""
    return posts.select(F.lit(None).cast("binary").alias("key"), post_json(posts).alias("value"))


def write_records(
    records: DataFrame,
    *,
    topic: str | None = None,
    bootstrap_servers: str | None = None,
    path: str | None = None,
    file_format: str = "parquet",
) -> None:
    """Writes ``key, value`` records to a broker topic or appends them to a folder (batch)."""
    if bootstrap_servers:
        (
            records.write.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", topic)
            .save()
        )
        return
    if path is None:
        raise ValueError("give bootstrap_servers or path")
    records.write.mode("append").format(file_format).save(path)
