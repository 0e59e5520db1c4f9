"""Metric messages: packing metric tables into tagged JSON and reading them back.

A message is ``{"type": TAG, "data": PAYLOAD}``.  Scalar tags carry
``{count, duration[, time]}``; list tags carry ``{duration, data: [...]}``
with items ``{subreddit, count}``, ``{word, count}`` or ``{key, value}``.
Tables always carry ``window_start`` / ``window_end``; JSON is only the wire
format.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


from postwatch.functions import json as J
from postwatch.functions.time import flatten_window, window_index
from postwatch.schema import (
    COUNT_STREAM,
    DASHBOARD_ACTION,
    ERROR,
    KNOWN_TAGS,
    LIST_ITEM_FIELDS,
    LIST_TAGS,
    NSFW,
    POSTS_PER_MINUTE,
    SCALAR_TAGS,
)


# ---------------------------------------------------------------- packing

def collect_window(
    rows: DataFrame,
    item: dict[str, Column],
    order: Sequence[Column],
    grid: DataFrame | None = None,
) -> DataFrame:
    """Packs all rows of a window into one ordered ``data`` array of ``item`` structs.

    ``order`` columns sort the items (ascending; negate a count for
    descending).  Windows of ``grid`` without rows get an empty list: their
    null elements are skipped by ``collect_list``, so the fill needs no join.
    The list of a window is built in the task that owns the window after one
    shuffle on ``window``.
    """
    sort_fields = [o.alias(f"_k{i}") for i, o in enumerate(order)]
    elem = F.struct(*sort_fields, F.struct(*[c.alias(n) for n, c in item.items()]).alias("item"))
    data = rows.select("window", elem.alias("e"))
    if grid is not None:
        etype = data.schema["e"].dataType
        data = data.unionByName(grid.select("window", F.lit(None).cast(etype).alias("e")))
    return data.groupBy("window").agg(
        F.transform(F.sort_array(F.collect_list("e")), lambda x: x["item"]).alias("data")
    )


def message_value(tag: str, payload: Column) -> Column:
    """JSON text ``{"type": tag, "data": payload}``."""
    return F.to_json(F.struct(F.lit(tag).alias("type"), payload.alias("data")))


def to_messages(df: DataFrame, tag: str, payload: Column, key: str | None) -> DataFrame:
    """One message row per window of ``df``: ``(type, window_start, window_end, key, value)``."""
    return flatten_window(
        df.select(
            "window",
            F.lit(tag).alias("type"),
            F.lit(key).cast("string").alias("key"),
            message_value(tag, payload).alias("value"),
        )
    ).select("type", "window_start", "window_end", "key", "value")


def list_payload(duration: int) -> Column:
    return F.struct(F.lit(duration).alias("duration"), F.col("data").alias("data"))


def merge_metrics(*messages: DataFrame) -> DataFrame:
    """UNION ALL of message streams; duplicates are kept."""
    out = messages[0]
    for m in messages[1:]:
        out = out.unionByName(m)
    return out


def dashboard_frames(messages: DataFrame) -> DataFrame:
    """Wraps each non-null message value as ``{"type": "[Kafka] Add message", "message": value}``.

    ``message`` is the value as a JSON string, byte for byte; the frame does
    not inspect or re-encode the payload.
    """
    frame = F.to_json(F.struct(F.lit(DASHBOARD_ACTION).alias("type"), F.col("value").alias("message")))
    return messages.filter(F.col("value").isNotNull()).select("topic", "offset", frame.alias("frame"))


# ---------------------------------------------------------------- reading

def parse_messages(messages: DataFrame) -> DataFrame:
    """Adds ``v`` (the parsed value) and ``valid``.

    A message is valid when its tag is one of the six known tags, its value
    is a JSON object and, for list tags, ``data.data`` is a list (empty lists
    are valid).
    """
    df = J.with_parsed(messages, F.col("value"))
    is_list_tag = F.col("type").isin(*LIST_TAGS)
    valid = (
        F.col("type").isin(*KNOWN_TAGS)
        & J.is_object(F.col("v"))
        & (~is_list_tag | J.is_array(J.field(F.col("v"), "$.data.data")))
    )
    return df.withColumn("valid", F.coalesce(valid, F.lit(False)))


def set_aside_reason(type_col: Column, v: Column) -> Column:
    """Why a message is not routed: error, unknown_tag, unreadable or no_list; null when routed."""
    return (
        F.when(type_col == F.lit(ERROR), F.lit("error"))
        .when(~type_col.isin(*KNOWN_TAGS) | type_col.isNull(), F.lit("unknown_tag"))
        .when(~J.is_object(v), F.lit("unreadable"))
        .when(type_col.isin(*LIST_TAGS) & ~J.is_array(J.field(v, "$.data.data")), F.lit("no_list"))
    )


def set_aside_metrics(messages: DataFrame) -> DataFrame:
    """The messages ``route_metrics`` does not route, with a reason."""
    parsed = J.with_parsed(messages, F.col("value"))
    reason = set_aside_reason(F.col("type"), F.col("v"))
    return parsed.withColumn("reason", reason).filter(F.col("reason").isNotNull()).drop("v")


def _item_label(tag: Column, e: Column) -> Column:
    expr = None
    for t, (label, _) in LIST_ITEM_FIELDS.items():
        val = J.as_string(J.field(e, f"$.{label}"))
        expr = F.when(tag == F.lit(t), val) if expr is None else expr.when(tag == F.lit(t), val)
    return expr


def _item_number(tag: Column, e: Column) -> Column:
    expr = None
    for t, (_, number) in LIST_ITEM_FIELDS.items():
        val = J.as_integer(J.field(e, f"$.{number}"))
        expr = F.when(tag == F.lit(t), val) if expr is None else expr.when(tag == F.lit(t), val)
    return expr


def route_metrics(messages: DataFrame) -> DataFrame:
    """Typed rows of every routable message.

    Scalar tags give one row (position 1); list tags one row per element
    with its 1-based position, label (``item``) and number (``count``).
    Numbers may be JSON integers or digit strings; anything else is null.
    Empty lists give no rows; repeated messages give their rows again.
    """
    parsed = parse_messages(messages).filter("valid")
    duration = J.as_integer(J.field(F.col("v"), "$.data.duration")).cast("int")
    base = ["topic", "offset", "type", "window_start", "window_end"]
    scalars = parsed.filter(F.col("type").isin(*SCALAR_TAGS)).select(
        *base,
        F.lit(1).alias("position"),
        F.when(
            F.col("type") == F.lit(POSTS_PER_MINUTE),
            F.variant_get(J.field(F.col("v"), "$.data.time"), "$", "string"),
        ).alias("item"),
        J.as_integer(J.field(F.col("v"), "$.data.count")).alias("count"),
        duration.alias("duration"),
    )
    elems = parsed.filter(F.col("type").isin(*LIST_TAGS)).select(
        *base,
        duration.alias("duration"),
        F.posexplode(F.variant_get(F.col("v"), "$.data.data", "array<variant>")).alias("pos", "e"),
    )
    lists = elems.select(
        *base,
        (F.col("pos") + 1).cast("int").alias("position"),
        _item_label(F.col("type"), F.col("e")).alias("item"),
        _item_number(F.col("type"), F.col("e")).alias("count"),
        "duration",
    )
    return scalars.unionByName(lists)


def metric_rows(messages: DataFrame, tag: str) -> DataFrame:
    """The routed rows of one tag, with the column names of that tag's payload."""
    routed = route_metrics(messages.filter(F.col("type") == F.lit(tag)))
    if tag == COUNT_STREAM:
        return routed.select("topic", "offset", "window_start", "window_end", "count", "duration")
    if tag == POSTS_PER_MINUTE:
        return routed.select(
            "topic", "offset", "window_start", "window_end", "count", "duration", F.col("item").alias("time")
        )
    label, number = LIST_ITEM_FIELDS[tag]
    return routed.select(
        "topic", "offset", "window_start", "window_end", "duration", "position",
        F.col("item").alias(label), F.col("count").alias(number),
    )


def newest_per_window(parsed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The message with the greatest offset per ``keys`` (a partial max_by per task, then final)."""
    cols = [c for c in parsed.columns if c not in keys]
    best = F.max_by(F.struct(*cols), F.col("offset")).alias("m")
    return parsed.groupBy(*keys).agg(best).select(*keys, "m.*")


def latest_metrics(messages: DataFrame) -> DataFrame:
    """Newest valid message per (topic, type): greatest window_end, then greatest offset."""
    valid = parse_messages(messages).filter("valid").select(
        "topic", "type", "window_start", "window_end", "offset", "value"
    )
    m = F.max_by(
        F.struct("window_start", "window_end", "offset", "value"), F.struct("window_end", "offset")
    )
    return valid.groupBy("topic", "type").agg(m.alias("m")).select(
        "topic", "type", "m.window_start", "m.window_end", "m.offset", "m.value"
    )


def changed_metrics(messages: DataFrame) -> DataFrame:
    """Valid messages whose ``data`` differs from the message before, per (topic, type).

    Messages are ordered by window_start, then offset; ``data`` is compared
    as canonical JSON (object keys sorted, list order kept, 4 and "4"
    differ).  Each day is compared on its own, by digests of the data; its first message is held
    against the last one of the day before that has any.
    """
    day = F.coalesce(window_index("window_start", 86_400), F.lit(-(1 << 40)))
    digest = F.sha2(J.canonical(J.field(F.col("v"), "$.data")).cast("binary"), 256)
    valid = parse_messages(messages).filter("valid").withColumns({"data": digest, "day": day})
    order = ["window_start", "offset"]
    w = Window.partitionBy("topic", "type", "day").orderBy(*order)
    # One short row for each topic, type and day.
    days = valid.groupBy("topic", "type", "day").agg(F.max(F.struct(*order, "data")).alias("last"))
    before = F.lag("last").over(Window.partitionBy("topic", "type").orderBy("day"))
    days = days.select(F.col("topic").alias("_topic"), F.col("type").alias("_type"), F.col("day").alias("_day"),
                       before.alias("_before"))
    same_day = F.col("topic").eqNullSafe(F.col("_topic")) & (F.col("type") == F.col("_type")) & (F.col("day") == F.col("_day"))
    own = F.lag(F.struct(*order, "data")).over(w)
    return (
        valid.withColumn("_own", own).join(days, same_day)
        .withColumn("_prev", F.coalesce("_own", "_before"))
        .filter(F.col("_prev").isNull() | ~F.col("data").eqNullSafe(F.col("_prev.data")))
        .select("topic", "offset", "type", "window_start", "value")
    )


def nsfw_item_share(parsed: DataFrame, target: str = NSFW) -> DataFrame:
    """Per message: the target key's value, the total of all values and their share.

    Values that are neither integers nor digit strings count as 0; the key
    is matched without regard to case.
    """
    items = F.variant_get(F.col("v"), "$.data.data", "array<variant>")

    def value(e: Column) -> Column:
        return F.coalesce(J.as_integer(J.field(e, "$.value")), F.lit(0).cast("long"))

    def is_target(e: Column) -> Column:
        return F.coalesce(F.lower(J.as_string(J.field(e, "$.key"))) == F.lit(target.lower()), F.lit(False))

    zero = F.lit(0).cast("long")
    hit = F.aggregate(items, zero, lambda acc, e: acc + F.when(is_target(e), value(e)).otherwise(zero))
    total = F.aggregate(items, zero, lambda acc, e: acc + value(e))
    return parsed.select(
        "topic", "window_start", "window_end", hit.alias("value"), total.alias("total")
    ).withColumn("share", F.try_divide(F.col("value").cast("double"), F.col("total")))


__all__ = [
    "collect_window", "to_messages", "merge_metrics", "dashboard_frames", "parse_messages",
    "route_metrics", "set_aside_metrics", "metric_rows", "latest_metrics", "changed_metrics",
    "newest_per_window", "nsfw_item_share", "list_payload", "message_value",
]

