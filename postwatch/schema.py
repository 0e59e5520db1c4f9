"""Table schemas and message tags."""

from __future__ import annotations

# Typed post table.
POSTS_DDL = (
    "id string, ts timestamp, community string, nsfw boolean, "
    "title string, author string, self_text string"
)
ARCHIVE_DDL = (
    "id string, ts timestamp, arrived_at timestamp, community string, nsfw boolean, "
    "title string, author string, self_text string"
)
POST_FIELDS = ["id", "ts", "community", "nsfw", "title", "author", "self_text"]

# Raw records in the Kafka source layout.
RECORDS_DDL = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
)

# Metric message table.
MESSAGES_DDL = (
    "type string, window_start timestamp, window_end timestamp, key string, value string"
)

# Message tags, as they appear in the "type" field of every metric message.
COUNT_STREAM = "COUNT_STREAM"
POSTS_PER_MINUTE = "POSTS_PER_MINUTE"
REDDIT_MENTIONS_BATCH = "REDDIT_MENTIONS_BATCH"
REDDIT_POSTS_PROPORTION = "REDDIT_POSTS_PROPORTION"
WORD_COUNT_BATCH = "WORD_COUNT_BATCH"
NSFW_COUNT_BATCH = "NSFW_COUNT_BATCH"
ERROR = "ERROR"

SCALAR_TAGS = (COUNT_STREAM, POSTS_PER_MINUTE)
LIST_TAGS = (REDDIT_MENTIONS_BATCH, REDDIT_POSTS_PROPORTION, WORD_COUNT_BATCH, NSFW_COUNT_BATCH)
KNOWN_TAGS = SCALAR_TAGS + LIST_TAGS

# Field names of list items per tag: (label field, number field).
LIST_ITEM_FIELDS = {
    REDDIT_MENTIONS_BATCH: ("subreddit", "count"),
    REDDIT_POSTS_PROPORTION: ("subreddit", "count"),
    WORD_COUNT_BATCH: ("word", "count"),
    NSFW_COUNT_BATCH: ("key", "value"),
}

# NSFW labels.
NSFW = "NSFW"
NOT_NSFW = "NOT_NSFW"

# Frame type the dashboard reads.
DASHBOARD_ACTION = "[Kafka] Add message"
