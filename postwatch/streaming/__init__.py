"""Structured Streaming jobs: running and final window counts, chained aggregates,
per-id dedup with state, checkpointed restarts and exactly-once folder sinks."""
