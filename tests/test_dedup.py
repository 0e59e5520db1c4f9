"""Keeping a post once per hour, against a plain loop over each id's arrival times."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from postwatch.operators import dedup

START = datetime(2024, 6, 1)


def kept_in_order(times, horizon):
    kept = []
    for t in sorted(set(times)):
        if not kept or t - kept[-1] > horizon:
            kept.append(t)
    return kept


def test_busy_ids_keep_the_same_times_as_a_plain_loop(spark):
    draw = random.Random(3)
    # One id arrives every few minutes for two days, others in runs with gaps near an hour; some exactly an hour apart.
    seconds = {"busy": [draw.randrange(172_800) for _ in range(2_000)], "even": [3_600 * i for i in range(30)], "once": [5]}
    for i in range(40):
        steps = [draw.choice([0, 60, 1_800, 3_599, 3_600, 3_601, 9_000]) for _ in range(25)]
        seconds[f"id{i}"] = [draw.randrange(7_200) + sum(steps[:k]) for k in range(25)]
    rows = [(name, START + timedelta(seconds=s)) for name, all_times in seconds.items() for s in all_times]
    posts = spark.createDataFrame(rows, "id string, arrived_at timestamp_ltz")
    posts = posts.select("id", F.col("arrived_at").alias("ts"), "arrived_at", F.lit("c").alias("community"), F.lit(False).alias("nsfw"),
                         *(F.lit("x").alias(c) for c in ("title", "author", "self_text")))
    first = min(r.t for r in posts.where("id = 'even'").select(F.unix_seconds("arrived_at").alias("t")).collect())
    got = {}
    for row in dedup.first_within(posts, 1.0).select("id", F.unix_seconds("arrived_at").alias("t")).collect():
        got.setdefault(row.id, []).append(row.t - first)
    assert {name: sorted(times) for name, times in got.items()} == {name: kept_in_order(times, 3_600) for name, times in seconds.items()}
    assert dedup.first_within(posts.limit(0)).count() == 0
