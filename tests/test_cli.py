"""The command-line runner lists the jobs and writes a job's result."""

import os

from postwatch.__main__ import jobs, main
from tests.conftest import data_folder


def test_lists_every_job():
    names = set(jobs())
    assert {"community_mentions", "word_counts_fine", "live_arrival_metrics", "dedup_posts"} <= names
    assert len(names) >= 60


def test_runs_a_job(spark, scratch):
    out = os.path.join(scratch, "mentions")
    assert main(["run", "community_mentions", data_folder("sf0.001"), out]) == 0
    assert spark.read.parquet(out).columns == ["window_start", "window_end", "community", "count"]
    assert main(["run", "no_such_job", data_folder("sf0.001"), out]) == 2
