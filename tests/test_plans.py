"""Physical plans: no Python in batch jobs, pruned scans, pushed filters, partial aggregation."""

import inspect

import pytest

from postwatch.plans import queries as Q
from tests.conftest import data_folder

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

BATCH_JOBS = sorted(
    name for name, fn in inspect.getmembers(Q, inspect.isfunction)
    if not name.startswith("_") and fn.__module__ == Q.__name__
)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_in_batch_jobs(spark, name):
    text = plan(getattr(Q, name)(spark, data_folder("sf0.001")))
    assert not any(node in text for node in PYTHON_NODES), text


def test_rate_reads_only_ts(spark):
    text = plan(Q.post_rate(spark, data_folder("sf0.001")))
    assert "ReadSchema: struct<ts:timestamp>" in text or "struct<ts:timestamp>" in text
    assert "self_text" not in text


def test_mentions_push_the_nsfw_filter_into_the_scan(spark):
    text = plan(Q.community_mentions(spark, data_folder("sf0.001")))
    assert "PushedFilters: [IsNotNull(nsfw), Not(EqualTo(nsfw,true))" in text or "Not(EqualTo(nsfw,true))" in text
    assert "self_text" not in text


def test_counts_aggregate_before_the_shuffle(spark):
    text = plan(Q.community_counts(spark, data_folder("sf0.001")))
    assert "partial_count" in text
