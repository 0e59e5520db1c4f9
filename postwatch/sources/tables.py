"""Reading the archive tables.

Each table is one Parquet dataset under a folder; the reader leaves column
pruning and filter pushdown to Catalyst, so a query that needs ``ts`` alone
reads one column.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

POSTS = "posts"
POST_RECORDS = "post_records"
LISTING_CAPTURES = "listing_captures"
METRIC_MESSAGES = "metric_messages"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_if_written(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there is nothing at that path yet.

    With a ``schema``, a folder whose first write was cut short reads as an empty table.
    """
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_posts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, POSTS)


def read_post_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, POST_RECORDS)


def read_listing_captures(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LISTING_CAPTURES)


def read_metric_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, METRIC_MESSAGES)
