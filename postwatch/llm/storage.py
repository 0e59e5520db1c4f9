"""Small intermediate tables, kept in the folder that driver and executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postwatch.session import checkpoint_root


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that no other run uses."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write df as Parquet and read it back.

    This cuts the lineage: a lost executor costs no recomputation. It also tells the planner
    the table's true size, so a later join broadcasts it only below the session's threshold.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def own_columns(df: DataFrame) -> list[Column]:
    """All columns of df, also those with dots in their names."""
    return [F.col(f"`{name.replace('`', '``')}`") for name in df.columns]


def unused(df: DataFrame, name: str) -> str:
    """name, with underscores added until no column of df is called so."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name
