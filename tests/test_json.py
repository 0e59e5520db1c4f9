"""Which texts count as one JSON value. All inputs are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from postwatch.functions import json as J


@pytest.mark.parametrize("text, kind", [
    ('{"a": 1}', "OBJECT"), ('{"a": 1}\n', "OBJECT"), (' {"a": 1}\r\n', "OBJECT"), ('{"a": 1, "a": 2}', "OBJECT"),
    ('{"a": 1} {"b": 2}', None), ('{"a": 1} x}', None), ("null x", None), ("1 2", None), ("1, 2", None),
    ('1, "b": 2', None), ("", None), (" ", None), (None, None), ("null", "VOID"), ("[1]", "ARRAY"), ('{"a": 1', None),
])
def test_only_one_whole_value_parses(spark, text, kind):
    df = spark.createDataFrame([(text,)], "t string")
    got = J.with_parsed(df, F.col("t")).select(J.kind(F.col("v"))).first()[0]
    assert got is None if kind is None else got.startswith(kind)
