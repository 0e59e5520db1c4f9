"""Every job with reference SQL returns exactly the rows the SQL returns, on clean and dirty tables."""

import pytest

from postwatch.plans import arrival, queries
from postwatch.plans.oracles import reference_sql
from tests.conftest import data_folder
from tests.helpers import assert_same_rows, duck_rows, spark_rows

SQL = reference_sql()


def job(name):
    for module in (queries, arrival):
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, name, folder):
    path = data_folder(folder)
    df = job(name)(spark, path)
    expected = duck_rows(path, SQL[name])
    assert_same_rows(spark_rows(df), expected)
