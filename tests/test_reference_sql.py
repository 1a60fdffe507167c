"""Every query with reference SQL returns the same rows as DuckDB on the same
tables: the regular data set and a small one with nulls, repeated rows and
repeated keys."""

import os

import pytest

from stockflow import jobs
from stockflow.operators.sql import available, reference_sql
from tests.compare import assert_same

QUERIES = [name for name in available() if hasattr(jobs, name)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    df = getattr(jobs, name)(spark, path)
    assert_same(df, path, reference_sql(name))
