"""Every job with expected-result SQL returns exactly what the SQL states, at sf0.01."""

from __future__ import annotations

import os

import pytest

from fieldgrade.plans import jobs
from fieldgrade.plans.expected_sql import BY_QUERY
from tests.compare import diff, duck, rows_of_duck, rows_of_spark
from tests.conftest import data_dir

LIBRARY_QUERIES = sorted(n for n in BY_QUERY if hasattr(jobs, n))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", LIBRARY_QUERIES)
def test_matches_expected_sql(spark, name, scale):
    """``odd`` is a small copy of the tables with nulls, repeated rows and repeated keys."""
    folder = data_dir(scale)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} is absent")
    df = getattr(jobs, name)(spark, folder)
    cols = df.columns
    got = rows_of_spark(df, cols)
    want = rows_of_duck(duck(folder), BY_QUERY[name], cols)
    assert got == want, diff(got, want)
