"""Every batch job with a reference SQL statement returns the same rows as
that statement run by DuckDB over the same raw tables."""

from __future__ import annotations

import pytest

from volscope.plans import jobs
from volscope.plans.reference_sql import queries

from frames import assert_same, data_dir, duck

NAMES = sorted(queries())


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def warehouse(request):
    base = data_dir(request.param)
    return base, duck(base)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, warehouse, name):
    base, con = warehouse
    actual = getattr(jobs, name)(spark, base).toPandas()
    expected = con.execute(queries()[name]).df()
    assert_same(actual, expected)
