"""Every batch job equals its DuckDB statement, on the regular and the odd archive."""

from __future__ import annotations

import pytest

from cabflow import jobs
from cabflow.expected_sql import EXPECTED_SQL
from tests.compare import assert_same, duck
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(EXPECTED_SQL))
def test_job_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    got = getattr(jobs, name)(spark, folder).toPandas()
    want = duck(folder).execute(EXPECTED_SQL[name]).fetchdf()
    assert_same(got, want)
