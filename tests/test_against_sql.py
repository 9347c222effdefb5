"""Every job with a fixed result equals its reference SQL run in DuckDB."""

from __future__ import annotations

import pytest

from tests.compare import compare, duck
from tripcast.plans import jobs
from tripcast.plans.expected_sql import EXPECTED_SQL


@pytest.mark.parametrize("name", sorted(EXPECTED_SQL))
def test_job_matches_reference_sql(spark, small_tables, name):
    result = getattr(jobs, name)(spark, small_tables)
    compare(result, duck(small_tables), EXPECTED_SQL[name])
