"""Every job that has reference SQL returns the same rows as DuckDB running it."""

from __future__ import annotations

import pytest

from grantflow import jobs
from grantflow.oracles import ORACLE_SQL

from .compare import assert_same_rows, duckdb_result


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("which", ["small_folder", "odd_folder"])
def test_job_matches_reference_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    expected = duckdb_result(folder, ORACLE_SQL[name])
    result = getattr(jobs, name)(spark, folder)
    assert_same_rows(result, expected)
