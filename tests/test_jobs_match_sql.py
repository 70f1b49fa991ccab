"""Check each job that has an equivalent SQL query against that query's result in DuckDB."""

import re

import pytest

from coppice.catalog import discover_jobs, load_equivalent_sql
from tests.odd_tables import write_edge_case_tables
from tests.support import assert_matches_sql

JOBS_WITH_SQL = [
    pytest.param(job, id=name)
    for name, job in discover_jobs().items()
    if load_equivalent_sql(job)
]


@pytest.fixture(scope="module")
def odd_data(small_data, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("odd"))
    write_edge_case_tables(small_data, data_dir)
    return data_dir


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_sql_on_small_dataset(spark, small_data, capsys, job):
    result_df = job(spark, small_data)
    assert_matches_sql(result_df, job, small_data)
    result_df.explain()
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", capsys.readouterr().out
    )


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_sql_on_edge_cases_with_skew_handling(spark, limits, odd_data, job):
    with limits(sliceRows=20, taskRows=200, broadcastBytes=2000):
        assert_matches_sql(job(spark, odd_data), job, odd_data)
