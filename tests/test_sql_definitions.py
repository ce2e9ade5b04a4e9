"""Check that every job with a SQL definition matches the result of running that SQL in DuckDB."""

import pytest

from clerkwork.catalog import get_all_jobs, has_sql_definition
from tests.support import LARGE_DATA_SETTINGS, assert_matches_sql, started_together

JOBS = {name: job for name, job in get_all_jobs().items() if has_sql_definition(name)}


def comparisons(request, spark, data_dir: str):
    return started_together(
        request,
        lambda name: assert_matches_sql(JOBS[name](spark, data_dir), name, data_dir),
    )


@pytest.fixture(scope="module")
def sample_runs(request, spark, sample_data):
    with comparisons(request, spark, str(sample_data / "sf0.01")) as futures:
        yield futures


@pytest.fixture(scope="module")
def odd_runs(request, spark, odd_data):
    session = spark.newSession()
    for key, value in LARGE_DATA_SETTINGS.items():
        session.conf.set(key, value)
    with comparisons(request, session, odd_data) as futures:
        yield futures


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_on_sample_data(sample_runs, name):
    sample_runs[name].result()


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_on_edge_case_data_with_skew_handling(odd_runs, name):
    odd_runs[name].result()
