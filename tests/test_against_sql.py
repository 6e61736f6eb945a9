"""Check that every job expressible in SQL matches the schema and rows of its reference query.

Query planning dominates Spark's runtime on tables this small, so each test class runs its jobs
concurrently and each test reports the result of one job.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import LARGE_DATA_CONF, assert_matches_sql, get_reference_sql
from visitloom.jobs import JOBS
from visitloom.plans import steps

JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_reference_sql(job)]
TOP_LEVEL_JOBS = [name for name in JOBS if name not in steps.__all__]


def check_selected_jobs(request, spark, warehouse_dir):
    def check_job(job):
        if get_reference_sql(job):
            assert_matches_sql(
                job(spark, warehouse_dir), warehouse_dir, get_reference_sql(job)
            )
        else:
            assert job(spark, warehouse_dir).collect() == []

    selected_tests = [item for item in request.session.items if item.cls is request.cls]
    job_names = [item.callspec.params["name"] for item in selected_tests]
    with ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(check_job, JOBS[name]) for name in job_names}


class TestSampleWarehouse:
    @pytest.fixture(scope="class")
    @classmethod
    def outcomes(cls, request, spark, sample):
        return check_selected_jobs(request, spark, sample)

    @pytest.mark.parametrize(
        "name", [name for name in TOP_LEVEL_JOBS if name in JOBS_WITH_SQL]
    )
    def test_job_matches_reference_sql(self, outcomes, name):
        outcomes[name].result()


class TestMessyRowsWithLargeDataPlans:
    @pytest.fixture(scope="class")
    @classmethod
    def outcomes(cls, request, spark, messy):
        session = spark.newSession()
        for name, value in LARGE_DATA_CONF.items():
            session.conf.set(name, value)
        return check_selected_jobs(request, session, messy)

    @pytest.mark.parametrize("name", JOBS_WITH_SQL)
    def test_job_matches_reference_sql(self, outcomes, name):
        outcomes[name].result()


class TestEmptyTables:
    @pytest.fixture(scope="class")
    @classmethod
    def outcomes(cls, request, spark, empty):
        return check_selected_jobs(request, spark, empty)

    @pytest.mark.parametrize("name", TOP_LEVEL_JOBS)
    def test_job_matches_reference_sql_or_returns_no_rows(self, outcomes, name):
        outcomes[name].result()
