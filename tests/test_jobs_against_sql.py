"""Check that each job with reference SQL matches the result of running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from isopleth.plans import discover_jobs, get_job_sql
from tests.support import assert_matches_sql

JOBS_WITH_SQL = {name: job for name, job in discover_jobs().items() if get_job_sql(job)}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected cases concurrently, since one job on small tables leaves most cores idle."""

    def compare_with_sql(job, data_dir):
        assert_matches_sql(job(spark, data_dir), get_job_sql(job), data_dir)

    selected_params = (
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    )
    cases = [(params["tables"], params["name"]) for params in selected_params]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (fixture_name, job_name): pool.submit(
            compare_with_sql,
            JOBS_WITH_SQL[job_name],
            request.getfixturevalue(fixture_name),
        )
        for fixture_name, job_name in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_job_matches_reference_sql(comparisons, tables, name):
    comparisons[tables, name].result()
