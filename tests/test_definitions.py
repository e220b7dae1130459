"""Test that every job with a SQL definition returns the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from hoopmart.catalog import JOBS
from hoopmart.definitions import get_sql_definition, has_sql_definition
from tests.support.compare import assert_results_equal, run_sql

JOBS_WITH_DEFINITIONS = [name for name, job in JOBS.items() if has_sql_definition(job)]


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_folder, hostile_folder, empty_folder):
    """Run the selected comparisons concurrently, since query planning dominates small jobs."""
    folders = {
        "sample": sample_folder,
        "hostile": hostile_folder,
        "empty": empty_folder,
    }

    def assert_matches_sql(job: str, feeds: str) -> None:
        expected = run_sql(folders[feeds], get_sql_definition(JOBS[job]))
        assert_results_equal(JOBS[job](spark, folders[feeds]), expected)

    tests = (
        item for item in request.session.items if "comparisons" in item.fixturenames
    )
    cases = [
        (test.callspec.params["job"], test.callspec.params["feeds"]) for test in tests
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {case: pool.submit(assert_matches_sql, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("feeds", ["sample", "hostile", "empty"])
@pytest.mark.parametrize("job", JOBS_WITH_DEFINITIONS)
def test_job_matches_sql_definition(comparisons, job, feeds):
    comparisons[job, feeds].result()


@pytest.mark.parametrize("job", JOBS_WITH_DEFINITIONS)
def test_sql_definition_returns_rows_for_adversarial_season(hostile_folder, job):
    assert run_sql(hostile_folder, get_sql_definition(JOBS[job])).num_rows > 0
