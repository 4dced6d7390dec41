"""Compare each job that has a reference SQL query against that query's result.

For the edge-case dataset, topics are replayed over several runs so that every stream is stopped and restarted.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_matches_sql
from tickloom import sql
from tickloom.catalog import JOBS
from tickloom.streaming.replay import HOURS_PER_RUN_SETTING


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir"])
def comparisons(request, spark):
    """Yield a future per selected comparison. They run concurrently because query planning dominates small jobs."""
    data_dir = request.getfixturevalue(request.param)

    def run_comparison(name):
        session = spark.newSession()
        if request.param == "odd_dir":
            session.conf.set(HOURS_PER_RUN_SETTING, 48)
        return assert_matches_sql(JOBS[name](session, data_dir), JOBS[name], data_dir)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        case["name"]: pool.submit(run_comparison, case["name"])
        for case in selected_cases
        if case["comparisons"] == request.param
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if sql.has_statement(job)]
)
def test_job_matches_reference_sql(comparisons, name):
    assert comparisons[name].result() > 0
