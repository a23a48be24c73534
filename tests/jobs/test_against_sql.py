"""Check that each job with an equivalent SQL statement returns the same result as that SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tablewright.jobs.index import all_jobs, equivalent_sql
from tests.support import assert_matches_sql, get_physical_plan, written_plans

JOBS = {name: job for name, job in all_jobs().items() if equivalent_sql(job)}

UNSCALABLE_OPERATORS = ("CartesianProduct", "NestedLoopJoin", "EvalPython")


def result_and_plans(job, spark, folder):
    with written_plans() as plans:
        result = job(spark, folder)
    return result, "\n".join(
        [get_physical_plan(result), *(plan.text for plan in plans)]
    )


@pytest.fixture(scope="module")
def results(request, spark, folder):
    """Run the selected jobs concurrently, since one job leaves most cores idle on small tables."""
    tests = (item for item in request.session.items if item.module is request.module)
    job_names = dict.fromkeys(item.callspec.params["name"] for item in tests)
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        name: pool.submit(result_and_plans, JOBS[name], spark, folder)
        for name in job_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_equivalent_sql(results, folder, name):
    result, plans = results[name].result()
    assert_matches_sql(result, folder, equivalent_sql(JOBS[name]))
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plans]
