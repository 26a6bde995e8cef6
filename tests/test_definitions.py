"""Check that each job with a SQL definition returns the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from feedlake.definitions import load_definition, has_definition
from feedlake.jobs import discover_jobs
from tests.compare import assert_matches_sql

JOBS = discover_jobs()


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_tables):
    """Run the selected comparisons concurrently, since one small job leaves most cores idle."""

    def compare_with_sql(name):
        result = JOBS[name](spark, awkward_tables)
        assert_matches_sql(result, load_definition(name), awkward_tables)
        return result

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    job_names = [item.callspec.params["name"] for item in selected_tests]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(compare_with_sql, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in JOBS if has_definition(name)])
def test_job_matches_sql_definition(comparisons, name, capsys):
    comparisons[name].result().explain()
    plan = capsys.readouterr().out
    for slow_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert slow_operator not in plan
