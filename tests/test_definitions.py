"""Tests that each query with a SQL definition returns the same rows as that definition."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from batchgauge.cli import discover_jobs
from batchgauge.definitions import list_definition_names, load_sql_definition
from tests.comparison import assert_same_rows, run_sql

JOBS = discover_jobs()
JOBS_WITH_DEFINITIONS = sorted(JOBS.keys() & list_definition_names())


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a Spark result future per selected case. Queries run concurrently because planning dominates on small tables."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    input_dirs = {
        case["plant"]: request.getfixturevalue(case["plant"]) for case in cases
    }

    def run_job(name: str, plant: str):
        return JOBS[name](spark, input_dirs[plant]).toArrow()

    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["name"], case["plant"]): pool.submit(run_job, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("plant", ["sample_plant", "awkward_plant"])
@pytest.mark.parametrize("name", JOBS_WITH_DEFINITIONS)
def test_query_matches_sql_definition(request, results, name, plant):
    expected = run_sql(load_sql_definition(name), request.getfixturevalue(plant))
    assert expected.num_rows > 0, "the tables do not exercise this query"
    assert_same_rows(results[name, plant].result(), expected)
