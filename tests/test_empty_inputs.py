"""Tests that jobs without a SQL spec run on empty input tables."""

import inspect

import pytest

from creditroll import sql_specs
from creditroll.jobs import JOBS
from tests.support import collect_sorted_rows, side_by_side

JOBS_WITHOUT_SQL_SPEC = [
    name
    for name, job in JOBS.items()
    if "data_dir" in inspect.signature(job).parameters and name not in sql_specs.names()
]
# The profile always returns one row per feed column.
EXPECTED_ROW_COUNTS = {"approx_feed_profile": 27}


@pytest.fixture(scope="module")
def result_of(request, spark, empty):
    with side_by_side(
        request, lambda name: collect_sorted_rows(JOBS[name](spark, empty))
    ) as await_result:
        yield await_result


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL_SPEC)
def test_job_runs_on_empty_tables(result_of, name):
    assert len(result_of(name=name)) == EXPECTED_ROW_COUNTS.get(name, 0)
