"""Test that each job with a SQL spec exactly matches the result of running that spec in DuckDB."""

import pytest

from creditroll import sql_specs
from creditroll.jobs import JOBS
from tests.support import assert_matches_sql, side_by_side, get_test_data_dir

JOBS_WITH_SQL_SPECS = [name for name in JOBS if name in sql_specs.names()]


@pytest.fixture(scope="module")
def assert_matches(request, spark, large_scale, awkward, empty):
    setups = {
        "supplied": (spark, get_test_data_dir("sf0.01")),
        "awkward_at_large_scale": (large_scale, awkward),
        "empty": (spark, empty),
    }

    def compare_with_sql(name: str, setup: str) -> None:
        session, data_dir = setups[setup]
        assert_matches_sql(JOBS[name](session, data_dir), name, data_dir)

    with side_by_side(request, compare_with_sql) as await_comparison:
        yield await_comparison


@pytest.mark.parametrize("name", JOBS_WITH_SQL_SPECS)
@pytest.mark.parametrize("setup", ["supplied", "awkward_at_large_scale", "empty"])
def test_job_matches_sql_spec(assert_matches, name, setup):
    assert_matches(name=name, setup=setup)
