"""Check that every job expressible in SQL matches the schema and rows of its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from spokewise.catalog import JOBS
from spokewise.plain_sql import SQL_FILES
from tests.support.compare import assert_matches_sql
from tests.support.settings import LARGE_DATA_SETTINGS, changed_settings


@pytest.fixture(scope="module", params=["sample", "odd_and_salted", "empty"])
def comparisons(request, spark, sample_data, odd_source, empty_source):
    """Comparison futures for the selected jobs on one source. Jobs are small enough to run concurrently."""
    source, settings = {
        "sample": (sample_data / "sf0.01", {}),
        "odd_and_salted": (odd_source, LARGE_DATA_SETTINGS),
        "empty": (empty_source, {}),
    }[request.param]
    selected_jobs = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }

    def compare_with_sql(name):
        assert_matches_sql(JOBS[name](spark, source), name, source)

    with changed_settings(spark, settings), ThreadPoolExecutor(max_workers=4) as pool:
        return {
            name: pool.submit(compare_with_sql, name) for name in sorted(selected_jobs)
        }


@pytest.mark.parametrize("name", SQL_FILES)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()
