import re

import pytest

from spokewise.catalog import JOBS
from tests.support.compare import assert_same_rows
from tests.support.sources import day, moment


def _parse_temporal_value(value):
    """Parse a month (as its first day), date or timestamp string; return other values unchanged."""
    if not isinstance(value, str) or not re.match(r"\d{4}-\d\d", value):
        return value
    return moment(value) if len(value) > 10 else day(f"{value}-01"[:10])


@pytest.fixture
def expect(spark):
    """Return a helper that runs a job and asserts that its output matches the expected rows."""

    def assert_job_output(name, source, *expected):
        assert_same_rows(
            JOBS[name](spark, source),
            [tuple(map(_parse_temporal_value, row)) for row in expected],
        )

    return assert_job_output
