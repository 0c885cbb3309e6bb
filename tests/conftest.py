from __future__ import annotations

import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from spokewise import build_session
from tests.support.odd_rows import EdgeCaseGenerator
from tests.support.settings import LARGE_DATA_SETTINGS, changed_settings
from tests.support.sources import write_source


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            # Use a time zone with DST, because results must not depend on the session time zone.
            "spark.sql.session.timeZone": "Europe/Berlin",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for the rest of the current test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(changed_settings(spark, settings))


@pytest.fixture
def as_if_large(configure) -> None:
    configure(LARGE_DATA_SETTINGS)


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory of sample tables at scale factors sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_tables() -> dict:
    return EdgeCaseGenerator(seed=1).tables()


@pytest.fixture(scope="session")
def odd_source(tmp_path_factory, odd_tables) -> Path:
    return write_source(tmp_path_factory.mktemp("odd"), **odd_tables)


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory) -> Path:
    return write_source(tmp_path_factory.mktemp("empty"), config=[], partner=[])


@pytest.fixture
def source_of(tmp_path_factory):
    """Return a function that writes the given tables to a new source directory."""
    return lambda **tables: write_source(tmp_path_factory.mktemp("source"), **tables)
