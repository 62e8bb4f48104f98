"""Shared fixtures for the Spark session, test data and temporary storage locations."""

import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from tests.support import RATE_LINES, create_df
from tillbook import schemas
from tillbook.operators.currency import current_rates
from tillbook.session import get_or_create_session, overridden
from tillbook.sources.lake import Lake
from tillbook.sources.storage import Location


@pytest.fixture(scope="session")
def spark():
    session = get_or_create_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
            # Use a fractional-hour UTC offset to catch results that depend on the time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    return Location(spark, str(tmp_path))


@pytest.fixture
def lake(folder) -> Lake:
    return Lake.at(folder / "lake")


@pytest.fixture(scope="session")
def rates(spark):
    return current_rates(create_df(spark, RATE_LINES, schemas.RATE_LINES))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(overridden(spark, settings))
