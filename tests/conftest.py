import os

import pytest

from stopflow.session import get_session
from stopflow.state import JobState
from tests.support import made_up

SYNTHETIC_FEEDS = {"made-up": made_up.odd_tables, "empty": made_up.empty_tables}


def pytest_addoption(parser):
    parser.addoption(
        "--feeds",
        default="made-up,sf0.001",
        help="feeds to run every query on: made-up, made-up:<seed>, empty, or names of folders in TEST_DATA_DIR",
    )
    parser.addoption(
        "--reads",
        type=int,
        default=6,
        help="reads over which the streams must keep a steady cost",
    )


def pytest_generate_tests(metafunc):
    if "feed" in metafunc.fixturenames:
        metafunc.parametrize(
            "feed",
            metafunc.config.getoption("feeds").split(","),
            indirect=True,
            scope="session",
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        # Use neither UTC nor the fleet's time zone, to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = get_session("local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def state(spark, tmp_path) -> JobState:
    return JobState(spark, str(tmp_path / "state"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)
