"""Fixtures for the Spark session, test data, and forcing large-scale code paths on small inputs."""

import os
from pathlib import Path

import pytest

from pannier import get_session
from tests.support import lower_limits

# The suite runs thousands of tiny jobs, for which the optimising JIT costs more than it saves.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark():
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "8g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "4",
            # Above this limit Spark evicts skipped stages immediately, but tests need their metrics.
            "spark.ui.retainedStages": "1000000",
            # Use a large UTC offset to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Kiritimati",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def supplied_tables():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def at_scale(monkeypatch):
    lower_limits(monkeypatch)


@pytest.fixture(params=["small", "large"])
def either_scale(request, monkeypatch):
    if request.param == "large":
        lower_limits(monkeypatch)
