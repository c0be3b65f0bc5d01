"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import sys
import time

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

os.environ["TZ"] = "UTC"
time.tzset()

DATA_DIR = os.environ["TEST_DATA_DIR"]


def data(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from ovenbird.session import build_session

    scratch = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[8]", app_name="ovenbird-tests", shuffle_partitions=8,
        extra={"spark.driver.memory": "8g",
               "spark.sql.warehouse.dir": str(scratch / "warehouse")})
    # The cluster names the shared folder; in tests it is unset, so set one.
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", str(scratch / "shared"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return data("odd")
