"""Shared fixtures: one local Spark session and the folder of the test tables.

The folder holding sf0.001, sf0.01 and sf0.1 is taken from the environment variable
TEST_DATA_DIR.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from waferline.config import ReportConfig
from waferline.session import build_session

AS_OF = dt.datetime(2027, 1, 1)


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = build_session(
        "local[*]",
        app_name="waferline-tests",
        **{"spark.sql.shuffle.partitions": "8", "spark.ui.showConsoleProgress": "false"},
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture()
def cfg() -> ReportConfig:
    return ReportConfig(as_of=AS_OF)
