"""Shared fixtures: the Spark session, sample data paths, and settings that force the large-scale plans."""

import os

import pytest

from gaugeworks.session import build_session
from gaugeworks.workspace import BROADCAST_BYTES_CONF, HOT_GROUP_ROWS_CONF
from tests.support import session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.getbasetemp() / "checkpoints"),
            "spark.sql.warehouse.dir": str(
                tmp_path_factory.getbasetemp() / "warehouse"
            ),
            # Results are defined in UTC; a half-hour offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kolkata",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture
def large_scale(spark):
    """Lower the thresholds to force skew handling and disable broadcast joins."""
    thresholds = {
        HOT_GROUP_ROWS_CONF: "5",
        BROADCAST_BYTES_CONF: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, thresholds):
        yield


@pytest.fixture(params=["small_scale", "large_scale"])
def any_scale(request):
    """Run a test once with the plans for small groups and once with those for skewed groups."""
    if request.param == "large_scale":
        request.getfixturevalue("large_scale")
