"""Shared fixtures. TEST_DATA_DIR points to the directory containing sf0.001, sf0.01 and sf0.1."""

import os

import pytest

from lurescope.cluster import CHECKPOINT_SETTING, build_session
from lurescope.word_lists import WordLists
from tests.helpers import write_tables
from tests.odd_tables import WORD_LISTS, make_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            # Use a large, fractional-hour UTC offset to catch time-zone-dependent results.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session", params=["odd_dir", "sample_dir"])
def data_dir(request):
    """Parametrize a test over the handwritten edge-case tables and the sample tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def lists():
    return WordLists(WORD_LISTS)
