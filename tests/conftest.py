import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


def _session():
    from spendlens.session import get_session
    return get_session("spendlens-tests", master="local[4]",
                       conf={"spark.sql.shuffle.partitions": "8",
                             "spark.ui.showConsoleProgress": "false",
                             # One file per micro-batch, so that small tables make several.
                             "spendlens.stream.maxBytes": "1"})


@pytest.fixture(scope="session")
def spark():
    session = _session()
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root):
    return os.path.join(data_root, "sf0.001")
