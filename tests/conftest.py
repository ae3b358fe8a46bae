import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))



def data_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    from nestcensus.session import build_session

    session = build_session("local[4]", shuffle_partitions=8)
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="nestcensus-test-"))
    yield session


@pytest.fixture(scope="session")
def small():
    return f"{data_dir()}/sf0.001"


@pytest.fixture(scope="session")
def medium():
    return f"{data_dir()}/sf0.01"


@pytest.fixture(scope="session")
def odd():
    path = f"{data_dir()}/odd"
    if not os.path.isdir(path):
        pytest.skip("no odd-rows dataset beside the scale folders")
    return path


@pytest.fixture
def scratch(spark):
    from nestcensus.session import work_folder
    return work_folder(spark, "tests")
