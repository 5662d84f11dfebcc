import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, ROOT)
# Spark's Python workers find the library too, whatever folder the tests are started from.
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))

from cairn.session import build_session


@pytest.fixture(scope="session")
def spark():
    # Tests run on one machine; the shared folder is a fresh temporary one.
    s = build_session("local[*]", shuffle_partitions=8, app="cairn-tests", checkpoint_dir=tempfile.mkdtemp(prefix="cairn-tests-"))
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture()
def tmp_base(tmp_path):
    return str(tmp_path)
