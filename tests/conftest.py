import os

import pytest

from tickledger import session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = session.build("local[4]", app="tickledger-tests", shuffle_partitions=4)
    if not s.conf.get("spark.checkpoint.dir", None):
        d = str(tmp_path_factory.mktemp("shared"))
        s.conf.set("spark.checkpoint.dir", d)
        s.sparkContext.setCheckpointDir(d)
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    d = os.path.join(data_root, "odd")
    if not os.path.isdir(d):
        pytest.skip("no odd-rows tables next to the scale folders")
    return d
