from types import SimpleNamespace

import pytest

from tickledger import session


def _session(master):
    """A stand-in for a session without ``spark.checkpoint.dir``."""
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda d: None)
    return SimpleNamespace(conf=SimpleNamespace(get=lambda k, default=None: default, set=lambda k, v: None), sparkContext=context)


@pytest.mark.parametrize("master", ["yarn", "k8s://host", "spark://host:7077", "local-cluster[2,1,1024]"])
def test_a_cluster_without_a_shared_folder_is_refused(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.shared_dir(_session(master))


@pytest.mark.parametrize("master", ["local", "local[4]", "local[*]"])
def test_a_local_session_gets_a_folder_of_its_own(master):
    assert session.shared_dir(_session(master))
