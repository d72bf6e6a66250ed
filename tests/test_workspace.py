"""Where jobs write when the session names no shared folder."""

from types import SimpleNamespace

import pytest

from rosterlab.plans.workspace import shared_root


def _session(**settings):
    """Stands in for a session of another master, which a test can't start."""
    names = {f"spark.{k}": v for k, v in settings.items()}
    return SimpleNamespace(conf=SimpleNamespace(get=lambda name, default=None: names.get(name, default)))


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"])
def test_a_cluster_needs_a_shared_folder(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(_session(master=master))


def test_a_local_session_gets_a_new_folder():
    assert shared_root(_session(master="local[2]")) != shared_root(_session(master="local"))
