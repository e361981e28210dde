"""Scratch space: the shared checkpoint folder wins; a temporary one only when unset."""

import os

import pytest

from edgepulse import session


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == session.CHECKPOINT_CONF and self.value else default


class _Context:
    def __init__(self, master):
        self.dir, self.master = None, master

    def getCheckpointDir(self):
        return self.dir

    def setCheckpointDir(self, path):
        self.dir = os.path.join(path, "app")


class _Session:
    # A stand-in exposing only what checkpoint_root reads.
    def __init__(self, configured, master="local[2]"):
        self.conf = _Conf(configured)
        self.sparkContext = _Context(master)


def test_configured_folder_is_used():
    s = _Session("hdfs://cluster/shared/checkpoints/")
    assert session.checkpoint_root(s) == "hdfs://cluster/shared/checkpoints"
    assert s.sparkContext.dir is None
    assert session.scratch_path(s, "t").startswith("hdfs://cluster/shared/checkpoints/t-")


def test_unset_folder_gets_a_temporary_one_once():
    s = _Session(None)
    first = session.checkpoint_root(s)
    assert os.path.isdir(os.path.dirname(first))
    assert session.checkpoint_root(s) == first


def test_cluster_without_a_shared_folder_is_refused():
    with pytest.raises(ValueError, match="share"):
        session.checkpoint_root(_Session(None, "spark://host:7077"))
