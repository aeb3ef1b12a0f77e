"""The work folder: shared checkpoint folder on clusters, temporary folder only locally."""

from __future__ import annotations

import pytest

from annospark.session import work_root


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    # A stand-in for a cluster SparkContext; no real cluster is involved.
    def __init__(self, master, conf, checkpoint_dir=None):
        self.master, self._conf, self._dir = master, _Conf(conf), checkpoint_dir

    def getConf(self):
        return self._conf

    def getCheckpointDir(self):
        return self._dir


class _Session:
    def __init__(self, context):
        self.sparkContext = context


def test_cluster_without_checkpoint_folder_is_refused():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        work_root(_Session(_Context("yarn", {})))


def test_cluster_checkpoint_folder_is_used():
    session = _Session(_Context("yarn", {"spark.checkpoint.dir": "hdfs:///shared/ck/"}))
    assert work_root(session) == "hdfs:///shared/ck"
