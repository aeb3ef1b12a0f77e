"""Shared fixtures: a local Spark session and the test table folders.

``TEST_DATA_DIR`` names the folder that holds the table sets ``sf0.001``,
``sf0.01`` and ``sf0.1`` (and ``odd``, a small set with nulls, repeated rows
and repeated keys).
"""

from __future__ import annotations

import math
import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import SparkSession

from annospark.session import build_session


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[8]", app="annospark-tests", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "8",
    })
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None) \
            and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="annospark-test-"))
    yield session


@pytest.fixture()
def tmp_out(tmp_path) -> str:
    return str(tmp_path)


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return _norm(tuple(v))
    return v


def normalized(rows) -> list:
    """Rows as hashable, order-free tuples (floats rounded, lists as tuples)."""
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=repr)
