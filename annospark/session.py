"""Session helpers: a tuned SparkSession and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Call-site capture for error messages costs several JVM round trips per
    # column function while a plan is built; the jobs build plans of
    # hundreds of expressions, so it is off (errors still name the failing
    # expression, without the Python line).
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming state (latest status per genome and file, seen result paths)
    # grows with the inputs; RocksDB keeps it on local disk instead of the
    # executor heap, and its snapshots go to the checkpoint folder.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Remove checkpoint files once the checkpointed data is no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app: str = "annospark",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a SparkSession with the settings the jobs are tuned for.

    Settings given in ``conf`` win over the defaults.  ``master`` is only
    set when given, so cluster launchers keep control of it.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the cluster's ``spark.checkpoint.dir`` (or the checkpoint folder
    already set on the context).  Only a local session (``local`` master,
    as in tests) without either gets a fresh temporary folder; on a cluster
    a machine-local folder would not survive the loss of an executor, so
    the setting is required there.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder (for example on HDFS or S3); "
                           "checkpoints and intermediate tables are written there")
    local = tempfile.mkdtemp(prefix="annospark-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the work root."""
    return f"{work_root(spark)}/annospark/{job}/run-{uuid.uuid4().hex}"
