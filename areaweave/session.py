"""Session helpers: a configured SparkSession and the shared work folder.

Stage tables and checkpoints live under the folder named by the session's
``spark.checkpoint.dir`` (on a cluster this must be shared storage such as
HDFS or an object store).  Only a local session without that setting gets a
fresh private folder of its own.
"""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "areaweave", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with adaptive execution and skew-join handling on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared work folder: ``spark.checkpoint.dir`` from the session.

    A local session without the setting gets a new private folder, which is then
    also registered as the checkpoint folder.  A cluster session without it is an
    error, because executors cannot share a machine-local folder.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get(WORK_DIR_KEY) or spark.conf.get(WORK_DIR_KEY, None)
    if not configured:
        try:
            configured = sc.getCheckpointDir()
        except Exception:
            configured = None
    if configured:
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {WORK_DIR_KEY} to a folder on shared storage")
    path = tempfile.mkdtemp(prefix="areaweave-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique output folder for one run of a job under the work folder."""
    return posixpath.join(work_dir(spark), "areaweave", f"{label}-{uuid.uuid4().hex[:12]}")
