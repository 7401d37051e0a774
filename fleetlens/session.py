"""Session helpers: building a session and finding the shared output folder.

Jobs that write side tables or cut lineage use the folder the cluster names in
``spark.checkpoint.dir``.  Only a local session (tests, a laptop) may get a
fresh private folder when that setting is absent; on a cluster a missing
setting is an error, because a machine-local folder would lose data when an
executor goes away.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(app: str = "fleetlens", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with the settings every job here expects (UTC, AQE on)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**_DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, creating a local one only in local mode."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="fleetlens-ckpt-")
    sc.setCheckpointDir(root)
    return root


def job_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/fleetlens-out/{job}/{uuid.uuid4().hex}"


def stage(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to a new folder under the shared checkpoint folder and read it back.

    Cuts the lineage like ``checkpoint()``, but computes ``df`` only once
    (a reliable RDD checkpoint recomputes an unpersisted input to write it)
    and stores it as Parquet, so later readers prune columns.  The data
    survives the loss of any executor.
    """
    path = job_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
