"""Session settings and the shared working folder.

Jobs that write tables (quarantines, load logs, exports, streaming targets)
write under a folder every executor can reach. That folder is the cluster's
checkpoint folder (``spark.checkpoint.dir``), read from the running session;
it is only set here when the session has none, as in local runs.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings for large inputs: adaptive execution re-plans joins at run time,
# broadcasting only sides measured below the threshold, splitting skewed
# partitions and coalescing small ones.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "factorlab",
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """A session with adaptive execution, UTC time and a checkpoint folder."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in SCALE_SETTINGS.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (conf or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    On a cluster it must be configured (``spark.checkpoint.dir`` on shared
    storage). Only a local-mode session without one gets a fresh temporary
    folder, since there the driver and executors share one machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="factorlab-ckpt-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    return sc.getCheckpointDir()


def shared_dir(spark: SparkSession) -> str:
    """Root under which jobs place the tables they write."""
    return ensure_checkpoint_dir(spark).rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A path that does not exist yet, unique to this call, in the shared folder."""
    return f"{shared_dir(spark)}/factorlab/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def default_parallelism(spark: SparkSession) -> int:
    """Task slots of the session (at least 1)."""
    return max(1, int(spark.sparkContext.defaultParallelism))


__all__ = ["build_session", "ensure_checkpoint_dir", "shared_dir", "new_output_dir", "path_exists",
           "default_parallelism"]
