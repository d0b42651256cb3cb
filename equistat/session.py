"""Session helpers: where durable intermediate output goes.

Iterative jobs cut their lineage with reliable checkpoints, and streaming jobs
keep their state and outputs in a shared folder.  Both live under the folder a
cluster names in ``spark.checkpoint.dir``.  Only a local session without that
setting gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  A
    local-mode session without one gets a fresh folder; any other session
    without one is an error, because a machine-local folder is not visible to
    the executors of a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach (HDFS, object store) before running this job"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="equistat-ckpt-"))
    return sc.getCheckpointDir().rstrip("/")


def job_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/equistat/{name}/{uuid.uuid4().hex}"
