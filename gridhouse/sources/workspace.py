"""Locating the shared folder that jobs write their tables and checkpoints to.

On a cluster that folder is the one named by ``spark.checkpoint.dir``; every
executor can reach it, so written tables survive the loss of any executor.
"""

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; fails when none is configured."""
    folder = None
    try:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    except Exception:
        folder = None
    if not folder:
        try:
            folder = spark.sparkContext.getCheckpointDir()
        except Exception:
            folder = None
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder every executor can reach"
        )
    return folder.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/gridhouse/{job}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool | None:
    """Whether ``path`` exists, asked through the Hadoop FileSystem API; None when that API is unavailable."""
    try:
        jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        return bool(jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path))
    except Exception:
        return None
