"""Where jobs write: the cluster's shared checkpoint folder, and small write helpers.

Jobs never pick a machine-local folder.  The work folder is the session's
``spark.checkpoint.dir`` (the shared location a cluster names for reliable
checkpoints); only when a session has none is one placed in the home folder of
Hadoop's default file system, which a cluster shares.  Every run writes into a fresh sub-folder of it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, registering it with the context if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        files = sc._jvm.org.apache.hadoop.fs.FileSystem.get(sc._jsc.hadoopConfiguration())
        configured = files.getHomeDirectory().toString().rstrip("/") + "/officeflow-checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the work folder."""
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return f"{base.rstrip('/')}/officeflow-runs/{job}-{uuid.uuid4().hex[:12]}"


def path_has_data(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists as a folder or file (Hadoop file system check)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run made itself with :func:`new_run_folder`."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)
