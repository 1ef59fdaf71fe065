"""Where jobs keep the tables and checkpoints they write.

Written tables live below the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), so they survive the loss of any executor and
are visible to every node.  Only when that setting is absent and Spark runs in
local mode is a private folder made and registered as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session."""
    sc = spark.sparkContext
    configured = sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    setting = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not setting:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder such as HDFS or object storage"
            )
        setting = tempfile.mkdtemp(prefix="tributary-checkpoints-")
    sc.setCheckpointDir(setting)
    return (sc.getCheckpointDir() or setting).rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, empty folder for one run of a job, below the checkpoint root."""
    return f"{checkpoint_root(spark)}/tributary/{label}-{uuid.uuid4().hex[:12]}"


def remove_run_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that :func:`run_folder` named in this run, once nothing reads it any more."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked through Hadoop's file system API."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))
