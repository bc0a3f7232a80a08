"""Session helpers: the shared work folder and fresh output locations.

Every job that writes intermediate tables, models or streaming state puts them
under one shared root folder. On a cluster that root is the folder named by
``spark.checkpoint.dir`` (shared storage such as HDFS or an object store), so
lost executors can re-read what was written. Only a local session with no
setting gets a private temporary root.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared work root, setting a local one only when none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder on shared storage; "
            "a cluster job must not write to machine-local folders"
        )
    root = tempfile.mkdtemp(prefix="keelson-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused location under the work root for one output of one run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def input_state(spark: SparkSession, df: DataFrame) -> tuple:
    """What ``df`` reads: the application and the name, size and modification time of every input file.

    It changes when a file is replaced under its old name.
    """
    jvm, conf, state = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration(), []
    for name in sorted(df.inputFiles()):
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(name))
        status = path.getFileSystem(conf).getFileStatus(path)
        state.append((name, status.getLen(), status.getModificationTime()))
    return (spark.sparkContext.applicationId, tuple(state))


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
