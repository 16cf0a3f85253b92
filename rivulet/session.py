"""Session helpers: a local session for tests and tools, and shared work folders.

Jobs that write tables or stream checkpoints put them below the folder named by
``spark.checkpoint.dir``.  On a cluster that setting names shared storage; the
helpers only fall back to a private temporary folder when it is unset, which is
the case in local tests.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

LOCAL_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "16g",
}


# Settings for large clusters.  Many shuffle partitions let hot keys that are split
# by time buckets spread over many tasks; adaptive execution merges the small ones,
# splits skewed join partitions and turns joins with a measured small side into
# broadcasts.  Keyed streaming state goes to RocksDB instead of executor memory.
CLUSTER_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def local_session(cores: int | str = "*", app_name: str = "rivulet", **conf: str) -> SparkSession:
    """Build (or reuse) a local session with settings suited to small runs."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for key, value in {**LOCAL_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


# Session setting that remembers the private folder chosen when no checkpoint folder is set.
PRIVATE_ROOT_KEY = "rivulet.checkpoint.root"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (``spark.checkpoint.dir``).

    When the setting is absent in a local session, as in tests, a private temporary folder is
    chosen once per session and also used for RDD checkpoints.  On a cluster every executor
    would write to a disk of its own, so there the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get(PRIVATE_ROOT_KEY, None)
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="rivulet-checkpoints-")
        spark.conf.set(PRIVATE_ROOT_KEY, root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` below the checkpoint root.

    Each run gets its own folder, so reruns never see or remove the output of an
    earlier run.
    """
    return os.path.join(checkpoint_root(spark), "rivulet", job, uuid.uuid4().hex)


def shared_folder(spark: SparkSession, *parts: str) -> str:
    """A stable folder below the checkpoint root, for inputs staged once and reused."""
    return os.path.join(checkpoint_root(spark), "rivulet", *parts)


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system the session reaches it through."""
    fs, hpath = _filesystem(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty when it does not exist)."""
    fs, hpath = _filesystem(spark, path)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath)]


def file_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the data files directly below ``path``."""
    return [name for name in list_names(spark, path) if not name.startswith(("_", "."))]


def set_file_time(spark: SparkSession, path: str, time_ms: int) -> None:
    """Set the time at which the file at ``path`` counts as written."""
    fs, hpath = _filesystem(spark, path)
    fs.setTimes(hpath, time_ms, -1)
