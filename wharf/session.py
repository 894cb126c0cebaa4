"""Where wharf keeps its files, and the few file-system calls it needs.

All state (tables of a run, topic segments, stream progress) lives under the
shared folder the cluster names in ``spark.checkpoint.dir``; wharf never picks
a machine-local folder on its own.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import Observation, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: wharf needs a folder that every "
            "executor can reach for tables, topics and stream progress"
        )
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder, unique to this run."""
    return f"{shared_dir(spark)}/wharf/{label}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs(spark, path)
    fs.mkdirs(hpath)


def rename_path(spark: SparkSession, src: str, dst: str) -> bool:
    """Atomically move ``src`` to ``dst``; False when ``dst`` already exists."""
    fs, hsrc = _fs(spark, src)
    _, hdst = _fs(spark, dst)
    if fs.exists(hdst):
        return False
    fs.mkdirs(hdst.getParent())
    return bool(fs.rename(hsrc, hdst))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path`` (empty when missing)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath)]


def observed_metric(obs: Observation, name: str):
    """An observed metric of a finished action.

    When every input split was skipped (for example all Parquet row groups
    pruned by statistics) no task reports metrics and Spark has no metrics
    row; nothing passed the observed node, so the metric is empty.
    """
    try:
        return obs.get.get(name)
    except Py4JJavaError as e:
        if "AssertionError" in str(e):
            return None
        raise
