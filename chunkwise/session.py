"""Session settings the library relies on, and scratch locations for run state.

Every time value in this library is a UTC instant and every calendar step
(month start, day of month, day partition) is taken in UTC, so the session
time zone is pinned to UTC before any plan is built.

Run state that must survive an executor loss (staged extracts, versioned
control-table snapshots) is written under the shared folder the cluster names
in ``spark.checkpoint.dir``.  Only when that setting is unset (a laptop or a
test) does the library choose a private temporary folder and set it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def pin_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC so calendar arithmetic is UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for run state, from ``spark.checkpoint.dir``.

    A local-mode session without the setting (a laptop, a test) gets a
    private temporary folder, registered so later calls reuse it.  A cluster
    session must name a folder every executor can reach, so there the missing
    setting is an error rather than a machine-local fallback.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster "
                             "(for example on the object store) before running loads")
        root = tempfile.mkdtemp(prefix="chunkwise-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/chunkwise/{name}-{uuid.uuid4().hex[:12]}"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system Spark uses for it."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when absent)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(jpath)]


def data_path(data_dir: str, table: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return os.path.join(data_dir, f"{table}.parquet")


def path_bytes(spark: SparkSession, path: str) -> int:
    """Total size in bytes of the files under ``path`` (0 when absent)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return 0
    return int(fs.getContentSummary(jpath).getLength())


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created in the current run under the checkpoint root.

    Paths outside the checkpoint root are refused, so nothing the caller or
    the data named is ever removed.
    """
    root = checkpoint_root(spark)
    if not path.startswith(root + "/chunkwise/"):
        raise ValueError(f"refusing to remove {path!r}: not a folder of this library's runs")
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jpath):
        fs.delete(jpath, True)
