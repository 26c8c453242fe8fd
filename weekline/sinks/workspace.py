"""Where jobs stage and publish their files.

Jobs never use a machine-local temporary folder: on a cluster every executor must
see staged files. The root is the shared folder the cluster names in
``spark.checkpoint.dir``; when that is unset (a laptop session) the jobs fall back
to a folder inside ``spark.sql.warehouse.dir`` and register it as the checkpoint
directory, so ``DataFrame.checkpoint()`` works too.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_FALLBACK_FOLDER = "_weekline_work"


def scratch_root(spark: SparkSession) -> str:
    """The shared work folder of this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        # The setting is fixed once the session runs, so the fallback is derived,
        # not stored; only the RDD checkpoint directory is registered.
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/" + _FALLBACK_FOLDER
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of one job; nothing else writes there."""
    return f"{scratch_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the Hadoop file system of the path."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def delete_own_path(spark: SparkSession, path: str) -> None:
    """Remove a folder this run created itself (staging copies); never user paths."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath):
        fs.delete(hpath, True)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(hpath, True).close()


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, replacing an earlier one."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    out = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(hpath, True)
    out.write(bytearray(text.encode()))
    out.close()


def read_note(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    file = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(hpath)
    try:
        return bytes(file.readAllBytes()).decode()
    finally:
        file.close()
