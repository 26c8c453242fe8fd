"""Files and intermediate tables in the shared work folder.

Tasks and the Spark driver may run on machines without common local disks, so
everything that one step writes and another reads lies under the folder named by
``spark.checkpoint.dir``. Tables written there also cut the lineage: a lost executor
costs the tasks it ran, not the steps before.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from weekline.sinks.workspace import delete_own_path, new_run_dir


#: Folders of tables stored within :func:`temporary_tables`.
_stored: ContextVar[list[str] | None] = ContextVar("stored", default=None)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Tables that operators store within this block are removed at its end."""
    token = _stored.set(made := [])
    try:
        yield
    finally:
        _stored.reset(token)
        for path in made:
            delete_own_path(spark, path)


def store(df: DataFrame, job: str) -> DataFrame:
    """Write a table to a fresh shared folder and return it as read from there."""
    spark = df.sparkSession
    path = new_run_dir(spark, job)
    if (made := _stored.get()) is not None:
        made.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def file_system(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a path or URI (local, HDFS, S3, GCS) and the path on it."""
    if uri.startswith("file:"):
        uri = "/" + uri.removeprefix("file:").lstrip("/")
    return pafs.FileSystem.from_uri(uri)


def attempt_path(folder: str, suffix: str) -> str:
    """A file name that no other task and no other attempt of this task uses.

    Writers report the names of their files as rows. Spark keeps the rows of one
    attempt per task, so files of failed or repeated attempts are never read.
    """
    task = TaskContext.get()
    return f"{folder}/part-{task.partitionId():06d}-{task.taskAttemptId()}{suffix}"


def create_file(uri: str):
    """Open a new file for writing, with its folder."""
    fs, path = file_system(uri)
    fs.create_dir(path.rpartition("/")[0], recursive=True)
    return fs.open_output_stream(path, compression=None)


def open_file(uri: str):
    """Open a file for reading at any position."""
    fs, path = file_system(uri)
    return fs.open_input_file(path)
