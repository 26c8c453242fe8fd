"""Reading the stored input tables, one Parquet dataset per table name."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: Most bytes of files that a task reads within :func:`small_shares`.
SHARE_BYTES = 32 << 20

_SHARE_SETTING = "spark.sql.files.maxPartitionBytes"


@contextmanager
def small_shares(spark: SparkSession) -> Iterator[None]:
    """Jobs that run within this block deal files to their tasks in shares of at most ``SHARE_BYTES``.

    Packed rows take some twenty times their file's size in memory. Steps that hold all rows of
    a task at once, to sort or to group them, need smaller shares than a plain scan. A setting
    that is lower already stays.
    """
    before = spark.conf.get(_SHARE_SETTING)
    if spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(before) <= SHARE_BYTES:
        yield
        return
    spark.conf.set(_SHARE_SETTING, str(SHARE_BYTES))
    try:
        yield
    finally:
        spark.conf.set(_SHARE_SETTING, before)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder holding ``<name>.parquet`` datasets.

    Column pruning and filters of the calling query reach the Parquet scan.
    """
    return spark.read.parquet(table_path(tables_dir, name))


def scan_load_date(
    table: DataFrame,
    day: str | dt.date,
    columns: list[str] | None = None,
    stamp_column: str = "updated_at",
) -> DataFrame:
    """Chosen columns of the rows a load stamped on ``day``; the filter reaches the scan."""
    d = dt.date.fromisoformat(day) if isinstance(day, str) else day
    rows = table.where(F.col(stamp_column) == F.lit(d))
    return rows.select(*columns) if columns else rows
