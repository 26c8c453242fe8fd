"""Changing a partitioned Parquet table: insert new keys, replace changed ones, remove others.

Parquet has no ``MERGE``, and Spark refuses to overwrite a table it is reading.
Changes therefore work partition by partition:

1. rows of the partitions the changes touch are merged with the changes
   (anti-join on the key, then union) and written to a fresh staging folder;
2. a note beside the table names the staged copy;
3. the staged partitions replace the target's with dynamic partition overwrite,
   leaving every other partition alone, and the copy is marked as applied.

The partition column must derive from the key so that a row never moves. If a run
fails before step 2, the table is as before. If it fails later, the next change of
the table, whichever it is, first finishes the interrupted one from its copy
(:func:`finish_interrupted`). So a copy never meets a table that changed after it was
made, and runs may be repeated in any order. One writer at a time is assumed.
"""

from __future__ import annotations

import json
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekline.operators.changes import merge_upsert
from weekline.sinks.workspace import create_marker, delete_own_path, path_exists, read_note, write_note
from weekline.sources.tables import small_shares

#: Marks a staging copy whose rows are in the table.
_APPLIED = "_APPLIED"


def touched_partitions(changes: DataFrame, partition_col: str) -> list:
    """Distinct partition values of a batch; bounded by the table's partition count."""
    return [r[0] for r in changes.select(partition_col).distinct().collect()]


def partitions_of(table: DataFrame, partition_col: str, values: list) -> DataFrame:
    """Rows of the listed partitions only; the filter prunes folders at planning time."""
    known = [v for v in values if v is not None]
    cond = F.col(partition_col).isin(known) if known else F.lit(False)
    if len(known) < len(values):
        cond = cond | F.col(partition_col).isNull()
    return table.where(cond)


def _note_path(path: str) -> str:
    folder, _, name = path.rstrip("/").rpartition("/")
    return f"{folder}/_{name}.pending"


def finish_interrupted(spark: SparkSession, path: str) -> None:
    """Finish a change of the table at ``path`` that an earlier run left half done.

    Call it before reading a table in order to change it.
    """
    note = _note_path(path)
    if not path_exists(spark, note):
        return
    pending = json.loads(read_note(spark, note) or "{}")
    stage = pending.get("stage")
    if stage and path_exists(spark, f"{stage}/_SUCCESS") and not path_exists(spark, f"{stage}/{_APPLIED}"):
        _swap(spark, path, **pending)


def _swap(spark: SparkSession, path: str, stage: str, partition_col: str, schema: str, emptied: list) -> None:
    """Put the staged partitions in the table's place."""
    # A copy without rows has no partitions, so the schema is given, not inferred.
    staged = spark.read.schema(schema).parquet(stage)
    (
        staged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )
    for value in emptied:
        # Dynamic overwrite leaves alone what the copy does not hold; a file without rows replaces it.
        folder = f"{partition_col}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"
        staged.drop(partition_col).limit(0).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{folder}")
    create_marker(spark, f"{stage}/{_APPLIED}")


def replace_partitions(
    spark: SparkSession, rows: DataFrame, path: str, partition_col: str, touched: list, stage_dir: str, check=None
) -> None:
    """Replace the ``touched`` partitions of the table at ``path`` by ``rows``, all or nothing.

    ``rows`` may read the table. ``check`` is called with the staged copy before the table
    changes; if it raises, the table stays as it is. Partition values are whole numbers.
    """
    stage = f"{stage_dir.rstrip('/')}/{uuid.uuid4().hex[:12]}"
    rows.write.partitionBy(partition_col).parquet(stage)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    staged = spark.read.schema(schema).parquet(stage)
    if check:
        check(staged)
    held = touched_partitions(staged, partition_col)
    emptied = [v for v in touched if v not in held] if path_exists(spark, path) else []
    pending = {"stage": stage, "partition_col": partition_col, "schema": schema, "emptied": emptied}
    write_note(spark, _note_path(path), json.dumps(pending))
    _swap(spark, path, **pending)
    delete_own_path(spark, stage)


def upsert_partitioned(
    spark: SparkSession,
    changes: DataFrame,
    path: str,
    keys: list[str],
    partition_col: str,
    stage_dir: str,
    removed: DataFrame | None = None,
) -> None:
    """Apply ``changes`` (one row per key, table columns) to the table at ``path``.

    ``removed`` holds keys, with their partition, whose rows go; a key in both is
    changed. Staging copies lie in folders of their own under ``stage_dir``. A copy is
    removed after the swap by the run that wrote it.
    """
    finish_interrupted(spark, path)
    # Used twice (touched partitions, then the merge), so computed once.
    changes = changes.persist(StorageLevel.MEMORY_AND_DISK)
    touched = touched_partitions(changes, partition_col)
    merged = changes
    if removed is not None:
        touched = list({*touched, *touched_partitions(removed, partition_col)})
    if not touched:  # a table that does not exist yet is only made with rows
        changes.unpersist()
        return
    if path_exists(spark, path):
        affected = partitions_of(spark.read.parquet(path), partition_col, touched)
        if removed is not None:
            affected = affected.join(removed.select(*keys), keys, "left_anti")
        merged = merge_upsert(affected, changes, keys)
    with small_shares(spark):  # tasks sort their rows by partition
        replace_partitions(spark, merged, path, partition_col, touched, stage_dir)
    changes.unpersist()


def year_partition(year_week_col: str = "year_week") -> F.Column:
    """Partition value of a weekly row: the integer year in its week label."""
    return F.substring(F.col(year_week_col), 1, 4).try_cast("int")
