"""Packing the small files of a partitioned table into few.

Every refresh leaves files of its own, so a table that is refreshed daily ends up with
thousands of small files per partition, which costs more to open than to read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekline.operators.quality import DataQualityError
from weekline.sinks.upsert import finish_interrupted, partitions_of, replace_partitions


def partition_files(spark: SparkSession, path: str, partition_col: str) -> DataFrame:
    """Data files, their bytes and rows per partition: only file metadata and row counts are read."""
    rows = spark.read.parquet(path).select(partition_col, "_metadata.file_path", "_metadata.file_size")
    files = rows.groupBy(partition_col, "file_path").agg(F.max("file_size").alias("bytes"), F.count("*").alias("rows"))
    return files.groupBy(partition_col).agg(
        F.count("*").alias("files"), F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows")
    )


def _contents(rows: DataFrame, partition_col: str) -> dict:
    """Rows of each partition and a sum over their hashes, which does not depend on their order."""
    row_hash = F.xxhash64(*[F.col(c) for c in sorted(rows.columns)]).cast("decimal(38, 0)")
    found = rows.groupBy(partition_col).agg(F.count("*"), F.sum(row_hash)).collect()
    return {r[0]: tuple(r[1:]) for r in found}


def compact_partitions(
    spark: SparkSession, path: str, partition_col: str, stage_dir: str, target_bytes: int = 128 << 20
) -> DataFrame:
    """Rewrite each partition into as few files as ``target_bytes`` allows, without changing a row.

    Returns a row per partition: files and rows before and after. Partitions that already
    have as few files are not touched, so a second run changes nothing. The new files are
    staged and compared with the old ones first; if a row is missing or changed, or the
    rewrite fails, the table stays as it is.
    """
    finish_interrupted(spark, path)
    before = partition_files(spark, path, partition_col).collect()  # a row per partition
    wanted = {r[partition_col]: max(1, -(-r["bytes"] // target_bytes)) for r in before}
    packed = [r[partition_col] for r in before if wanted[r[partition_col]] < r["files"]]
    if packed:
        table = partitions_of(spark.read.parquet(path), partition_col, packed)
        # Each file to be is a task of its own: the first task of its partition plus a share of the rows.
        first, n_files = F.lit(0), F.lit(1)
        total = 0
        for value in packed:
            here = F.col(partition_col).eqNullSafe(F.lit(value))
            first, n_files = F.when(here, total).otherwise(first), F.when(here, wanted[value]).otherwise(n_files)
            total += wanted[value]
        share = F.pmod(F.xxhash64(*[c for c in table.columns if c != partition_col]), n_files)
        rows = table.repartitionById(total, (first + share).cast("int"))

        def check(staged: DataFrame) -> None:
            if _contents(staged.select(*table.columns), partition_col) != _contents(table, partition_col):
                raise DataQualityError(f"the rewritten files of {path} do not hold the same rows")

        replace_partitions(spark, rows, path, partition_col, packed, stage_dir, check)
    after = partition_files(spark, path, partition_col)
    sizes = spark.createDataFrame(
        [(r[partition_col], r["files"], r["rows"]) for r in before], f"{partition_col} int, files_before long, rows_before long"
    )
    after = after.select(F.col(partition_col).alias("__value"), F.col("files").alias("files_after"), F.col("rows").alias("rows_after"))
    return sizes.join(after, F.col(partition_col).eqNullSafe(F.col("__value")), "left").select(
        partition_col, "files_before", "files_after", "rows_before", "rows_after"
    )
