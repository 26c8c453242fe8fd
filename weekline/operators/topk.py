"""Top-k selections and rankings.

Every ordering ends with the entity key, so ties never make a result depend on
the physical order of rows. ``orderBy(...).limit(k)`` plans as
``TakeOrderedAndProject``: each task keeps its own k best rows and only those are
merged, so no global sort happens. Per-group top-k and global ranks are built so
that no single task has to hold a whole hot group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekline.sinks.workspace import scratch_root


def _order(order: list[Column], tiebreak: list[str]) -> list[Column]:
    return list(order) + [F.col(c).asc() for c in tiebreak]


def top_k(df: DataFrame, order: list[Column], k: int, tiebreak: list[str]) -> DataFrame:
    """The first ``k`` rows by ``order``, ties broken by ``tiebreak`` ascending."""
    return df.orderBy(*_order(order, tiebreak)).limit(k)


def top_k_within_top_n(
    df: DataFrame,
    outer: list[Column],
    n: int,
    inner: list[Column],
    k: int,
    tiebreak: list[str],
) -> DataFrame:
    """Of the first ``n`` rows by ``outer``, the first ``k`` by ``inner``."""
    return top_k(top_k(df, outer, n, tiebreak), inner, k, tiebreak)


def top_k_per_group(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    k: int,
    tiebreak: list[str],
    rank_name: str = "rank",
    salt_buckets: int = 32,
) -> DataFrame:
    """The first ``k`` rows of every group, numbered 1..k in ``rank_name``.

    Two rounds: rows are first ranked within (group, salt) buckets and cut to k,
    then the survivors are ranked within the group. A group holding most of the
    rows is thus spread over ``salt_buckets`` tasks before the final round, which
    sees at most ``k * salt_buckets`` rows per group.
    """
    ordering = _order(order, tiebreak)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in tiebreak]), F.lit(salt_buckets))
    salted = df.withColumn("__salt", salt)
    w1 = Window.partitionBy(*group, "__salt").orderBy(*ordering)
    local = salted.withColumn("__r", F.row_number().over(w1)).where(F.col("__r") <= k)
    w2 = Window.partitionBy(*group).orderBy(*ordering)
    ranked = local.withColumn(rank_name, F.row_number().over(w2).cast("int"))
    return ranked.where(F.col(rank_name) <= k).drop("__salt", "__r")


def global_row_number(
    df: DataFrame, order: list[Column], name: str = "row_number", partitions: int | None = None
) -> DataFrame:
    """Number rows 1..n in ``order`` (which must be total) without a single-task window.

    Rows are range-partitioned on the ordering and sorted within each range; a
    row's number is its position in its range plus the row counts of the ranges
    before it. Range boundaries come from a sample, so the ranges are computed once
    and kept in a checkpoint: rows and range sizes then always agree. Only one small
    row per range reaches the offset step, and its size is bounded by the number of
    ranges, so broadcasting it is safe.
    """
    spark = df.sparkSession
    scratch_root(spark)  # registers the shared checkpoint folder
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("__mid", F.monotonically_increasing_id())
        .withColumn("__pid", F.shiftright(F.col("__mid"), 33))
        .withColumn("__local", F.col("__mid").bitwiseAND(F.lit((1 << 33) - 1)) + 1)
        .checkpoint()
    )
    sizes = ranged.groupBy("__pid").agg(F.max("__local").alias("__size"))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("__offset", F.coalesce(F.sum("__size").over(before), F.lit(0)))
    numbered = ranged.join(F.broadcast(offsets.select("__pid", "__offset")), "__pid")
    return numbered.withColumn(name, (F.col("__local") + F.col("__offset")).cast("long")).drop(
        "__pid", "__local", "__offset", "__mid"
    )
