"""Change detection and upsert logic between a batch and a stored keyed table.

All functions are lazy DataFrame plans. The batch and the stored table meet in one
equi-join on the key, which shuffles both on the key unless the batch is small
enough for Spark to broadcast it; nothing is collected to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekline.operators.filters import any_null
from weekline.operators.snapshots import latest_per_key


def differs_null_safe(columns: list[str], left_prefix: str = "", right_prefix: str = "__s_"):
    """True when any column differs between the two sides; two nulls count as equal."""
    parts = [~F.col(left_prefix + c).eqNullSafe(F.col(right_prefix + c)) for c in columns]
    return reduce(lambda a, b: a | b, parts, F.lit(False))


def matching_rows(batch: DataFrame, stored: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Stored rows whose key occurs in the batch, as ``keys`` plus ``__s_``-prefixed ``columns``.

    An inner join, so Spark may build it on the batch: a daily batch under the
    broadcast threshold is broadcast and the stored table streams past it without
    a shuffle. (The batch could not be broadcast as the preserved side of an outer
    join.) Callers that store the table partitioned filter it to the batch's
    partitions first.
    """
    side = stored.select(*keys, *[F.col(c).alias(f"__s_{c}") for c in columns])
    return side.join(batch.select(*keys), keys, "inner")


def changed_rows(
    batch: DataFrame,
    stored: DataFrame,
    keys: list[str],
    compare: list[str],
    flag: str = "change",
) -> DataFrame:
    """Batch rows that are new (``insert``) or whose ``compare`` columns differ (``update``).

    ``batch`` must hold one row per key. Unchanged rows are dropped. Columns are
    the batch's plus ``flag``. The stored table is only probed for the batch's
    keys (:func:`matching_rows`); the outer join is then between two small sides.
    """
    matched = matching_rows(batch, stored, keys, compare).withColumn("__stored", F.lit(True))
    joined = batch.join(matched, keys, "left")
    change = (
        F.when(F.col("__stored").isNull(), F.lit("insert"))
        .when(differs_null_safe(compare), F.lit("update"))
    )
    return (
        joined.withColumn(flag, change)
        .where(F.col(flag).isNotNull())
        .select(*batch.columns, flag)
    )


def literal_changes(batch: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    """The load's literal rule: new keys, plus matched keys where either side holds a null.

    Values are never compared, so a revision without nulls is missed and an
    unchanged row holding a null is rewritten. NaN counts as null.
    """
    stored_cols = [c for c in stored.columns if c not in keys]
    matched = matching_rows(batch, stored, keys, stored_cols).withColumn("__stored", F.lit(True))
    joined = batch.join(matched, keys, "left")
    batch_null = any_null(batch, batch.columns)
    stored_null = any_null(joined, [f"__s_{c}" for c in stored_cols])
    keep = F.col("__stored").isNull() | batch_null | stored_null
    return joined.where(keep).select(*batch.columns)


def collapse_batch(batch: DataFrame, keys: list[str], order: list[str] | None = None) -> DataFrame:
    """One row per key: identical rows collapse, conflicting ones go to the greatest ``order``.

    Without ``order`` this only removes exact repeats; a key that still repeats is
    a conflict, which :func:`weekline.operators.quality.assert_valid` reports.
    """
    if order:
        return latest_per_key(batch, keys, order, [c for c in batch.columns if c not in keys]).select(
            *batch.columns
        )
    return batch.distinct()


def merge_upsert(target: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """Target rows whose key has no change, plus every change; nothing is deleted.

    Columns bind by name, so a batch with shuffled columns merges the same.
    """
    kept = target.join(changes.select(*keys), keys, "left_anti")
    return kept.unionByName(changes.select(*target.columns))
