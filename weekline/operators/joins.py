"""Joins of a dimension to facts, and the key differences used by change detection.

No join here carries a broadcast hint: Spark broadcasts a side only when its
estimated size is under ``spark.sql.autoBroadcastJoinThreshold``, and adaptive
execution re-plans with the measured size, falling back to a sort-merge join when
a side (the country sheet at large scale, say) is too big.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join(dim: DataFrame, facts: DataFrame, on: str | list[str]) -> DataFrame:
    """Every dimension row with its matching facts; unmatched facts are dropped."""
    return dim.join(facts, on, "left")


def left_join_suffixed(
    left: DataFrame, right: DataFrame, on: list[str], suffix: str = "_x"
) -> DataFrame:
    """Left join on ``on`` where null keys match each other; clashing right columns get ``suffix``."""
    renamed = right.select(
        *[F.col(c).alias(f"__r_{c}") for c in on],
        *[F.col(c).alias(c + suffix if c in left.columns else c) for c in right.columns if c not in on],
    )
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(renamed[f"__r_{c}"]) for c in on])
    joined = left.join(renamed, cond, "left")
    return joined.drop(*[f"__r_{c}" for c in on])


def new_rows(extracted: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    """Extracted rows whose key is not stored."""
    return extracted.join(stored.select(*keys), keys, "left_anti")
