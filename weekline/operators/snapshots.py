"""Choosing one row per key by an ordering: latest snapshot, first snapshot.

The choice is an aggregate, ``max(struct(order..., payload...))``, not a window:
each map task reduces its rows of a key to one before the shuffle, so a key that
holds a third of all rows still sends one row per task over the network. Struct
comparison is field by field with nulls lowest, which is the tie-break rule the
feed needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: list[str], order: list[str], payload: list[str] | None, agg) -> DataFrame:
    payload = [c for c in (payload if payload is not None else df.columns) if c not in keys]
    fields = list(dict.fromkeys(order + payload))
    packed = F.struct(*[F.col(c).alias(c) for c in fields])
    chosen = df.groupBy(*keys).agg(agg(packed).alias("__pick"))
    return chosen.select(*keys, *[F.col(f"__pick.{c}").alias(c) for c in payload])


def latest_per_key(
    df: DataFrame, keys: list[str], order: list[str], payload: list[str] | None = None
) -> DataFrame:
    """One row per key: the row whose ``order`` columns are greatest, nulls lowest.

    Rows still tied on ``order`` are compared on the payload columns, so the result
    is deterministic. ``payload`` defaults to every non-key column.
    """
    return _pick(df, keys, order, payload, F.max)


def earliest_per_key(
    df: DataFrame, keys: list[str], order: list[str], payload: list[str] | None = None
) -> DataFrame:
    """One row per key: the row whose ``order`` columns are least, nulls first."""
    return _pick(df, keys, order, payload, F.min)


def first_and_last(
    df: DataFrame, keys: list[str], order: list[str], value: str
) -> DataFrame:
    """Per key, ``value`` and the order columns of the first and of the last row.

    Columns: keys, ``first`` and ``last`` structs holding the order columns and value.
    """
    fields = list(dict.fromkeys(order + [value]))
    packed: Column = F.struct(*[F.col(c).alias(c) for c in fields])
    return df.groupBy(*keys).agg(F.min(packed).alias("first"), F.max(packed).alias("last"))
