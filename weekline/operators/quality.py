"""Data-quality operators: schema profile, null counts, key checks, duplicates.

Parquet tables enforce neither primary keys nor ``NOT NULL``, so loads run these
checks before they write and refuse a batch that breaks them. Each profile is a
single aggregate pass over the data; key and duplicate checks pre-aggregate whole
rows on the map side before shuffling by key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class DataQualityError(ValueError):
    """A batch breaks a declared key or a required column."""


def declared_type(dt: T.DataType) -> str:
    """SQL type a column is declared with when a table is created from it."""
    if isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return "INTEGER"
    if isinstance(dt, (T.FloatType, T.DoubleType, T.DecimalType)):
        return "NUMERIC"
    if isinstance(dt, T.BooleanType):
        return "BOOLEAN"
    if isinstance(dt, T.DateType):
        return "DATE"
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return "TIMESTAMP"
    return "TEXT"


def is_missing(df: DataFrame, column: str) -> Column:
    """Null, or NaN for a floating-point column."""
    dt = df.schema[column].dataType
    cond = F.col(column).isNull()
    if isinstance(dt, (T.DoubleType, T.FloatType)):
        cond = cond | F.isnan(F.col(column))
    return cond


def profile_schema(df: DataFrame) -> DataFrame:
    """One row per column: column_name, position (from 1), declared_type, has_null."""
    stats = df.agg(
        *[F.coalesce(F.bool_or(is_missing(df, c)), F.lit(False)).alias(f"c{i}") for i, c in enumerate(df.columns)]
    )
    rows = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(i + 1).cast("int").alias("position"),
            F.lit(declared_type(f.dataType)).alias("declared_type"),
            F.col(f"c{i}").alias("has_null"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return stats.select(F.inline(F.array(*rows)))


def null_counts(df: DataFrame, required: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """One row per column: column_name, null_count (NaN counts), row_count, required."""
    stats = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(is_missing(df, c)).alias(f"c{i}") for i, c in enumerate(df.columns)],
    )
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"c{i}").cast("bigint").alias("null_count"),
            F.col("__rows").cast("bigint").alias("row_count"),
            F.lit(c in required).alias("required"),
        )
        for i, c in enumerate(df.columns)
    ]
    return stats.select(F.inline(F.array(*rows)))


def check_key(df: DataFrame, keys: list[str], primary: bool = True) -> DataFrame:
    """Key values that break a key: repeated, or (for a primary key) partly null.

    Columns: the keys, n_rows (rows with that value) and n_distinct (distinct whole
    rows among them; 1 means exact repeats). Null equals null when grouping.
    """
    whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    per_key = whole.groupBy(*keys).agg(
        F.sum("__n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).cast("bigint").alias("n_distinct")
    )
    bad = F.col("n_rows") > 1
    if primary:
        bad = bad | reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    return per_key.where(bad)


def check_not_null(df: DataFrame, required: list[str]) -> DataFrame:
    """Null counts of the required columns that hold any null."""
    return null_counts(df.select(*required), required).where(F.col("null_count") > 0)


def assert_valid(df: DataFrame, keys: list[str], required: list[str] | None = None) -> None:
    """Raise :class:`DataQualityError` if a key part is null, the key repeats, or a
    required column is null.

    Null key parts and repeats come out of one grouped aggregation (a null key part
    forms its own group), so the common case costs a single pass.
    """
    key_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    bad = (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("__n"))
        .where((F.col("__n") > 1) | key_null)
        .limit(5)
        .collect()
    )
    if bad:
        sample = [tuple(r[k] for k in keys) + (r["__n"],) for r in bad]
        raise DataQualityError(f"key {keys} has null parts or repeats, for example {sample}")
    others = [c for c in dict.fromkeys(required or []) if c not in keys]
    if others:
        nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in others]).first()
        bad_nulls = {c: nulls[c] for c in others if nulls[c]}
        if bad_nulls:
            raise DataQualityError(f"nulls in required columns: {bad_nulls}")


def find_duplicates(df: DataFrame, count_name: str = "n_rows") -> DataFrame:
    """Rows repeated across every column, with their number; nulls and NaNs group together."""
    return (
        df.groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )
