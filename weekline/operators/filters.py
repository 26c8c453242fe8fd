"""Row filters that are more than a single ``where`` call."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def any_null(df: DataFrame, columns: list[str] | None = None) -> Column:
    """True when any of ``columns`` (default all) is null, or NaN for floating columns."""
    cols = columns or df.columns
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    parts = []
    for c in cols:
        cond = F.col(c).isNull()
        if isinstance(types.get(c), (T.DoubleType, T.FloatType)):
            cond = cond | F.isnan(F.col(c))
        parts.append(cond)
    return reduce(lambda a, b: a | b, parts, F.lit(False))


def filter_any_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Keep rows holding a null (or NaN) in any of ``columns``."""
    return df.where(any_null(df, columns))


def filter_latest(df: DataFrame, column: str, where: Column | None = None) -> DataFrame:
    """Keep rows at the global maximum of ``column``; ties all stay.

    The maximum is taken over the rows matching ``where`` and compared as a scalar
    subquery inside the same plan, so nothing is collected to the driver.
    """
    source = df if where is None else df.where(where)
    latest = source.agg(F.max(column)).scalar()
    return df.where(F.col(column) == latest)
