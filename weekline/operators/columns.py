"""Column-level operators: name normalisation and dropping by name or suffix."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekline.functions.numbers import parse_decimal_comma
from weekline.functions.text import normalized_names, strip_unicode


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column: punctuation dropped, lower case, trimmed, spaces to ``_``.

    Raises when a header normalises to an empty name or two headers collide.
    """
    return df.toDF(*normalized_names(df.columns))


def drop_columns(df: DataFrame, names: list[str] | tuple[str, ...] = (), suffix: str | None = None) -> DataFrame:
    """Drop the named columns and, when ``suffix`` is given, every column ending in it."""
    doomed = list(names)
    if suffix:
        doomed += [c for c in df.columns if c.endswith(suffix)]
    return df.drop(*doomed)


def stamp_load_date(df: DataFrame, run_date: str | dt.date, column: str = "updated_at") -> DataFrame:
    """Set ``column`` to the load's run date (passed in, never read from the clock)."""
    day = dt.date.fromisoformat(run_date) if isinstance(run_date, str) else run_date
    return df.withColumn(column, F.lit(day))


def parse_decimal_columns(df: DataFrame, columns: list[str], lenient: bool = False) -> DataFrame:
    """Read decimal-comma text as doubles in the listed columns."""
    return df.withColumns({c: parse_decimal_comma(c, lenient) for c in columns})


def clean_table(
    df: DataFrame,
    run_date: str | dt.date,
    decimal_columns: list[str] | None = None,
    keys: list[str] | tuple[str, ...] = ("country",),
) -> DataFrame:
    """Normalise headers, strip the key columns, read decimal commas, stamp the run date."""
    out = normalize_columns(df)
    out = out.withColumns({k: strip_unicode(k) for k in keys if k in out.columns})
    if decimal_columns:
        out = parse_decimal_columns(out, decimal_columns)
    return stamp_load_date(out, run_date)
