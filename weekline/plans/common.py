"""Inputs shared by the jobs, as DataFrames and as SQL fragments.

Each job reads its tables from a folder of Parquet datasets and derives the same
cleaned inputs: the ``countries`` dimension from the country sheet, the stored
weekly facts, the landed feed with clean keys. The SQL fragments restate those
derivations for DuckDB, so tests can compare a job with an independent query
over the same files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekline.functions.numbers import nan_to_null
from weekline.functions.text import STRIP_PATTERN, strip_unicode
from weekline.sources.sheets import (
    COUNTRY_COLUMNS,
    COUNTRY_DECIMAL_COLUMNS,
    COUNTRY_WHOLE_COLUMNS,
    clean_country_sheet,
    read_vaccinations,
)
from weekline.sources.tables import read_table

# Dates the jobs use unless told otherwise.
INITIAL_RUN_DATE = "2024-01-01"
DAILY_RUN_DATE = "2024-02-01"
VACCINATION_AS_OF = "2023-06-30"
QUESTION_WEEK = "2020-31"

FEED_KEY = ["country", "year_week", "indicator"]


def countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned, de-duplicated country dimension."""
    return clean_country_sheet(read_table(spark, tables_dir, "country_sheet"))


def stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored weekly table as it is."""
    return read_table(spark, tables_dir, "weekly_store")


def case_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored ``cases`` rows."""
    return stored(spark, tables_dir).where(F.col("indicator") == "cases")


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed feed archive with the country key stripped and NaN rates read as null."""
    raw = read_table(spark, tables_dir, "case_feed")
    return raw.withColumn("country", strip_unicode("country")).withColumn(
        "rate_14_day", nan_to_null("rate_14_day")
    )


def vaccinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vaccination sheet with its text date read as a date."""
    return read_vaccinations(read_table(spark, tables_dir, "vaccine_sheet"))


# ---- SQL fragments (DuckDB dialect) ------------------------------------------

def sql_strip(column: str) -> str:
    """DuckDB expression stripping Unicode white space from both ends."""
    return f"regexp_replace({column}, '{STRIP_PATTERN}', '', 'g')"


def _sheet_column_sql(c: str) -> str:
    if c in ("country", "region"):
        return f"{sql_strip(c)} AS {c}"
    if c in COUNTRY_WHOLE_COLUMNS:
        return f"TRY_CAST({c} AS BIGINT) AS {c}"
    if c in COUNTRY_DECIMAL_COLUMNS:
        return f"TRY_CAST(replace({c}, ',', '.') AS DOUBLE) AS {c}"
    return c


# Cleaned, de-duplicated countries, as a DuckDB CTE body.
COUNTRIES_SQL = (
    "SELECT DISTINCT " + ", ".join(_sheet_column_sql(c) for c in COUNTRY_COLUMNS) + " FROM country_sheet"
)

# The landed feed with clean keys and NaN read as null, as a DuckDB CTE body.
FEED_SQL = (
    f"SELECT {sql_strip('country')} AS country, country_code, continent, population, indicator, "
    "year_week, source, note, weekly_count, cumulative_count, "
    "CASE WHEN isnan(rate_14_day) THEN NULL ELSE rate_14_day END AS rate_14_day, feed_file, landed_at "
    "FROM case_feed"
)

# DuckDB expression for cases per 100,000 given count and population expressions.
def sql_rate(count: str, population: str, scale: str = "100000") -> str:
    return f"CASE WHEN {population} <> 0 THEN CAST({count} AS DOUBLE) / CAST({population} AS DOUBLE) * {scale} END"


def sql_ratio(num: str, den: str) -> str:
    return f"CASE WHEN {den} <> 0 THEN CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE) END"


# DuckDB expression: Monday of the ISO week named by a 'YYYY-WW' label (null if not a week).
def sql_week_monday(label: str) -> str:
    y = f"TRY_CAST(substr({label}, 1, 4) AS INTEGER)"
    w = f"TRY_CAST(substr({label}, 6, 2) AS INTEGER)"
    jan4 = f"make_date({y}, 1, 4)"
    monday1 = f"({jan4} - CAST(isodow({jan4}) - 1 AS INTEGER))"
    weeks = f"weekofyear(make_date({y}, 12, 28))"
    return (
        f"CASE WHEN regexp_full_match({label}, '[0-9]{{4}}-[0-9]{{2}}') AND {w} BETWEEN 1 AND {weeks} "
        f"THEN CAST({monday1} + 7 * ({w} - 1) AS DATE) END"
    )


def sql_week_index(label: str) -> str:
    return f"CAST(date_diff('day', DATE '1970-01-05', {sql_week_monday(label)}) / 7 AS INTEGER)"
