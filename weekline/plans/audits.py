"""Data-quality audits of the landed feed, the stored table and the two sheets.

Every audit aggregates before it joins: the feed is reduced to one row per
country, file or key on the map side, and only those rows meet the small sheet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekline.functions.text import WHITE_SPACE_CLASS, strip_unicode
from weekline.operators import quality
from weekline.plans.common import (
    COUNTRIES_SQL,
    FEED_SQL,
    countries,
    feed,
    stored,
    sql_strip,
)
from weekline.plans.questions import country_cases_view
from weekline.sinks.workspace import scratch_root
from weekline.sources.sheets import VACCINATION_KEY, clean_country_sheet, country_keys
from weekline.sources.tables import read_table, small_shares

FEED_REQUIRED = ("country", "indicator", "year_week")


def profile_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared SQL type of each landed-feed column and whether any row holds a null."""
    return quality.profile_schema(read_table(spark, tables_dir, "case_feed"))


def null_counts_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls per landed-feed column, flagging the key columns a load requires."""
    return quality.null_counts(read_table(spark, tables_dir, "case_feed"), FEED_REQUIRED)


def check_key_vaccines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key values of the vaccination sheet that repeat or are partly null."""
    return quality.check_key(read_table(spark, tables_dir, "vaccine_sheet"), VACCINATION_KEY)


def _duplicates(rows: DataFrame) -> DataFrame:
    """Repeated rows with their count, found at once: tasks hold their different rows, so they read small shares."""
    scratch_root(rows.sparkSession)  # registers the shared checkpoint folder
    with small_shares(rows.sparkSession):
        return quality.find_duplicates(rows).checkpoint()


def duplicate_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed-feed rows repeated across all thirteen columns, with their count."""
    return _duplicates(read_table(spark, tables_dir, "case_feed"))


def duplicate_view_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of countries joined to cases that repeat across every column, from the sheet as landed."""
    sheet = clean_country_sheet(read_table(spark, tables_dir, "country_sheet"), collapse=False)
    return _duplicates(country_cases_view(sheet, stored(spark, tables_dir)))


def duplicate_vaccine_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vaccination-sheet rows repeated across all ten columns, with their count."""
    return _duplicates(read_table(spark, tables_dir, "vaccine_sheet"))


def padded_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed country spellings with leading or trailing white space, and their clean form."""
    raw = read_table(spark, tables_dir, "case_feed").select("country")
    counts = raw.groupBy(F.col("country").alias("raw_country")).agg(F.count(F.lit(1)).alias("n_rows"))
    clean = counts.withColumn("clean_country", strip_unicode("raw_country"))
    return clean.where(F.col("raw_country") != F.col("clean_country")).select(
        "raw_country", "clean_country", "n_rows"
    )


def orphan_feed_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean feed countries with no sheet row: they drop out of every report."""
    per_country = feed(spark, tables_dir).groupBy("country").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("year_week").alias("first_week"),
        F.max("year_week").alias("last_week"),
    )
    sheet = country_keys(read_table(spark, tables_dir, "country_sheet"))
    return per_country.join(sheet, "country", "left_anti")


def countries_without_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sheet countries with no stored ``cases`` row; the view shows them with null measures."""
    dim = countries(spark, tables_dir).select("country", "region").distinct()
    facts = stored(spark, tables_dir).where(F.col("indicator") == "cases").select("country").distinct()
    return dim.join(facts, "country", "left_anti")


def code_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean feed countries sent with two or more distinct (exact) country codes."""
    coded = feed(spark, tables_dir).where(F.col("country_code").isNotNull())
    per_country = coded.groupBy("country").agg(
        F.sort_array(F.collect_set("country_code")).alias("codes"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return per_country.where(F.size("codes") >= 2).select(
        "country", F.size("codes").cast("bigint").alias("n_codes"), "codes", "n_rows"
    )


def negative_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows with a negative weekly count: corrections that reports should flag."""
    rows = read_table(spark, tables_dir, "case_feed").where(F.col("weekly_count") < 0)
    return rows.select(
        strip_unicode("country").alias("country"),
        "year_week",
        "indicator",
        "weekly_count",
        "cumulative_count",
        "feed_file",
        "landed_at",
    )


def feed_file_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest of landed files: arrival, rows, countries, weeks covered, missing counts."""
    return feed(spark, tables_dir).groupBy("feed_file").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("country").alias("n_countries"),
        F.min("year_week").alias("min_week"),
        F.max("year_week").alias("max_week"),
        F.count_if(F.col("weekly_count").isNull()).cast("bigint").alias("null_counts"),
    )


def sheet_region_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region of the sheet: countries, population, area, mean GDP and literacy."""
    return countries(spark, tables_dir).groupBy("region").agg(
        F.count_distinct("country").alias("n_countries"),
        F.sum("population").alias("population"),
        F.sum("area_sq_mi").alias("area"),
        F.avg("gdp__per_capita").alias("mean_gdp"),
        F.avg("literacy").alias("mean_literacy"),
    )


def vaccination_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vaccination locations matching no sheet country; coverage reports drop them."""
    per_loc = read_table(spark, tables_dir, "vaccine_sheet").groupBy("iso_code", "location").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.bool_and(F.col("continent").isNull()).alias("is_aggregate"),
    )
    sheet = country_keys(read_table(spark, tables_dir, "country_sheet")).withColumnRenamed(
        "country", "location"
    )
    return per_loc.join(sheet, "location", "left_anti").select(
        "iso_code", "location", "n_rows", "is_aggregate"
    )


def _loose_name(col: str) -> F.Column:
    """Name with case folded and runs of inner white space made one space."""
    return F.lower(F.regexp_replace(strip_unicode(col), WHITE_SPACE_CLASS + "+", " "))


def country_name_crosswalk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed countries missing from the sheet whose name matches a sheet country or a
    vaccination location once case and inner spacing are ignored.

    Each side is reduced to distinct names and matched with an equi-join on the
    loosened name, so no pairs of names are enumerated. Rows: feed_country,
    sheet_country (null if none), vaccination_location (null if none).
    """
    sheet = country_keys(read_table(spark, tables_dir, "country_sheet"))
    feed_names = feed(spark, tables_dir).select("country").distinct()
    orphans = feed_names.join(sheet, "country", "left_anti").select(
        F.col("country").alias("feed_country"), _loose_name("country").alias("__loose")
    )
    sheet_loose = sheet.select(F.col("country").alias("sheet_country"), _loose_name("country").alias("__loose"))
    locations = read_table(spark, tables_dir, "vaccine_sheet").select("location").where(
        F.col("location").isNotNull()
    ).distinct()
    loc_loose = locations.select(
        F.col("location").alias("vaccination_location"), _loose_name("location").alias("__loose")
    )
    matched = orphans.join(sheet_loose, "__loose", "left").join(loc_loose, "__loose", "left")
    return matched.where(
        F.col("sheet_country").isNotNull() | F.col("vaccination_location").isNotNull()
    ).select("feed_country", "sheet_country", "vaccination_location")


# ---- the same queries in DuckDB SQL, for tests ----------------------------

_TYPE_CASE = """CASE
  WHEN data_type IN ('TINYINT','SMALLINT','INTEGER','BIGINT','HUGEINT') THEN 'INTEGER'
  WHEN data_type IN ('FLOAT','DOUBLE') OR data_type LIKE 'DECIMAL%' THEN 'NUMERIC'
  WHEN data_type = 'BOOLEAN' THEN 'BOOLEAN'
  WHEN data_type = 'DATE' THEN 'DATE'
  WHEN data_type LIKE 'TIMESTAMP%' THEN 'TIMESTAMP'
  ELSE 'TEXT' END"""

_FEED_COLUMNS = [
    "country", "country_code", "continent", "population", "indicator", "year_week", "source",
    "note", "weekly_count", "cumulative_count", "rate_14_day", "feed_file", "landed_at",
]


def _missing(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if c == "rate_14_day" else f"{c} IS NULL"


PROFILE_SCHEMA_SQL = (
    "WITH t AS (SELECT column_name, CAST(ordinal_position AS INTEGER) AS position, "
    f"{_TYPE_CASE} AS declared_type FROM (SELECT column_name, column_type AS data_type, "
    "row_number() OVER () AS ordinal_position FROM (DESCRIBE SELECT * FROM case_feed))), "
    "n AS (SELECT " + ", ".join(f"coalesce(bool_or({_missing(c)}), false) AS {c}" for c in _FEED_COLUMNS)
    + " FROM case_feed) "
    "SELECT t.column_name, t.position, t.declared_type, CASE t.column_name "
    + " ".join(f"WHEN '{c}' THEN n.{c}" for c in _FEED_COLUMNS)
    + " END AS has_null FROM t, n"
)

NULL_COUNTS_FEED_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {_missing(c)}) AS BIGINT) AS null_count, "
    f"CAST(count(*) AS BIGINT) AS row_count, {str(c in FEED_REQUIRED).lower()} AS required FROM case_feed"
    for c in _FEED_COLUMNS
)

CHECK_KEY_VACCINES_SQL = """
WITH w AS (SELECT *, count(*) AS n FROM vaccine_sheet GROUP BY ALL)
SELECT iso_code, location, date, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_distinct
FROM w GROUP BY iso_code, location, date
HAVING sum(n) > 1 OR iso_code IS NULL OR location IS NULL OR date IS NULL
"""

DUPLICATE_FEED_ROWS_SQL = "SELECT *, count(*) AS n_rows FROM case_feed GROUP BY ALL HAVING count(*) > 1"

DUPLICATE_VACCINE_ROWS_SQL = (
    "SELECT *, count(*) AS n_rows FROM vaccine_sheet GROUP BY ALL HAVING count(*) > 1"
)

PADDED_NAMES_SQL = f"""
SELECT country AS raw_country, {sql_strip('country')} AS clean_country, count(*) AS n_rows
FROM case_feed GROUP BY country HAVING country <> {sql_strip('country')}
"""

ORPHAN_FEED_COUNTRIES_SQL = f"""
WITH f AS ({FEED_SQL})
SELECT country, count(*) AS n_rows, min(year_week) AS first_week, max(year_week) AS last_week
FROM f WHERE country NOT IN (SELECT {sql_strip('country')} FROM country_sheet WHERE country IS NOT NULL)
GROUP BY country
"""

COUNTRIES_WITHOUT_FACTS_SQL = f"""
WITH c AS ({COUNTRIES_SQL})
SELECT DISTINCT country, region FROM c
WHERE NOT EXISTS (SELECT 1 FROM weekly_store s WHERE s.indicator = 'cases' AND s.country = c.country)
"""

CODE_NAME_CONFLICTS_SQL = f"""
WITH f AS ({FEED_SQL})
SELECT country, CAST(count(DISTINCT country_code) AS BIGINT) AS n_codes,
       list_sort(list(DISTINCT country_code)) AS codes, count(*) AS n_rows
FROM f WHERE country_code IS NOT NULL GROUP BY country HAVING count(DISTINCT country_code) >= 2
"""

NEGATIVE_COUNTS_SQL = f"""
SELECT {sql_strip('country')} AS country, year_week, indicator, weekly_count, cumulative_count,
       feed_file, landed_at
FROM case_feed WHERE weekly_count < 0
"""

FEED_FILE_STATS_SQL = f"""
WITH f AS ({FEED_SQL})
SELECT feed_file, min(landed_at) AS landed_at, count(*) AS n_rows, count(DISTINCT country) AS n_countries,
       min(year_week) AS min_week, max(year_week) AS max_week,
       CAST(count(*) FILTER (WHERE weekly_count IS NULL) AS BIGINT) AS null_counts
FROM f GROUP BY feed_file
"""

SHEET_REGION_SUMMARY_SQL = f"""
WITH c AS ({COUNTRIES_SQL})
SELECT region, count(DISTINCT country) AS n_countries, CAST(sum(population) AS BIGINT) AS population,
       CAST(sum(area_sq_mi) AS BIGINT) AS area, avg(gdp__per_capita) AS mean_gdp,
       avg(literacy) AS mean_literacy
FROM c GROUP BY region
"""

VACCINATION_ORPHANS_SQL = f"""
SELECT iso_code, location, count(*) AS n_rows, bool_and(continent IS NULL) AS is_aggregate
FROM vaccine_sheet v
WHERE NOT EXISTS (SELECT 1 FROM country_sheet s WHERE {sql_strip('s.country')} = v.location)
GROUP BY iso_code, location
"""

def _sql_loose(expr: str) -> str:
    return f"lower(regexp_replace({expr}, '{WHITE_SPACE_CLASS}+', ' ', 'g'))"


COUNTRY_NAME_CROSSWALK_SQL = f"""
WITH f AS ({FEED_SQL}),
s AS (SELECT DISTINCT {sql_strip('country')} AS country FROM country_sheet),
o AS (SELECT DISTINCT country AS feed_country FROM f WHERE country NOT IN (SELECT country FROM s)),
ol AS (SELECT feed_country, {_sql_loose(sql_strip('feed_country'))} AS k FROM o),
sl AS (SELECT country AS sheet_country, {_sql_loose(sql_strip('country'))} AS k FROM s),
vl AS (SELECT DISTINCT location AS vaccination_location, {_sql_loose(sql_strip('location'))} AS k
       FROM vaccine_sheet WHERE location IS NOT NULL)
SELECT ol.feed_country, sl.sheet_country, vl.vaccination_location
FROM ol LEFT JOIN sl ON sl.k = ol.k LEFT JOIN vl ON vl.k = ol.k
WHERE sl.sheet_country IS NOT NULL OR vl.vaccination_location IS NOT NULL
"""
