"""The country-cases view and the report questions asked of it.

``country_cases`` joins every country of the sheet to its stored weekly cumulative
case counts and adds cases per 100,000 inhabitants (the sheet's population). The
questions filter it to a week, rank countries, and total regions. Filters on the
week and indicator reach the Parquet scan of the stored table; the small country
dimension is broadcast only when Spark measures it under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekline.functions.numbers import rate_per
from weekline.operators.joins import left_join
from weekline.operators.topk import top_k, top_k_within_top_n
from weekline.plans.common import (
    COUNTRIES_SQL,
    QUESTION_WEEK,
    case_facts,
    countries,
    sql_rate,
)
from weekline.sinks.tables import create_view
from weekline.sources.sheets import COUNTRY_COLUMNS

FACT_COLUMNS = ["country", "cumulative_count", "year_week", "indicator"]
RATE = "cases_per_100k"


def country_cases_view(dim: DataFrame, facts: DataFrame, scope: str = "all") -> DataFrame:
    """Every country with each of its ``cases`` facts and the rate per 100,000.

    ``scope="all"`` joins every stored case row; ``scope="latest_load"`` only the
    rows stamped with the newest load date (after a partial refresh, untouched rows drop out). A country
    without facts keeps one row with null measures; facts without a country drop.
    """
    cases = facts.where(F.col("indicator") == "cases")
    if scope == "latest_load":
        newest = cases.agg(F.max("updated_at")).scalar()
        cases = cases.where(F.col("updated_at") == newest)
    elif scope != "all":
        raise ValueError(f"scope must be 'all' or 'latest_load', not {scope!r}")
    joined = left_join(dim.select(*COUNTRY_COLUMNS), cases.select(*FACT_COLUMNS), "country")
    return joined.withColumn(RATE, rate_per("cumulative_count", "population"))


def rates_at_week(dim: DataFrame, facts: DataFrame, week: str) -> DataFrame:
    """Countries with a case row in ``week``: their sheet columns, count and rate."""
    cases = facts.where((F.col("indicator") == "cases") & (F.col("year_week") == week))
    joined = dim.join(cases.select(*FACT_COLUMNS), "country", "inner")
    return joined.withColumn(RATE, rate_per("cumulative_count", "population"))


def rates_in_latest_week(dim: DataFrame, facts: DataFrame) -> DataFrame:
    """Joined case rows of the greatest week (as text) among facts with a sheet country."""
    cases = facts.where(F.col("indicator") == "cases").select(*FACT_COLUMNS)
    # One row per country before the join: the scalar only needs each country's last week.
    last_per_country = cases.groupBy("country").agg(F.max("year_week").alias("year_week"))
    latest = last_per_country.join(dim.select("country"), "country", "left_semi").agg(F.max("year_week")).scalar()
    joined = dim.join(cases.where(F.col("year_week") == latest), "country", "inner")
    return joined.withColumn(RATE, rate_per("cumulative_count", "population"))


# ---- jobs --------------------------------------------------------------------

def country_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The view over every stored week, published as the temporary view ``country_cases``."""
    view = country_cases_view(countries(spark, tables_dir), case_facts(spark, tables_dir))
    return create_view(view, "country_cases")


def country_cases_latest_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The view restricted to case rows of the newest load date."""
    view = country_cases_view(
        countries(spark, tables_dir), case_facts(spark, tables_dir), scope="latest_load"
    )
    return create_view(view, "country_cases_latest_load")


def top_rate_at_week(
    spark: SparkSession, tables_dir: str, week: str = QUESTION_WEEK, k: int = 1, nulls_first: bool = False
) -> DataFrame:
    """Question 1: the country with the highest rate in ``week``.

    Nulls sort last; ``nulls_first=True`` ranks a null rate first, as plain
    descending SQL order does in some databases.
    """
    rates = rates_at_week(countries(spark, tables_dir), case_facts(spark, tables_dir), week)
    order = F.col(RATE).desc_nulls_first() if nulls_first else F.col(RATE).desc_nulls_last()
    best = top_k(rates, [order], k, ["country"])
    return best.select("country", RATE, "year_week")


def bottom_rates_at_week(
    spark: SparkSession, tables_dir: str, week: str = QUESTION_WEEK, k: int = 10
) -> DataFrame:
    """Question 2: the ``k`` lowest non-null rates in ``week``."""
    rates = rates_at_week(countries(spark, tables_dir), case_facts(spark, tables_dir), week)
    low = top_k(rates.where(F.col(RATE).isNotNull()), [F.col(RATE).asc()], k, ["country"])
    return low.select("country", RATE, "year_week")


def top_rates_among_richest(spark: SparkSession, tables_dir: str, n: int = 20, k: int = 10) -> DataFrame:
    """Question 3: of the ``n`` richest countries in the latest week, the ``k`` highest rates."""
    rates = rates_in_latest_week(countries(spark, tables_dir), case_facts(spark, tables_dir))
    picked = top_k_within_top_n(
        rates.where(F.col(RATE).isNotNull()),
        [F.col("gdp__per_capita").desc_nulls_last()],
        n,
        [F.col(RATE).desc_nulls_last()],
        k,
        ["country"],
    )
    return picked.select("country", RATE, "gdp__per_capita")


def richest_then_rate(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Question 3 as planned: latest week sorted by GDP, then rate; first ``k`` rows."""
    rates = rates_in_latest_week(countries(spark, tables_dir), case_facts(spark, tables_dir))
    picked = top_k(
        rates.where(F.col(RATE).isNotNull()),
        [F.col("gdp__per_capita").desc_nulls_last(), F.col(RATE).desc_nulls_last()],
        k,
        ["country"],
    )
    return picked.select("country", RATE, "gdp__per_capita")


def sum_of_country_figures(rates: DataFrame) -> DataFrame:
    """Per region: sum of country densities and ten times the sum of country rates."""
    return rates.groupBy("region").agg(
        F.sum("pop_density_per_sq_mi").alias("total_pop_density"),
        (F.sum(RATE) * 10).alias("total_cumulative_cases_per_1000000"),
    )


def weighted_region_rates(rates: DataFrame) -> DataFrame:
    """Per region: total cases over total population per million, and population over area."""
    eligible = rates.where(F.col("cumulative_count").isNotNull() & (F.col("population") > 0))
    agg = eligible.groupBy("region").agg(
        F.count(F.lit(1)).alias("countries"),
        F.sum("cumulative_count").alias("cumulative_count"),
        F.sum("population").alias("population"),
        F.sum("area_sq_mi").alias("__area"),
    )
    return agg.select(
        "region",
        "countries",
        "cumulative_count",
        "population",
        (F.col("cumulative_count").cast("double") / F.col("population").cast("double") * 1_000_000.0).alias(
            "cases_per_million"
        ),
        F.when(F.col("__area") != 0, F.col("population").cast("double") / F.col("__area").cast("double")).alias(
            "density"
        ),
    )


def region_totals(spark: SparkSession, tables_dir: str, week: str = QUESTION_WEEK) -> DataFrame:
    """Question 4: per region, the sum of densities and ten times the sum of country rates.

    These are sums of country figures, as the question defines them, not rates of
    the region; :func:`region_totals_weighted` gives the latter.
    """
    return sum_of_country_figures(rates_at_week(countries(spark, tables_dir), case_facts(spark, tables_dir), week))


def region_totals_weighted(spark: SparkSession, tables_dir: str, week: str = QUESTION_WEEK) -> DataFrame:
    """Per region: total cases over total population per million, and population over area."""
    return weighted_region_rates(rates_at_week(countries(spark, tables_dir), case_facts(spark, tables_dir), week))


def region_weekly_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sheet region and stored week: total cumulative cases over total population, per million.

    The weighted regional series behind question 4; countries count in a week when
    they have a non-null cumulative count and a positive sheet population.
    """
    dim = countries(spark, tables_dir).select("country", "region", "population")
    facts = case_facts(spark, tables_dir).where(F.col("cumulative_count").isNotNull())
    rows = facts.select("country", "year_week", "cumulative_count").join(dim, "country", "inner")
    agg = rows.where(F.col("population") > 0).groupBy("region", "year_week").agg(
        F.count(F.lit(1)).alias("countries"),
        F.sum("cumulative_count").alias("cumulative_count"),
        F.sum("population").alias("population"),
    )
    return agg.withColumn("cases_per_million", rate_per("cumulative_count", "population", 1_000_000.0))


# ---- the same queries in DuckDB SQL, for tests ----------------------------

_FACTS = "SELECT country, cumulative_count, year_week, indicator FROM weekly_store WHERE indicator = 'cases'"

COUNTRY_CASES_SQL = f"""
WITH countries AS ({COUNTRIES_SQL}), facts AS ({_FACTS})
SELECT c.*, f.cumulative_count, f.year_week, f.indicator,
       {sql_rate('f.cumulative_count', 'c.population')} AS cases_per_100k
FROM countries c LEFT JOIN facts f ON c.country = f.country
"""

COUNTRY_CASES_LATEST_LOAD_SQL = f"""
WITH countries AS ({COUNTRIES_SQL}),
facts AS (
  SELECT country, cumulative_count, year_week, indicator FROM weekly_store
  WHERE indicator = 'cases'
    AND updated_at = (SELECT max(updated_at) FROM weekly_store WHERE indicator = 'cases'))
SELECT c.*, f.cumulative_count, f.year_week, f.indicator,
       {sql_rate('f.cumulative_count', 'c.population')} AS cases_per_100k
FROM countries c LEFT JOIN facts f ON c.country = f.country
"""

_AT_WEEK = f"""
WITH countries AS ({COUNTRIES_SQL}),
rates AS (
  SELECT c.*, f.cumulative_count, f.year_week, {sql_rate('f.cumulative_count', 'c.population')} AS cases_per_100k
  FROM countries c JOIN ({_FACTS}) f ON c.country = f.country
  WHERE f.year_week = '{QUESTION_WEEK}')
"""

TOP_RATE_AT_WEEK_SQL = _AT_WEEK + """
SELECT country, cases_per_100k, year_week FROM rates
ORDER BY cases_per_100k DESC NULLS LAST, country LIMIT 1
"""

BOTTOM_RATES_AT_WEEK_SQL = _AT_WEEK + """
SELECT country, cases_per_100k, year_week FROM rates WHERE cases_per_100k IS NOT NULL
ORDER BY cases_per_100k ASC, country LIMIT 10
"""

REGION_TOTALS_SQL = _AT_WEEK + """
SELECT region, sum(pop_density_per_sq_mi) AS total_pop_density,
       sum(cases_per_100k) * 10 AS total_cumulative_cases_per_1000000
FROM rates GROUP BY region
"""

REGION_TOTALS_WEIGHTED_SQL = _AT_WEEK + """
, e AS (SELECT * FROM rates WHERE cumulative_count IS NOT NULL AND population > 0)
SELECT region, count(*) AS countries, CAST(sum(cumulative_count) AS BIGINT) AS cumulative_count,
       CAST(sum(population) AS BIGINT) AS population,
       CAST(sum(cumulative_count) AS DOUBLE) / CAST(sum(population) AS DOUBLE) * 1000000 AS cases_per_million,
       CASE WHEN sum(area_sq_mi) <> 0 THEN CAST(sum(population) AS DOUBLE) / CAST(sum(area_sq_mi) AS DOUBLE) END
         AS density
FROM e GROUP BY region
"""

_LATEST = f"""
WITH countries AS ({COUNTRIES_SQL}),
joined AS (SELECT c.*, f.cumulative_count, f.year_week FROM countries c JOIN ({_FACTS}) f ON c.country = f.country),
rates AS (
  SELECT *, {sql_rate('cumulative_count', 'population')} AS cases_per_100k FROM joined
  WHERE year_week = (SELECT max(year_week) FROM joined))
"""

TOP_RATES_AMONG_RICHEST_SQL = _LATEST + """
, top20 AS (SELECT * FROM rates WHERE cases_per_100k IS NOT NULL
            ORDER BY gdp__per_capita DESC NULLS LAST, country LIMIT 20)
SELECT country, cases_per_100k, gdp__per_capita FROM top20
ORDER BY cases_per_100k DESC NULLS LAST, country LIMIT 10
"""

RICHEST_THEN_RATE_SQL = _LATEST + """
SELECT country, cases_per_100k, gdp__per_capita FROM rates WHERE cases_per_100k IS NOT NULL
ORDER BY gdp__per_capita DESC NULLS LAST, cases_per_100k DESC NULLS LAST, country LIMIT 20
"""

REGION_WEEKLY_RATES_SQL = f"""
WITH c AS ({COUNTRIES_SQL}),
j AS (SELECT c.region, f.year_week, f.cumulative_count, c.population
      FROM c JOIN ({_FACTS}) f ON c.country = f.country
      WHERE f.cumulative_count IS NOT NULL AND c.population > 0)
SELECT region, year_week, count(*) AS countries, CAST(sum(cumulative_count) AS BIGINT) AS cumulative_count,
       CAST(sum(population) AS BIGINT) AS population,
       {sql_rate('sum(cumulative_count)', 'sum(population)', '1000000')} AS cases_per_million
FROM j GROUP BY region, year_week
"""
