"""Time-series analyses of the stored weekly table.

The stored table holds one row per (country, year_week, indicator), so a window
over (country, indicator) holds at most one row per ISO week, a few hundred rows
whatever the number of countries. Week arithmetic uses the ISO week index of
:mod:`weekline.functions.weeks`, so the week before 2021-01 is 2020-53.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekline.functions.numbers import nan_to_null, ratio
from weekline.functions.weeks import label_of_index, week_index
from weekline.operators.forecast import forecast_counts
from weekline.plans.common import case_facts, sql_ratio, sql_week_index, stored
from weekline.sources.tables import scan_load_date

SERIES_KEY = ["country", "indicator"]


def _by_week(df: DataFrame) -> DataFrame:
    return df.withColumn("__w", week_index("year_week"))


def week_over_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored count next to the count of the preceding ISO week."""
    s = _by_week(stored(spark, tables_dir))
    w = Window.partitionBy(*SERIES_KEY).orderBy("__w")
    prev_is_adjacent = F.lag("__w").over(w) == F.col("__w") - 1
    with_prev = s.withColumn(
        "previous_count", F.when(prev_is_adjacent, F.lag("weekly_count").over(w))
    )
    change = F.col("weekly_count") - F.col("previous_count")
    return with_prev.select(
        "country",
        "indicator",
        "year_week",
        "weekly_count",
        "previous_count",
        change.alias("change"),
        ratio(change, "previous_count").alias("pct_change"),
    )


def rolling_4_week_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean weekly count over the current and three preceding ISO weeks; gaps are not zero."""
    s = _by_week(stored(spark, tables_dir))
    w = Window.partitionBy(*SERIES_KEY).orderBy("__w").rangeBetween(-3, 0)
    return s.select(
        "country",
        "indicator",
        "year_week",
        F.count("weekly_count").over(w).cast("int").alias("n_weeks"),
        F.avg("weekly_count").over(w).alias("mean_4w"),
    )


def peak_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Week of the highest weekly count per country and indicator, earliest on ties."""
    s = stored(spark, tables_dir).where(F.col("weekly_count").isNotNull())
    best = s.groupBy(*SERIES_KEY).agg(
        F.min(F.struct((-F.col("weekly_count")).alias("neg"), F.col("year_week").alias("week"))).alias("b"),
        F.count(F.lit(1)).alias("n_weeks"),
    )
    return best.select(
        *SERIES_KEY,
        F.col("b.week").alias("peak_week"),
        (-F.col("b.neg")).alias("peak_count"),
        "n_weeks",
    )


def first_week_over_threshold(spark: SparkSession, tables_dir: str, threshold: float = 100.0) -> DataFrame:
    """First week each country's reported 14-day case rate reached ``threshold``."""
    rate = nan_to_null("rate_14_day")
    over = stored(spark, tables_dir).where(
        (F.col("indicator") == "cases") & (rate >= F.lit(threshold))
    )
    first = over.groupBy("country").agg(
        F.min(F.struct(F.col("year_week").alias("week"), F.col("rate_14_day").alias("rate"))).alias("f"),
        F.count(F.lit(1)).alias("weeks_over"),
    )
    return first.select(
        "country", F.col("f.week").alias("first_week"), F.col("f.rate").alias("rate_14_day"), "weeks_over"
    )


def continent_weekly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly totals of counts per continent and indicator; a null continent is its own group.

    The store holds a country once per week and indicator, so its rows count countries.
    """
    s = stored(spark, tables_dir)
    return s.groupBy("continent", "year_week", "indicator").agg(
        F.sum("weekly_count").alias("total_count"),
        F.count(F.when(F.col("weekly_count").isNotNull(), F.col("country"))).alias("n_countries"),
        F.sum("cumulative_count").alias("total_cumulative"),
    )


def cumulative_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose cumulative count is not the previous stored week's plus this week's count."""
    s = stored(spark, tables_dir)
    w = Window.partitionBy(*SERIES_KEY).orderBy("year_week")
    prev = s.select(
        "country",
        "indicator",
        "year_week",
        "weekly_count",
        "cumulative_count",
        F.lag("year_week").over(w).alias("previous_week"),
        F.lag("cumulative_count").over(w).alias("__prev_cum"),
    )
    expected = F.col("__prev_cum") + F.col("weekly_count")
    return prev.where(
        F.col("previous_week").isNotNull()
        & F.col("cumulative_count").isNotNull()
        & F.col("weekly_count").isNotNull()
        & F.col("__prev_cum").isNotNull()
        & (F.col("cumulative_count") != expected)
    ).select(
        "country", "indicator", "year_week", "previous_week", expected.alias("expected"), "cumulative_count"
    )


def rate_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose 14-day rate is more than 1% off the rate recomputed from two weekly counts."""
    s = _by_week(stored(spark, tables_dir))
    w = Window.partitionBy(*SERIES_KEY).orderBy("__w")
    prev_count = F.when(F.lag("__w").over(w) == F.col("__w") - 1, F.lag("weekly_count").over(w))
    rows = s.withColumn("__prev", prev_count).withColumn("__rate", nan_to_null("rate_14_day"))
    checked = rows.where(
        F.col("__prev").isNotNull()
        & F.col("weekly_count").isNotNull()
        & F.col("__rate").isNotNull()
        & (F.col("population") > 0)
    )
    recomputed = (
        (F.col("weekly_count") + F.col("__prev")).cast("double") / F.col("population").cast("double") * 100000.0
    )
    out = checked.withColumn("recomputed", recomputed)
    tolerance = F.lit(0.01) * F.greatest(F.abs("recomputed"), F.lit(1e-9))
    return out.where(F.abs(F.col("rate_14_day") - F.col("recomputed")) > tolerance).select(
        "country", "indicator", "year_week", "rate_14_day", "recomputed"
    )


def missing_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ISO weeks with no stored row strictly between a series' first and last week.

    The missing weeks are exactly the gaps between consecutive stored weeks, so a
    window over each series yields them directly: only the gaps are expanded, and
    no candidate week is joined back against the stored ones.
    """
    s = _by_week(stored(spark, tables_dir)).where(F.col("__w").isNotNull()).select(*SERIES_KEY, "__w")
    w = Window.partitionBy(*SERIES_KEY).orderBy("__w")
    nxt = s.withColumn("__next", F.lead("__w").over(w))
    gaps = nxt.where(F.col("__next") - F.col("__w") > 1).select(
        *SERIES_KEY, F.explode(F.sequence(F.col("__w") + 1, F.col("__next") - 1)).alias("__w")
    )
    return gaps.select(*SERIES_KEY, label_of_index("__w").alias("year_week"))


def weekly_excess_over_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored weekly count against the mean of the same ISO week number in earlier years.

    One row per stored row with a valid week: baseline_years = earlier years of the
    same country, indicator and week number with a non-null count, baseline =
    their mean (null when there are none), excess = weekly_count - baseline, and
    ratio = weekly_count / baseline (null when the baseline is 0 or null). A window
    per (country, indicator, week number) ordered by year averages the earlier
    rows, so years are never paired with each other.
    """
    s = stored(spark, tables_dir).where(week_index("year_week").isNotNull())
    year = F.substring("year_week", 1, 4).cast("int")
    week = F.substring("year_week", 6, 2).cast("int")
    keyed = s.select("country", "indicator", "year_week", "weekly_count", year.alias("__y"), week.alias("__wk"))
    w = Window.partitionBy("country", "indicator", "__wk").orderBy("__y").rangeBetween(
        Window.unboundedPreceding, -1
    )
    with_base = keyed.select(
        "country",
        "indicator",
        "year_week",
        "weekly_count",
        F.count("weekly_count").over(w).cast("int").alias("baseline_years"),
        F.avg("weekly_count").over(w).alias("baseline"),
    )
    return with_base.select(
        "*",
        (F.col("weekly_count") - F.col("baseline")).alias("excess"),
        ratio("weekly_count", "baseline").alias("ratio"),
    )


def country_week_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country and indicator: ISO weeks spanned from first to last stored week, weeks
    stored, and their share, to rank how completely each series is reported.

    One aggregate per series over the week index; rows whose year_week is not an
    ISO week are ignored.
    """
    s = _by_week(stored(spark, tables_dir)).where(F.col("__w").isNotNull())
    agg = s.groupBy(*SERIES_KEY).agg(
        F.min("year_week").alias("first_week"),
        F.max("year_week").alias("last_week"),
        (F.max("__w") - F.min("__w") + 1).cast("bigint").alias("weeks_spanned"),
        F.count("__w").alias("weeks_stored"),
    )
    return agg.withColumn("completeness", ratio("weeks_stored", "weeks_spanned"))


def _pivot_cases_deaths(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = stored(spark, tables_dir).where(F.col("indicator").isin("cases", "deaths"))
    return s.groupBy("country", "year_week").pivot("indicator", ["cases", "deaths"]).agg(
        F.max("weekly_count").alias("weekly"), F.max("cumulative_count").alias("cumulative")
    )


def weekly_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases and deaths side by side per country and week, with cumulative case fatality."""
    p = _pivot_cases_deaths(spark, tables_dir)
    return p.select(
        "country",
        "year_week",
        "cases_weekly",
        "deaths_weekly",
        "cases_cumulative",
        "deaths_cumulative",
        ratio("deaths_cumulative", "cases_cumulative").alias("case_fatality"),
    )


def case_fatality_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country, deaths over cases in its latest week that has both cumulative counts."""
    p = _pivot_cases_deaths(spark, tables_dir).where(
        F.col("cases_cumulative").isNotNull() & F.col("deaths_cumulative").isNotNull()
    )
    latest = p.groupBy("country").agg(
        F.max(
            F.struct(
                F.col("year_week").alias("week"),
                F.col("cases_cumulative").alias("cases"),
                F.col("deaths_cumulative").alias("deaths"),
            )
        ).alias("l")
    )
    return latest.select(
        "country",
        F.col("l.week").alias("year_week"),
        F.col("l.cases").alias("cases"),
        F.col("l.deaths").alias("deaths"),
        ratio("l.deaths", "l.cases").alias("case_fatality"),
    )


def rows_loaded_on(spark: SparkSession, tables_dir: str, day: str = "2023-11-15") -> DataFrame:
    """Stored rows stamped with load date ``day``; the filter reaches the Parquet scan."""
    return scan_load_date(stored(spark, tables_dir), day)


def case_forecast(spark: SparkSession, tables_dir: str, steps: int = 4) -> DataFrame:
    """Weekly cases of each country for the next ``steps`` weeks, and for the last stored ones as a test.

    The test forecasts see only the weeks before the tested ones, so their distance from
    ``actual`` tells how far the future ones can be trusted.
    """
    cases = case_facts(spark, tables_dir).select("country", "weekly_count", week_index("year_week").alias("week"))
    last = cases.agg(F.max("week")).first()[0]
    if last is None:
        last = 0
    before = cases.where(F.col("week") <= last - steps)
    tested = forecast_counts(before, ["country"], "week", "weekly_count", steps)
    tested = tested.select("country", (F.col("step") + last - steps).alias("week"), F.lit("test").alias("part"), "forecast")
    future = forecast_counts(cases, ["country"], "week", "weekly_count", steps)
    future = future.join(before.where("weekly_count IS NOT NULL").select("country").distinct(), "country", "left_semi")
    future = future.select("country", (F.col("step") + last).alias("week"), F.lit("future").alias("part"), "forecast")
    actual = cases.where(F.col("week") > last - steps).withColumnRenamed("weekly_count", "actual")
    joined = tested.unionByName(future).join(actual, ["country", "week"], "left")
    return joined.select("country", label_of_index("week").alias("year_week"), "part", "actual", "forecast")


# ---- the same queries in DuckDB SQL, for tests ----------------------------

_W = sql_week_index("year_week")

WEEK_OVER_WEEK_SQL = f"""
WITH s AS (SELECT *, {_W} AS w FROM weekly_store)
SELECT a.country, a.indicator, a.year_week, a.weekly_count, b.weekly_count AS previous_count,
       a.weekly_count - b.weekly_count AS change,
       {sql_ratio('a.weekly_count - b.weekly_count', 'b.weekly_count')} AS pct_change
FROM s a LEFT JOIN s b ON a.country = b.country AND a.indicator = b.indicator AND b.w = a.w - 1
"""

ROLLING_4_WEEK_MEAN_SQL = f"""
WITH s AS (SELECT *, {_W} AS w FROM weekly_store)
SELECT a.country, a.indicator, a.year_week, CAST(count(b.weekly_count) AS INTEGER) AS n_weeks,
       avg(b.weekly_count) AS mean_4w
FROM s a LEFT JOIN s b ON a.country = b.country AND a.indicator = b.indicator AND b.w BETWEEN a.w - 3 AND a.w
GROUP BY a.country, a.indicator, a.year_week, a.w
"""

PEAK_WEEK_SQL = """
SELECT country, indicator, arg_min(year_week, struct_pack(n := -weekly_count, w := year_week)) AS peak_week,
       max(weekly_count) AS peak_count, count(*) AS n_weeks
FROM weekly_store WHERE weekly_count IS NOT NULL GROUP BY country, indicator
"""

FIRST_WEEK_OVER_THRESHOLD_SQL = """
SELECT country, min(year_week) AS first_week, arg_min(rate_14_day, year_week) AS rate_14_day,
       count(*) AS weeks_over
FROM weekly_store WHERE indicator = 'cases' AND NOT isnan(rate_14_day) AND rate_14_day >= 100
GROUP BY country
"""

CONTINENT_WEEKLY_TOTALS_SQL = """
SELECT continent, year_week, indicator, CAST(sum(weekly_count) AS BIGINT) AS total_count,
       count(DISTINCT CASE WHEN weekly_count IS NOT NULL THEN country END) AS n_countries,
       CAST(sum(cumulative_count) AS BIGINT) AS total_cumulative
FROM weekly_store GROUP BY continent, year_week, indicator
"""

CUMULATIVE_BREAKS_SQL = """
WITH p AS (
  SELECT country, indicator, year_week, weekly_count, cumulative_count,
         lag(year_week) OVER w AS previous_week, lag(cumulative_count) OVER w AS prev_cum
  FROM weekly_store WINDOW w AS (PARTITION BY country, indicator ORDER BY year_week))
SELECT country, indicator, year_week, previous_week, prev_cum + weekly_count AS expected, cumulative_count
FROM p WHERE previous_week IS NOT NULL AND cumulative_count IS NOT NULL AND weekly_count IS NOT NULL
  AND prev_cum IS NOT NULL AND cumulative_count <> prev_cum + weekly_count
"""

RATE_CONSISTENCY_SQL = f"""
WITH s AS (SELECT *, {_W} AS w FROM weekly_store),
c AS (
  SELECT a.country, a.indicator, a.year_week, a.rate_14_day,
         CAST(a.weekly_count + b.weekly_count AS DOUBLE) / CAST(a.population AS DOUBLE) * 100000 AS recomputed
  FROM s a JOIN s b ON a.country = b.country AND a.indicator = b.indicator AND b.w = a.w - 1
  WHERE a.weekly_count IS NOT NULL AND b.weekly_count IS NOT NULL AND a.rate_14_day IS NOT NULL
    AND NOT isnan(a.rate_14_day) AND a.population > 0)
SELECT * FROM c WHERE abs(rate_14_day - recomputed) > 0.01 * greatest(abs(recomputed), 1e-9)
"""

MISSING_WEEKS_SQL = f"""
WITH s AS (SELECT DISTINCT country, indicator, {_W} AS w FROM weekly_store),
v AS (SELECT * FROM s WHERE w IS NOT NULL),
span AS (SELECT country, indicator, min(w) AS lo, max(w) AS hi FROM v GROUP BY ALL),
cand AS (SELECT country, indicator, unnest(range(lo + 1, hi)) AS w FROM span WHERE hi - lo >= 2)
SELECT country, indicator,
       strftime(DATE '1970-01-05' + CAST(7 * w AS INTEGER), '%G-%V') AS year_week
FROM cand WHERE NOT EXISTS (
  SELECT 1 FROM v WHERE v.country = cand.country AND v.indicator = cand.indicator AND v.w = cand.w)
"""

_PIVOT = """
SELECT country, year_week,
       max(weekly_count) FILTER (WHERE indicator = 'cases') AS cases_weekly,
       max(weekly_count) FILTER (WHERE indicator = 'deaths') AS deaths_weekly,
       max(cumulative_count) FILTER (WHERE indicator = 'cases') AS cases_cumulative,
       max(cumulative_count) FILTER (WHERE indicator = 'deaths') AS deaths_cumulative
FROM weekly_store WHERE indicator IN ('cases', 'deaths') GROUP BY country, year_week
"""

WEEKLY_PIVOT_SQL = f"""
SELECT *, {sql_ratio('deaths_cumulative', 'cases_cumulative')} AS case_fatality FROM ({_PIVOT})
"""

CASE_FATALITY_LATEST_SQL = f"""
WITH p AS ({_PIVOT}),
q AS (SELECT * FROM p WHERE cases_cumulative IS NOT NULL AND deaths_cumulative IS NOT NULL),
l AS (SELECT country, max(year_week) AS year_week FROM q GROUP BY country)
SELECT q.country, q.year_week, q.cases_cumulative AS cases, q.deaths_cumulative AS deaths,
       {sql_ratio('q.deaths_cumulative', 'q.cases_cumulative')} AS case_fatality
FROM q JOIN l USING (country, year_week)
"""

ROWS_LOADED_ON_SQL = "SELECT * FROM weekly_store WHERE updated_at = DATE '2023-11-15'"

WEEKLY_EXCESS_OVER_BASELINE_SQL = f"""
WITH s AS (SELECT country, indicator, year_week, weekly_count,
                  CAST(substr(year_week, 1, 4) AS INTEGER) AS y, CAST(substr(year_week, 6, 2) AS INTEGER) AS wk
           FROM weekly_store WHERE {_W} IS NOT NULL),
b AS (SELECT a.country, a.indicator, a.year_week, a.weekly_count,
             CAST(count(p.weekly_count) AS INTEGER) AS baseline_years, avg(p.weekly_count) AS baseline
      FROM s a LEFT JOIN s p ON p.country = a.country AND p.indicator = a.indicator AND p.wk = a.wk AND p.y < a.y
      GROUP BY a.country, a.indicator, a.year_week, a.weekly_count)
SELECT *, weekly_count - baseline AS excess, {sql_ratio('weekly_count', 'baseline')} AS ratio FROM b
"""

COUNTRY_WEEK_COMPLETENESS_SQL = f"""
WITH s AS (SELECT country, indicator, year_week, {_W} AS w FROM weekly_store),
v AS (SELECT * FROM s WHERE w IS NOT NULL)
SELECT country, indicator, min(year_week) AS first_week, max(year_week) AS last_week,
       CAST(max(w) - min(w) + 1 AS BIGINT) AS weeks_spanned, count(DISTINCT w) AS weeks_stored,
       {sql_ratio('count(DISTINCT w)', 'max(w) - min(w) + 1')} AS completeness
FROM v GROUP BY country, indicator
"""
