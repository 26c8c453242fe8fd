"""The daily run: refresh the stored table from what landed, then answer the ranking questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekline.operators.topk import top_k, top_k_per_group
from weekline.plans.loads import refresh_weekly
from weekline.plans.questions import RATE, country_cases_view, rates_in_latest_week
from weekline.sinks.tables import create_view
from weekline.sinks.workspace import scratch_root

HIGHEST, LOWEST, RICHEST = "highest", "lowest", "richest"


def ranking_answers(rates: DataFrame, k: int = 10, n_richest: int = 20) -> DataFrame:
    """Who leads and who trails in one week: answer, rank, country, year_week, cases_per_100k.

    ``highest`` is the greatest rate, ``lowest`` the ``k`` least ones and ``richest`` the ``k``
    greatest among the ``n_richest`` countries of greatest GDP per head. Rows without a rate
    are left out; ties go to the lesser country.
    """
    rated = rates.where(F.col(RATE).isNotNull())
    wealthy = top_k(rated, [F.col("gdp__per_capita").desc_nulls_last()], n_richest, ["country"])
    questions = [(HIGHEST, rated, F.col(RATE).desc(), 1), (LOWEST, rated, F.col(RATE).asc(), k), (RICHEST, wealthy, F.col(RATE).desc(), k)]
    answers = None
    for name, rows, order, size in questions:
        best = top_k(rows, [order], size, ["country"]).withColumn("answer", F.lit(name))
        answers = best if answers is None else answers.unionByName(best)
    # Each answer is down to its k rows here; only their order is still to be numbered.
    place = F.when(F.col("answer") == LOWEST, F.col(RATE)).otherwise(-F.col(RATE))
    ranked = top_k_per_group(answers, ["answer"], [place], max(k, 1), ["country"], salt_buckets=1)
    return ranked.select("answer", "rank", "country", "year_week", RATE)


def daily_report(
    spark: SparkSession, raw_lines: DataFrame, countries: DataFrame, table_path: str, run_date: str, work_dir: str
) -> DataFrame:
    """Apply landed lines to the stored weekly table and rank countries in its newest week.

    Invalid lines go to ``<work_dir>/quarantine``. The refresh is staged, so one that fails leaves
    the stored table as it was and no report is made. Countries joined to their cases are
    published as the view ``country_cases``.
    """
    weekly = refresh_weekly(spark, raw_lines, table_path, run_date, work_dir)
    create_view(country_cases_view(countries, weekly), "country_cases")
    scratch_root(spark)  # registers the shared checkpoint folder
    return ranking_answers(rates_in_latest_week(countries, weekly).checkpoint())  # read once per answer
