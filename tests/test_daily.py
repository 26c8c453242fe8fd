"""The daily run on small tables made up for the test."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from weekline.plans.common import countries
from weekline.plans.daily import daily_report
from weekline.plans.loads import WEEKLY_COLUMNS, write_weekly_table
from weekline.sources.feed import ARCHIVE_SCHEMA


def test_daily_report_ranks_the_newest_week_after_the_refresh(spark, small_dir, workdir):
    schema = countries(spark, small_dir).schema
    people = {"A": (1000, 5.0), "B": (1000, 9.0), "C": (2000, None), "D": (0, 7.0), "E": (1000, 1.0), "F": (1000, 8.0)}
    sheet = [{"country": c, "population": n, "gdp__per_capita": gdp} for c, (n, gdp) in people.items()]
    sheet = spark.createDataFrame([tuple(row.get(f) for f in schema.names) for row in sheet], schema)

    stored = [("A", "2024-01", 90), ("A", "2024-02", 10), ("B", "2024-02", 30), ("C", "2024-02", 60), ("D", "2024-02", 5), ("F", "2024-02", None)]
    stored = [{"country": c, "year_week": w, "indicator": "cases", "cumulative_count": n} for c, w, n in stored]
    table = spark.createDataFrame(stored, ARCHIVE_SCHEMA).withColumn("updated_at", F.lit("2024-01-09").cast("date"))
    write_weekly_table(table.select(*WEEKLY_COLUMNS), f"{workdir}/weekly")

    # A is revised, E is new, Z has a later week but no country in the sheet, and one line is broken.
    landed = [("A ", "2024-02", 20), ("E", "2024-02", 20), ("Z", "2024-03", 1)]
    bodies = [json.dumps({"country": c, "year_week": w, "indicator": "cases", "cumulative_count": n}) for c, w, n in landed]
    lines = spark.createDataFrame([("f", i, body) for i, body in enumerate([*bodies, "{"], 1)], "feed_file string, line_no int, body string")

    report = daily_report(spark, lines, sheet, f"{workdir}/weekly", "2024-01-16", f"{workdir}/run")
    rows = {(r["answer"], r["rank"]): (r["country"], r["cases_per_100k"]) for r in report.collect()}
    assert rows == {
        ("highest", 1): ("B", 3000),
        ("lowest", 1): ("A", 2000), ("lowest", 2): ("E", 2000), ("lowest", 3): ("B", 3000), ("lowest", 4): ("C", 3000),
        ("richest", 1): ("B", 3000), ("richest", 2): ("C", 3000), ("richest", 3): ("A", 2000), ("richest", 4): ("E", 2000),
    }
    assert {r["year_week"] for r in report.collect()} == {"2024-02"}
    assert [r["reason"] for r in spark.read.parquet(f"{workdir}/run/quarantine").collect()] == ["malformed"]
    assert spark.table("country_cases").where("country = 'A'").count() == 2
