"""Readers and writers: landed JSON documents, CSV sheets, table DDL, column helpers."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from weekline.functions.weeks import previous_day
from weekline.operators.columns import clean_table, drop_columns
from weekline.plans import questions
from weekline.sources.feed import FEED_SCHEMA, scan_csv, scan_json
from weekline.sources.sheets import COUNTRY_COLUMNS, clean_country_sheet
from weekline.sources.tables import read_table

# Headers as the published country sheet spells them.
SHEET_HEADERS = [
    "Country", "Region", "Population", "Area (sq. mi.)", "Pop. Density (per sq. mi.)",
    "Coastline (coast/area ratio)", "Net migration", "Infant mortality (per 1000 births)",
    "GDP ($ per capita)", "Literacy (%)", "Phones (per 1000)", "Arable (%)", "Crops (%)", "Other (%)",
    "Climate", "Birthrate", "Deathrate", "Agriculture", "Industry", "Service",
]


def _local(path: str) -> str:
    return path[5:] if path.startswith("file:") else path


def test_scan_json_reads_landed_documents(spark, workdir):
    # Two invented feed documents: a pretty-printed array and JSON Lines.
    folder = _local(workdir) + "/landed"
    os.makedirs(folder)
    records = [
        {"country": "Aland", "indicator": "cases", "year_week": "2020-31", "weekly_count": 3, "rate_14_day": 1.5},
        {"year_week": "2020-32", "indicator": "deaths", "country": "Aland", "note": "late", "population": 10},
    ]
    with open(f"{folder}/a.json", "w") as f:
        json.dump(records, f, indent=2)
    with open(f"{folder}/b.jsonl", "w") as f:
        f.write("\n".join(json.dumps(r) for r in records))
    doc = scan_json(spark, f"{folder}/a.json")
    assert doc.schema == FEED_SCHEMA
    assert sorted((r["year_week"], r["weekly_count"], r["population"]) for r in doc.collect()) == [
        ("2020-31", 3, None), ("2020-32", None, 10)
    ]
    assert scan_json(spark, f"{folder}/b.jsonl", multi_line=False).count() == 2


def test_dirty_sheet_cleans_back(spark, small_dir, workdir):
    sheet = read_table(spark, small_dir, "country_sheet")
    padded = sheet.withColumn("country", F.concat(F.col("country"), F.lit(" ")))
    dirty = padded.toDF(*SHEET_HEADERS)
    path = f"{workdir}/sheet_csv"
    dirty.coalesce(1).write.option("header", True).option("escape", '"').csv(path)
    read = scan_csv(spark, path)
    assert clean_country_sheet(read).columns == COUNTRY_COLUMNS
    got = sorted(map(tuple, clean_country_sheet(read).collect()), key=str)
    want = sorted(map(tuple, clean_country_sheet(sheet).collect()), key=str)
    assert got == want


def test_clean_table_and_column_helpers(spark):
    df = spark.createDataFrame([("Aland ", "1,5", "x")], ["Country", "Literacy (%)", "Drop_x"])
    out = clean_table(df, "2024-01-01", decimal_columns=["literacy"])
    row = out.first()
    assert (row["country"], row["literacy"], row["updated_at"]) == ("Aland", 1.5, dt.date(2024, 1, 1))
    assert drop_columns(out, suffix="_x").columns == ["country", "literacy", "updated_at"]
    days = spark.createDataFrame([("2024-03-01",)], "d string").select(previous_day("d")).first()[0]
    assert days == dt.date(2024, 2, 29)


def test_question_one_nulls_first_option(spark, small_dir):
    default = questions.top_rate_at_week(spark, small_dir).collect()
    literal = questions.top_rate_at_week(spark, small_dir, nulls_first=True).collect()
    assert len(default) == 1 and len(literal) == 1
    if default[0]["cases_per_100k"] is not None:
        assert literal[0]["cases_per_100k"] is None or literal[0] == default[0]


def test_scan_csv_null_tokens(spark, workdir):
    # A made-up two-row sheet where "NA" is a missing value.
    folder = _local(workdir) + "/csv"
    os.makedirs(folder)
    with open(f"{folder}/s.csv", "w") as f:
        f.write('Country,Climate\n"Aland, North",NA\nBorra,2\n')
    kept = sorted(tuple(r) for r in scan_csv(spark, f"{folder}/s.csv").collect())
    assert kept == [("Aland, North", "NA"), ("Borra", "2")]
    nulled = sorted(scan_csv(spark, f"{folder}/s.csv", null_tokens=("NA",)).collect(), key=lambda r: r[0])
    assert [tuple(r) for r in nulled] == [("Aland, North", None), ("Borra", "2")]
