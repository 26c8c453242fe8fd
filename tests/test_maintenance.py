"""Rolling back a load, packing files, winning back lines, and sheets with other column orders."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from weekline.operators.quality import DataQualityError
from weekline.plans.loads import roll_back_load, write_weekly_table
from weekline.sinks import compaction
from weekline.sources.feed import ARCHIVE_SCHEMA, FEED_FIELDS, FEED_SCHEMA, recover_line, scan_csv

# Made-up figures: country, week, count, and the day that wrote or landed them.
STORED = [("A", "2020-10", 9, "2023-12-20"), ("B", "2020-10", 9, "2023-12-20"), ("C", "2021-10", 9, "2023-12-20"), ("A", "2022-01", 5, "2023-12-19")]
LANDED = [("A\u00a0", "2020-10", 1, "2023-12-01"), ("A", "2020-10", 2, "2023-12-19"), ("A", "2020-10", 9, "2023-12-20"),
          ("C", "2021-10", 9, "2023-12-20"), ("A", "2022-01", 4, "2023-12-01"), ("B", "2020-10", None, "2023-11-01")]


def _record(country, week, count):
    return (country, None, None, None, "cases", week, None, None, count, None, float("nan"))


def test_rollback_restores_what_was_published_before(spark, workdir):
    stored = spark.createDataFrame([_record(*r[:3]) for r in STORED], FEED_SCHEMA)
    dates = spark.createDataFrame([(*r[:2], dt.date.fromisoformat(r[3])) for r in STORED], "country string, year_week string, updated_at date")
    write_weekly_table(stored.join(dates, ["country", "year_week"]), f"{workdir}/weekly")
    landed = [(*_record(*r[:3]), f"f{i}", dt.datetime.fromisoformat(f"{r[3]}T00:00:00+00:00")) for i, r in enumerate(LANDED)]
    archive = spark.createDataFrame(landed, ARCHIVE_SCHEMA)
    expected = {("A", "2020-10", 2, "2024-01-02"), ("B", "2020-10", None, "2024-01-02"), ("A", "2022-01", 5, "2023-12-19")}
    for attempt in (1, 2):
        rows = roll_back_load(spark, archive, f"{workdir}/weekly", "2023-12-20", "2024-01-02", f"{workdir}/{attempt}").collect()
        assert {(r["country"], r["year_week"], r["weekly_count"], str(r["updated_at"])) for r in rows} == expected
        assert len(rows) == 3 and all(r["rate_14_day"] is None for r in rows if str(r["updated_at"]) == "2024-01-02")


def _many_files(spark, path):
    rows = spark.range(600).select("id", (F.col("id") % 3 + 2020).cast("int").alias("year"), F.repeat(F.lit("x"), 50).alias("note"))
    for low in range(0, 600, 200):
        rows.where(F.col("id").between(low, low + 199)).repartition(2).write.mode("append").partitionBy("year").parquet(path)
    return rows


def test_compaction_packs_files_and_keeps_rows(spark, workdir):
    path = f"{workdir}/table"
    rows = _many_files(spark, path)
    report = {r["year"]: tuple(r)[1:] for r in compaction.compact_partitions(spark, path, "year", f"{workdir}/stage").collect()}
    assert report == {y: (6, 1, 200, 200) for y in (2020, 2021, 2022)}
    assert spark.read.parquet(path).select(rows.columns).exceptAll(rows).count() == 0
    files = sorted(spark.read.parquet(path).inputFiles())
    again = compaction.compact_partitions(spark, path, "year", f"{workdir}/stage").collect()
    assert {r["files_before"] for r in again} == {1} and sorted(spark.read.parquet(path).inputFiles()) == files
    # A small target leaves several files, no more than the bytes ask for.
    path = f"{workdir}/other"
    _many_files(spark, path)
    size = compaction.partition_files(spark, path, "year").agg(F.max("bytes")).first()[0]
    several = compaction.compact_partitions(spark, path, "year", f"{workdir}/stage", target_bytes=size // 3 + 1).collect()
    assert {r["files_after"] for r in several} == {3}


def test_a_failed_compaction_leaves_the_table(spark, workdir, monkeypatch):
    path = f"{workdir}/table"
    _many_files(spark, path)
    files = sorted(spark.read.parquet(path).inputFiles())
    seen = iter([{2020: (1, 1)}, {2020: (2, 1)}])
    monkeypatch.setattr(compaction, "_contents", lambda *_: next(seen))
    with pytest.raises(DataQualityError):
        compaction.compact_partitions(spark, path, "year", f"{workdir}/stage")
    assert sorted(spark.read.parquet(path).inputFiles()) == files and spark.read.parquet(path).count() == 600


def _line(**fields):
    return json.dumps({"country": " A", "indicator": "cases", "year_week": "2024-01", **fields})


@pytest.mark.parametrize(
    "body, sent_reason, reason, repaired",
    [
        (_line(weekly_count="12"), "bad_type", None, {"weekly_count": 12}),
        (_line(year_week="2024-1"), "bad_week", None, {"year_week": "2024-01"}),
        (_line(year_week="2024-3", population="-0070"), "bad_week", None, {"year_week": "2024-03", "population": -70}),
        (_line(cumulative_count=str(2**63 - 1)), "bad_type", None, {"cumulative_count": 2**63 - 1}),
        (_line(cumulative_count=str(2**63)), "bad_type", "bad_type", {}),
        (_line(weekly_count="9" * 5000), "bad_type", "bad_type", {}),
        (_line(weekly_count="1.0"), "bad_type", "bad_type", {}),
        (_line(weekly_count="٣"), "bad_type", "bad_type", {}),
        (_line(year_week="2024-1", note=3), "bad_week", "bad_type", {}),
        (_line(weekly_count=3), None, None, {"weekly_count": 3}),
        ('{"country": "A"', "malformed", "malformed", {}),
        (None, "malformed", "malformed", {}),
    ],
)
def test_lines_are_repaired_by_their_form_only(body, sent_reason, reason, repaired):
    found = recover_line(body)
    assert found[:2] == (sent_reason, reason)
    if reason is None:
        fields = dict(zip(FEED_FIELDS, found[2:]))
        assert fields["country"] == " A" and {k: fields[k] for k in repaired} == repaired


def test_sheet_columns_are_found_by_name(spark, workdir):
    schema = "iso_code string, total_boosters long, date date"
    text = "Date,note,ISO code,Total boosters\n2023-01-02,x,AAA,7\n,,BBB,"
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(f"{workdir}/sheet")
    rows = scan_csv(spark, f"{workdir}/sheet", schema).collect()
    assert [tuple(r) for r in rows] == [("AAA", 7, dt.date(2023, 1, 2)), ("BBB", None, None)]
    with pytest.raises(ValueError, match="population"):
        scan_csv(spark, f"{workdir}/sheet", "iso_code string, population long")
    with pytest.raises(Exception, match="note is not int"):
        scan_csv(spark, f"{workdir}/sheet", "note int").collect()
