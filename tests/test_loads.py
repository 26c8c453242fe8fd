"""Loads: validation before writing, the daily refresh and its properties, partitioned writes."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from weekline.operators.quality import DataQualityError
from weekline.plans.loads import (
    WEEKLY_COLUMNS,
    build_weekly,
    export_round_trip,
    load_countries,
    load_vaccinations,
    load_weekly,
    read_weekly_table,
    refresh_weekly,
    write_weekly_table,
)
from weekline.sources.feed import FEED_FIELDS, RAW_LINE_SCHEMA, classify_line
from weekline.sources.tables import read_table
from weekline.functions.text import strip_text


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple(str(x) for x in t))


def test_initial_load_refuses_null_key_and_keeps_old_table(spark, small_dir, workdir):
    archive = read_table(spark, small_dir, "case_feed")
    path = f"{workdir}/weekly"
    first = load_weekly(spark, archive, path, "2024-01-01")
    before = _rows(first)
    broken = archive.withColumn("indicator", F.when(F.col("year_week") == "2020-10", None).otherwise(F.col("indicator")))
    with pytest.raises(DataQualityError):
        load_weekly(spark, broken, path, "2024-01-02")
    assert _rows(read_weekly_table(spark, path)) == before


def test_build_weekly_picks_latest_snapshot(spark):
    # Invented snapshots of one key: a later landing wins; the padded name is stripped.
    t1, t2 = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc), dt.datetime(2021, 2, 1, tzinfo=dt.timezone.utc)
    rows = [
        ("Aland ", "QA", "Europe", 10, "cases", "2020-53", "s", None, 1, 1, float("nan"), "f1", t1),
        ("Aland", "QA", "Europe", 10, "cases", "2020-53", "s", None, 2, 3, 1.0, "f2", t2),
        ("Aland\t", "QA", "Europe", 10, "cases", "2020-53", "s", None, 7, 9, 1.0, "f0", t2),
    ]
    schema = (
        "country string, country_code string, continent string, population bigint, indicator string, "
        "year_week string, source string, note string, weekly_count bigint, cumulative_count bigint, "
        "rate_14_day double, feed_file string, landed_at timestamp"
    )
    out = build_weekly(spark.createDataFrame(rows, schema), "2024-01-01").collect()
    assert len(out) == 1 and out[0]["country"] == "Aland" and out[0]["weekly_count"] == 2


def test_load_countries_fails_on_bad_number(spark, small_dir, workdir):
    sheet = read_table(spark, small_dir, "country_sheet")
    bad = sheet.withColumn("literacy", F.lit("1.234,5"))
    with pytest.raises(DataQualityError):
        load_countries(spark, bad, f"{workdir}/countries", "2024-01-01")
    twice = sheet.unionByName(sheet.limit(1).withColumn("region", F.lit("ELSEWHERE")))
    with pytest.raises(DataQualityError):
        load_countries(spark, twice, f"{workdir}/countries", "2024-01-01")
    good = load_countries(spark, sheet, f"{workdir}/countries", "2024-01-01")
    assert good.count() == good.select("country").distinct().count()


def test_load_vaccinations_refuses_conflicting_keys(spark, small_dir, workdir):
    sheet = read_table(spark, small_dir, "vaccine_sheet")
    conflicting = sheet.unionByName(sheet.limit(1).withColumn("population", F.lit(-1).cast("bigint")))
    with pytest.raises(DataQualityError):
        load_vaccinations(spark, conflicting, f"{workdir}/vacc")
    bad_date = sheet.limit(3).withColumn("date", F.lit("2021-02-30"))
    with pytest.raises(DataQualityError):
        load_vaccinations(spark, bad_date, f"{workdir}/vacc")


def _expected_refresh(stored_rows, lines, run_date):
    """Brute-force refresh: winners per key by (feed_file, line_no), applied when they differ."""
    winners = {}
    for feed_file, line_no, body in sorted(lines, key=lambda r: (r[0], r[1])):
        out = classify_line(body)
        if out[0] is not None:
            continue
        rec = dict(zip(FEED_FIELDS, out[1:]))
        rec["country"] = strip_text(rec["country"])
        winners[(rec["country"], rec["year_week"], rec["indicator"])] = rec
    table = {}
    for r in stored_rows:
        table[(r["country"], r["year_week"], r["indicator"])] = tuple(r[c] for c in WEEKLY_COLUMNS)
    for key, rec in winners.items():
        new = tuple(rec[c] for c in FEED_FIELDS)
        old = table.get(key)
        if old is None or _differs(old[: len(FEED_FIELDS)], new):
            table[key] = new + (dt.date.fromisoformat(run_date),)
    return sorted(table.values(), key=lambda t: tuple(str(x) for x in t))


def _differs(a, b):
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float) and math.isnan(x) and math.isnan(y):
            continue
        if x != y:
            return True
    return False


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple(str(x) for x in t))


def test_refresh_matches_brute_force_and_is_idempotent(spark, small_dir, workdir):
    stored = read_table(spark, small_dir, "weekly_store")
    raw = read_table(spark, small_dir, "feed_raw")
    path = f"{workdir}/weekly"
    write_weekly_table(stored, path)
    expected = _expected_refresh(stored.collect(), [tuple(r) for r in raw.collect()], "2024-02-01")
    first = _sorted(refresh_weekly(spark, raw, path, "2024-02-01", f"{workdir}/run1"))
    assert first == expected
    again = _sorted(refresh_weekly(spark, raw, path, "2024-02-02", f"{workdir}/run2"))
    assert again == first
    from weekline.sources.feed import quarantine_feed_lines

    quarantined = spark.read.schema(quarantine_feed_lines(raw).schema).parquet(f"{workdir}/run1/quarantine")
    assert quarantined.count() == sum(1 for r in raw.collect() if classify_line(r["body"])[0] is not None)


def test_refresh_with_empty_batch_changes_nothing(spark, small_dir, workdir):
    stored = read_table(spark, small_dir, "weekly_store")
    path = f"{workdir}/weekly"
    write_weekly_table(stored, path)
    empty = spark.createDataFrame([], RAW_LINE_SCHEMA)
    assert _sorted(refresh_weekly(spark, empty, path, "2024-02-01", f"{workdir}/run")) == _sorted(
        stored.select(*WEEKLY_COLUMNS)
    )


def test_refresh_keeps_unreported_keys_and_binds_by_name(spark, workdir):
    # Invented stored rows and one landed line with its fields in another order.
    schema = (
        "country string, country_code string, continent string, population bigint, indicator string, "
        "year_week string, source string, note string, weekly_count bigint, cumulative_count bigint, "
        "rate_14_day double, updated_at date"
    )
    day = dt.date(2024, 1, 1)
    stored = spark.createDataFrame(
        [
            ("Aland", "QA", "Europe", 10, "cases", "2023-01", "s", None, 1, 1, 0.5, day),
            ("Aland", "QA", "Europe", 10, "deaths", "2023-01", "s", None, 0, 0, 0.0, day),
        ],
        schema,
    )
    path = f"{workdir}/weekly"
    write_weekly_table(stored, path)
    body = json.dumps(
        {"rate_14_day": 0.5, "weekly_count": 2, "year_week": "2023-01", "indicator": "cases", "country": "Aland ",
         "population": 10, "continent": "Europe", "country_code": "QA", "source": "s", "note": None,
         "cumulative_count": 2}
    )
    lines = spark.createDataFrame([("f1", 1, body)], RAW_LINE_SCHEMA)
    out = {(r["indicator"]): (r["weekly_count"], r["updated_at"]) for r in refresh_weekly(spark, lines, path, "2024-02-01", f"{workdir}/r").collect()}
    assert out == {"cases": (2, dt.date(2024, 2, 1)), "deaths": (0, day)}


def test_jdbc_round_trip(spark, small_dir):
    # Derby runs inside this JVM, so the test needs a single-process session.
    stored = read_table(spark, small_dir, "weekly_store")
    back = export_round_trip(
        spark, stored, "jdbc:derby:memory:weeklinetest;create=true", "weekly_copy", "population", 4,
        {"driver": "org.apache.derby.jdbc.EmbeddedDriver"},
    )
    assert back.schema == stored.schema or [f.dataType for f in back.schema] == [f.dataType for f in stored.schema]
    assert back.exceptAll(stored).count() == 0 and stored.exceptAll(back).count() == 0


def _figures(spark, values):
    """Made-up rows of a small table: country, year, value."""
    return spark.createDataFrame([(c, y, v) for (c, y), v in values.items()], "country string, year int, value long")


def _stop_while_swapping(monkeypatch, after_swap):
    """Let the next change die in its swap, before or after the partitions were replaced."""
    from weekline.sinks import upsert

    whole = upsert._swap

    def dies(spark, path, stage, partition_col, schema, emptied):
        if after_swap:
            monkeypatch.setattr(upsert, "create_marker", lambda *_: 1 / 0)
            whole(spark, path, stage, partition_col, schema, emptied)
        # A broken swap can leave a partition without its rows.
        spark.read.parquet(path).where("year = 2021").limit(1).drop("year").write.parquet(f"{stage}-half")
        spark.read.parquet(f"{stage}-half").write.mode("overwrite").parquet(f"{path}/year=2021")
        raise ZeroDivisionError

    monkeypatch.setattr(upsert, "_swap", dies)


@pytest.mark.parametrize("after_swap", [False, True])
def test_an_interrupted_upsert_is_finished_and_later_batches_stay(spark, workdir, monkeypatch, after_swap):
    from weekline.sinks.upsert import upsert_partitioned

    path, keys = f"{workdir}/figures", ["country", "year"]
    start = {(c, y): 0 for c in "abcd" for y in (2020, 2021)}
    _figures(spark, start).write.partitionBy("year").parquet(path)
    first = _figures(spark, {("a", 2021): 1, ("e", 2021): 1})
    with monkeypatch.context() as patch:
        _stop_while_swapping(patch, after_swap)
        with pytest.raises(ZeroDivisionError):
            upsert_partitioned(spark, first, path, keys, "year", f"{workdir}/first")

    def now():
        return {(r["country"], r["year"]): r["value"] for r in spark.read.parquet(path).collect()}

    # The second batch finds the first one done, and stays when the first one runs again.
    upsert_partitioned(spark, _figures(spark, {("b", 2021): 2}), path, keys, "year", f"{workdir}/second")
    expected = start | {("a", 2021): 1, ("e", 2021): 1, ("b", 2021): 2}
    assert now() == expected
    upsert_partitioned(spark, first, path, keys, "year", f"{workdir}/first")
    assert now() == expected and spark.read.parquet(path).count() == len(expected)


def test_upsert_removes_keys_and_empties_partitions(spark, workdir):
    from weekline.sinks.upsert import upsert_partitioned

    path, keys = f"{workdir}/figures", ["country", "year"]
    _figures(spark, {("a", 2020): 1, ("a", 2021): 2, ("b", 2021): 3}).write.partitionBy("year").parquet(path)
    gone = _figures(spark, {("a", 2020): 0, ("b", 2021): 0, ("x", 2030): 0}).drop("value")
    upsert_partitioned(spark, _figures(spark, {("b", 2021): 4}), path, keys, "year", f"{workdir}/stage", removed=gone)
    assert sorted(map(tuple, spark.read.parquet(path).select("country", "year", "value").collect())) == [("a", 2021, 2), ("b", 2021, 4)]
