"""Column helpers: Unicode trimming, header names, decimal commas, ISO weeks, rates."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from weekline.functions.numbers import parse_decimal_comma, rate_per
from weekline.functions.text import normalize_column_name, normalized_names, strip_text, strip_unicode
from weekline.functions.weeks import iso_week_label, label_of_index, utc_date, week_index, week_monday


def test_strip_unicode_removes_padding_only(spark):
    values = ["Aland ", "Aland\t", "Aland ", "  Aland", "New  Aland", "aland", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(strip_unicode("v")).collect()]
    assert got == ["Aland", "Aland", "Aland", "Aland", "New  Aland", "aland", None]
    assert [strip_text(v) for v in values[:-1]] == got[:-1]


@pytest.mark.parametrize(
    "header, name",
    [
        ("GDP ($ per capita)", "gdp__per_capita"),
        ("Literacy (%)", "literacy"),
        ("Pop. Density (per sq. mi.)", "pop_density_per_sq_mi"),
        ("Coastline (coast/area ratio)", "coastline_coastarea_ratio"),
        ("Country", "country"),
        ("\u00a0Birth\trate\u00a0(2020) ", "birth_rate_2020"),
        ("net__migration", "net__migration"),
    ],
)
def test_header_names(header, name):
    assert normalize_column_name(header) == name


def test_colliding_or_empty_headers_fail():
    with pytest.raises(ValueError):
        normalized_names(["Rate", "Rate (%)"])
    with pytest.raises(ValueError):
        normalized_names(["(%)", "x"])


def test_decimal_comma(spark):
    df = spark.createDataFrame([("48,0",), ("-0,5",), ("7",), (None,)], "v string")
    assert [r[0] for r in df.select(parse_decimal_comma("v")).collect()] == [48.0, -0.5, 7.0, None]
    bad = spark.createDataFrame([("1.234,5",)], "v string")
    assert bad.select(parse_decimal_comma("v", lenient=True)).first()[0] is None
    with pytest.raises(Exception):
        bad.select(parse_decimal_comma("v")).collect()


def test_week_labels(spark):
    df = spark.createDataFrame(
        [(dt.date(2020, 7, 31),), (dt.date(2021, 1, 3),), (dt.date(2019, 12, 30),), (None,)], "d date"
    )
    assert [r[0] for r in df.select(iso_week_label("d")).collect()] == ["2020-31", "2020-53", "2020-01", None]


def test_week_arithmetic(spark):
    labels = ["2021-01", "2020-53", "2021-53", "2024-1", "abcd-ef", "2026-53"]
    df = spark.createDataFrame([(v,) for v in labels], "w string")
    rows = df.select(week_monday("w"), label_of_index(week_index("w") - 1)).collect()
    assert rows[0] == (dt.date(2021, 1, 4), "2020-53")
    assert rows[1] == (dt.date(2020, 12, 28), "2020-52")
    assert rows[2] == (None, None)
    assert rows[3] == (None, None)
    assert rows[4] == (None, None)
    assert rows[5] == (dt.date(2026, 12, 28), "2026-52")


def test_utc_date_ignores_session_zone(spark):
    ts = dt.datetime(2024, 1, 1, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(utc_date("t")).first()[0] == dt.date(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_rate_per(spark):
    df = spark.createDataFrame([(5, 200), (5, 0), (None, 10), (3, None)], "n bigint, p bigint")
    assert [r[0] for r in df.select(rate_per("n", "p")).collect()] == [2500.0, None, None, None]
    assert df.select(rate_per(F.lit(10), F.lit(900), 1_000_000)).first()[0] == pytest.approx(11111.111111)
