"""Revisions in a small made-up feed archive, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from weekline.plans import archive

SCHEMA = (
    "country string, country_code string, continent string, population long, indicator string, year_week string, "
    "weekly_count long, cumulative_count long, rate_14_day double, source string, note string, feed_file string, landed_at timestamp"
)


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2020, 5, day, hour, tzinfo=dt.timezone.utc)


# Week 2020-01 ended on 5 January, so every landing in May is late.
SNAPSHOTS = [
    ("Aland", 5, None, "a"),  # no landing time: comes first
    ("Aland", 5, at(1), "a"),
    ("Aland", 7, at(1, 23), "b"),
    ("Aland", 7, at(2), "c"),  # unchanged over midnight
    ("Aland ", 5, at(2, 1), "d"),  # an old value returns
    ("Aland", 5, at(2, 1), "d"),  # a copy
    ("Aland", None, at(2, 1), "e"),  # same time, later file
    ("Aland", None, at(4), "f"),
    ("Aland", 9, at(9), "g"),
    (None, 1, at(3), "a"),
    (None, 2, at(4), "b"),
]
KEY = ("Aland", "2020-01", "cases")


@pytest.fixture()
def tables(spark, workdir):
    rows = [
        (country, None, None, None, "cases", "2020-01", count, None, None, None, None, file, landed)
        for country, count, landed, file in SNAPSHOTS
    ]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(os.path.join(workdir, "case_feed.parquet"))
    return workdir


def utc(moment):
    return moment and moment.astimezone(dt.timezone.utc)


def test_versions_run_on_over_days(spark, tables):
    found = {(r["country"], r["version"]): (r["weekly_count"], utc(r["valid_from"]), utc(r["valid_to"])) for r in archive.snapshot_versions(spark, tables).collect()}
    assert found == {
        ("Aland", 1): (5, None, at(1, 23)),
        ("Aland", 2): (7, at(1, 23), at(2, 1)),
        ("Aland", 3): (5, at(2, 1), at(2, 1)),
        ("Aland", 4): (None, at(2, 1), at(9)),
        ("Aland", 5): (9, at(9), None),
        (None, 1): (1, at(3), at(4)),
        (None, 2): (2, at(4), None),
    }


def test_late_revisions_name_the_count_before(spark, tables):
    found = archive.late_revisions(spark, tables).where("country IS NOT NULL").orderBy("feed_file").collect()
    assert [(r["feed_file"], r["previous_count"], r["weekly_count"], r["days_late"]) for r in found] == [
        ("b", 5, 7, 117),
        ("d", 7, 5, 118),
        ("e", 5, None, 118),
        ("g", None, 9, 125),
    ]


def test_resends_are_counted_per_file(spark, tables):
    found = {r["feed_file"]: (r["n_rows"], r["n_resends"]) for r in archive.resend_share(spark, tables).collect()}
    assert found == {"a": (3, 1), "b": (2, 0), "c": (1, 1), "d": (2, 1), "e": (1, 0), "f": (1, 1), "g": (1, 0)}


def test_no_window_holds_more_than_a_landing_day(spark, tables):
    archive_days = archive._beside_previous(archive.feed(spark, tables), ["weekly_count"])
    plan = archive_days._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [lag(" in line]
    assert windows and all("__day#" in line.split("], [")[1] for line in windows)
