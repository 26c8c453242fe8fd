"""Validation of raw feed lines: the per-line rules and the Spark job around them."""

from __future__ import annotations

import json
import math

import pytest

from weekline.sources.feed import (
    classify_line,
    parse_feed_lines,
    quarantine_feed_lines,
    raw_field_profile,
)
from weekline.sources.tables import read_table

# Feed lines invented for the test.
GOOD = {
    "country": "Aland ",
    "country_code": "QAA",
    "continent": "Europe",
    "population": 1000,
    "indicator": "cases",
    "year_week": "2024-01",
    "source": "s",
    "note": None,
    "weekly_count": 5,
    "cumulative_count": 50,
    "rate_14_day": 1.5,
}


def line(**changes) -> str:
    obj = dict(GOOD)
    for k, v in changes.items():
        if v is KeyError:
            obj.pop(k)
        else:
            obj[k] = v
    return json.dumps(obj)


@pytest.mark.parametrize(
    "body, reason",
    [
        (line(), None),
        (line(extra=[1, 2]), None),
        (json.dumps(dict(reversed(list(GOOD.items())))), None),
        (line().replace("1.5", "NaN"), None),
        (line(rate_14_day=2), None),
        (line(note=KeyError, source=None), None),
        (line()[:-5], "malformed"),
        ("[1, 2]", "malformed"),
        (line() + " x", "malformed"),
        (line().replace("1.5", "Infinity"), "malformed"),
        (line(country=KeyError), "missing_key"),
        (line(indicator=None), "missing_key"),
        (line(year_week=202401), "missing_key"),
        (line(country="  \t"), "missing_key"),
        (line(year_week="2024-1"), "bad_week"),
        (line(year_week="2024-01 "), "bad_week"),
        (line(weekly_count="5"), "bad_type"),
        (line(weekly_count=5.0), "bad_type"),
        (line(population=True), "bad_type"),
        (line(rate_14_day="1.5"), "bad_type"),
        (line(continent=3), "bad_type"),
        (line(year_week="2024-1", weekly_count="5"), "bad_week"),
    ],
)
def test_classify_line(body, reason):
    assert classify_line(body)[0] == reason


def test_valid_line_fields():
    out = classify_line(line().replace("1.5", "NaN"))
    assert out[0] is None
    assert out[1] == "Aland "
    assert out[-1] is None


def test_every_line_is_valid_or_quarantined_once(spark, small_dir):
    raw = read_table(spark, small_dir, "feed_raw")
    valid = parse_feed_lines(raw).select("feed_file", "line_no")
    bad = quarantine_feed_lines(raw).select("feed_file", "line_no")
    assert valid.count() + bad.count() == raw.count()
    assert valid.union(bad).distinct().count() == raw.select("feed_file", "line_no").distinct().count()
    reasons = {r[0] for r in quarantine_feed_lines(raw).select("reason").distinct().collect()}
    assert reasons <= {"malformed", "missing_key", "bad_week", "bad_type"}


def _kind(v) -> str:
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "other"
    if isinstance(v, str):
        return "string"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "float"
    return "other"


def test_field_profile_matches_brute_force(spark, small_dir):
    raw = read_table(spark, small_dir, "feed_raw")
    expected: dict[str, dict[str, int]] = {}
    for (body,) in raw.select("body").collect():
        try:
            obj = json.loads(body, parse_constant=lambda t: math.nan if t == "NaN" else (_ for _ in ()).throw(ValueError()))
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        for k, v in obj.items():
            counts = expected.setdefault(k, {"null": 0, "string": 0, "integer": 0, "float": 0, "other": 0})
            counts[_kind(v)] += 1
    got = {r["field"]: r for r in raw_field_profile(raw).collect()}
    assert set(got) == set(expected)
    for field, counts in expected.items():
        row = got[field]
        assert row["n_lines"] == sum(counts.values())
        for kind, n in counts.items():
            assert row[f"n_{kind}"] == n, (field, kind)
