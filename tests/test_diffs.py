"""The diff jobs on real tables against a brute-force Python version."""

from __future__ import annotations

import math
import os

import pytest

from weekline.functions.text import strip_text
from weekline.plans import loads
from weekline.sources.feed import FEED_FIELDS, VALUE_FIELDS, classify_line
from weekline.sources.tables import read_table

KEY = ("country", "year_week", "indicator")


def _winners(raw_rows):
    winners = {}
    for feed_file, line_no, body in sorted(raw_rows, key=lambda r: (r[0], r[1])):
        out = classify_line(body)
        if out[0] is None:
            rec = dict(zip(FEED_FIELDS, out[1:]))
            rec["country"] = strip_text(rec["country"])
            winners[tuple(rec[k] for k in KEY)] = rec
    return winners


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def _missing(v):
    return v is None or (isinstance(v, float) and math.isnan(v))


def _tables(data_root):
    out = [os.path.join(data_root, "sf0.001")]
    if os.path.isdir(os.path.join(data_root, "odd")):
        out.append(os.path.join(data_root, "odd"))
    return out


@pytest.fixture(scope="module")
def table_sets(data_root):
    return _tables(data_root)


def test_changed_rows_brute_force(spark, table_sets):
    for tables_dir in table_sets:
        raw = [tuple(r) for r in read_table(spark, tables_dir, "feed_raw").collect()]
        stored = {tuple(r[k] for k in KEY): r.asDict() for r in read_table(spark, tables_dir, "weekly_store").collect()}
        expected = {}
        for key, rec in _winners(raw).items():
            old = stored.get(key)
            if old is None:
                expected[key] = "insert"
            elif any(not _same(rec[c], old[c]) for c in VALUE_FIELDS):
                expected[key] = "update"
        got = {tuple(r[k] for k in KEY): r["change"] for r in loads.changed_rows(spark, tables_dir).collect()}
        assert got == expected, tables_dir


def test_literal_diff_brute_force(spark, table_sets):
    for tables_dir in table_sets:
        raw = [tuple(r) for r in read_table(spark, tables_dir, "feed_raw").collect()]
        stored = {tuple(r[k] for k in KEY): r.asDict() for r in read_table(spark, tables_dir, "weekly_store").collect()}
        expected = set()
        for key, rec in _winners(raw).items():
            old = stored.get(key)
            if old is None or any(_missing(v) for v in rec.values()) or any(_missing(v) for v in old.values()):
                expected.add(key)
        got = {tuple(r[k] for k in KEY) for r in loads.literal_diff(spark, tables_dir).collect()}
        assert got == expected, tables_dir
