"""Approximate and sampled queries, checked against exact brute-force answers."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from weekline.functions.text import strip_text
from weekline.plans import archive
from weekline.sources.tables import read_table


def _feed_rows(spark, tables_dir):
    return read_table(spark, tables_dir, "case_feed").select(
        "country", "year_week", "indicator", "rate_14_day"
    ).collect()


def test_distinct_reporters_within_five_percent(spark, medium_dir):
    exact = defaultdict(set)
    for r in _feed_rows(spark, medium_dir):
        exact[r["year_week"]].add(strip_text(r["country"]))
    got = {r["year_week"]: r["approx_countries"] for r in archive.approx_distinct_reporters(spark, medium_dir).collect()}
    assert set(got) == set(exact)
    for week, names in exact.items():
        assert abs(got[week] - len(names)) <= 0.05 * len(names)


def test_rate_quantiles_within_rank_tolerance(spark, medium_dir):
    values = defaultdict(list)
    for r in _feed_rows(spark, medium_dir):
        rate = r["rate_14_day"]
        if r["indicator"] == "cases" and rate is not None and not math.isnan(rate):
            values[r["year_week"]].append(rate)
    got = {r["year_week"]: r for r in archive.approx_rate_quantiles(spark, medium_dir).collect()}
    assert set(got) == set(values)
    for week, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[week]["n_rows"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            v = got[week][col]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (week, col)
            assert any(abs(rk - q * n) <= 0.01 * n + 1 for rk in ranks), (week, col)


def test_heavy_reporters_rules(spark, medium_dir):
    counts = Counter(strip_text(r["country"]) for r in _feed_rows(spark, medium_dir))
    n = sum(counts.values())
    got = {r["country"]: r["approx_rows"] for r in archive.approx_heavy_reporters(spark, medium_dir).collect()}
    for country, c in counts.items():
        if c >= 0.01 * n:
            assert country in got
        if c < 0.005 * n:
            assert country not in got
    for country, approx in got.items():
        assert abs(approx - counts[country]) <= 0.001 * n


def test_sample_is_reproducible_and_sized(spark, medium_dir):
    full = read_table(spark, medium_dir, "case_feed")
    n = full.count()
    a = archive.feed_sample_audit(spark, medium_dir)
    b = archive.feed_sample_audit(spark, medium_dir)
    rows_a = sorted(map(str, a.collect()))
    assert rows_a == sorted(map(str, b.collect()))
    assert abs(len(rows_a) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    assert a.exceptAll(full).count() == 0


def test_sample_does_not_depend_on_file_splits(spark, medium_dir):
    setting, rows = "spark.sql.files.maxPartitionBytes", []
    for size in ("128m", "200k"):
        spark.conf.set(setting, size)
        rows.append(sorted(map(str, archive.feed_sample_audit(spark, medium_dir).collect())))
    spark.conf.unset(setting)
    assert rows[0] == rows[1]
