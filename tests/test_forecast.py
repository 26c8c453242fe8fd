"""Forecasts: made-up series with a known course, and the backtest on stored weeks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from weekline.operators.forecast import forecast_counts
from weekline.plans.common import case_facts
from weekline.plans.series import case_forecast


def test_levels_and_trends(spark):
    series = {
        "level": [900, 100, 104, 96, 101, 103, 97, 99],  # the mean of the last four
        "double": [8, 16, 32, 64, 128, 256, 512, 1024],
        "short": [4, 8],
        "negative": [-5, None, -7],
        "empty": [None, None],
    }
    rows = [(k, i, v) for k, values in series.items() for i, v in enumerate(values)]
    table = spark.createDataFrame(rows, "name string, week int, n long")
    found = {(r["name"], r["step"]): r["forecast"] for r in forecast_counts(table, ["name"], "week", "n", 2).collect()}
    assert {k[0] for k in found} == {"level", "double", "short", "negative"}
    assert found["level", 1] == found["level", 2] == 100
    assert found["short", 2] == 6 and found["negative", 1] == 0
    assert found["double", 1] == pytest.approx(1024 * 2**0.9, rel=0.02)
    assert found["double", 2] == pytest.approx(1024 * 2**1.71, rel=0.02)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_backtest_is_no_worse_than_the_last_value(spark, data_root, size):
    tables = f"{data_root}/{size}"
    rows = case_forecast(spark, tables).collect()
    tested = [r for r in rows if r["part"] == "test"]
    assert len(rows) == 2 * len(tested) and len({r["year_week"] for r in rows}) == 8
    first = min(r["year_week"] for r in tested)
    past = case_facts(spark, tables).where((F.col("year_week") < first) & F.col("weekly_count").isNotNull())
    last = dict(past.groupBy("country").agg(F.max_by("weekly_count", "year_week")).collect())
    known = [r for r in tested if r["actual"] is not None]
    assert known and set(last) == {r["country"] for r in tested}
    error = sum(abs(r["forecast"] - r["actual"]) for r in known)
    assert error <= sum(abs(last[r["country"]] - r["actual"]) for r in known)
