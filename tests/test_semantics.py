"""Small invented cases that pin down how the view, regional figures and batches behave.

Country names and figures here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from weekline.operators.changes import collapse_batch
from weekline.operators.quality import DataQualityError, assert_valid
from weekline.plans.questions import country_cases_view, sum_of_country_figures, weighted_region_rates
from weekline.sources.sheets import COUNTRY_COLUMNS

FACTS = (
    "country string, cumulative_count bigint, year_week string, indicator string, updated_at date"
)


def _dim(spark, rows):
    cols = {c: None for c in COUNTRY_COLUMNS}
    data = []
    for r in rows:
        d = dict(cols)
        d.update(r)
        data.append(tuple(d[c] for c in COUNTRY_COLUMNS))
    schema = ", ".join(
        f"{c} {'string' if c in ('country', 'region', 'climate') else 'bigint' if c in ('population', 'area_sq_mi') else 'double'}"
        for c in COUNTRY_COLUMNS
    )
    return spark.createDataFrame(data, schema)


def test_view_scopes_after_partial_refresh(spark):
    old, new = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    dim = _dim(spark, [{"country": "Aland", "population": 200}, {"country": "Borra", "population": 0}])
    facts = spark.createDataFrame(
        [
            ("Aland", 5, "2020-01", "cases", old),
            ("Aland", 6, "2020-02", "cases", new),
            ("Aland", 7, "2020-03", "cases", old),
            ("Aland", 1, "2020-03", "deaths", new),
            ("Cosa", 9, "2020-03", "cases", new),
        ],
        FACTS,
    )
    every = country_cases_view(dim, facts).collect()
    assert len([r for r in every if r["country"] == "Aland"]) == 3
    borra = [r for r in every if r["country"] == "Borra"]
    assert len(borra) == 1 and borra[0]["year_week"] is None and borra[0]["cases_per_100k"] is None
    assert all(r["country"] != "Cosa" for r in every)
    latest = [r for r in country_cases_view(dim, facts, scope="latest_load").collect() if r["country"] == "Aland"]
    assert [(r["year_week"], r["cases_per_100k"]) for r in latest] == [("2020-02", 3000.0)]
    with pytest.raises(ValueError):
        country_cases_view(dim, facts, scope="other")


def test_region_sums_versus_weighted_rates(spark):
    rows = spark.createDataFrame(
        [("R", 10, 100, 10.0, 10), ("R", 10, 900, 1.0, 90)],
        "region string, cumulative_count bigint, population bigint, pop_density_per_sq_mi double, area_sq_mi bigint",
    ).withColumn("cases_per_100k", F.col("cumulative_count") / F.col("population") * 100000.0)
    summed = sum_of_country_figures(rows).first()
    assert summed["total_cumulative_cases_per_1000000"] == pytest.approx(111111.111111)
    assert summed["total_pop_density"] == pytest.approx(11.0)
    weighted = weighted_region_rates(rows).first()
    assert weighted["cases_per_million"] == pytest.approx(20000.0)
    assert weighted["density"] == pytest.approx(10.0)
    assert (weighted["countries"], weighted["cumulative_count"], weighted["population"]) == (2, 20, 1000)


def test_conflicting_batch_keys(spark):
    batch = spark.createDataFrame(
        [("K", 1, 5), ("K", 2, 6), ("K", 2, 6), ("L", 1, 1)], "k string, seq int, v int"
    )
    resolved = {r["k"]: r["v"] for r in collapse_batch(batch, ["k"], ["seq"]).collect()}
    assert resolved == {"K": 6, "L": 1}
    with pytest.raises(DataQualityError):
        assert_valid(collapse_batch(batch, ["k"]), ["k"])
    assert_valid(collapse_batch(batch.where(F.col("seq") == 2), ["k"]), ["k"])
