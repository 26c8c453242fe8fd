"""Property checks: Spark expressions agree with plain Python on generated inputs."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from weekline.functions.text import strip_text, strip_unicode
from weekline.functions.weeks import iso_week_label, label_of_index, week_index, week_monday

_PADDING = st.sampled_from([" ", "\t", " ", " ", "\n", "　", ""])
_WORDS = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(_PADDING, _WORDS, _PADDING), min_size=1, max_size=60))
def test_strip_agrees_with_python(spark, parts):
    values = [a + w + b for a, w, b in parts]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(strip_unicode("v")).collect()]
    assert got == [strip_text(v) for v in values]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(2040, 12, 31)), min_size=1, max_size=80))
def test_week_labels_agree_with_isocalendar(spark, days):
    df = spark.createDataFrame([(d,) for d in days], "d date")
    rows = df.select(
        iso_week_label("d").alias("label"),
        week_monday(iso_week_label("d")).alias("monday"),
        label_of_index(week_index(iso_week_label("d")) - 1).alias("previous"),
    ).collect()
    for d, r in zip(days, rows):
        year, week, weekday = d.isocalendar()
        assert r["label"] == f"{year:04d}-{week:02d}"
        assert r["monday"] == d - dt.timedelta(days=weekday - 1)
        p = (d - dt.timedelta(days=7)).isocalendar()
        assert r["previous"] == f"{p[0]:04d}-{p[1]:02d}"
