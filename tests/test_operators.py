"""Generic operators against brute-force Python versions on small invented tables."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from weekline.operators.changes import changed_rows, literal_changes, merge_upsert
from weekline.operators.filters import filter_any_null, filter_latest
from weekline.operators.joins import left_join_suffixed, new_rows
from weekline.operators.quality import check_key, find_duplicates, null_counts, profile_schema
from weekline.operators.snapshots import latest_per_key
from weekline.operators.topk import global_row_number, top_k, top_k_per_group


def test_global_row_number_is_sorted_permutation(spark):
    rnd = random.Random(7)
    rows = [(i, rnd.randint(0, 50), f"k{i:04d}") for i in range(500)]
    df = spark.createDataFrame(rows, "id int, v int, k string").repartition(7)
    out = global_row_number(df, [F.col("v").desc(), F.col("k").asc()], "rn", partitions=5).collect()
    expected = sorted(rows, key=lambda r: (-r[1], r[2]))
    got = sorted(out, key=lambda r: r["rn"])
    assert [r["rn"] for r in got] == list(range(1, 501))
    assert [r["id"] for r in got] == [r[0] for r in expected]


def test_global_row_number_does_not_depend_on_the_boundary_sample(spark):
    # A sample of one row per partition gives other boundaries each time it is drawn.
    setting = "spark.sql.execution.rangeExchange.sampleSizePerPartition"
    spark.conf.set(setting, "1")
    try:
        df = spark.range(0, 20_000, 1, 8).select(F.xxhash64("id").alias("v"), F.col("id").cast("string").alias("payload"))
        numbered = global_row_number(df, [F.col("v").asc()], "rn", partitions=16)
        assert numbered.select("rn").distinct().count() == numbered.agg(F.max("rn")).first()[0] == 20_000
        got = [r["v"] for r in numbered.orderBy("rn").collect()]
    finally:
        spark.conf.unset(setting)
    assert got == sorted(got)


def test_top_k_per_group_matches_brute_force(spark):
    rnd = random.Random(3)
    # One group holds most rows, as a hot key would.
    rows = [("hot" if rnd.random() < 0.7 else f"g{rnd.randint(0, 4)}", f"c{i:03d}", rnd.randint(0, 20)) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, c string, v int")
    got = {(r["g"], r["rank"], r["c"]) for r in top_k_per_group(df, ["g"], [F.col("v").desc()], 3, ["c"], salt_buckets=8).collect()}
    expected = set()
    for g in {r[0] for r in rows}:
        ranked = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))[:3]
        expected |= {(g, i + 1, r[1]) for i, r in enumerate(ranked)}
    assert got == expected


def test_top_k_breaks_ties_by_key_and_puts_nulls_last(spark):
    df = spark.createDataFrame([("A", None), ("B", 9.0), ("C", 9.0)], "c string, r double")
    assert [r["c"] for r in top_k(df, [F.col("r").desc_nulls_last()], 1, ["c"]).collect()] == ["B"]
    assert [r["c"] for r in top_k(df, [F.col("r").desc_nulls_first()], 1, ["c"]).collect()] == ["A"]


def test_latest_per_key_tie_breaks_with_nulls_lowest(spark):
    rows = [("k", 2, None, "x"), ("k", 2, 5, "y"), ("k", 1, 9, "z"), ("j", 1, None, "w")]
    df = spark.createDataFrame(rows, "key string, t int, v int, p string")
    got = {r["key"]: r["p"] for r in latest_per_key(df, ["key"], ["t", "v"]).collect()}
    assert got == {"k": "y", "j": "w"}


def test_filter_latest_keeps_ties(spark):
    df = spark.createDataFrame([(1, "a"), (3, "b"), (3, "c"), (9, "z")], "w int, c string")
    got = filter_latest(df, "w", F.col("c") != "z").collect()
    assert sorted(r["c"] for r in got) == ["b", "c"]


def test_duplicates_group_nulls(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "x")], "a int, b string")
    assert [tuple(r) for r in find_duplicates(df).collect()] == [(1, None, 2)]


def test_check_key_reports_repeats_and_null_parts(spark):
    df = spark.createDataFrame(
        [("a", 1, "x"), ("a", 1, "x"), ("b", 1, "x"), ("b", 1, "y"), (None, 2, "z"), ("c", 3, "q")],
        "k1 string, k2 int, v string",
    )
    got = {(r["k1"], r["k2"]): (r["n_rows"], r["n_distinct"]) for r in check_key(df, ["k1", "k2"]).collect()}
    assert got == {("a", 1): (2, 1), ("b", 1): (2, 2), (None, 2): (1, 1)}


def test_profiles(spark):
    df = spark.createDataFrame([(1, float("nan"), None), (2, 1.0, "x")], "a bigint, b double, c string")
    prof = {r["column_name"]: (r["position"], r["declared_type"], r["has_null"]) for r in profile_schema(df).collect()}
    assert prof == {"a": (1, "INTEGER", False), "b": (2, "NUMERIC", True), "c": (3, "TEXT", True)}
    nulls = {r["column_name"]: (r["null_count"], r["row_count"], r["required"]) for r in null_counts(df, ["a"]).collect()}
    assert nulls == {"a": (0, 2, True), "b": (1, 2, False), "c": (1, 2, False)}
    assert filter_any_null(df).count() == 1


def test_joins(spark):
    left = spark.createDataFrame([(None, 1, "l1"), ("a", 2, "l2")], "k string, n int, v string")
    right = spark.createDataFrame([(None, 1, "r1"), ("b", 2, "r2")], "k string, n int, v string")
    got = {r["v"]: r["v_x"] for r in left_join_suffixed(left, right, ["k", "n"]).collect()}
    assert got == {"l1": "r1", "l2": None}
    assert [r["v"] for r in new_rows(left.where(F.col("k").isNotNull()), right, ["k"]).collect()] == ["l2"]


def test_change_rules(spark):
    schema = "k string, ind string, v bigint, note string"
    stored = spark.createDataFrame(
        [("A", "cases", 5, "n"), ("B", "cases", 1, None), ("C", "cases", 2, "n"), ("C", "deaths", 1, "n"), ("D", "cases", 1, "n")],
        schema,
    )
    batch = spark.createDataFrame(
        [("A", "cases", 6, "n"), ("B", "cases", 1, None), ("C", "cases", 3, "n"), ("C", "deaths", 1, "n"), ("E", "cases", 1, "n")],
        schema,
    )
    keys = ["k", "ind"]
    diff = {(r["k"], r["ind"]): r["change"] for r in changed_rows(batch, stored, keys, ["v", "note"]).collect()}
    # A revised without nulls, C cases revised, C deaths unchanged, B unchanged with a null, E new.
    assert diff == {("A", "cases"): "update", ("C", "cases"): "update", ("E", "cases"): "insert"}
    literal = {(r["k"], r["ind"]) for r in literal_changes(batch, stored, keys).collect()}
    assert literal == {("B", "cases"), ("E", "cases")}
    merged = {(r["k"], r["ind"]): r["v"] for r in merge_upsert(stored, batch.select(*stored.columns), keys).collect()}
    assert merged[("D", "cases")] == 1 and merged[("A", "cases")] == 6 and len(merged) == 6


def test_repeated_sheet_rows_repeat_in_the_view(spark, workdir):
    from weekline.plans.audits import duplicate_view_rows
    from weekline.sources.sheets import COUNTRY_COLUMNS

    # One country twice, apart from white space, with two stored weeks; one other country once.
    rows = [[name, *["1"] * (len(COUNTRY_COLUMNS) - 1)] for name in ("A", "A ", "B")]
    spark.createDataFrame(rows, COUNTRY_COLUMNS).write.parquet(f"{workdir}/country_sheet.parquet")
    facts = [("A", 5, "2024-01", "cases"), ("A", None, "2024-02", "cases"), ("B", 1, "2024-01", "cases"), ("A", 1, "2024-01", "deaths")]
    schema = "country string, cumulative_count long, year_week string, indicator string"
    spark.createDataFrame(facts, schema).write.parquet(f"{workdir}/weekly_store.parquet")
    got = {(r["country"], r["year_week"], r["n_rows"]) for r in duplicate_view_rows(spark, workdir).collect()}
    assert got == {("A", "2024-01", 2), ("A", "2024-02", 2)}
