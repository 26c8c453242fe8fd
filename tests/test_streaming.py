"""Streaming jobs: equal to their batch counterparts, and restartable without double work."""

from __future__ import annotations

import datetime as dt
import os
import time

from pyspark.sql import functions as F

from weekline.plans.archive import latest_snapshots
from weekline.plans.common import feed
from weekline.plans.loads import WEEKLY_COLUMNS, apply_lines, refresh_weekly, write_weekly_table
from weekline.sources.tables import read_table
from weekline.streaming import feed_stream


def _land(df, group_col, landing, values=None):
    """Write one file per group value into ``landing`` with rising modification times."""
    keyed = df.withColumn("__g", F.col(group_col))
    values = values or [r[0] for r in keyed.select("__g").distinct().orderBy("__g").collect()]
    base = time.time() - 1000
    for i, v in enumerate(values):
        out = f"{landing}/u{i:04d}-{abs(hash(v)) % 10**8}"
        keyed.where(F.col("__g") == v).drop("__g").coalesce(1).write.mode("overwrite").parquet(out)
        local = out[5:] if out.startswith("file:") else out
        for name in os.listdir(local):
            os.utime(os.path.join(local, name), (base + i, base + i))
    return values


def _no_dates(df):
    return sorted(
        (tuple(r) for r in df.select(*[c for c in WEEKLY_COLUMNS if c != "updated_at"]).collect()),
        key=lambda t: tuple(str(x) for x in t),
    )


def test_incremental_stream_equals_refresh_and_resumes(spark, small_dir, workdir):
    raw = read_table(spark, small_dir, "feed_raw")
    stored = read_table(spark, small_dir, "weekly_store")
    files = [r[0] for r in raw.select("feed_file").distinct().orderBy("feed_file").collect()]
    assert len(files) >= 2
    landing = f"{workdir}/landing"
    table = f"{workdir}/stream_table"
    write_weekly_table(stored, table)
    # First run sees only the first file; the second run must pick up only the rest.
    _land(raw.where(F.col("feed_file") == files[0]), "feed_file", landing)
    feed_stream.incremental_stream(
        spark, f"{landing}/*", table, f"{workdir}/state", run_date="2024-02-01", landing_format="records"
    )
    _land(raw.where(F.col("feed_file") != files[0]), "feed_file", landing)
    out = feed_stream.incremental_stream(
        spark, f"{landing}/*", table, f"{workdir}/state", run_date="2024-02-01", landing_format="records"
    )
    batches = os.listdir(((workdir[5:] if workdir.startswith("file:") else workdir)) + "/state/batches")
    assert len(batches) == len(files)

    batch_table = f"{workdir}/batch_table"
    write_weekly_table(stored, batch_table)
    expected = refresh_weekly(spark, raw, batch_table, "2024-02-01", f"{workdir}/batch")
    assert _no_dates(out) == _no_dates(expected)


def test_feed_archive_stream_equals_latest_snapshots(spark, small_dir, workdir):
    archive = read_table(spark, small_dir, "case_feed")
    landing = f"{workdir}/landing"
    _land(archive.withColumn("q", F.year("landed_at")), "q", landing)
    out = feed_stream.feed_archive_stream(
        spark, f"{landing}/*", f"{workdir}/current", f"{workdir}/state", max_files_per_trigger=1
    )
    expected = latest_snapshots(feed(spark, small_dir)).select(*feed_stream.CURRENT_COLUMNS)
    assert out.exceptAll(expected).count() == 0 and expected.exceptAll(out).count() == 0


def test_landing_volume_counts_late_deliveries(spark, workdir):
    # Invented landings: key K first lands on day 2, then a file dated day 1 arrives late.
    def ts(day, hour=6):
        return dt.datetime(2024, 1, day, hour, tzinfo=dt.timezone.utc)

    schema = feed_stream.ARCHIVE_SCHEMA
    def row(c, w, f, t):
        return (c, "Q", "Europe", 1, "cases", w, "s", None, 1, 1, 1.0, f, t)

    first = spark.createDataFrame(
        [row("K ", "2024-01", "f2", ts(2)), row("K", "2024-01", "f3", ts(3)), row("L", "2024-01", "f2", ts(2))],
        schema,
    )
    late = spark.createDataFrame([row("K", "2024-01", "f1", ts(1)), row("K", "2024-01", "f1", ts(1))], schema)
    landing = f"{workdir}/landing"
    first.coalesce(1).write.parquet(f"{landing}/a")
    feed_stream.landing_volume_stream(spark, f"{landing}/*", f"{workdir}/state")
    late.coalesce(1).write.parquet(f"{landing}/b")
    out = {r["day"]: tuple(r)[1:] for r in feed_stream.landing_volume_stream(spark, f"{landing}/*", f"{workdir}/state").collect()}
    assert out == {
        dt.date(2024, 1, 1): (2, 1, 1, 0),
        dt.date(2024, 1, 2): (2, 1, 2, 1),
        dt.date(2024, 1, 3): (1, 1, 1, 1),
    }


def test_landed_json_lines_round_trip(spark, workdir):
    from weekline.sources.feed import read_landed_lines

    # Invented landed files, one with a trailing newline, one with CRLF endings and an empty line.
    folder = (workdir[5:] if workdir.startswith("file:") else workdir) + "/landed/2024"
    os.makedirs(folder)
    with open(f"{folder}/a.json", "w") as f:
        f.write('{"country": "Aland"}\n{"broken"\n')
    with open(f"{folder}/b.json", "w", newline="") as f:
        f.write('{"x": 1}\r\n\r\n{"y": "2"}')
    got = sorted(tuple(r) for r in read_landed_lines(spark, f"{folder}/*.json", base_path=os.path.dirname(folder)).collect())
    assert got == [
        ("2024/a.json", 1, '{"country": "Aland"}'),
        ("2024/a.json", 2, '{"broken"'),
        ("2024/b.json", 1, '{"x": 1}'),
        ("2024/b.json", 2, ""),
        ("2024/b.json", 3, '{"y": "2"}'),
    ]


def test_lines_of_a_file_read_by_several_tasks_keep_their_numbers(spark, workdir):
    from weekline.sources.feed import read_landed_lines

    folder = workdir[5:] if workdir.startswith("file:") else workdir
    os.makedirs(folder, exist_ok=True)
    # Lines made up for the test: of many lengths, some empty, some with letters of several bytes.
    files = {name: ["é" * (i * step % 97) + f"{i}" * (i % 5 > 0) for i in range(900)] for name, step in (("a.json", 7), ("b.json", 13))}
    for name, lines in files.items():
        with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as f:
            f.write("\r\n".join(lines) + "\r\n")
    open(f"{folder}/empty.json", "w").close()
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        assert spark.read.text(f"{folder}/a.json").select("_metadata.file_block_start").distinct().count() > 5
        got = read_landed_lines(spark, f"{folder}/*.json", folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    expected = [(name, i, line) for name, lines in files.items() for i, line in enumerate(lines, 1)]
    assert sorted(map(tuple, got)) == expected


def test_incremental_stream_over_json_lines_files(spark, small_dir, workdir):
    raw = read_table(spark, small_dir, "feed_raw")
    stored = read_table(spark, small_dir, "weekly_store")
    landing = f"{workdir}/landing"
    local_landing = landing[5:] if landing.startswith("file:") else landing
    files = [r[0] for r in raw.select("feed_file").distinct().orderBy("feed_file").collect()]
    for i, name in enumerate(files):
        path = f"{local_landing}/{i:03d}.json"
        os.makedirs(local_landing, exist_ok=True)
        bodies = [r["body"] for r in raw.where(F.col("feed_file") == name).orderBy("line_no").collect()]
        with open(path, "w") as f:
            f.write("\n".join(bodies) + "\n")
        os.utime(path, (time.time() - 100 + i, time.time() - 100 + i))
    table = f"{workdir}/stream_table"
    write_weekly_table(stored, table)
    out = feed_stream.incremental_stream(
        spark, f"{landing}/*.json", table, f"{workdir}/state", run_date="2024-02-01", base_path=landing
    )
    batch_table = f"{workdir}/batch_table"
    write_weekly_table(stored, batch_table)
    expected = refresh_weekly(spark, raw, batch_table, "2024-02-01", f"{workdir}/batch")
    assert _no_dates(out) == _no_dates(expected)


def test_late_file_with_an_earlier_name_changes_nothing_newer(spark, workdir):
    # Feed lines made up for the test.
    def line(file, number, week, count):
        body = f'{{"country": "A", "year_week": "{week}", "indicator": "cases", "weekly_count": {count}}}'
        return (file, number, body)

    schema = "feed_file string, line_no int, body string"
    table, landing = f"{workdir}/weekly", f"{workdir}/landing"
    other = spark.createDataFrame([{"country": "B", "year_week": "2024-02", "indicator": "cases"}], feed_stream.ARCHIVE_SCHEMA)
    write_weekly_table(other.withColumn("updated_at", F.current_date()), table)
    for batch in ([line("2024-01-20", 1, "2024-02", 20)], [line("2024-01-10", 1, "2024-02", 10), line("2024-01-10", 2, "2024-01", 7)]):
        spark.createDataFrame(batch, schema).write.mode("append").parquet(landing)
        out = feed_stream.incremental_stream(spark, landing, table, f"{workdir}/state", landing_format="records")
    assert {r["year_week"]: r["weekly_count"] for r in out.where("country = 'A'").collect()} == {"2024-02": 20, "2024-01": 7}


def test_backlog_of_many_batches_rewrites_the_table_once(spark, small_dir, workdir, monkeypatch):
    merges = []
    monkeypatch.setattr(feed_stream, "apply_lines", lambda *args: merges.append("lines") or apply_lines(*args))
    upsert = feed_stream.upsert_partitioned
    monkeypatch.setattr(feed_stream, "upsert_partitioned", lambda *args: merges.append("snapshots") or upsert(*args))
    archive = read_table(spark, small_dir, "case_feed")
    archive.repartition(5).write.parquet(f"{workdir}/archive")
    out = feed_stream.feed_archive_stream(spark, f"{workdir}/archive", f"{workdir}/current", f"{workdir}/a", max_files_per_trigger=1)
    assert out.count() == latest_snapshots(feed(spark, small_dir)).count()
    write_weekly_table(read_table(spark, small_dir, "weekly_store"), f"{workdir}/weekly")
    read_table(spark, small_dir, "feed_raw").repartition(5).write.parquet(f"{workdir}/lines")
    feed_stream.incremental_stream(spark, f"{workdir}/lines", f"{workdir}/weekly", f"{workdir}/b", landing_format="records")
    assert merges == ["snapshots", "lines"]


def test_changes_left_by_a_stopped_run_are_merged_by_the_next(spark, workdir):
    merged = []

    def pending():
        return feed_stream.PendingChanges(spark, workdir, "x long", lambda df: merged.append(sorted(r.x for r in df.collect())), False)

    stopped = pending()
    stopped.add(spark.range(2).toDF("x"), 0)
    stopped.add(spark.range(5, 6).toDF("x"), 1)
    stopped.add(spark.range(6, 7).toDF("x"), 1)  # the batch is replayed
    following = pending()
    following.add(spark.range(9, 10).toDF("x"), 2)
    following.finish()
    following.finish()
    assert merged == [[0, 1, 6, 9]]
