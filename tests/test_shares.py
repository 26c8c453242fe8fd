"""Steps that hold all rows of a task read files in small shares."""

from __future__ import annotations

import pytest

from weekline.plans import audits, loads
from weekline.sources import tables

SETTING = "spark.sql.files.maxPartitionBytes"


@pytest.fixture()
def files(spark, workdir, monkeypatch) -> str:
    """A table of eight files, each a share of its own."""
    path = f"{workdir}/rows"
    spark.range(8000).selectExpr("id", "1 AS year").repartition(8).write.parquet(path)
    largest = spark.read.parquet(path).selectExpr("max(_metadata.file_size)").first()[0]
    monkeypatch.setattr(tables, "SHARE_BYTES", largest, raising=False)
    return path


def _n_files(spark, path: str) -> int:
    return spark.read.parquet(path).select("_metadata.file_path").distinct().count()


def test_a_lower_setting_stays(spark, monkeypatch):
    before = spark.conf.get(SETTING)
    spark.conf.set(SETTING, "1m")
    try:
        with tables.small_shares(spark):
            assert spark.conf.get(SETTING) == "1m"
    finally:
        spark.conf.set(SETTING, before)


@pytest.mark.parametrize(
    "module, step, run",
    [
        (audits.quality, "find_duplicates", audits.duplicate_feed_rows),
        (loads, "load_weekly", loads.initial_load_weekly),
    ],
)
def test_sorting_and_grouping_read_small_shares(spark, small_dir, monkeypatch, module, step, run):
    found, real = [], getattr(module, step)

    def seen(*args):
        found.append(spark.conf.get(SETTING))
        return real(*args)

    monkeypatch.setattr(module, step, seen)
    assert run(spark, small_dir).columns
    assert found == [str(32 << 20)]


def test_upserts_sort_small_shares(spark, workdir, monkeypatch):
    from weekline.sinks import upsert

    found, real = [], upsert._swap

    def seen(*args, **kwargs):
        found.append(spark.conf.get(SETTING))
        return real(*args, **kwargs)

    monkeypatch.setattr(upsert, "_swap", seen)
    rows = spark.createDataFrame([(1, 2020), (2, 2021)], "id int, year int")
    upsert.upsert_partitioned(spark, rows, f"{workdir}/table", ["id"], "year", f"{workdir}/stage")
    assert found == [str(32 << 20)] and spark.read.parquet(f"{workdir}/table").count() == 2
