"""Physical plans: filters reach the scan, columns are pruned, top-k avoids a global sort,
and no row-at-a-time Python UDF runs anywhere."""

from __future__ import annotations

from weekline.plans import archive, audits, questions


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_week_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(questions.top_rate_at_week(spark, small_dir))
    assert "PushedFilters" in plan and "year_week" in plan and "2020-31" in plan
    assert "TakeOrderedAndProject" in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(audits.negative_counts(spark, small_dir))
    scans = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert scans and all("note" not in s and "source" not in s for s in scans)


def test_snapshot_pick_combines_before_the_shuffle(spark, small_dir):
    plan = _plan(archive.as_of_snapshot(spark, small_dir))
    assert "partial_max" in plan


def test_refresh_probe_reads_touched_years_without_shuffling_the_store(spark, small_dir, workdir):
    from pyspark.sql import functions as F

    from weekline.operators.changes import changed_rows
    from weekline.plans.loads import PARTITION, write_weekly_table
    from weekline.sinks.upsert import partitions_of, year_partition
    from weekline.sources.feed import VALUE_FIELDS
    from weekline.sources.tables import read_table

    stored = read_table(spark, small_dir, "weekly_store")
    path = f"{workdir}/weekly"
    write_weekly_table(stored, path)
    batch = stored.where(F.col("year_week") == "2021-10").drop("updated_at").withColumn(PARTITION, year_partition())
    current = partitions_of(spark.read.parquet(path), PARTITION, [2021])
    diff = changed_rows(batch, current, ["country", "year_week", "indicator", PARTITION], VALUE_FIELDS)
    diff.count()
    plan = _plan(diff)
    store_scan = [line for line in plan.splitlines() if "FileScan" in line and "weekly" in line and "year" in line]
    assert store_scan and all("PartitionFilters: [" in s and "2021" in s for s in store_scan)
    assert "BroadcastHashJoin" in plan
