"""Streaming jobs over landed feed files.

Each job reads a landing folder as a file stream with a declared schema, applies
every micro-batch in ``foreachBatch`` and keeps a checkpoint, so a restart picks
up exactly the files not yet committed. Batch writes are replay-safe: a batch
that is run again after a failure overwrites its own output (partitions keyed by
batch id, or a staged upsert it finishes from its staging copy) instead of
adding to it. No watermark is used: the feed revises old weeks for years, and a
watermark would drop those revisions.

The jobs run with ``trigger(availableNow=True)`` by default, which processes
everything landed so far and stops; a scheduler can start them as often as files
arrive, or ``processing_time`` keeps them running.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekline.functions.numbers import nan_to_null
from weekline.functions.text import strip_unicode
from weekline.functions.weeks import utc_date
from weekline.operators.snapshots import latest_per_key
from weekline.plans.archive import SNAPSHOT_ORDER
from weekline.plans.loads import LINE_ORDER, apply_lines, read_weekly_table, sorted_lines
from weekline.sinks.upsert import finish_interrupted, partitions_of, touched_partitions, upsert_partitioned, year_partition
from weekline.sinks.workspace import delete_own_path, path_exists, read_note, write_note
from weekline.sources.feed import ARCHIVE_SCHEMA, BLOCK_COLUMNS, FEED_FIELDS, FEED_SCHEMA, RAW_LINE_SCHEMA, number_lines

FEED_KEY = ["country", "year_week", "indicator"]

# Columns of changes that wait to be merged.
_FIELDS = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in FEED_SCHEMA.fields)
LINE_CHANGES = f"{_FIELDS}, feed_file string, line_no int, updated_at date"
SNAPSHOT_CHANGES = f"{_FIELDS}, landed_at timestamp, feed_file string"


def _run(
    stream: DataFrame,
    handler,
    checkpoint: str,
    processing_time: str | None = None,
    name: str | None = None,
) -> None:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    query = writer.start()
    if processing_time is None:
        query.awaitTermination()


def _today_utc() -> str:
    return dt.datetime.now(dt.timezone.utc).date().isoformat()


# ---- changes on their way into a stored table ------------------------------------

class PendingChanges:
    """What batches change, kept under ``state_dir`` until it is merged into the stored table.

    A merge rewrites the partitions it touches. With one for each batch, catching up on a
    backlog would cost the number of batches times the size of the table. So a run that
    works off what has landed merges once, before it returns; a stream that keeps running
    merges every batch as it arrives. Changes that a stopped run left behind are merged by
    the next one. ``merge`` must give the same table when it gets the same changes again.
    """

    def __init__(self, spark: SparkSession, state_dir: str, schema: str, merge, every_batch: bool):
        self.spark, self.merge, self.every_batch = spark, merge, every_batch
        self.path, self.note = f"{state_dir}/changes", f"{state_dir}/merged"
        self.schema, self.written = f"{schema}, batch_id long", []

    def add(self, changes: DataFrame, batch_id: int) -> None:
        """Keep the changes of one batch; a replayed batch overwrites its own."""
        _write_batch_part(changes, self.path, batch_id)
        self.written.append(batch_id)
        if self.every_batch:
            self.finish()

    def finish(self) -> None:
        """Merge every batch that came after the last merge."""
        if not path_exists(self.spark, self.path):
            return
        merged = int(read_note(self.spark, self.note) or -1) if path_exists(self.spark, self.note) else -1
        waiting = self.spark.read.schema(self.schema).parquet(self.path).where(F.col("batch_id") > merged)
        last = waiting.agg(F.max("batch_id")).first()[0]
        if last is not None:
            self.merge(waiting.drop("batch_id"))
            write_note(self.spark, self.note, str(last))
        for batch_id in self.written:
            delete_own_path(self.spark, f"{self.path}/batch_id={batch_id}")
        self.written = []


# ---- daily refresh as a stream ---------------------------------------------------

def incremental_stream(
    spark: SparkSession,
    landing_dir: str,
    table_path: str,
    state_dir: str,
    max_files_per_trigger: int = 1,
    run_date: str | None = None,
    processing_time: str | None = None,
    landing_format: str = "lines",
    base_path: str | None = None,
) -> DataFrame:
    """Apply each newly landed feed file to the stored weekly table.

    Landed files are JSON-lines text (``landing_format="lines"``; the line number
    comes from the file, ``feed_file`` is the path relative to ``base_path``) or
    Parquet records of (feed_file, line_no, body) (``"records"``); both split over
    tasks. Files may arrive in any order: the last line applied per key is kept under
    ``<state_dir>/applied``, and an earlier one that lands later changes nothing. Each
    micro-batch goes through the steps of the daily refresh: invalid lines are quarantined
    under ``<state_dir>/batches/<id>``, the rest are diffed and upserted (see
    :class:`PendingChanges` for when), changed rows stamped with the batch's run date
    (today, UTC, unless ``run_date`` is given). Returns the table after the stream stops.
    """
    if landing_format == "lines":
        lines = (
            spark.readStream.format("text")
            .option("lineSep", "\n")
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .load(landing_dir)
            .select("value", *BLOCK_COLUMNS)
        )
    elif landing_format == "records":
        lines = (
            spark.readStream.schema(RAW_LINE_SCHEMA)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(landing_dir)
        )
    else:
        raise ValueError(f"landing_format must be 'lines' or 'records', not {landing_format!r}")

    def merge(lines: DataFrame) -> None:
        payload = [c for c in lines.columns if c not in FEED_KEY]
        winners = latest_per_key(lines, FEED_KEY, LINE_ORDER, payload)
        apply_lines(spark, winners, table_path, state_dir, f"{state_dir}/applied")

    changes = PendingChanges(spark, state_dir, LINE_CHANGES, merge, every_batch=processing_time is not None)

    def apply(batch: DataFrame, batch_id: int) -> None:
        numbered = number_lines(batch, base_path) if landing_format == "lines" else batch
        with sorted_lines(numbered, f"{state_dir}/batches/{batch_id}", run_date or _today_utc()) as winners:
            changes.add(winners, batch_id)

    _run(lines, apply, f"{state_dir}/checkpoint", processing_time, None)
    if processing_time is None:
        changes.finish()
    return read_weekly_table(spark, table_path)


# ---- current table from the archive stream ------------------------------------------

CURRENT_COLUMNS = FEED_KEY + [
    "country_code",
    "continent",
    "population",
    "source",
    "note",
    "weekly_count",
    "cumulative_count",
    "rate_14_day",
    "landed_at",
]


def _clean_archive(batch: DataFrame) -> DataFrame:
    return batch.withColumn("country", strip_unicode("country")).withColumn(
        "rate_14_day", nan_to_null("rate_14_day")
    )


def _order_struct(prefix: str = "") -> F.Column:
    return F.struct(*[F.col(prefix + c).alias(c) for c in SNAPSHOT_ORDER])


def latest_snapshots_of(batch: DataFrame) -> DataFrame:
    """Each clean key's latest snapshot within the batch."""
    payload = [c for c in FEED_FIELDS if c not in FEED_KEY] + ["landed_at", "feed_file"]
    return latest_per_key(_clean_archive(batch), FEED_KEY, SNAPSHOT_ORDER, payload)


def apply_latest_snapshots(spark: SparkSession, batch: DataFrame, table_path: str, stage_dir: str) -> None:
    """Upsert the batch's latest snapshot per key where it beats the stored one.

    "Beats" is the snapshot order (landed_at, feed_file, then the fields, nulls
    lowest); taking the maximum is idempotent, so replaying a batch changes nothing.
    """
    latest = latest_snapshots_of(batch).withColumn("year", year_partition())
    finish_interrupted(spark, table_path)
    if path_exists(spark, table_path):
        # Probe the current table for the batch's keys only, in the years it touches.
        keys = FEED_KEY + ["year"]
        years = touched_partitions(latest, "year")
        current = partitions_of(spark.read.parquet(table_path), "year", years).select(*keys, _order_struct().alias("__cur"))
        matched = current.join(latest.select(*keys), keys, "inner")
        joined = latest.join(matched, keys, "left")
        latest = joined.where(F.col("__cur").isNull() | (_order_struct() > F.col("__cur"))).drop("__cur")
    changes = latest.select(*FEED_FIELDS, "landed_at", "feed_file", "year")
    upsert_partitioned(spark, changes, table_path, FEED_KEY, "year", stage_dir)


def feed_archive_stream(
    spark: SparkSession,
    landing_dir: str,
    table_path: str,
    state_dir: str,
    max_files_per_trigger: int = 4,
    processing_time: str | None = None,
) -> DataFrame:
    """Keep a current weekly table from the streamed archive: each key's latest snapshot.

    Returns the current table (key, the eight other fields, landed_at) after the
    stream stops.
    """
    rows = (
        spark.readStream.schema(ARCHIVE_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
    )

    def merge(snapshots: DataFrame) -> None:
        apply_latest_snapshots(spark, snapshots, table_path, f"{state_dir}/stage")

    changes = PendingChanges(spark, state_dir, SNAPSHOT_CHANGES, merge, every_batch=processing_time is not None)

    def apply(batch: DataFrame, batch_id: int) -> None:
        changes.add(latest_snapshots_of(batch), batch_id)

    _run(rows, apply, f"{state_dir}/checkpoint", processing_time, None)
    if processing_time is None:
        changes.finish()
    return spark.read.parquet(table_path).select(*CURRENT_COLUMNS)


# ---- landing monitor ------------------------------------------------------------------

def _write_batch_part(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch's contribution; a replayed batch overwrites its own partition."""
    (
        df.withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def record_landing(batch: DataFrame, batch_id: int, state_dir: str) -> None:
    """Compact one batch into per-day and per-key contributions (a few rows per day and key)."""
    rows = batch.select(
        strip_unicode("country").alias("country"),
        "year_week",
        "indicator",
        "feed_file",
        "landed_at",
        utc_date("landed_at").alias("day"),
    )
    _write_batch_part(rows.groupBy("day").agg(F.count(F.lit(1)).alias("n")), f"{state_dir}/days", batch_id)
    _write_batch_part(rows.select("day", "feed_file").distinct(), f"{state_dir}/files", batch_id)
    _write_batch_part(rows.select("day", "country").distinct(), f"{state_dir}/countries", batch_id)
    per_pair = rows.groupBy(*FEED_KEY, "landed_at", "feed_file").agg(F.count(F.lit(1)).alias("n"))
    first = per_pair.groupBy(*FEED_KEY).agg(
        F.min(F.struct("landed_at", "feed_file", "n")).alias("f")
    ).select(*FEED_KEY, "f.landed_at", "f.feed_file", "f.n")
    _write_batch_part(first, f"{state_dir}/firsts", batch_id)


def landing_volume(spark: SparkSession, state_dir: str) -> DataFrame:
    """Per UTC landing day: rows, files, countries and revisions, from the recorded batches.

    A revision is a row whose key already had a row earlier by (landed_at,
    feed_file), whichever batch brought it, so late deliveries count correctly.
    """
    days = spark.read.parquet(f"{state_dir}/days").groupBy("day").agg(F.sum("n").alias("n_rows"))
    files = spark.read.parquet(f"{state_dir}/files").groupBy("day").agg(
        F.count_distinct("feed_file").alias("n_files")
    )
    countries = spark.read.parquet(f"{state_dir}/countries").groupBy("day").agg(
        F.count_distinct("country").alias("n_countries")
    )
    firsts = spark.read.parquet(f"{state_dir}/firsts")
    pairs = firsts.groupBy(*FEED_KEY, "landed_at", "feed_file").agg(F.sum("n").alias("n"))
    first = pairs.groupBy(*FEED_KEY).agg(F.min(F.struct("landed_at", "feed_file", "n")).alias("f"))
    firsts_per_day = first.groupBy(utc_date("f.landed_at").alias("day")).agg(F.sum("f.n").alias("n_first"))
    out = days.join(files, "day").join(countries, "day").join(firsts_per_day, "day", "left")
    return out.select(
        "day",
        F.col("n_rows").cast("bigint").alias("n_rows"),
        "n_files",
        "n_countries",
        (F.col("n_rows") - F.coalesce(F.col("n_first"), F.lit(0))).cast("bigint").alias("n_revisions"),
    )


def landing_volume_stream(
    spark: SparkSession,
    landing_dir: str,
    state_dir: str,
    max_files_per_trigger: int = 4,
    processing_time: str | None = None,
) -> DataFrame:
    """Streaming monitor of feed arrivals; returns the per-day volumes after the stream stops."""
    rows = (
        spark.readStream.schema(ARCHIVE_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        record_landing(batch, batch_id, state_dir)

    _run(rows, apply, f"{state_dir}/checkpoint", processing_time, None)
    return landing_volume(spark, state_dir)
