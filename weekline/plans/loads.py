"""Load pipelines: initial loads, raw-line validation, change detection and the daily refresh.

A load validates before it writes: keys must be non-null and unique, and the
write replaces a table only after the checks pass, so a refused batch leaves the
earlier table intact. The stored weekly table is a Parquet folder partitioned by
the year of its week label; the year derives from the key, so an upsert only
rewrites the years its changes touch.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekline.functions.numbers import nan_to_null
from weekline.functions.text import strip_unicode
from weekline.operators.changes import changed_rows as diff_rows
from weekline.operators.changes import literal_changes
from weekline.operators.quality import DataQualityError, assert_valid
from weekline.operators.snapshots import latest_per_key
from weekline.plans.archive import SNAPSHOT_ORDER
from weekline.plans.common import COUNTRIES_SQL, FEED_KEY, FEED_SQL, INITIAL_RUN_DATE, stored
from weekline.plans.questions import country_cases_view
from weekline.sinks.jdbc import write_jdbc
from weekline.sinks.tables import create_view, write_partitioned, write_table
from weekline.sinks.upsert import finish_interrupted, partitions_of, touched_partitions, upsert_partitioned, year_partition
from weekline.sinks.workspace import new_run_dir, path_exists, scratch_root
from weekline.sources import feed as raw_feed
from weekline.sources.feed import FEED_FIELDS, VALUE_FIELDS
from weekline.sources.jdbc import scan_jdbc
from weekline.sources.sheets import (
    VACCINATION_KEY,
    clean_country_sheet,
    read_vaccinations,
    unreadable_dates,
    unreadable_sheet_cells,
)
from weekline.sources.tables import read_table, small_shares

WEEKLY_COLUMNS = FEED_FIELDS + ["updated_at"]
PARTITION = "year"
#: A key's lines in the order they apply.
LINE_ORDER = ["feed_file", "line_no"]


def _day(value: str) -> F.Column:
    return F.lit(dt.date.fromisoformat(value))


# ---- the stored weekly table -------------------------------------------------

def write_weekly_table(df: DataFrame, path: str) -> None:
    """Write weekly rows as the stored table, partitioned by the year of their week."""
    write_partitioned(df.select(*WEEKLY_COLUMNS).withColumn(PARTITION, year_partition()), path, [PARTITION])


def read_weekly_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored weekly table at ``path``, in its twelve columns."""
    return spark.read.parquet(path).select(*WEEKLY_COLUMNS)


def build_weekly(archive: DataFrame, run_date: str) -> DataFrame:
    """One row per clean key from the landed archive: the key's latest snapshot, stamped.

    Latest means greatest landed_at, then feed_file, then the figures and text
    fields, nulls lowest; identical rows count once.
    """
    clean = archive.withColumn("country", strip_unicode("country")).withColumn(
        "rate_14_day", nan_to_null("rate_14_day")
    )
    payload = [c for c in FEED_FIELDS if c not in FEED_KEY]
    latest = latest_per_key(clean, FEED_KEY, SNAPSHOT_ORDER, payload + ["landed_at", "feed_file"])
    return latest.select(*FEED_FIELDS, _day(run_date).alias("updated_at"))


def load_weekly(spark: SparkSession, archive: DataFrame, path: str, run_date: str) -> DataFrame:
    """Build the weekly table from the archive, validate it, write it to ``path``, read it back."""
    built = build_weekly(archive, run_date).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        assert_valid(built, FEED_KEY)
        write_weekly_table(built, path)
    finally:
        built.unpersist()
    return read_weekly_table(spark, path)


def initial_load_weekly(spark: SparkSession, tables_dir: str, run_date: str = INITIAL_RUN_DATE) -> DataFrame:
    """Initial load of the weekly table from the whole landed feed archive."""
    path = new_run_dir(spark, "initial_load_weekly") + "/weekly"
    with small_shares(spark):  # tasks sort their snapshots by key
        return load_weekly(spark, read_table(spark, tables_dir, "case_feed"), path, run_date)


# ---- the countries and vaccinations tables -------------------------------------

def load_countries(spark: SparkSession, sheet: DataFrame, path: str, run_date: str) -> DataFrame:
    """Clean the country sheet, validate cells and key, and write the countries table.

    Fails, writing nothing, when a numeric cell does not read as a number, a
    country is null, or two different rows share a country.
    """
    bad_cells = unreadable_sheet_cells(sheet)
    if bad_cells:
        raise DataQualityError(f"cells that are not numbers: {bad_cells}")
    clean = clean_country_sheet(sheet).withColumn("updated_at", _day(run_date))
    clean = clean.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        assert_valid(clean, ["country"])
        write_table(clean, path=path)
    finally:
        clean.unpersist()
    return spark.read.parquet(path)


def initial_load_countries(spark: SparkSession, tables_dir: str, run_date: str = INITIAL_RUN_DATE) -> DataFrame:
    """Initial load of the countries table from the country sheet."""
    path = new_run_dir(spark, "initial_load_countries") + "/countries"
    return load_countries(spark, read_table(spark, tables_dir, "country_sheet"), path, run_date)


def load_vaccinations(spark: SparkSession, sheet: DataFrame, path: str) -> DataFrame:
    """Load the vaccination sheet as sent: dates parsed, identical rows collapsed, key checked.

    Fails, writing nothing, when a date does not read as ``YYYY-MM-DD`` or the key
    iso_code, location, date is null or repeats with different values.
    """
    bad_dates = unreadable_dates(sheet)
    if bad_dates:
        raise DataQualityError(f"{bad_dates} dates are not YYYY-MM-DD")
    rows = read_vaccinations(sheet).distinct().persist(StorageLevel.MEMORY_AND_DISK)
    try:
        assert_valid(rows, VACCINATION_KEY)
        write_table(rows, path=path)
    finally:
        rows.unpersist()
    return spark.read.parquet(path)


def enrichment_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load of the vaccinations table from the vaccination sheet."""
    path = new_run_dir(spark, "enrichment_load") + "/vaccinations"
    return load_vaccinations(spark, read_table(spark, tables_dir, "vaccine_sheet"), path)


def load_from_files(
    spark: SparkSession,
    feed_paths: str | list[str],
    countries_path: str,
    vaccinations_path: str,
    target_dir: str,
    run_date: str,
) -> DataFrame:
    """First run from landed files: feed documents in JSON, both sheets as CSV with a header.

    Writes the tables ``weekly``, ``countries`` and ``vaccinations`` under ``target_dir``, each
    after its checks, and publishes countries joined to their cases as the view
    ``country_cases``. A broken document fails the load.
    """
    archive = raw_feed.scan_json(spark, feed_paths, raw_feed.ARCHIVE_SCHEMA)
    weekly = load_weekly(spark, archive, f"{target_dir}/weekly", run_date)
    sheet = raw_feed.scan_csv(spark, countries_path, text_only=True)
    countries_ = load_countries(spark, sheet, f"{target_dir}/countries", run_date)
    reports = raw_feed.scan_csv(spark, vaccinations_path, raw_feed.VACCINATION_SCHEMA)
    load_vaccinations(spark, reports, f"{target_dir}/vaccinations")
    return create_view(country_cases_view(countries_, weekly), "country_cases")


# ---- raw feed lines ------------------------------------------------------------

def parse_feed_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid raw feed lines read against the feed schema, with file and line number."""
    return raw_feed.parse_feed_lines(read_table(spark, tables_dir, "feed_raw"))


def quarantine_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid raw feed lines with the first reason each fails, written to a quarantine table."""
    path = new_run_dir(spark, "quarantine_feed_lines") + "/quarantine"
    rejected = raw_feed.quarantine_feed_lines(read_table(spark, tables_dir, "feed_raw"))
    write_table(rejected, path=path)
    return spark.read.schema(rejected.schema).parquet(path)


def raw_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields found in parseable raw lines, by how often they appear and with which JSON types."""
    return raw_feed.raw_field_profile(read_table(spark, tables_dir, "feed_raw"))


def batch_winners(valid: DataFrame) -> DataFrame:
    """Per clean key, the valid line with the greatest feed_file, then line_no, and these two."""
    payload = [c for c in FEED_FIELDS if c not in FEED_KEY] + LINE_ORDER
    return latest_per_key(valid, FEED_KEY, LINE_ORDER, payload).select(*FEED_FIELDS, *LINE_ORDER)


def not_outdated(winners: DataFrame, applied: DataFrame) -> DataFrame:
    """Lines whose key has no later line among those ``applied`` before."""
    before = applied.select(*FEED_KEY, F.struct(*LINE_ORDER).alias("__before"))
    later = winners.join(before, FEED_KEY, "left")
    return later.where(F.col("__before").isNull() | (F.struct(*LINE_ORDER) >= F.col("__before"))).drop("__before")


def _winners(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_table(spark, tables_dir, "feed_raw")
    winners = batch_winners(raw_feed.valid_lines(raw_feed.checked_lines(lines), strip_country=True))
    scratch_root(spark)  # registers the shared checkpoint folder
    return winners.select(*FEED_FIELDS).checkpoint()  # the diff reads them several times


def changed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines that are new or revised against the stored table, compared null-safely."""
    return diff_rows(_winners(spark, tables_dir), stored(spark, tables_dir), FEED_KEY, VALUE_FIELDS)


def literal_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The null-driven change rule: new keys, plus stored matches holding any null, values never compared."""
    return literal_changes(_winners(spark, tables_dir), stored(spark, tables_dir), FEED_KEY)


# ---- the daily refresh ---------------------------------------------------------

def refresh_weekly(
    spark: SparkSession,
    raw_lines: DataFrame,
    table_path: str,
    run_date: str,
    work_dir: str,
    applied_path: str | None = None,
) -> DataFrame:
    """Validate landed lines, diff them against the stored table and upsert the changes.

    Invalid lines go to ``<work_dir>/quarantine`` with their reason. Changed keys
    take the winning line's values stamped ``run_date``; other stored rows stay as
    they are and nothing is deleted, so running it twice gives the same table.

    ``applied_path`` names a table of the last line applied per key. With it, a line
    that lands after a later one of its key changes nothing, so files may arrive in any
    order.
    """
    with sorted_lines(raw_lines, work_dir, run_date) as winners:
        apply_lines(spark, winners, table_path, work_dir, applied_path)
    return read_weekly_table(spark, table_path)


@contextmanager
def sorted_lines(raw_lines: DataFrame, work_dir: str, run_date: str) -> Iterator[DataFrame]:
    """Put invalid lines into ``<work_dir>/quarantine`` and give the last valid one per key, stamped ``run_date``."""
    checked = raw_feed.checked_lines(raw_lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_table(raw_feed.rejected_lines(checked), path=f"{work_dir}/quarantine")
        yield batch_winners(raw_feed.valid_lines(checked, strip_country=True)).withColumn("updated_at", _day(run_date))
    finally:
        checked.unpersist()


def apply_lines(spark: SparkSession, winners: DataFrame, table_path: str, work_dir: str, applied_path: str | None = None) -> None:
    """Upsert lines, one per key with its stamp, where they differ from the stored table."""
    finish_interrupted(spark, table_path)
    if applied_path:
        finish_interrupted(spark, applied_path)
        if path_exists(spark, applied_path):
            winners = not_outdated(winners, spark.read.parquet(applied_path))
    winners = winners.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        assert_valid(winners, FEED_KEY)
        # Only the years the batch touches are read from the stored table.
        keyed = winners.withColumn(PARTITION, year_partition())
        years = touched_partitions(keyed, PARTITION)
        current = partitions_of(spark.read.parquet(table_path), PARTITION, years).select(*WEEKLY_COLUMNS, PARTITION)
        changes = diff_rows(keyed.drop(*LINE_ORDER), current, FEED_KEY + [PARTITION], VALUE_FIELDS)
        upsert_partitioned(spark, changes.select(*WEEKLY_COLUMNS, PARTITION), table_path, FEED_KEY, PARTITION, f"{work_dir}/stage")
        if applied_path:
            lines = keyed.select(*FEED_KEY, *LINE_ORDER, PARTITION)
            upsert_partitioned(spark, lines, applied_path, FEED_KEY, PARTITION, f"{work_dir}/stage-applied")
    finally:
        winners.unpersist()


def roll_back_load(
    spark: SparkSession, archive: DataFrame, table_path: str, bad_load: str, run_date: str, work_dir: str
) -> DataFrame:
    """Undo the daily load of ``bad_load``: its rows take the figures published before that day.

    A row that the load wrote gets its key's latest snapshot landed before the day began in
    UTC, stamped ``run_date``; a key that had none is removed. Other rows stay, and no key is
    added, so a second run changes nothing. Only the years that the load touched are read
    and rewritten.
    """
    finish_interrupted(spark, table_path)
    stored_rows = spark.read.parquet(table_path)
    written = stored_rows.where(F.col("updated_at") == _day(bad_load)).select(*FEED_KEY, PARTITION)
    earlier = archive.where(F.col("landed_at") < F.to_timestamp(F.lit(f"{bad_load}T00:00:00Z")))
    # The keys of one load are few beside the archive, so they are looked for before snapshots are compared.
    clean = earlier.withColumn("country", strip_unicode("country")).withColumn("rate_14_day", nan_to_null("rate_14_day"))
    published = latest_per_key(clean.join(written, FEED_KEY, "left_semi"), FEED_KEY, SNAPSHOT_ORDER, [*VALUE_FIELDS, "landed_at", "feed_file"])
    restored = published.select(*FEED_FIELDS, _day(run_date).alias("updated_at"), year_partition().alias(PARTITION))
    upsert_partitioned(
        spark, restored.select(*stored_rows.columns), table_path, FEED_KEY, PARTITION, f"{work_dir}/stage", removed=written
    )
    return read_weekly_table(spark, table_path)


def recover_quarantined_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that fail validation only by their form, repaired; the others stay in quarantine.

    Figures sent as text are read as numbers and week numbers of one digit are padded. What
    remains invalid is written to a quarantine table with the reason that is left.
    """
    run_dir = new_run_dir(spark, "recover_quarantined_lines")
    repaired = raw_feed.repaired_lines(read_table(spark, tables_dir, "feed_raw")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_table(raw_feed.rejected_lines(repaired), path=f"{run_dir}/quarantine")
        recovered = raw_feed.valid_lines(repaired)
        write_table(recovered, path=f"{run_dir}/recovered")
    finally:
        repaired.unpersist()
    return spark.read.schema(recovered.schema).parquet(f"{run_dir}/recovered")


def partitioned_weekly_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored weekly table written partitioned by report year, read back with its year."""
    path = new_run_dir(spark, "partitioned_weekly_table") + "/weekly"
    rows = stored(spark, tables_dir).withColumn(PARTITION, year_partition())
    write_partitioned(rows, path, [PARTITION])
    return spark.read.parquet(path)


def export_round_trip(
    spark: SparkSession,
    df: DataFrame,
    url: str,
    table: str,
    partition_column: str,
    num_partitions: int,
    properties: dict | None = None,
) -> DataFrame:
    """Write ``df`` to a database table (replacing it) and read it back in parallel ranges."""
    write_jdbc(df, url, table, "replace", properties)
    back = scan_jdbc(spark, url, table, partition_column, num_partitions, properties)
    return back.select(*df.columns)


# ---- the same queries in DuckDB SQL, for tests ----------------------------

_ORDER_DESC = ", ".join(f"{c} DESC NULLS LAST" for c in SNAPSHOT_ORDER)

INITIAL_LOAD_WEEKLY_SQL = f"""
WITH f AS ({FEED_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY country, year_week, indicator ORDER BY {_ORDER_DESC}) AS rn FROM f)
SELECT country, country_code, continent, population, indicator, year_week, source, note, weekly_count,
       cumulative_count, rate_14_day, DATE '{INITIAL_RUN_DATE}' AS updated_at
FROM r WHERE rn = 1
"""

INITIAL_LOAD_COUNTRIES_SQL = f"SELECT *, DATE '{INITIAL_RUN_DATE}' AS updated_at FROM ({COUNTRIES_SQL})"

ENRICHMENT_LOAD_SQL = "SELECT DISTINCT * REPLACE (CAST(date AS DATE) AS date) FROM vaccine_sheet"

PARTITIONED_WEEKLY_TABLE_SQL = "SELECT *, CAST(substr(year_week, 1, 4) AS INTEGER) AS year FROM weekly_store"
