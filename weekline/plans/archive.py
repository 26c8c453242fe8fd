"""Analyses of the landed feed archive: snapshots, revisions, delays and drift.

Every feed record is a snapshot of one key (clean country, year_week, indicator).
Most keys receive a handful of snapshots (first publication, revisions, re-sends), but
some are re-sent all the time and grow with the archive. Windows over snapshots therefore
hold one landing day of a key, and windows over a whole key one row per day; picks of one
snapshot per key are aggregates that combine on the map side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekline.functions.weeks import utc_date, week_sunday
from weekline.operators.changes import differs_null_safe
from weekline.operators.snapshots import first_and_last, latest_per_key
from weekline.plans.common import FEED_KEY, FEED_SQL, feed, sql_week_monday, stored
from weekline.sources.tables import read_table

# Tie-break order for "the latest snapshot" of a key, after landed_at and feed_file.
SNAPSHOT_ORDER = [
    "landed_at",
    "feed_file",
    "weekly_count",
    "cumulative_count",
    "rate_14_day",
    "population",
    "source",
    "note",
    "country_code",
    "continent",
]
FIGURES = ["weekly_count", "cumulative_count", "rate_14_day"]
AS_OF = dt.datetime(2022, 6, 30, tzinfo=dt.timezone.utc)
LATE_AFTER_DAYS = 56
#: Stands for the day of snapshots without a landing time, which come first.
NO_DAY = -(1 << 31)


def latest_snapshots(archive: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Per key, the snapshot with the greatest landed_at, feed_file, then figures (nulls lowest)."""
    rows = archive if as_of is None else archive.where(F.col("landed_at") <= F.lit(as_of))
    payload = [c for c in archive.columns if c not in FEED_KEY]
    return latest_per_key(rows, FEED_KEY, SNAPSHOT_ORDER, payload)


def as_of_snapshot(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The weekly table as it stood at ``as_of``: per key, the latest snapshot landed by then."""
    latest = latest_snapshots(feed(spark, tables_dir), as_of)
    return latest.select(*FEED_KEY, *FIGURES, "landed_at", "feed_file")


def _beside_previous(archive: DataFrame, figures: list[str]) -> DataFrame:
    """Every snapshot with its landing day (``__day``) and the ``figures`` of its key's
    snapshot before it (struct ``previous``, null for a key's first).

    Snapshots are ordered by landed_at, feed_file, then the figures, nulls first. Each day
    of a key opens with the last snapshot of the key's day before, so no window needs more
    than a day.
    """
    order = ["landed_at", "feed_file", *figures]
    day = F.coalesce(F.unix_date(utc_date(F.col("landed_at"))), F.lit(NO_DAY))
    dated = archive.select(*FEED_KEY, *order, day.alias("__day"), F.lit(False).alias("__opening"))
    last = dated.groupBy(*FEED_KEY, "__day").agg(F.max(F.struct(*order)).alias("last"))
    next_day = F.lead("__day").over(Window.partitionBy(*FEED_KEY).orderBy("__day"))
    openings = last.select(*FEED_KEY, "last.*", next_day.alias("__day"), F.lit(True).alias("__opening"))
    in_day = Window.partitionBy(*FEED_KEY, "__day").orderBy(
        F.col("__opening").desc(), *[F.col(c).asc_nulls_first() for c in order]
    )
    both = dated.unionByName(openings.where("__day IS NOT NULL"))
    return both.withColumn("previous", F.lag(F.struct(*figures)).over(in_day)).where(~F.col("__opening")).drop("__opening")


def _unchanged(figures: list[str]) -> Column:
    """Whether a snapshot repeats the figures of the one before; false for a key's first."""
    return F.struct(*figures).eqNullSafe(F.col("previous"))


def snapshot_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Version history of every weekly figure, with when each version became and stopped being current.

    Consecutive snapshots with equal figures form one version; a value that comes
    back later starts a new version. Versions are numbered within a landing day, after
    the number of versions that the key had before that day.
    """
    starts = _beside_previous(feed(spark, tables_dir), FIGURES).where(~_unchanged(FIGURES)).drop("previous")
    days = starts.groupBy(*FEED_KEY, "__day").agg(F.count("*").alias("n"), F.min("landed_at").alias("first_landed"))
    by_day = Window.partitionBy(*FEED_KEY).orderBy("__day")
    heads = days.select(
        *FEED_KEY,
        "__day",
        F.coalesce(F.sum("n").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__before"),
        F.lead("first_landed").over(by_day).alias("__next_landed"),
    )
    whole_day = Window.partitionBy(*FEED_KEY, "__day")
    in_day = whole_day.orderBy(
        F.col("__before").desc_nulls_last(), *[F.col(c).asc_nulls_first() for c in ["landed_at", "feed_file", *FIGURES]]
    )
    is_last = F.lead(F.lit(True)).over(in_day).isNull()
    return (
        starts.unionByName(heads, allowMissingColumns=True)
        .select(
            *FEED_KEY,
            (F.max("__before").over(whole_day) + F.row_number().over(in_day) - 1).cast("int").alias("version"),
            *FIGURES,
            F.col("landed_at").alias("valid_from"),
            F.when(is_last, F.max("__next_landed").over(whole_day)).otherwise(F.lead("landed_at").over(in_day)).alias("valid_to"),
            "__before",
        )
        .where("__before IS NULL")
        .drop("__before")
    )


def revision_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country and indicator: weeks reported, snapshots received and weeks ever revised."""
    f = feed(spark, tables_dir)
    per_week = f.groupBy("country", "indicator", "year_week").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(F.struct("weekly_count", "cumulative_count")).alias("pairs"),
        F.min("landed_at").alias("lo"),
        F.max("landed_at").alias("hi"),
    )
    return per_week.groupBy("country", "indicator").agg(
        F.count(F.lit(1)).alias("n_weeks"),
        F.sum("n").cast("bigint").alias("n_snapshots"),
        F.count_if(F.col("pairs") > 1).cast("bigint").alias("n_revised_weeks"),
        F.min("lo").alias("first_landed"),
        F.max("hi").alias("last_landed"),
    )


def revision_magnitude(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First published and latest weekly count of every revised figure, and the change."""
    f = feed(spark, tables_dir)
    fl = first_and_last(f, FEED_KEY, ["landed_at", "feed_file"], "weekly_count")
    first, last = F.col("first.weekly_count"), F.col("last.weekly_count")
    return fl.where(first.isNotNull() & last.isNotNull() & (first != last)).select(
        *FEED_KEY,
        first.alias("first_count"),
        last.alias("latest_count"),
        (last - first).alias("change"),
        F.col("first.landed_at").alias("first_landed"),
        F.col("last.landed_at").alias("latest_landed"),
    )


def _days_after_week(landed: Column) -> Column:
    return F.datediff(utc_date(landed), week_sunday("year_week"))


def reporting_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country: least, greatest and mean days from a week's end to its first landing."""
    f = feed(spark, tables_dir)
    first = f.groupBy(*FEED_KEY).agg(F.min("landed_at").alias("first_landed"))
    delays = first.withColumn("delay", _days_after_week(F.col("first_landed")))
    return delays.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_keys"),
        F.min("delay").cast("int").alias("min_delay"),
        F.max("delay").cast("int").alias("max_delay"),
        F.avg("delay").alias("mean_delay"),
    )


def late_revisions(spark: SparkSession, tables_dir: str, after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Snapshots changing a weekly count more than ``after_days`` days after the week ended.

    A watermarked stream would have dropped exactly these rows.
    """
    snapshots = _beside_previous(feed(spark, tables_dir), ["weekly_count"])
    days_late = _days_after_week(F.col("landed_at"))
    revised = F.col("previous").isNotNull() & ~_unchanged(["weekly_count"])
    return snapshots.where(revised & (days_late > after_days)).select(
        *FEED_KEY,
        F.col("previous.weekly_count").alias("previous_count"),
        "weekly_count",
        "landed_at",
        "feed_file",
        days_late.cast("int").alias("days_late"),
    )


# Week-age buckets for revision lags: upper bound in weeks after the week ended, and label.
LAG_BUCKETS = [(1, "0-1 weeks"), (4, "2-4 weeks"), (8, "5-8 weeks"), (26, "9-26 weeks"), (52, "27-52 weeks")]
LAG_OVER = "over 52 weeks"


def revision_lag_by_week_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late revisions arrive: per age bucket (whole weeks from the week's end to
    the landing), snapshots that change a weekly count and the mean absolute change.

    Guides how long a stream must keep accepting revisions before a watermark
    would lose them.
    """
    snapshots = _beside_previous(feed(spark, tables_dir), ["weekly_count"])
    revised = snapshots.where(F.col("previous").isNotNull() & ~_unchanged(["weekly_count"])).withColumn(
        "__weeks", F.floor(_days_after_week(F.col("landed_at")) / 7)
    )
    bucket = F.when(F.col("__weeks") < 0, F.lit("before week end"))
    for upper, label in LAG_BUCKETS:
        bucket = bucket.when(F.col("__weeks") <= upper, F.lit(label))
    bucket = bucket.when(F.col("__weeks").isNotNull(), F.lit(LAG_OVER))
    change = F.abs(F.col("weekly_count") - F.col("previous.weekly_count"))
    return revised.groupBy(bucket.alias("age_bucket")).agg(
        F.count(F.lit(1)).alias("n_revisions"),
        F.avg(change).alias("mean_abs_change"),
        F.max("__weeks").cast("int").alias("max_weeks"),
    )


def store_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys missing from the store or the feed, and keys whose stored figures differ from the feed."""
    latest = latest_snapshots(feed(spark, tables_dir)).select(
        *FEED_KEY, *[F.col(c).alias(f"feed_{c}") for c in FIGURES], F.lit(True).alias("__in_feed")
    )
    s = stored(spark, tables_dir).select(
        *FEED_KEY, *[F.col(c).alias(f"stored_{c}") for c in FIGURES], F.lit(True).alias("__in_store")
    )
    both = s.join(latest, FEED_KEY, "full_outer")
    differs = differs_null_safe(FIGURES, "stored_", "feed_")
    status = (
        F.when(F.col("__in_feed").isNull(), F.lit("store_only"))
        .when(F.col("__in_store").isNull(), F.lit("feed_only"))
        .when(differs, F.lit("differs"))
    )
    out = both.withColumn("status", status).where(F.col("status").isNotNull())
    return out.select(
        *FEED_KEY,
        "status",
        F.col("stored_weekly_count").alias("stored_count"),
        F.col("feed_weekly_count").alias("feed_count"),
        F.col("stored_cumulative_count").alias("stored_cumulative"),
        F.col("feed_cumulative_count").alias("feed_cumulative"),
        F.col("stored_rate_14_day").alias("stored_rate"),
        F.col("feed_rate_14_day").alias("feed_rate"),
    )


def resend_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: rows, rows that repeat their key's previous snapshot unchanged, and the share.

    Snapshots of a key are ordered by landed_at, feed_file, then the figures; a
    re-send has the same weekly count, cumulative count and rate (nulls equal) as
    the snapshot before it. A high share means the feed mostly re-sends old weeks.
    """
    per_file = _beside_previous(feed(spark, tables_dir), FIGURES).groupBy("feed_file").agg(
        F.count("*").alias("n_rows"), F.count_if(_unchanged(FIGURES)).alias("n_resends")
    )
    return per_file.withColumn("resend_share", F.col("n_resends") / F.col("n_rows"))


# ---- approximate and sampled views of the archive ----------------------------

def approx_distinct_reporters(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per week, a HyperLogLog++ estimate of the distinct clean countries reporting."""
    return feed(spark, tables_dir).groupBy("year_week").agg(
        F.approx_count_distinct("country", rsd).cast("double").alias("approx_countries")
    )


def approx_rate_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per week, approximate median and 90th percentile of reported 14-day case rates."""
    rows = feed(spark, tables_dir).where(
        (F.col("indicator") == "cases") & F.col("rate_14_day").isNotNull()
    )
    q = rows.groupBy("year_week").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.percentile_approx("rate_14_day", [0.5, 0.9], accuracy).alias("q"),
    )
    return q.select("year_week", "n_rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def approx_heavy_reporters(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Countries holding at least ``share`` of all feed rows, to find skew before partitioning.

    Counts combine on the map side (one partial count per country per task), so
    this is exact at the cost of an approximate sketch; the total is a scalar
    subquery of the same plan.
    """
    f = feed(spark, tables_dir).select("country")
    total = f.agg(F.count(F.lit(1))).scalar()
    per_country = f.groupBy("country").agg(F.count(F.lit(1)).alias("n"))
    return per_country.where(F.col("n") >= F.lit(share) * total).select(
        "country", F.col("n").cast("double").alias("approx_rows")
    )


def feed_sample_audit(
    spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 20240101
) -> DataFrame:
    """A reproducible Bernoulli sample of landed feed rows for manual audit.

    Each row is drawn by a hash of its file, its position there and the seed, so the
    sample does not depend on how files are split over tasks.
    """
    drawn = F.pmod(F.xxhash64("_metadata.file_name", "_metadata.row_index", F.lit(seed)), F.lit(1 << 40))
    return read_table(spark, tables_dir, "case_feed").where(drawn < int(fraction * (1 << 40)))


# ---- the same queries in DuckDB SQL, for tests ----------------------------

_ORDER_DESC = ", ".join(f"{c} DESC NULLS LAST" for c in SNAPSHOT_ORDER)
_LATEST = f"""
f AS ({FEED_SQL}),
lt AS (SELECT country, year_week, indicator,
              struct_pack(w := weekly_count, c := cumulative_count, r := rate_14_day,
                          l := landed_at, ff := feed_file) AS s
       FROM (SELECT *, row_number() OVER (PARTITION BY country, year_week, indicator ORDER BY {_ORDER_DESC}) AS rn
             FROM f {{where}}) WHERE rn = 1)
"""

AS_OF_SNAPSHOT_SQL = f"""
WITH {_LATEST.replace("{where}", "WHERE landed_at <= TIMESTAMPTZ '2022-06-30 00:00:00+00'")}
SELECT country, year_week, indicator, s.w AS weekly_count, s.c AS cumulative_count, s.r AS rate_14_day,
       s.l AS landed_at, s.ff AS feed_file
FROM lt
"""

SNAPSHOT_VERSIONS_SQL = f"""
WITH f AS ({FEED_SQL}),
m AS (SELECT *, row_number() OVER w AS n, lag(weekly_count) OVER w AS pw, lag(cumulative_count) OVER w AS pc,
             lag(rate_14_day) OVER w AS pr
      FROM f WINDOW w AS (PARTITION BY country, year_week, indicator
                          ORDER BY landed_at, feed_file, weekly_count NULLS FIRST,
                                   cumulative_count NULLS FIRST, rate_14_day NULLS FIRST)),
s AS (SELECT * FROM m WHERE n = 1 OR weekly_count IS DISTINCT FROM pw OR cumulative_count IS DISTINCT FROM pc
                         OR rate_14_day IS DISTINCT FROM pr)
SELECT country, year_week, indicator,
       CAST(row_number() OVER v AS INTEGER) AS version, weekly_count, cumulative_count, rate_14_day,
       landed_at AS valid_from, lead(landed_at) OVER v AS valid_to
FROM s WINDOW v AS (PARTITION BY country, year_week, indicator ORDER BY n)
"""

REVISION_STATS_SQL = f"""
WITH f AS ({FEED_SQL}),
w AS (SELECT country, indicator, year_week, count(*) AS n,
             count(DISTINCT struct_pack(a := weekly_count, b := cumulative_count)) AS pairs,
             min(landed_at) AS lo, max(landed_at) AS hi
      FROM f GROUP BY ALL)
SELECT country, indicator, count(*) AS n_weeks, CAST(sum(n) AS BIGINT) AS n_snapshots,
       count(*) FILTER (WHERE pairs > 1) AS n_revised_weeks, min(lo) AS first_landed, max(hi) AS last_landed
FROM w GROUP BY country, indicator
"""

REVISION_MAGNITUDE_SQL = f"""
WITH f AS ({FEED_SQL}),
o AS (SELECT *, row_number() OVER (PARTITION BY country, year_week, indicator
                                   ORDER BY landed_at, feed_file, weekly_count NULLS FIRST) AS a,
                row_number() OVER (PARTITION BY country, year_week, indicator
                                   ORDER BY landed_at DESC, feed_file DESC, weekly_count DESC NULLS LAST) AS z
      FROM f),
fl AS (SELECT country, year_week, indicator,
              max(weekly_count) FILTER (WHERE a = 1) AS first_count, max(weekly_count) FILTER (WHERE z = 1) AS latest_count,
              max(landed_at) FILTER (WHERE a = 1) AS first_landed, max(landed_at) FILTER (WHERE z = 1) AS latest_landed
       FROM o GROUP BY ALL)
SELECT country, year_week, indicator, first_count, latest_count, latest_count - first_count AS change,
       first_landed, latest_landed
FROM fl WHERE first_count IS NOT NULL AND latest_count IS NOT NULL AND first_count <> latest_count
"""

_SUNDAY = f"({sql_week_monday('year_week')} + 6)"

REPORTING_DELAY_SQL = f"""
WITH f AS ({FEED_SQL}),
m AS (SELECT country, year_week, indicator, min(landed_at) AS first_landed FROM f GROUP BY ALL),
k AS (SELECT country, date_diff('day', {_SUNDAY}, CAST(first_landed AS DATE)) AS d FROM m)
SELECT country, count(*) AS n_keys, CAST(min(d) AS INTEGER) AS min_delay, CAST(max(d) AS INTEGER) AS max_delay,
       avg(d) AS mean_delay
FROM k GROUP BY country
"""

LATE_REVISIONS_SQL = f"""
WITH f AS ({FEED_SQL}),
o AS (SELECT country, year_week, indicator, weekly_count, landed_at, feed_file,
             row_number() OVER w AS n, lag(weekly_count) OVER w AS previous_count,
             date_diff('day', {_SUNDAY}, CAST(landed_at AS DATE)) AS days_late
      FROM f WINDOW w AS (PARTITION BY country, year_week, indicator
                          ORDER BY landed_at, feed_file, weekly_count NULLS FIRST))
SELECT country, year_week, indicator, previous_count, weekly_count, landed_at, feed_file,
       CAST(days_late AS INTEGER) AS days_late
FROM o WHERE n > 1 AND weekly_count IS DISTINCT FROM previous_count AND days_late > 56
"""

STORE_DRIFT_SQL = f"""
WITH {_LATEST.replace("{where}", "")}
SELECT coalesce(s.country, lt.country) AS country, coalesce(s.year_week, lt.year_week) AS year_week,
       coalesce(s.indicator, lt.indicator) AS indicator,
       CASE WHEN lt.country IS NULL THEN 'store_only' WHEN s.country IS NULL THEN 'feed_only' ELSE 'differs' END
         AS status,
       s.weekly_count AS stored_count, lt.s.w AS feed_count, s.cumulative_count AS stored_cumulative,
       lt.s.c AS feed_cumulative, s.rate_14_day AS stored_rate, lt.s.r AS feed_rate
FROM weekly_store s FULL OUTER JOIN lt
  ON s.country = lt.country AND s.year_week = lt.year_week AND s.indicator = lt.indicator
WHERE lt.country IS NULL OR s.country IS NULL
   OR s.weekly_count IS DISTINCT FROM lt.s.w OR s.cumulative_count IS DISTINCT FROM lt.s.c
   OR s.rate_14_day IS DISTINCT FROM lt.s.r
"""

RESEND_SHARE_SQL = f"""
WITH f AS ({FEED_SQL}),
o AS (SELECT feed_file, weekly_count, cumulative_count, rate_14_day, row_number() OVER w AS n,
             lag(weekly_count) OVER w AS pw, lag(cumulative_count) OVER w AS pc, lag(rate_14_day) OVER w AS pr
      FROM f WINDOW w AS (PARTITION BY country, year_week, indicator
                          ORDER BY landed_at, feed_file, weekly_count NULLS FIRST,
                                   cumulative_count NULLS FIRST, rate_14_day NULLS FIRST))
SELECT feed_file, count(*) AS n_rows,
       count(*) FILTER (WHERE n > 1 AND weekly_count IS NOT DISTINCT FROM pw
                        AND cumulative_count IS NOT DISTINCT FROM pc AND rate_14_day IS NOT DISTINCT FROM pr)
         AS n_resends,
       CAST(count(*) FILTER (WHERE n > 1 AND weekly_count IS NOT DISTINCT FROM pw
                             AND cumulative_count IS NOT DISTINCT FROM pc AND rate_14_day IS NOT DISTINCT FROM pr)
            AS DOUBLE) / count(*) AS resend_share
FROM o GROUP BY feed_file
"""

_BUCKET_SQL = (
    "CASE WHEN wk < 0 THEN 'before week end' "
    + " ".join(f"WHEN wk <= {u} THEN '{label}'" for u, label in LAG_BUCKETS)
    + f" WHEN wk IS NOT NULL THEN '{LAG_OVER}' END"
)

REVISION_LAG_BY_WEEK_AGE_SQL = f"""
WITH f AS ({FEED_SQL}),
c AS (SELECT DISTINCT country, year_week, indicator, weekly_count, landed_at, feed_file FROM f),
o AS (SELECT weekly_count, row_number() OVER w AS n, lag(weekly_count) OVER w AS prev,
             floor(date_diff('day', {_SUNDAY}, CAST(timezone('UTC', landed_at) AS DATE)) / 7) AS wk
      FROM c WINDOW w AS (PARTITION BY country, year_week, indicator
                          ORDER BY landed_at, feed_file, weekly_count NULLS FIRST)),
r AS (SELECT *, {_BUCKET_SQL} AS age_bucket FROM o WHERE n > 1 AND weekly_count IS DISTINCT FROM prev)
SELECT age_bucket, count(*) AS n_revisions, avg(abs(weekly_count - prev)) AS mean_abs_change,
       CAST(max(wk) AS INTEGER) AS max_weeks
FROM r GROUP BY age_bucket
"""
