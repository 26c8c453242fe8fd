"""Command-line runner for the jobs, for spark-submit or a scheduler.

    python -m weekline.cli list
    spark-submit weekline/cli.py load --feed "/landing/*.json" --countries /landing/countries.csv \\
        --vaccinations /landing/vaccinations.csv --target /data --run-date 2024-01-01
    spark-submit weekline/cli.py run top_rates_among_richest /data/tables --show 10
    spark-submit weekline/cli.py run missing_weeks /data/tables --output /data/reports/missing_weeks
    spark-submit weekline/cli.py refresh --json-lines --lines "/landing/2024/02/01/*.json" \\
        --table /data/weekly --run-date 2024-02-01 --work /data/work/refresh-2024-02-01

``run`` executes a job over a folder of tables and either shows the first rows or
writes the whole result as Parquet. ``refresh`` applies landed raw lines to a
stored weekly table: JSON-lines files with ``--json-lines``, or Parquet records
of (feed_file, line_no, body).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from weekline.plans import archive, audits, daily, loads, questions, reports, series, vaccines
from weekline.sources.feed import read_landed_lines

# Jobs that take (spark, tables_dir) and return a DataFrame.
JOBS = {
    f.__name__: f
    for f in [
        questions.country_cases,
        questions.country_cases_latest_load,
        questions.top_rate_at_week,
        questions.bottom_rates_at_week,
        questions.top_rates_among_richest,
        questions.richest_then_rate,
        questions.region_totals,
        questions.region_totals_weighted,
        questions.region_weekly_rates,
        audits.profile_schema,
        audits.null_counts_feed,
        audits.check_key_vaccines,
        audits.duplicate_feed_rows,
        audits.duplicate_vaccine_rows,
        audits.duplicate_view_rows,
        audits.padded_names,
        audits.orphan_feed_countries,
        audits.countries_without_facts,
        audits.code_name_conflicts,
        audits.negative_counts,
        audits.feed_file_stats,
        audits.sheet_region_summary,
        audits.vaccination_orphans,
        audits.country_name_crosswalk,
        series.week_over_week,
        series.rolling_4_week_mean,
        series.peak_week,
        series.first_week_over_threshold,
        series.continent_weekly_totals,
        series.cumulative_breaks,
        series.rate_consistency,
        series.missing_weeks,
        series.weekly_pivot,
        series.case_fatality_latest,
        series.rows_loaded_on,
        series.weekly_excess_over_baseline,
        series.country_week_completeness,
        vaccines.enrich_vaccinations,
        vaccines.vaccinations_weekly,
        vaccines.vaccination_forward_fill,
        vaccines.vaccination_decreases,
        vaccines.continent_coverage,
        vaccines.vaccine_reporting_gaps,
        vaccines.booster_uptake,
        reports.gdp_vs_coverage,
        reports.density_vs_cases,
        reports.fatality_vs_coverage,
        reports.vaccination_coverage_by_region,
        reports.coverage_cases_correlation,
        reports.coverage_gdp_regression,
        reports.top_per_continent,
        reports.rank_change,
        reports.gdp_quartile_rates,
        reports.coverage_vs_cases_weekly,
        archive.as_of_snapshot,
        archive.snapshot_versions,
        archive.revision_stats,
        archive.revision_magnitude,
        archive.reporting_delay,
        archive.late_revisions,
        archive.store_drift,
        archive.resend_share,
        archive.revision_lag_by_week_age,
        archive.approx_distinct_reporters,
        archive.approx_rate_quantiles,
        archive.approx_heavy_reporters,
        archive.feed_sample_audit,
        loads.initial_load_weekly,
        loads.initial_load_countries,
        loads.enrichment_load,
        loads.parse_feed_raw,
        loads.quarantine_feed_lines,
        loads.raw_field_profile,
        loads.changed_rows,
        loads.literal_diff,
        loads.partitioned_weekly_table,
    ]
}


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="weekline", description="Run weekline jobs on Spark.")
    sub = p.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job over a folder of tables")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("tables_dir")
    run.add_argument("--output", help="write the result as Parquet to this path")
    run.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    load = sub.add_parser("load", help="load the first tables from landed files")
    load.add_argument("--feed", required=True, help="feed documents, each a JSON array of records")
    load.add_argument("--countries", required=True, help="country sheet, CSV with a header")
    load.add_argument("--vaccinations", required=True, help="vaccination sheet, CSV with a header")
    load.add_argument("--target", required=True, help="folder for the tables weekly, countries and vaccinations")
    load.add_argument("--run-date", required=True)
    ref = sub.add_parser("refresh", help="apply landed raw lines to the stored weekly table")
    ref.add_argument("--lines", required=True, help="landed lines: Parquet (feed_file, line_no, body) or, with --json-lines, JSON-lines files")
    ref.add_argument("--json-lines", action="store_true", help="read --lines as landed JSON-lines text files")
    ref.add_argument("--table", required=True, help="the stored weekly table (partitioned Parquet)")
    ref.add_argument("--run-date", required=True)
    ref.add_argument("--work", required=True, help="a folder unique to this run, for quarantine and staging")
    ref.add_argument("--report", metavar="COUNTRIES", help="rank the newest week with this table of countries (Parquet) and print the answers")
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()[0]
            print(f"{name:28s} {doc}")
        return 0
    spark = spark or SparkSession.builder.appName(f"weekline-{args.command}").getOrCreate()
    if args.command == "run":
        df = JOBS[args.job](spark, args.tables_dir)
        if args.output:
            df.write.mode("overwrite").parquet(args.output)
        else:
            df.show(args.show, truncate=False)
        return 0
    if args.command == "load":
        view = loads.load_from_files(spark, args.feed, args.countries, args.vaccinations, args.target, args.run_date)
        print(f"countries joined to cases: {view.count()} rows")
        return 0
    lines = read_landed_lines(spark, args.lines) if args.json_lines else spark.read.parquet(args.lines)
    if args.report:
        daily.daily_report(spark, lines, spark.read.parquet(args.report), args.table, args.run_date, args.work).show(100, truncate=False)
        return 0
    table = loads.refresh_weekly(spark, lines, args.table, args.run_date, args.work)
    print(f"stored rows after refresh: {table.count()}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
