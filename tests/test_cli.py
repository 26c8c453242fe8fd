"""The command-line runner: listing, running a job to Parquet, refreshing a table."""

from __future__ import annotations

import json
import os
import subprocess
import sys

import pytest

from weekline import cli
from weekline.plans.loads import write_weekly_table
from weekline.sources.feed import VACCINATION_SCHEMA
from weekline.sources.sheets import COUNTRY_COLUMNS
from weekline.sources.tables import read_table


def test_list_and_run(spark, small_dir, workdir, capsys):
    assert cli.main(["list"]) == 0
    assert "missing_weeks" in capsys.readouterr().out
    out = f"{workdir}/peak"
    assert cli.main(["run", "peak_week", small_dir, "--output", out], spark=spark) == 0
    assert spark.read.parquet(out).count() == cli.JOBS["peak_week"](spark, small_dir).count()


def test_refresh_command(spark, small_dir, workdir):
    table = f"{workdir}/weekly"
    write_weekly_table(read_table(spark, small_dir, "weekly_store"), table)
    lines = small_dir.rstrip("/") + "/feed_raw.parquet"
    args = ["refresh", "--lines", lines, "--table", table, "--run-date", "2024-02-01", "--work", f"{workdir}/run"]
    assert cli.main(args, spark=spark) == 0
    assert spark.read.parquet(table).count() >= read_table(spark, small_dir, "weekly_store").count()


def test_refresh_from_json_lines_files(spark, small_dir, workdir):
    import os

    from pyspark.sql import functions as F

    raw = read_table(spark, small_dir, "feed_raw")
    folder = (workdir[5:] if workdir.startswith("file:") else workdir) + "/landed"
    os.makedirs(folder)
    for i, (name,) in enumerate(raw.select("feed_file").distinct().orderBy("feed_file").collect()):
        bodies = [r["body"] for r in raw.where(F.col("feed_file") == name).orderBy("line_no").collect()]
        with open(f"{folder}/{i:03d}.json", "w") as f:
            f.write("\n".join(bodies) + "\n")
    table = f"{workdir}/weekly"
    write_weekly_table(read_table(spark, small_dir, "weekly_store"), table)
    args = ["refresh", "--json-lines", "--lines", f"{folder}/*.json", "--table", table, "--run-date", "2024-02-01",
            "--work", f"{workdir}/run"]
    assert cli.main(args, spark=spark) == 0
    quarantined = spark.read.parquet(f"{workdir}/run/quarantine").count()
    assert quarantined > 0


def test_module_starts_in_a_process_of_its_own():
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run([sys.executable, "-m", "weekline.cli", "list"], cwd=root, capture_output=True, text=True, timeout=120)
    assert done.returncode == 0 and "country_cases" in done.stdout


def test_load_command_reads_landed_files(spark, workdir, tmp_path, capsys):
    # Rows made up for the test.
    record = {"country": " A\u00a0", "year_week": "2024-01", "indicator": "cases", "cumulative_count": 5, "landed_at": "2024-01-09T00:00:00Z"}
    (tmp_path / "a.json").write_text(json.dumps([record, record | {"landed_at": "2024-01-10T00:00:00Z", "cumulative_count": 6}]))
    sheet = dict.fromkeys(COUNTRY_COLUMNS, "1,5") | {"country": "A", "region": "R", "population": "200", "area_sq_mi": "3", "gdp__per_capita": "9"}
    (tmp_path / "c.csv").write_text(",".join(sheet) + "\n" + ",".join(f'"{v}"' for v in sheet.values()) + "\n")
    (tmp_path / "v.csv").write_text(VACCINATION_SCHEMA.replace(" string", "").replace(" long", "").replace(" ", "") + "\nA,E,A,2024-01-01,1,1,1,0,1,200\n")
    args = ["load", "--feed", str(tmp_path / "a.json"), "--countries", str(tmp_path / "c.csv"), "--vaccinations", str(tmp_path / "v.csv")]
    assert cli.main([*args, "--target", workdir, "--run-date", "2024-01-11"], spark) == 0
    assert "1 rows" in capsys.readouterr().out
    row = spark.table("country_cases").first()
    assert (row["country"], row["cumulative_count"], row["cases_per_100k"]) == ("A", 6, 3000.0)
    (tmp_path / "a.json").write_text('[{"country": "A"')
    with pytest.raises(Exception, match="MALFORMED|Malformed"):
        cli.main([*args, "--target", workdir, "--run-date", "2024-01-11"], spark)
