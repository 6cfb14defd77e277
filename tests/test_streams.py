"""Stream jobs: restarts from the checkpoint neither lose nor repeat input.

The reports and export lines are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from compare import same_rows
from pyspark.sql import functions as F

from releaselens.schema import REPORT_SCHEMA
from releaselens.sources.feed import parse_release_lines
from releaselens.streaming import exports, reports

T = dt.datetime.fromisoformat
D = dt.date.fromisoformat

# (report_id, title, console, region, week_ending, units, reported_at)
WAVE_1 = [
    (1, "Star Raid", "PS4", "na", D("2020-01-04"), 100, T("2020-01-06 10:00:00")),
    (2, "Star Raid", "PS4", "JP", D("2020-01-04"), 40, T("2020-01-07 10:00:00")),
    (3, "Goal 21", "NS", "pal", D("2020-01-04"), None, T("2020-01-06 11:00:00")),
    (4, "Star Raid", "PS4", "na", D("2020-01-04"), 120, T("2020-01-08 09:00:00")),
    (5, "Star Raid", "PS4", "na", D("2020-01-11"), 90, T("2020-01-13 09:00:00")),
]
WAVE_2 = [
    (1, "Star Raid", "PS4", "na", D("2020-01-04"), 100, T("2020-01-06 10:00:00")),
    (6, "Star Raid", "PS4", "na", D("2020-01-04"), 80, T("2020-01-07 09:00:00")),
    (7, "Star Raid", "PS4", "na", D("2020-01-11"), 95, T("2020-03-20 09:00:00")),
    (8, "Goal 21", "NS", "pal", D("2020-03-07"), 0, T("2020-03-09 09:00:00")),
    (9, "Lost Title", "PC", "other", D("2020-05-02"), 7, T("2020-05-04 00:00:00")),
    (4, "Star Raid", "PS4", "na", D("2020-01-04"), 120, T("2020-01-08 09:00:00")),
]


@pytest.fixture
def waves(spark, scratch):
    landing = os.path.join(scratch, "landing")

    def deliver(k, rows):
        spark.createDataFrame(rows, REPORT_SCHEMA).write.parquet(os.path.join(landing, f"wave-{k}"))

    return landing, deliver


def test_figures_survive_a_restart(spark, scratch, waves):
    landing, deliver = waves
    log, ck = os.path.join(scratch, "figures"), os.path.join(scratch, "ck")
    deliver(0, WAVE_1)
    reports.upsert_figures(spark, landing, log, ck)
    deliver(1, WAVE_2)
    reports.upsert_figures(spark, landing, log, ck)
    reports.upsert_figures(spark, landing, log, ck)
    got = reports.read_figures(spark, log)
    want = reports.current_figures(spark.createDataFrame(WAVE_1 + WAVE_2, REPORT_SCHEMA))
    ok, why = same_rows(got.collect(), want.select(*got.columns).collect())
    assert ok, why
    first = {(r.title, r.week_ending): r.units for r in got.where(F.col("region") == "na").collect()}
    assert first[("Star Raid", D("2020-01-04"))] == 120


def test_on_time_figures_ignore_late_corrections(spark, scratch, waves):
    landing, deliver = waves
    deliver(0, WAVE_1)
    deliver(1, WAVE_2)
    log, ck = os.path.join(scratch, "figures"), os.path.join(scratch, "ck")
    reports.upsert_figures(spark, landing, log, ck, on_time_only=True, files_per_batch=1)
    weekly = {(r.week_ending, r.region): (r.units, r.titles)
              for r in reports.weekly_region_units(reports.read_figures(spark, log)).collect()}
    assert weekly[(D("2020-01-11"), "na")] == (90, 1)
    assert weekly[(D("2020-01-04"), "pal")] == (0, 1)


def test_dedup_and_quarantine_across_restarts(spark, scratch, waves):
    landing, deliver = waves
    deliver(0, WAVE_1)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    reports.dedup_reports(spark, landing, out, ck)
    deliver(1, WAVE_2)
    got = reports.dedup_reports(spark, landing, out, ck)
    assert sorted(r.report_id for r in got.collect()) == [1, 2, 3, 4, 5, 6, 7, 8, 9]
    late = reports.quarantine_late_reports(spark, landing, os.path.join(scratch, "late"), os.path.join(scratch, "ck2"))
    assert [(r.report_id, r.lateness_days) for r in late.collect()] == [(7, 69)]


def test_chart_runs_split_on_long_gaps(spark):
    figures = reports.current_figures(spark.createDataFrame(WAVE_1 + WAVE_2, REPORT_SCHEMA))
    runs = {(r.title, r.run_start): (r.run_end, r.weeks, r.units) for r in reports.chart_runs(figures).collect()}
    assert runs[("Star Raid", D("2020-01-04"))] == (D("2020-01-11"), 2, 120 + 40 + 95)
    assert ("Goal 21", D("2020-03-07")) not in runs


EXPORT_A = ["img,title,console,genre,publisher,developer,critic_score,total_sales,na_sales,jp_sales,pal_sales,other_sales,release_date,last_update\r",
            "a.jpg,One,PC,G,P,D,7.0,1.0,0.5,0.1,0.3,0.1,2019-01-01,2020-01-01\r",
            "a.jpg,\"Two, Too\",NS,G,P,D,,0.5,,,,,2019,\r",
            ""]
EXPORT_B = ["IMG,TITLE", "b.jpg,Three,PS4,G,P,D,8,2,1,0,1,0,2020-2-3,", "#### export interrupted ####"]


def _write(root, name, lines):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write("\n".join(lines) + "\n")


def _lines_frame(spark, files):
    rows = [(name, i + 1, text) for name, lines in files for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_export_ingest_loads_each_file_once(spark, scratch):
    landing = os.path.join(scratch, "landing")
    table, ck = os.path.join(scratch, "table"), os.path.join(scratch, "ck")
    _write(landing, "exports/2021-01-01/a.csv", EXPORT_A)
    exports.ingest_export_files(spark, landing, table, ck)
    _write(landing, "exports/2021-01-02/b.csv", EXPORT_B)
    _write(landing, "exports/resent/2021-01-01/a.csv", EXPORT_A)
    exports.ingest_export_files(spark, landing, table, ck)
    got = exports.ingest_export_files(spark, landing, table, ck)
    files = [("exports/2021-01-01/a.csv", EXPORT_A), ("exports/2021-01-02/b.csv", EXPORT_B),
             ("exports/resent/2021-01-01/a.csv", EXPORT_A)]
    want = parse_release_lines(_lines_frame(spark, files))
    ok, why = same_rows(got.collect(), want.collect())
    assert ok, why


def test_line_numbers_hold_across_file_splits(spark, scratch):
    landing = os.path.join(scratch, "landing")
    lines = [f"line {i:04d}" for i in range(1, 400)]
    _write(landing, "exports/big.csv", lines)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    try:
        got = exports.read_export_lines(spark, landing)
        assert got.rdd.getNumPartitions() > 1
        pairs = sorted((r.line_no, r.line) for r in got.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert pairs == [(i + 1, text) for i, text in enumerate(lines)]


def test_compaction_keeps_the_current_figures(spark, scratch, waves):
    landing, deliver = waves
    log, ck = os.path.join(scratch, "figures"), os.path.join(scratch, "ck")
    deliver(0, WAVE_1)
    reports.upsert_figures(spark, landing, log, ck)
    reports.compact_figures(spark, log)
    deliver(1, WAVE_2)
    reports.upsert_figures(spark, landing, log, ck)
    got = reports.read_figures(spark, log)
    want = reports.current_figures(spark.createDataFrame(WAVE_1 + WAVE_2, REPORT_SCHEMA))
    ok, why = same_rows(got.collect(), want.select(*got.columns).collect())
    assert ok, why
    reports.compact_figures(spark, log)
    ok, why = same_rows(reports.read_figures(spark, log).collect(), want.select(*got.columns).collect())
    assert ok, why
