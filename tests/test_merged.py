"""Totals and final weeks across batches and restarts, against plain sums over all reports.

The reports are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest

from releaselens.schema import REPORT_SCHEMA
from releaselens.streaming import merged
from releaselens.streaming.sinks import BatchLog

FIRST = dt.date(2020, 1, 4)
UTC = dt.timezone.utc


def made_up_reports(seed, titles=4, weeks=14):
    """Reports in order of arrival, with corrections, repeats and late ones."""
    rnd, found = random.Random(seed), []
    for week in (FIRST + dt.timedelta(7 * w) for w in range(weeks)):
        for title in range(titles):
            for region in rnd.sample(["na", "JP", "pal", "other"], 2):
                for _ in range(rnd.choice([1, 1, 1, 2, 3])):
                    late = rnd.choice([2, 3, 4, 10, 20, 28, 29, 40, 90])
                    at = dt.datetime.combine(week, dt.time(rnd.randrange(24)), UTC) + dt.timedelta(late)
                    units = rnd.choice([None, 0, rnd.randrange(1000)])
                    found.append((f"Title {title}", rnd.choice(["PC", "NS"]), region, week, units, at))
    found.sort(key=lambda r: r[-1])
    rows = [(i, *r) for i, r in enumerate(found)]
    for row in rnd.sample(rows, len(rows) // 10):  # the same report again, later
        rows.insert(min(len(rows), rows.index(row) + rnd.randrange(40)), row)
    return rows


def on_time(row):
    return row[6] < dt.datetime.combine(row[4] + dt.timedelta(29), dt.time(0), UTC)


def figures(rows):
    newest = {}
    for row in rows:
        key = (row[1], row[2], row[3].lower(), row[4])
        newest[key] = max(newest.get(key, row), row, key=lambda r: (r[6], r[0]))
    return {key: row[5] for key, row in newest.items()}


def deliver(spark, landing, rows, waves):
    """Write the reports in waves, and yield after each."""
    size = -(-len(rows) // waves)
    for k in range(waves):
        spark.createDataFrame(rows[k * size : (k + 1) * size], REPORT_SCHEMA).coalesce(1).write.parquet(f"{landing}/wave-{k}")
        yield k


@pytest.mark.parametrize("shuffled", [False, True])
def test_totals_take_back_replaced_figures(spark, scratch, shuffled):
    rows = made_up_reports(1)
    if shuffled:
        random.Random(2).shuffle(rows)
    for _ in deliver(spark, f"{scratch}/landing", rows, 3):
        for _ in range(2):  # the second run finds nothing new
            merged.upsert_report_totals(spark, f"{scratch}/landing", scratch, f"{scratch}/ck")
    expected = {}
    for (title, console, region, week), units in figures(rows).items():
        totals, last = expected.setdefault((title, console), ({"na": 0, "jp": 0, "pal": 0, "other": 0}, []))
        totals[region] += units or 0
        last.append(week)
    found = {tuple(r[:2]): tuple(r[2:]) for r in merged.read_report_totals(spark, scratch).collect()}
    assert found == {k: (*t.values(), sum(t.values()), max(w)) for k, (t, w) in expected.items()}


def test_a_correction_writes_only_its_own_totals_and_a_repeated_batch_nothing(spark, scratch):
    at = dt.datetime(2020, 1, 6, tzinfo=UTC)
    rows = [(i, f"Title {i}", "PC", "na", FIRST, 10, at) for i in range(5)]
    correction = (9, "Title 3", "PC", "na", FIRST, 4, at + dt.timedelta(1))
    root, table, totals = scratch, merged.FigureTable(f"{scratch}/figures"), BatchLog(f"{scratch}/totals")
    for number, batch in enumerate([rows, [correction, rows[2]]]):
        batch = spark.createDataFrame(batch, REPORT_SCHEMA)
        for _ in range(2):
            merged._merge_totals(totals, table.merge(batch, number), number)
    written = totals.read(spark, merged.TOTALS_SCHEMA, first=1).collect()
    assert [(r.title, r.na_units) for r in written] == [("Title 3", 4)]
    assert {r.title: r.total_units for r in merged.read_report_totals(spark, root).collect()}["Title 2"] == 10


@pytest.mark.parametrize("shuffled", [False, True])
def test_each_week_is_written_once_when_final(spark, scratch, shuffled):
    rows = made_up_reports(3)
    if shuffled:
        random.Random(4).shuffle(rows)
    for _ in deliver(spark, f"{scratch}/landing", rows, 4):
        merged.close_weeks(spark, f"{scratch}/landing", scratch, f"{scratch}/ck", files_per_batch=1)
    expected = {}
    for (title, console, region, week), units in figures(filter(on_time, rows)).items():
        total, pairs = expected.get((week, region), (0, 0))
        expected[week, region] = (total + (units or 0), pairs + 1)
    assert {tuple(r[:2]): tuple(r[2:]) for r in merged.read_weeks(spark, scratch).collect()} == expected
    written = BatchLog(f"{scratch}/weeks").read(spark, merged.WEEK_SCHEMA).collect()
    last = max(row[6] for row in rows).date() - dt.timedelta(29)
    assert {r.week_ending for r in written} == {week for week, _ in expected if week <= last}
    if not shuffled:
        assert len(written) == len({(r.week_ending, r.region) for r in written})
        assert len({r._batch for r in written}) > 1
