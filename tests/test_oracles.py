"""Every job with reference SQL equals DuckDB's answer on the same tables.

Stream jobs are checked here through their batch form: the same figure rule
applied to the whole report table.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from compare import compare, duck
from table_dirs import data_dir

from releaselens.plans import jobs
from releaselens.plans.sql import oracle_texts
from releaselens.sources.tables import read_releases, read_reports
from releaselens.streaming import merged, reports

ORACLES = oracle_texts()


def _figures(spark, tables_dir, on_time_only):
    rows = read_reports(spark, tables_dir)
    if on_time_only:
        rows = rows.where(reports.on_time())
    return reports.current_figures(rows)


def _late(spark, tables_dir):
    from pyspark.sql import functions as F

    late = read_reports(spark, tables_dir).where(~reports.on_time()).dropDuplicates(["report_id"])
    return late.withColumn("lateness_days", F.datediff(reports.utc_day("reported_at"), "week_ending").cast("int"))


def _totals(spark, tables_dir):
    root = tempfile.mkdtemp(prefix="run-")
    read_reports(spark, tables_dir).write.parquet(f"{root}/landing")
    merged.upsert_report_totals(spark, f"{root}/landing", root, f"{root}/checkpoint")
    return merged.with_release_match(merged.read_report_totals(spark, root), read_releases(spark, tables_dir))


BATCH_FORMS = {
    "report_totals_upsert": _totals,
    "dedup_sales_reports": lambda s, d: read_reports(s, d).dropDuplicates(["report_id"]),
    "latest_sales_reports": lambda s, d: _figures(s, d, False),
    "weekly_region_units_stream": lambda s, d: reports.weekly_region_units(_figures(s, d, True)),
    "rolling_four_week_units": lambda s, d: reports.rolling_four_week_units(_figures(s, d, True)),
    "weekly_top_titles_stream": lambda s, d: reports.weekly_top_titles(_figures(s, d, True)),
    "chart_runs": lambda s, d: reports.chart_runs(_figures(s, d, False)),
    "late_report_quarantine": _late,
}


def job_for(name):
    return BATCH_FORMS.get(name) or getattr(jobs, name)


SCALES = ["sf0.001"] + (["odd"] if os.path.isdir(os.path.join(os.environ.get("TEST_DATA_DIR", ""), "odd")) else [])


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_reference_sql(spark, name, scale):
    tables_dir = data_dir(scale)
    ok, why = compare(job_for(name)(spark, tables_dir), duck(tables_dir), ORACLES[name])
    assert ok, why
