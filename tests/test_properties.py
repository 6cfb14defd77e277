"""Properties that must hold for any input: ranks, shares, bins and splits."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from releaselens.functions.columns import split_flag
from releaselens.operators.ranking import share_of_total
from releaselens.operators.stats import histogram
from releaselens.plans.catalog import release_gaps_by_title

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
values = st.lists(st.one_of(st.none(), st.integers(-50, 50).map(lambda v: v / 4)), min_size=1, max_size=40)


def test_release_gaps_equal_a_plain_window_on_many_rows(spark):
    """Made-up releases over many sort partitions, with repeated rows and a title that holds a third of them."""
    day = "date_add(DATE'2000-01-01', CAST(hash(id, 2) % 4000 AS INT)) release_date"
    title = "IF(id % 3 = 0, 'hot', CONCAT('t', abs(hash(id)) % 20000)) title"
    rows = spark.range(210_000).selectExpr(title, "CONCAT('c', abs(hash(id, 1)) % 9) console", day, "id extra")
    rows = rows.union(rows.where("extra % 10 = 0"))
    before = F.lag("release_date").over(Window.partitionBy("title").orderBy("release_date", "console"))
    plain = rows.select("title", "console", "release_date", before.alias("prev_release_date")).dropna()
    ours = release_gaps_by_title(rows)
    columns = plain.columns
    assert ours.count() == plain.count() == rows.count() - rows.select("title").distinct().count()
    assert ours.select(columns).exceptAll(plain).isEmpty()


@SETTINGS
@given(values)
def test_shares_add_up_to_100(spark, vals):
    df = spark.createDataFrame([(i, abs(v) + 1 if v is not None else None) for i, v in enumerate(vals)], "k int, v double")
    total = sum(r.share_pct or 0.0 for r in share_of_total(df, "v").collect())
    assert abs(total - 100.0) < 1e-6 or all(v is None for v in vals)


@SETTINGS
@given(st.lists(st.integers(10, 100).map(lambda v: v / 10), min_size=1, max_size=60))
def test_bins_hold_every_row(spark, scores):
    df = spark.createDataFrame([(s,) for s in scores], "s double")
    got = histogram(df, "s").collect()
    assert len(got) == 20 and sum(r.n for r in got) == len(scores)
    for r in got:
        # Bin 20 is closed at the top and holds the greatest score, which can lie a
        # rounding step above lo + 20w.
        inside = [s for s in scores if r.lo <= s and (s < r.hi or r.bin == 20)]
        assert r.n == len(inside)


def test_split_does_not_depend_on_partitioning(spark):
    rows = [(f"t{i % 37}", f"c{i % 5}", dt.date(2000, 1, 1) + dt.timedelta(days=i)) for i in range(500)]
    df = spark.createDataFrame(rows, "title string, console string, release_date date")
    one = {tuple(r[:3]): r.f for r in df.coalesce(1).withColumn("f", split_flag("-42")).collect()}
    many = {tuple(r[:3]): r.f for r in df.repartition(7).withColumn("f", split_flag("-42")).collect()}
    assert one == many
    share = sum(one.values()) / len(one)
    assert 0.7 < share < 0.9
