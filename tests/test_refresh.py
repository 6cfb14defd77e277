"""Refreshing a stored release table from exports, against a merge row by row."""

from __future__ import annotations

import datetime as dt
import math

from releaselens.schema import LOADED_COLUMNS, RELEASE_SCHEMA
from releaselens.sources.feed import classify_release_lines, good_rows
from releaselens.sources.store import read_release_table, refresh_release_table, store_release_table
from releaselens.sources.storage import child_dirs
from releaselens.sources.tables import read_feed, read_releases


def key(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


def counted(rows):
    found = {}
    for row in map(key, rows):
        found[row] = found.get(row, 0) + 1
    return found


def merged(stored, lines):
    """What the refreshed table should hold."""
    newest = {}
    for line in lines:
        order = (line.last_update or dt.date.min, line.source_file, line.line_no)
        if line.title is not None and line.console is not None and order >= newest.get((line.title, line.console), (order,))[0]:
            newest[line.title, line.console] = (order, line)
    keys, rows = set(), []
    for row in stored:
        keys.add((row.title, row.console))
        _, line = newest.get((row.title, row.console), (None, None))
        revised = line and line.last_update and (row.last_update is None or row.last_update < line.last_update)
        source = line if revised else row
        rows.append((*(source[c] for c in LOADED_COLUMNS), "revised" if revised else "kept"))
    return rows + [(*(line[c] for c in LOADED_COLUMNS), "added") for k, (_, line) in newest.items() if k not in keys]


def test_refreshed_table_equals_a_merge_row_by_row(spark, small_dir, scratch):
    releases, lines = read_releases(spark, small_dir), read_feed(spark, small_dir)
    store_release_table(releases, scratch)
    found = refresh_release_table(lines, scratch).collect()
    expected = merged(releases.drop("img").collect(), good_rows(classify_release_lines(lines)).collect())
    assert counted(found) == counted(expected)
    assert {r.action for r in found} == {"revised", "kept", "added"}

    snapshots = child_dirs(spark, scratch)
    again = refresh_release_table(lines, scratch).collect()
    assert {r.action for r in again} == {"kept"} and child_dirs(spark, scratch) == snapshots
    assert counted(r[:-1] for r in again) == counted(r[:-1] for r in found)


def made_up(title, score, updated):
    return (None, title, "PC", None, None, None, score, None, None, None, None, None, None, updated)


def test_rows_without_keys_repeats_ties_and_bad_lines(spark, scratch):
    old, new = dt.date(2020, 1, 1), dt.date(2021, 1, 1)
    rows = [made_up("a", 1.0, old), made_up("a", 2.0, new), made_up("a", 1.0, old), made_up("b", 1.0, None), made_up(None, 1.0, None)]
    store_release_table(spark.createDataFrame(rows, RELEASE_SCHEMA), scratch)
    texts = ["header", f",a,PC,,,,5.0,,,,,,,{new}", f",a,PC,,,,6.0,,,,,,,{new}", ",b,PC,,,,7.0,,,,,,,", ",,PC,,,,9.0,,,,,,,2022-01-01"]
    texts += [",a,PC,,,,x,,,,,,,2023-01-01", ",c,PC,,,,8.0,,,,,,,"]
    feed = [("f.csv", i, text) for i, text in enumerate(texts, 1)]
    found = refresh_release_table(spark.createDataFrame(feed, "file_name string, line_no long, line string"), scratch)
    shown = sorted((r.title or "", r.critic_score, r.action) for r in found.collect())
    assert shown == [("", 1.0, "kept"), ("a", 2.0, "kept"), ("a", 6.0, "revised"), ("a", 6.0, "revised"), ("b", 1.0, "kept"), ("c", 8.0, "added")]
    assert read_release_table(spark, scratch).count() == 6
