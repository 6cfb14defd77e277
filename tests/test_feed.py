"""Parsing export lines: quoting, field counts, numbers, dates and bad lines.

The lines are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest

from releaselens.sources import feed

HEADER = "IMG,Title,CONSOLE,genre,publisher,developer,critic_score,total_sales,na_sales,jp_sales,pal_sales,other_sales,release_date,last_update"
LINES = [
    (1, HEADER + "\r"),
    (2, 'a.jpg,"Star, Raid",PS4,Shooter,Apex,Nova, 7.5 ,1.25,N/A,0.5,,NaN,2019-3-7,2020\r'),
    (3, 'a.jpg,"q ""x"" r",PC,,,,,,,,,,nope,'),
    (4, "a.jpg,Short,PC"),
    (5, ""),
    (6, HEADER),
    (7, "a.jpg,Long,PC,G,P,D,1,1,1,1,1,1,2021-02-30,2019-01-01,extra"),
    (8, "a.jpg,Bad,PC,G,P,D,1.2m,1,1,1,1,1,2019-01-01,2019-01-01"),
    (9, "a.jpg,Date,PC,G,P,D,1,1,1,1,1,1,07/05/2018,2019-01-01"),
    (10, "a.jpg,Good,PC,G,P,D,-,1,1,1,1,1,2019-01-01,2019-01-01\t"),
    (11, "a.jpg,Fine,PC,G,P,D,8,.5,1.,+2,0,0,2019-01-01, 2019-1-2 "),
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame([("f.csv", n, t) for n, t in LINES], "file_name string, line_no bigint, line string")


def test_rows_bind_by_position(lines):
    got = {r.line_no: r for r in feed.parse_release_lines(lines).collect()}
    assert sorted(got) == [2, 3, 4, 6, 7, 8, 9, 10, 11]
    r = got[2]
    assert r.title == "Star, Raid" and r.critic_score == 7.5 and r.total_sales == 1.25
    assert r.na_sales is None and r.pal_sales is None and math.isnan(r.other_sales)
    assert r.release_date == dt.date(2019, 3, 7) and r.last_update == dt.date(2020, 1, 1)
    assert got[3].title == '"q ""x"" r"' and got[3].genre is None and got[3].release_date is None
    assert got[4].console == "PC" and got[4].genre is None
    assert got[6].title == "Title" and got[6].critic_score is None
    assert got[7].release_date is None and got[7].last_update == dt.date(2019, 1, 1)
    assert got[11].total_sales == 0.5 and got[11].na_sales == 1.0 and got[11].jp_sales == 2.0
    assert got[11].last_update == dt.date(2019, 1, 2)


def test_bad_lines_carry_the_first_failing_reason(lines):
    classified = feed.classify_release_lines(lines)
    got = {r.line_no: r.reason for r in feed.bad_lines(classified).collect()}
    assert got == {2: "bad_number", 3: "bad_date", 4: "field_count", 6: "bad_number", 7: "field_count",
                   8: "bad_number", 9: "bad_date", 10: "bad_number"}
    good = {r.line_no for r in feed.good_rows(classified).collect()}
    assert good == {11}


def test_bad_line_text_is_kept_exactly(lines):
    got = {r.line_no: r.line for r in feed.bad_lines(feed.classify_release_lines(lines)).collect()}
    assert got[10].endswith("\t")


def test_a_field_may_be_very_long(spark):
    """A made-up line with a title of 200,000 characters, half of them quoted."""
    title = "x" * 100_000 + '"' + "a, " * 33_333 + '"'
    line = f"/a.jpg,{title},PC,Misc,P,D,1,2,3,4,5,6,2020-01-01,2020-01-02"
    frame = spark.createDataFrame([("f.csv", 2, line)], "file_name string, line_no long, line string")
    assert [r.title for r in feed.parse_release_lines(frame).collect()] == [title]
