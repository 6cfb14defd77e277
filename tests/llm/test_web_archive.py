"""Archives: exact round trip, revisits, and pages found by url."""

from __future__ import annotations

import base64
import hashlib

import pytest

from releaselens.llm.web_archive import capture_key, find_pages, read_archive, write_archive

# Made-up pages: copies, nulls, headers inside a payload, and two with the same id.
PAGES = [
    (1, "http://www.Example.org:80/a?b=1", "<p>one</p>"),
    (2, "https://user@m.example.org/a", "<p>copy</p>\r\n\r\nWARC/1.1\r\n"),
    (3, "http://example.org", "<p>copy</p>\r\n\r\nWARC/1.1\r\n"),
    (4, None, None),
    (5, "http://example.org/line\nbreak ü", ""),
    (6, "no address", "ünï 東京 \x00"),
    (9, "http://example.org/a", "twin"),
    (9, "http://example.org/a", "twin"),
    (7, "http://example.org/a", "twin"),
    (None, "http://example.org/a", "twin"),
    (None, "http://a.b/", "alone"),
]


@pytest.fixture
def archive(spark, scratch):
    folder = f"{scratch}/archive"
    write_archive(spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(3), folder)
    return folder


def test_every_page_comes_back(spark, archive):
    expected = []
    for page_id, _, html in PAGES:
        same = [p for p, _, other in PAGES if (other or "") == (html or "") and p is not None]
        refers = max(same) if len(same) > 0 and page_id != max(same) else None
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        kind = "revisit" if refers is not None else "response"
        expected.append((page_id, kind, digest, len(payload), refers, None if refers is not None else payload))
    rows = read_archive(spark, archive).drop("url").collect()
    assert sorted(map(repr, map(tuple, rows))) == sorted(repr(e) for e in expected)


def test_pages_are_found_by_url(spark, archive):
    wanted = ["http://example.org/a", "http://www.example.org/a?b=1", "http://example.org/b", None, "http://zzz.org/"]
    found = find_pages(spark.createDataFrame([(u,) for u in wanted], "url string"), archive).collect()
    assert sorted(str(r.page_id) for r in found if r.wanted == wanted[0]) == ["7", "9", "9", "None"]
    assert [r.payload for r in found if r.wanted == wanted[1]] == [b"<p>one</p>"]
    assert {r.wanted for r in found} == {wanted[0], wanted[1], None}


def test_many_captures_of_one_url_fill_several_blocks(spark, scratch):
    url = "if(id % 7 = 0, 'http://b.c/', concat('http://b.c/', id)) url"
    write_archive(spark.range(30_000).selectExpr("id page_id", url, "concat('page ', id) html"), f"{scratch}/many")
    found = find_pages(spark.createDataFrame([("http://b.c/",), ("http://b.c/8",)], "url string"), f"{scratch}/many")
    assert found.groupBy("wanted").count().orderBy("wanted").collect() == [("http://b.c/", 4286), ("http://b.c/8", 1)]


def test_no_pages(spark, scratch):
    write_archive(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/none")
    assert read_archive(spark, f"{scratch}/none").count() == 0


def test_keys_reverse_the_host():
    assert capture_key("https://www.Example.org:8080/A b?c") == "org,example,www)/A%20b?c"
    assert capture_key("http://a.b?x") == "b,a)?x" and capture_key(None) == capture_key("") == ""
