"""License wording, benchmark passages and host rules against plain versions of their definitions."""

from __future__ import annotations

import re

import pytest
from odd_texts import ODD, documents, prose

from releaselens.llm.decontaminate import (
    items_found,
    with_benchmark_places,
    without_benchmark_documents,
    words_hit,
)
from releaselens.llm.host_rules import host_verdicts, text_measures
from releaselens.llm.licenses import NAMES, TemplateAutomaton, with_licenses

PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain(text):
    return PLAIN.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_license_names_and_templates(spark):
    texts = [
        *ODD,
        "Apache License! the MIT\nlicense. mit-license; mit license mit license CC  BY",
        "Licensed under the terms of the Apache License, Version 2.0.",
        "Licensed under the old Apache License, Version 2.0.",
        "gnu general public license",
        "Copyright (c) 2020 Some Made Up Name. All rights reserved.",
        "submit license apache licenses",
    ]
    rows = sorted(with_licenses(documents(spark, texts)).select("doc_id", "license.*").collect())
    for row, text in zip(rows, texts):
        words = plain(text)
        places = [
            (i, label)
            for name, label in NAMES.items()
            for i in range(len(words))
            if words[i : i + len(name.split())] == name.split()
        ]
        assert (row.n_words, row.n_names) == (len(words), len(places)), text
        assert (row.first, row.last) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert row.names == sorted({label for _, label in places})
    templates = [r.templates for r in rows[len(ODD) :]]
    assert templates == [[], ["apache-2.0"], [], [], ["all-rights-reserved"], []]


@pytest.mark.parametrize(
    ("text", "accepted"),
    [
        ("a b d", True),
        ("a b c d", True),
        ("a b c c d", False),
        ("a b x d", False),
        ("a b", False),
        ("a b c d e", True),
    ],
)
def test_optional_region(text, accepted):
    assert TemplateAutomaton("a b [c] d").accepts(text.encode().split(), 0) is accepted


def test_replaceable_region_is_bounded():
    automaton = TemplateAutomaton("by {2} only")
    assert [automaton.accepts(t.encode().split(), 0) for t in ("by only", "by x y only", "by x y z only")] == [
        True,
        True,
        False,
    ]


def test_benchmark_places_match_a_plain_search(spark):
    long_item, short_item = prose(30, 5), "Tiny item"
    words = long_item.split()
    texts = [
        *ODD,
        prose(40, 1) + " ".join(words[3:15]).upper() + "! " + prose(10, 2),
        " ".join(words[3:12]),
        long_item + " x " + long_item,
        "a tiny, ITEM here",
    ]
    items = [(1, long_item), (20, short_item), (3, None), (4, " "), (100, long_item), (None, "a b c")]
    items_df = spark.createDataFrame(items, "item_id long, text string")
    for item_bytes in (1 << 20, 200):  # in one block, and in several
        found = with_benchmark_places(documents(spark, texts), items_df, item_bytes=item_bytes)
        places = found["benchmark.places"]
        rows = sorted(
            found.select("doc_id", "benchmark.n_words", words_hit(places), items_found(places)).collect()
        )
        for row, text in zip(rows, texts):
            of_text, hit, ids = plain(text), set(), set()
            for item_id, item in items:
                of_item = plain(item)
                size = min(10, len(of_item))
                windows = {tuple(of_item[i : i + size]) for i in range(len(of_item) - size + 1)} if size else set()
                for i in range(len(of_text) - size + 1):
                    if tuple(of_text[i : i + size]) in windows:
                        hit.update(range(i, i + size))
                        ids.update([] if item_id is None else [str(item_id)])
            assert tuple(row)[1:] == (len(of_text), len(hit), sorted(ids)), text
    kept = without_benchmark_documents(documents(spark, texts), items_df)
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert {r.doc_id for r in kept.collect()} == set(range(len(texts))) - {len(ODD), len(ODD) + 2}


def test_whole_short_items_are_leaks_unless_they_have_few_letters(spark):
    question = "Which river runs through the old town of Bern"
    texts = [prose(50, 1), f"{prose(50, 2)} {question.upper()}? {prose(50, 3)}", "which river runs through the old town", "of the town"]
    items = spark.createDataFrame([(1, question), (2, "of the")], "item_id long, text string")
    assert {r.doc_id for r in without_benchmark_documents(documents(spark, texts), items).collect()} == {0, 2, 3}


def test_no_items_and_no_documents(spark):
    items = spark.createDataFrame([], "item_id long, text string")
    docs = documents(spark, ["some words"])
    assert with_benchmark_places(docs, items).first().benchmark.places == []
    assert with_benchmark_places(docs.limit(0), items).count() == 0
    assert with_licenses(docs.limit(0)).count() == host_verdicts(docs.limit(0)).count() == 0


@pytest.mark.parametrize("text", [*ODD, prose(300, 3), "a b a b a b c a b a", "x y z w x y z", "\n\n a \n a\n\ta"])
def test_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    again = sum(x in lines[:i] for i, x in enumerate(lines))
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    assert text_measures(text) == (len(words), sum(map(len, words)), symbols, again, len(repeated), len(lines))


def test_a_failing_host_takes_its_documents_along(spark):
    good, bad = [prose(120, i) for i in range(40)], ["$$$ junk ### " * 40] * 30
    rows = [(i, t, "good" if i < 40 else "bad") for i, t in enumerate([*good, *bad, prose(120, 99)])]
    rows += [(200, good[0], None), (201, None, "good"), (202, good[1], "new")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id: r.kept for r in host_verdicts(docs).collect()}
    assert all(kept[i] for i in range(40)) and not any(kept[i] for i in range(40, 71))
    assert kept[200] and not kept[201] and kept[202]
