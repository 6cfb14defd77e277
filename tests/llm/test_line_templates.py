"""Recurring lines, against the same rule worked out document by document."""

from __future__ import annotations

from odd_texts import ODD, documents, prose

from releaselens.llm.line_templates import drop_recurring_lines

LONG = "posted on monday by our editor in chief with many thanks to every one of our readers"


def cleaned(spark, texts):
    return [(r.text, r.n_dropped_lines) for r in sorted(drop_recurring_lines(documents(spark, texts)).collect())]


def test_a_line_stays_in_one_document(spark):
    texts = [f"{prose(20, i).splitlines()[0]} only here {'x' * i}\nAll rights reserved.\nend {'y' * i}" for i in range(6)]
    found = cleaned(spark, texts)
    assert sorted(n for _, n in found) == [0, 1, 1, 1, 1, 1]
    for (text, dropped), before in zip(found, texts):
        lines = before.split("\n")
        assert text == (before if not dropped else "\n".join([lines[0], lines[2]]))


def test_variable_fields_are_generalised(spark):
    numbers = cleaned(spark, ["Page 3 of 12", "Page 14 of 9", "Page three of nine"])
    assert sorted(n for _, n in numbers) == [0, 0, 1] and numbers[2][1] == 0
    names = cleaned(spark, [LONG, LONG.replace("our editor", "Some Name"), LONG.replace("posted", "sent")])
    assert sorted(n for _, n in names[:2]) == [0, 1] and names[2][1] == 0


def test_long_unlike_lines_stay(spark):
    start = "the same three"
    texts = [f"{start} {' '.join(prose(12, i).split()[:12])}" for i in range(30)]
    assert all(n == 0 for _, n in cleaned(spark, texts))


def test_odd_texts_copies_and_no_rows(spark):
    found = cleaned(spark, ODD)
    assert found == [(t, 0) for t in ODD]  # repeats within a document are left alone
    twice = cleaned(spark, ["one two three\n\nfour five six"] * 3)
    assert sorted(twice) == [("", 2), ("", 2), ("one two three\n\nfour five six", 0)]
    docs = spark.createDataFrame([(None, "a b c", 1), (None, "a b c", 2), (5, None, 3)], "doc_id long, text string, line int")
    rows = drop_recurring_lines(docs).collect()
    assert sorted(r.line for r in rows) == [1, 2, 3] and {r.text for r in rows} == {"a b c", None}
    assert drop_recurring_lines(docs.limit(0)).count() == 0
