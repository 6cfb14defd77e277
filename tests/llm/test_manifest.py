"""Proofs against a tree built node by node.  All rows are made up for the tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from releaselens.llm.manifest import folded_root, proof_digest, row_digest, with_proofs
from releaselens.llm.queries import verified_documents


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def fold(nodes):
    """The last node, and each leaf's siblings from below."""
    groups, siblings = [[i] for i in range(len(nodes))], [""] * len(nodes)
    while len(nodes) > 1:
        above = []
        for first in range(0, len(nodes), 8):
            run = nodes[first : first + 8]
            for place, members in enumerate(groups[first : first + 8]):
                for leaf in members:
                    siblings[leaf] += "".join(run[:place] + run[place + 1 :])
            above.append(sha("".join(run)))
        groups = [sum(groups[i : i + 8], []) for i in range(0, len(groups), 8)]
        nodes = above
    return nodes[0], siblings


def expected(rows):
    groups = {}
    for doc_id, lang, text in rows:
        groups.setdefault(lang, []).append((doc_id, sha(field(doc_id) + field(lang) + field(text))))
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    folded = {}
    for lang in order:
        groups[lang].sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
        folded[lang] = fold([leaf for _, leaf in groups[lang]])
    root, beside = fold([folded[lang][0] for lang in order])
    return [
        (doc_id, leaf, folded[lang][0], root, sha(own + rest), root)
        for lang, rest in zip(order, beside)
        for (doc_id, leaf), own in zip(groups[lang], folded[lang][1])
    ]


def found(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(7)
    proofs = with_proofs(docs.withColumn("tree", F.lit(1)), row_digest(["doc_id", "lang", "text"]))
    columns = ["row.doc_id", "leaf", "subroot", "root", proof_digest(), folded_root("leaf")]
    return list(map(tuple, proofs.select(*columns).collect()))


@pytest.mark.parametrize("sizes", [[1], [8], [9, 1], [64, 65, 1, 2, 8], [530] + [1] * 9])
def test_proofs_equal_those_of_a_plain_tree(spark, sizes):
    langs = [None, "", "É", "de", "en", *"qrstuvwx"]
    rows = [(1000 * i - j * 7, lang, f"Text {j}") for i, (lang, size) in enumerate(zip(langs, sizes)) for j in range(size)]
    assert sorted(found(spark, rows)) == sorted(expected(rows))


def test_null_and_repeated_ids_and_no_rows(spark):
    rows = [(None, "en", "a"), (None, "en", None), (3, "en", "same"), (3, "en", "same"), (3, "en", "other"), (1, None, "y" * 200_000)]
    assert sorted(map(repr, found(spark, rows))) == sorted(map(repr, expected(rows)))
    assert found(spark, rows[:0]) == []


def test_altered_rows_are_told_from_the_others(spark):
    rows = [(i, "s", "en", 4, f"Text {i}", f"{'t' if i % 5 == 0 else 'T'}ext {i}") for i in range(100)]
    schema = "doc_id long, source string, lang string, n_chars long, text string, delivered_text string"
    checked = verified_documents(spark.createDataFrame(rows, schema)).collect()
    assert {r.doc_id for r in checked if not r.verified} == set(range(0, 100, 5)) and len(checked) == 100
