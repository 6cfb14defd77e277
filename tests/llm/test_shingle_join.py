"""Components of similar documents against all pairs compared one by one."""

from __future__ import annotations

import random
import re

import pytest
from odd_texts import ODD, documents, prose

from releaselens.llm import shingle_join
from releaselens.llm.components import connected_components
from releaselens.llm.shingle_join import one_of_each, similar_documents
from releaselens.llm.stored import stored


def expected(texts, percent, size):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, min(len(words), 1)))})
    root = list(range(len(texts)))
    for i, one in enumerate(sets):
        for j, other in enumerate(sets[:i]):
            if one and other and 100 * len(one & other) >= percent * len(one | other) and root[i] != root[j]:
                a, b = sorted((root[i], root[j]))
                root = [a if r == b else r for r in root]
    return [(i, len(s), r) for i, (s, r) in enumerate(zip(sets, root))]


def edited(text, changes, rnd):
    words = text.split()
    for _ in range(changes):
        words[rnd.randrange(len(words))] = f"new{rnd.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize(("percent", "size"), [(90, 3), (80, 5)])
def test_components_equal_those_of_all_pairs(spark, percent, size):
    rnd = random.Random(percent)
    texts = [*ODD, "word", "Word "]
    for seed, words in enumerate((4, 9, 12, 16, 19, 20, 22, 24, 31, 45, 80, 200, 420)):
        base = prose(words, seed)
        texts += [base, base.upper(), base + " more", "more still " + base]
        for _ in range(5):
            texts.append(edited(base, rnd.randint(0, 1 + words // 60), rnd))
            texts.append(edited(texts[-1], 1 + words // 100, rnd))  # chains
    rnd.shuffle(texts)
    found = similar_documents(documents(spark, texts), percent, size).select("doc_id", "n_shingles", "component_id")
    assert sorted(map(tuple, found.collect())) == expected(texts, percent, size)


def test_versions_of_a_text_that_are_not_linked_are_not_compared_in_pairs(spark, monkeypatch):
    compared = []

    def counting(rows, name):
        found = stored(rows, name)
        if name == "open_pairs":
            compared.append(found.count())
        return found

    monkeypatch.setattr(shingle_join, "stored", counting)
    rnd, base = random.Random(5), prose(2500, 1)
    texts = [base, *(edited(base, 60, rnd) for _ in range(40)), edited(base, 20, rnd)]
    rows = similar_documents(documents(spark, texts), 80, 5).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, rows)) == expected(texts, 80, 5)
    assert len({row.component_id for row in rows}) > 10 and compared == [0]


def test_null_and_repeated_ids_and_no_rows(spark):
    rows = [(None, "a b c d"), (7, "a b c d"), (7, "a b c d"), (7, "x y z"), (3, "x y z"), (None, None), (None, "q r s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(map(repr, (tuple(r)[0::4] for r in similar_documents(docs).collect())))
    assert found == sorted(["(None, 7)", "(7, 7)", "(7, 7)", "(7, 3)", "(3, 3)", "(None, None)", "(None, None)"])
    assert similar_documents(docs.limit(0)).count() == 0


def test_one_row_stays_of_rows_equal_in_id_and_text(spark):
    rows = [(7, "a b c d e f")] * 5 + [(None, "q r s t u v")] * 3 + [(8, "g h i j k l"), (9, " "), (9, " "), (None, None), (None, None)]
    kept = one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(repr, map(tuple, kept))) == sorted(map(repr, [rows[0], rows[5], *rows[8:]]))


def test_long_chains_become_one_component(spark):
    links = spark.range(1, 300).selectExpr("id a", "id - 1 b").union(spark.createDataFrame([(900, 901)]))
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert roots == dict.fromkeys(range(300), 0) | {900: 900, 901: 900}
