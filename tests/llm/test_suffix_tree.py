"""Text scores: token counts by hand, a proper distribution, and better than word counts on held-out texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from odd_texts import ODD, documents, prose
from pyspark.sql import functions as F

from releaselens.llm import suffix_tree
from releaselens.llm.stored import stored
from releaselens.llm.suffix_tree import (
    END,
    END_OF_TEXT,
    LEAST_COUNT,
    LEAST_GAIN,
    SMOOTHING,
    grow_tree,
    score_documents,
)


def tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


def test_counts_and_base_scores(spark):
    texts = [*ODD, *(prose(300, i) for i in range(40))]
    rows = sorted(score_documents(documents(spark, texts), F.col("doc_id") % 4 == 1).collect())
    known = Counter(t for i, text in enumerate(texts) if i % 4 != 1 for t in tokens(text))
    total = sum(known.values())
    for row, text in zip(rows, texts, strict=True):
        own = tokens(text)
        assert (row.n_tokens, row.n_known) == (len(own), sum(known[t] > 0 for t in own)), text
        assert row.train_tokens == total and row.held_out == (row.doc_id % 4 == 1)
        base = sum(math.log10((known[t] + 1) / (total + len(known) + 1)) for t in own)
        assert row.base_score == pytest.approx(base)


def test_held_out_prose_is_likelier_than_its_words_backwards(spark):
    texts = [prose(300, i) for i in range(30)]
    backwards = [" ".join(w[::-1] for w in t.split()) for t in texts[:5]]
    rows = sorted(score_documents(documents(spark, [*texts, *backwards]), F.expr("doc_id < 5 or doc_id >= 30")).collect())
    assert all(rows[i].score > 0.8 * rows[30 + i].score for i in range(5))


def test_word_order_counts(spark):
    phrases = [prose(8, i).replace("\n", " ") for i in range(12)]
    rnd = random.Random(1)
    texts = [" ".join(rnd.choices(phrases, k=10)) for _ in range(60)]
    shuffled = [" ".join(rnd.sample(t.split(), len(t.split()))) for t in texts[:5]]
    rows = sorted(score_documents(documents(spark, [*texts, *shuffled]), F.expr("doc_id < 5 or doc_id >= 60")).collect())
    for i in range(5):
        assert rows[i].base_score == pytest.approx(rows[60 + i].base_score)
        assert rows[i].score > 0.5 * rows[60 + i].score


def test_chances_of_the_next_word_sum_to_one(spark):
    texts = ["a b c"] * 9 + ["a c b"] * 5 + ["b c a"] * 6
    asked = ["a b", "a c", "a a", "a", "c b", "c c", "c a", "c"]
    rows = score_documents(documents(spark, [*texts, *asked]), F.col("doc_id") >= len(texts)).collect()
    score = {r.doc_id - len(texts): r.score for r in rows}
    assert all(score[i] < 0 for i in range(len(asked)))
    assert sum(10 ** score[i] for i in range(len(asked))) < 1


def test_what_follows_a_beginning_sums_to_one(spark):
    words = [("the", 50), ("then", 20), ("than", 9), ("hat", 4), ("", 10)]
    tree = grow_tree(spark.createDataFrame(words, "word string, count long"))
    chance = {w: 10 ** tree.word_chances([w])[0] for w, _ in words}
    assert all(0 < c < 1 for c in chance.values()) and chance["the"] > chance["then"] > chance["hat"]
    # All words of up to two letters of the alphabet, and longer ones as what is left, make no more than one.
    short = ["", *"thean", *(a + b for a in "thean" for b in "thean")]
    assert np.sum(10 ** tree.word_chances(short)) < 1
    assert END != END_OF_TEXT


def test_no_training_texts_nulls_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a"), (3, "b b"), (3, None)], "doc_id long, text string")
    rows = score_documents(docs, F.lit(True)).collect()
    assert sorted(r.n_tokens for r in rows) == [1, 2, 3] and {r.n_known for r in rows} == {0}
    assert all(r.base_score == 0 and r.score < 0 for r in rows)
    assert score_documents(docs.limit(0), F.lit(False)).count() == 0


def plain_scores(texts, held_out, chance_of):
    """Each text's score, worked out with dictionaries; `chance_of` spells a word."""
    training = [tokens(t) for i, t in enumerate(texts) if i not in held_out]
    runs = Counter(tuple(own[i : i + n]) for own in training for n in (1, 2, 3) for i in range(len(own) - n + 1))
    runs = {run: count for run, count in runs.items() if count >= LEAST_COUNT or len(run) == 1}
    words = Counter(t for own in training for t in own)
    total, distinct = sum(words.values()), len(words)

    def chance(context, token):
        if not context:
            return (words[token] + distinct * chance_of[token or ""]) / (total + distinct)
        shorter, seen = chance(context[1:], token), runs.get(context, 0)
        if context not in tree:
            return shorter
        rest = (seen - tree[context] + SMOOTHING) / (seen + SMOOTHING)
        return runs.get((*context, token), 0) / (seen + SMOOTHING) + rest * shorter

    tree = {}  # contexts, with how often a sequence that counts follows
    for length in (1, 2):
        passed = {}
        for context in {run[:-1] for run in runs if len(run) == length + 1}:
            after = {run[-1]: n for run, n in runs.items() if run[:-1] == context and len(run) == length + 1}
            after = {t: n for t, n in after.items() if t is None or words[t] >= LEAST_COUNT}
            gain = sum(n * math.log(n / runs[context] / chance(context[1:], t)) for t, n in after.items())
            if gain >= LEAST_GAIN:
                passed[context] = sum(after.values())
        tree |= passed
    assert {len(c) for c in tree} == {1, 2}
    every = [tokens(t) for t in texts]
    return [sum(math.log10(chance(tuple(own[max(0, i - 2) : i]), t)) for i, t in enumerate(own)) for own in every]


def test_scores_equal_a_plain_calculation(spark):
    rnd = random.Random(3)
    phrases = [prose(6, i).replace("\n", " ") for i in range(8)]
    texts = [" ".join(rnd.choices(phrases, k=6)) for _ in range(40)] + ["", None, "unheard of", phrases[0]]
    held_out = {i for i in range(len(texts)) if i % 5 == 2}
    words = Counter(t or "" for i, text in enumerate(texts) if i not in held_out for t in tokens(text))
    tree = grow_tree(spark.createDataFrame(list(words.items()), "word string, count long"))
    spelled = sorted({t or "" for text in texts for t in tokens(text)})
    chance_of = dict(zip(spelled, 10 ** tree.word_chances(spelled)))
    rows = sorted(score_documents(documents(spark, texts), F.col("doc_id") % 5 == 2).collect())
    assert [r.score for r in rows] == pytest.approx(plain_scores(texts, held_out, chance_of))


def test_steps_pass_on_few_rows_however_many_words_there_are(spark, monkeypatch):
    sizes = {}

    def counting(rows, name):
        found = stored(rows, name)
        sizes[name] = max(sizes.get(name, 0), found.count())
        return found

    monkeypatch.setattr(suffix_tree, "stored", counting)
    score_documents(documents(spark, [prose(300, i) for i in range(10)]).coalesce(1), F.lit(False))
    assert sizes.pop("suffix_tree_words") > 50
    assert max(sizes.values()) <= 10


def test_steps_shuffle_no_texts(spark, monkeypatch):
    plans = []

    def watching(rows, name):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return stored(rows, name)

    monkeypatch.setattr(suffix_tree, "stored", watching)
    score_documents(documents(spark, [prose(30, i) for i in range(3)]).coalesce(1), F.lit(False))
    assert "text#" in plans[0] and len(plans) > 5
    assert not any(re.search(r"\b(text|codes|bounds)#", plan) for plan in plans[1:])
