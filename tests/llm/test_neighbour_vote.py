"""Quality votes: exact cosines, held-out accuracy and odd texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from odd_texts import ODD, documents, prose

from releaselens.llm.neighbour_vote import (
    BUCKETS,
    GOOD,
    fit_quality_model,
    good_documents,
    text_weights,
    with_quality_score,
)


def corpus(spark):
    """Made-up prose, and the same shouted, which is labelled bad."""
    texts = [prose(80, i) if i % 3 else prose(80, i).upper().replace(" ", "!! ") for i in range(120)]
    return documents(spark, [*texts, *ODD]), [int(i % 3 > 0) for i in range(120)]


def test_held_out_texts_are_told_apart(spark):
    docs, quality = corpus(spark)
    labels = spark.createDataFrame([(i, quality[i]) for i in range(80)], "doc_id long, quality int")
    rows = with_quality_score(docs, fit_quality_model(docs, labels)).collect()
    scores = {r.doc_id: r.quality_score for r in rows}
    assert all((scores[i] >= GOOD) == quality[i] for i in range(80, 120))
    assert all(0 <= s <= 1 for s in scores.values()) and scores[120] == scores[121] == 0
    kept = good_documents(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, s in scores.items() if s >= GOOD}


def test_no_labels_and_no_documents(spark):
    docs, _ = corpus(spark)
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")
    assert {r.quality_score for r in with_quality_score(docs, fit_quality_model(docs, labels)).collect()} == {0.0, 0.5}
    assert good_documents(docs.limit(0), labels).count() == 0


def test_weights_of_a_block_equal_those_of_single_texts():
    texts = pa.array([*ODD, prose(50, 1)])
    together = text_weights(texts)
    assert together.shape == (len(texts), BUCKETS)
    for i in range(len(texts)):
        assert np.allclose(together[i], text_weights(texts[i : i + 1])[0])
    once = text_weights(pa.array(["abc"]))
    assert once.sum() == 1 and np.isclose(text_weights(pa.array(["abcabc"])).max(), 1 + np.log(2))
