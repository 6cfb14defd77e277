"""Sampled pieces: lossless, repeatable, and drawn with their probabilities."""

from __future__ import annotations

import os
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from odd_texts import ODD, documents, prose

from releaselens.llm.piece_sampling import PieceSampler, with_decoded_text, with_sampled_pieces

MODEL = "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def test_texts_come_back_exactly(spark, path):
    texts = [*ODD, *(prose(n, n) for n in (1, 60, 800)), " lead", "trail ", "a  b   c", "▁▁ x", "\x00\x01"]
    docs = documents(spark, texts)
    rows = sorted(with_decoded_text(with_sampled_pieces(docs, path), path).collect())
    assert [r.decoded for r in rows] == [t or "" for t in texts]
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for row, text in zip(rows, texts):
        assert library.decode(row.pieces) == (text or ""), text
    again = sorted(with_sampled_pieces(docs.repartition(5), path).collect())
    assert [r.pieces for r in again] == [r.pieces for r in rows]
    other = sorted(with_sampled_pieces(docs, path, seed=1).collect())
    assert [r.pieces for r in other] != [r.pieces for r in rows]


def test_null_keys_repeated_rows_and_no_rows(spark, path):
    docs = spark.createDataFrame([(None, "a b"), (1, "house"), (1, "house")], "doc_id long, text string")
    rows = with_decoded_text(with_sampled_pieces(docs, path), path).collect()
    assert [r.decoded for r in rows] == ["a b", "house", "house"] and rows[1] == rows[2]
    assert with_decoded_text(with_sampled_pieces(docs.limit(0), path), path).count() == 0
    pieces = spark.createDataFrame([(None,), ([],)], "pieces array<int>")
    assert [r.decoded for r in with_decoded_text(pieces, path).collect()] == [None, ""]


def test_draws_follow_the_probabilities_of_all_ways_to_cut(path):
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    weight = {
        library.id_to_piece(i): 1 / (2 - library.get_score(i)) for i in range(259, library.get_piece_size())
    }

    def ways(rest):
        if not rest:
            yield (), 1.0
        for size in range(1, len(rest) + 1):
            if rest[:size] in weight:
                for tail, chance in ways(rest[size:]):
                    yield (rest[:size], *tail), weight[rest[:size]] * chance

    expected = dict(ways("▁these"))
    draws = 40_000
    keys = np.random.default_rng(1).integers(-(2**62), 2**62, draws)
    ids, bounds = PieceSampler(path).encode(pa.array(["these"] * draws), keys)
    pieces = [library.id_to_piece(int(i)) for i in ids]
    drawn = Counter(tuple(pieces[a:b]) for a, b in zip(bounds[:-1], bounds[1:]))
    assert drawn.keys() <= expected.keys()
    for way, chance in expected.items():
        share = chance / sum(expected.values())
        assert abs(drawn[way] / draws - share) < 5 * (share / draws) ** 0.5 + 1e-4


def test_long_words_are_cut_fast_and_as_among_many(path):
    rnd = np.random.default_rng(3)
    words = ["".join(rnd.choice(list("aeinorst"), 300)) for _ in range(60)]
    sampler, keys = PieceSampler(path), np.arange(60)
    together = sampler.encode(pa.array(words), keys)
    for i in (0, 59):
        ids, _ = sampler.encode(pa.array(words[i : i + 1]), keys[i : i + 1])
        assert ids.tolist() == together[0][together[1][i] : together[1][i + 1]].tolist()
    long = "".join(rnd.choice(list("aeinorst"), 200_000))
    start = time.process_time()
    ids, bounds = sampler.encode(pa.array([long, "x"]), keys[:2])
    assert time.process_time() - start < 4
    assert sampler.decode(ids, bounds).to_pylist() == [long, "x"]
