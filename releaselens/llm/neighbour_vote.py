"""Text quality by nearest-neighbour voting among labelled texts.

A text becomes a vector of its trigrams and repeated words, weighted by rarity and projected on the main
axes of the labelled texts (latent semantic analysis).  Its cosine with every labelled vector is computed exactly, block
by block, and the nearest ones vote with their labels, weighted by similarity.

What is broadcast, the projection and the labelled vectors, is bounded by LABELLED, DIMENSIONS and BUCKETS.
Only the text is looked at.  A text of fewer than three bytes, null included, has no neighbours and scores
0.  Without labelled texts every other one scores 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from releaselens.llm.stored import unused
from releaselens.llm.words import blank_separated, text_blocks

LABELLED = 4000  # labelled texts that the model is fitted on and votes with, chosen by a hash of their ids
TRIGRAMS, REPEATS = 2048, 128  # buckets for trigrams and for repeated words
BUCKETS = TRIGRAMS + REPEATS
DIMENSIONS = 48
NEIGHBOURS = 25
GOOD = 0.3  # score from which a text counts as good


def text_weights(texts: pa.Array) -> np.ndarray:
    """A row per text: 1 + log of how often the terms of each bucket occur, 0 for none.

    Terms are byte trigrams, and words that repeat the word before them; the latter fill one bucket after
    the other, so that stuttering texts stand apart.
    """
    texts = pc.fill_null(texts, "")
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    data = np.frombuffer("".join(texts.to_pylist()).encode("utf-8"), np.uint8).astype(np.uint32)
    owner = np.repeat(np.arange(len(texts)), sizes)
    mixed = (data[:-2] * 0x9E3779B1 + data[1:-1] * 0x85EBCA6B + data[2:] * 0xC2B2AE35) >> np.uint32(21)
    trigrams = (owner[:-2] * BUCKETS + mixed)[owner[:-2] == owner[2:]]

    words = blank_separated(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    again = owner[1:][(words.codes[1:] == words.codes[:-1]) & (owner[1:] == owner[:-1])]
    place = np.arange(len(again)) - np.searchsorted(again, again)
    repeats = again * BUCKETS + TRIGRAMS + place % REPEATS

    counts = np.bincount(np.concatenate([trigrams, repeats]), minlength=len(texts) * BUCKETS).astype(np.float32)
    used = counts > 0
    np.log(counts, out=counts, where=used)
    counts[used] += 1
    return counts.reshape(len(texts), BUCKETS)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


@dataclass
class NeighbourModel:
    rarity: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @staticmethod
    def fit(weights: np.ndarray, labels: np.ndarray) -> NeighbourModel:
        seen = (weights > 0).sum(axis=0)
        rarity = np.log((1 + len(weights)) / (1 + seen)).astype(np.float32) + 0.1
        rows = _unit(weights * rarity)
        start = np.random.default_rng(0).normal(size=(BUCKETS, 2 * DIMENSIONS)).astype(np.float32)
        for _ in range(4):  # power iteration towards the main axes
            start = np.linalg.qr(rows.T @ (rows @ start))[0]
        _, _, turned = np.linalg.svd(rows @ start, full_matrices=False)
        axes = (start @ turned.T)[:, :DIMENSIONS].astype(np.float32)
        return NeighbourModel(rarity, axes, _unit(rows @ axes), labels.astype(np.float32))

    def score(self, weights: np.ndarray) -> np.ndarray:
        empty = ~weights.any(axis=1)
        if not len(self.labels):
            return np.where(empty, 0.0, 0.5)
        near = _unit(_unit(weights * self.rarity) @ self.axes) @ self.vectors.T
        if near.shape[1] > NEIGHBOURS:
            chosen = np.argpartition(-near, NEIGHBOURS, axis=1)[:, :NEIGHBOURS]
        else:
            chosen = np.broadcast_to(np.arange(near.shape[1]), near.shape)
        votes = np.maximum(np.take_along_axis(near, chosen, axis=1), 1e-6) ** 4
        score = (votes * self.labels[chosen]).sum(axis=1) / votes.sum(axis=1)
        return np.where(empty, 0.0, np.clip(score, 0, 1))


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id", text_col: str = "text"
) -> NeighbourModel:
    """Fit on the labelled documents, or on LABELLED of them if there are more."""
    chosen = (
        labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("double").alias("label"))
        .dropna()
        .orderBy(F.xxhash64("_id"), "_id", "label")
        .limit(LABELLED)
    )

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (b for batch in batches for b in text_blocks(batch, "text")):
            rows = [w.astype(np.float16).tobytes() for w in text_weights(block.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [block.column("id"), block.column("label"), pa.array(rows, pa.binary())], ["id", "label", "weights"]
            )

    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = found.join(F.broadcast(chosen), F.col("id") == F.col("_id")).select("id", "label", "text")
    rows = sorted(found.mapInArrow(weigh, f"id {dict(found.dtypes)['id']}, label double, weights binary").collect())
    weights = np.frombuffer(b"".join(r.weights for r in rows), np.float16).reshape(-1, BUCKETS).astype(np.float32)
    if not len(rows):
        nothing = np.zeros((0, DIMENSIONS), np.float32)
        return NeighbourModel(np.ones(BUCKETS, np.float32), np.zeros((BUCKETS, DIMENSIONS)), nothing, np.zeros(0))
    return NeighbourModel.fit(weights, np.array([r.label for r in rows]))


def with_quality_score(
    docs: DataFrame, model: NeighbourModel, text_col: str = "text", into: str = "quality_score"
) -> DataFrame:
    """The documents with their score, 0 to 1 and higher if label 1 is likelier, instead of any column `into`."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            scores = [np.zeros(0)]
            for block in text_blocks(pa.RecordBatch.from_arrays([texts], ["text"]), "text", 2 << 20):
                for first in range(0, block.num_rows, 1000):
                    scores.append(shared.value.score(text_weights(block.column("text")[first : first + 1000])))
            yield pa.array(np.concatenate(scores), pa.float64())

    return docs.withColumn(into, F.arrow_udf(score, "double")(text_col))


def good_documents(docs: DataFrame, labels: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents, with all their columns, whose score is at least GOOD."""
    score = unused(docs, "quality")
    scored = with_quality_score(docs, fit_quality_model(docs, labels, text_col=text_col), text_col, score)
    return scored.where(F.col(score) >= GOOD).drop(score)
