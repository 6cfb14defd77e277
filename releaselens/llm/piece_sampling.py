"""Sampled SentencePiece segmentations, and exact decoding.

A text's pieces aren't always the likeliest ones: among all ways to cut the text into pieces of the
vocabulary, one is drawn with its probability.  The probabilities of all beginnings of a word are summed
forwards, and pieces are then drawn backwards from its end.  Blanks begin words, so that words can be cut
independently: sums are made once for each distinct word of a block of texts, and all its words are drawn
together.

Draws depend on the row's key, the place in the text and a seed only.  A key and text give the same pieces
anywhere and at any time.

In a model trained by merging pairs, scores are ranks rather than log-probabilities.  A piece's weight is
then one over its rank, as word frequencies fall.

A character that the vocabulary lacks becomes one piece per byte.  Each blank begins a piece of its own.
Decoding gives back the text exactly.  A null or empty text has no pieces and is decoded as empty.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from math import exp, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from releaselens.llm.words import ragged_take, text_blocks

BLANK = "▁"
BYTES = [chr(0xF0000 + b) for b in range(256)]  # stand for bytes inside a word while it is cut
FACTOR = np.uint64(0x100000001B3)
LONG_WORD = 64  # characters from which words are summed one by one if there are fewer than FEW_WORDS; no piece is as long
FEW_WORDS = 32
BLOCK_BYTES = 1 << 20  # texts that are cut together


@dataclass
class Lattice:
    """The ways to cut words, summed.  States are places in words; an edge is a piece that ends there."""

    ends: np.ndarray  # each word's last state
    until: np.ndarray  # of each edge: its state plus the probability of the state's edges up to it
    before: np.ndarray  # the state where the edge's piece begins, -1 at a word's start
    ids: np.ndarray


class PieceSampler:
    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        numbers = range(model.get_piece_size())
        ranked = min(model.get_score(i) for i in numbers if not model.is_control(i)) < -1000
        pieces: dict[str, tuple[int, float]] = {}
        as_bytes: list[bytes] = []
        for i in numbers:
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                value = int(piece[3:5], 16)
                pieces[BYTES[value]] = (i, -10.0)
                as_bytes.append(bytes([value]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                as_bytes.append(b"")
            else:
                if BLANK not in piece[1:]:
                    pieces[piece] = (i, -float(np.log(2 - model.get_score(i))) if ranked else model.get_score(i))
                as_bytes.append(piece.replace(BLANK, " ").encode())
        self.single = {p for p in pieces if len(p) == 1 and p != BLANK and p not in BYTES}
        self.byte_sizes = np.array([len(b) for b in as_bytes], np.int64)
        self.byte_starts = np.cumsum(self.byte_sizes) - self.byte_sizes
        self.all_bytes = np.frombuffer(b"".join(as_bytes), np.uint8)
        self.beginnings = self._beginnings(pieces)

    @staticmethod
    def _beginnings(pieces: dict[str, tuple[int, float]]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each length: sorted hashes of the beginnings of pieces, and the id (or -1) and weight of each."""
        found = []
        for length in range(1, max(map(len, pieces)) + 1):
            known = {p[:length]: pieces.get(p[:length], (-1, 0.0)) for p in pieces if len(p) >= length}
            hashes = np.zeros(len(known), np.uint64)
            symbols = np.frombuffer("".join(known).encode("utf-32-le"), "<u4").reshape(-1, length)
            for column in symbols.T:
                hashes = hashes * FACTOR + column
            ids, weights = zip(*known.values())
            order = np.argsort(hashes)
            found.append((hashes[order], np.array(ids, np.int32)[order], np.array(weights)[order]))
        return found

    def _symbols(self, word: str) -> str:
        """The word after a blank, with characters that are no pieces as bytes."""
        if self.single.issuperset(word):
            return BLANK + word
        return BLANK + "".join(
            c if c in self.single else "".join(BYTES[b] for b in c.encode("utf-8", "surrogatepass")) for c in word
        )

    def lattice(self, words: list[str]) -> Lattice:
        """All pieces in the words, found by longer and longer beginnings, and the sums up to every place."""
        words = [self._symbols(w) for w in words]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        stops = np.cumsum(sizes)
        symbols = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        depth = np.arange(len(symbols), dtype=np.int32) - np.repeat(stops - sizes, sizes).astype(np.int32)
        room = np.repeat(sizes, sizes).astype(np.int32) - depth
        at, hashes = np.arange(len(symbols), dtype=np.int32), np.zeros(len(symbols), np.uint64)
        edges = []
        for length, (known, ids, weights) in enumerate(self.beginnings, 1):
            if length > 1:
                fits = room[at] >= length
                at, hashes = at[fits], hashes[fits]
            hashes = hashes * FACTOR + symbols[at + (length - 1)]
            place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            alive = known[place] == hashes
            at, hashes, place = at[alive], hashes[alive], place[alive]
            whole = ids[place] >= 0
            start, place = at[whole], place[whole]
            edges.append((start + np.int32(length - 1), start, ids[place], weights[place]))
        state, start, ids, weights = (np.concatenate(c) for c in zip(*edges))
        order = np.argsort(state, kind="stable")
        state, start, ids, weights = state[order], start[order], ids[order], weights[order]
        before = np.where(depth[start] > 0, start - 1, -1).astype(np.int32)

        # Sum place by place, in all words at once; a sum is kept relative to that of the place before.
        deepest = int(sizes.max(initial=0))
        level_of = depth[state].astype(np.int16 if deepest < 1 << 15 else np.int32)
        order = np.argsort(level_of, kind="stable")
        levels = np.concatenate([[0], np.cumsum(np.bincount(level_of, minlength=deepest))])
        sums, share = np.zeros(len(symbols) + 1), np.empty(len(state))  # the last sum is for a word's start, -1
        together = max(LONG_WORD, int(np.sort(sizes)[-FEW_WORDS]) if len(sizes) >= FEW_WORDS else 0)
        for level, (a, b) in enumerate(zip(levels[:together], levels[1:])):
            edge = order[a:b]
            here = state[edge]
            last = sums[here - 1] if level else np.zeros(b - a)
            ways = np.exp(sums[before[edge]] - last + weights[edge])
            firsts = np.flatnonzero(np.diff(here, prepend=-1))
            totals = np.add.reduceat(ways, firsts)
            share[edge] = ways / np.repeat(totals, np.diff(firsts, append=b - a))
            sums[here[firsts]] = last[firsts] + np.log(totals)

        for word in np.flatnonzero(sizes > together):
            a, b = np.searchsorted(state, [stops[word] - sizes[word] + together, stops[word]])
            _sum_one_by_one(state[a:b], before[a:b], weights[a:b], sums, share[a:b])

        firsts = np.flatnonzero(np.diff(state, prepend=-1))
        running = np.cumsum(share)
        part = running - np.repeat(running[firsts] - share[firsts], np.diff(firsts, append=len(state)))
        part[np.append(firsts[1:], len(state)) - 1] = 1.0
        return Lattice(stops - 1, state + part, before, ids)

    def encode(self, texts: pa.Array, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pieces of all texts one after another, and where each text's begin and end."""
        texts = pc.fill_null(texts, "")
        lists = pc.split_pattern(texts, " ")
        counts = np.diff(lists.offsets.to_numpy())
        coded = lists.flatten().dictionary_encode()
        lattice = self.lattice(coded.dictionary.to_pylist())
        filled = pc.binary_length(texts).to_numpy(zero_copy_only=False) > 0
        state = lattice.ends[coded.indices.to_numpy(zero_copy_only=False)]
        state = state[np.repeat(filled, counts)]
        counts = counts * filled

        place = np.arange(len(state)) - np.repeat(np.cumsum(counts) - counts, counts)
        noise = np.repeat(keys.view(np.uint64), counts) + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        active = np.arange(len(state))
        drawn: list[tuple[np.ndarray, np.ndarray]] = []
        sizes = np.zeros(len(state), np.int64)
        while len(active) >= FEW_WORDS:
            noise = _mixed(noise)
            edge = np.searchsorted(lattice.until, state + (noise >> np.uint64(40)) * 2.0**-24, side="right")
            drawn.append((active, lattice.ids[edge]))
            sizes[active] += 1
            state = lattice.before[edge]
            going = state >= 0
            active, state, noise = active[going], state[going], noise[going]
        rest = [_draw_one_by_one(lattice, int(place), int(seed)) for place, seed in zip(state, noise)]
        sizes[active] += np.fromiter(map(len, rest), np.int64, len(rest))
        ends = np.cumsum(sizes)
        ids = np.empty(int(ends[-1]) if len(ends) else 0, np.int32)
        for step, (words, pieces) in enumerate(drawn, 1):
            ids[ends[words] - step] = pieces
        for last, pieces in zip(ends[active] - len(drawn), rest):
            ids[last - len(pieces) : last] = pieces[::-1]
        return ids, np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)])]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """The texts, without the blank that their first piece begins with."""
        sizes = self.byte_sizes[ids]
        data = ragged_take(self.all_bytes, self.byte_starts[ids], sizes)
        ends = np.concatenate([[0], np.cumsum(sizes)])[bounds]
        begin = np.zeros(len(data), bool)
        begin[ends[:-1][np.diff(ends) > 0]] = True
        offsets = ends - np.concatenate([[0], np.cumsum(np.diff(ends) > 0)])
        buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[~begin])]
        return pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers)


def _sum_one_by_one(state: np.ndarray, before: np.ndarray, weights: np.ndarray, sums: np.ndarray, share: np.ndarray) -> None:
    """Sum the rest of a word place by place.  For few words this is faster than a step for all words at once."""
    first = int(before.min(initial=state[0] - 1))
    known = sums[first : state[0]].tolist()
    shares, ways, here = [], [], int(state[0])
    for at, origin, weight in zip([*state.tolist(), -1], [*before.tolist(), int(state[-1])], [*weights.tolist(), 0.0]):
        if at != here:
            total = sum(ways)
            shares += [way / total for way in ways]
            known.append(known[-1] + log(total))
            ways, here = [], at
        ways.append(exp(known[origin - first] - known[-1] + weight))
    share[:] = shares
    sums[state[0] : state[-1] + 1] = known[state[0] - first :]


def _draw_one_by_one(lattice: Lattice, state: int, noise: int) -> list[int]:
    """The pieces of the rest of one word, last first."""
    pieces = []
    while state >= 0:
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):  # as _mixed does
            noise = (noise ^ noise >> shift) * factor & 0xFFFFFFFFFFFFFFFF
        noise ^= noise >> 31
        edge = bisect_right(lattice.until, state + (noise >> 40) * 2.0**-24)
        pieces.append(int(lattice.ids[edge]))
        state = int(lattice.before[edge])
    return pieces


def _mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every bit of the result depends on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def piece_sampler(path: str) -> PieceSampler:
    return PieceSampler(path)


def with_sampled_pieces(
    docs: DataFrame, model_path: str, key_col: str = "doc_id", text_col: str = "text", into: str = "pieces", seed: int = 0
) -> DataFrame:
    """The documents with the piece ids of a segmentation drawn for each."""

    def encode(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        sampler = piece_sampler(model_path)
        for keys, texts in batches:
            found = []
            for block in text_blocks(pa.RecordBatch.from_arrays([keys, texts], ["key", "text"]), "text", BLOCK_BYTES):
                ids, bounds = sampler.encode(block.column("text"), block.column("key").to_numpy())
                found.append(pa.ListArray.from_arrays(bounds.astype(np.int32), ids))
            yield pa.concat_arrays(found) if found else pa.array([], pa.list_(pa.int32()))

    return docs.withColumn(into, F.arrow_udf(encode, "array<int>")(F.xxhash64(F.lit(seed), key_col), text_col))


def with_decoded_text(
    encoded: DataFrame, model_path: str, pieces_col: str = "pieces", into: str = "decoded"
) -> DataFrame:
    """The rows with the text of their pieces; null for null."""

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        sampler = piece_sampler(model_path)
        for pieces in batches:
            found = []
            for first in range(0, len(pieces), 1000):
                part = pieces[first : first + 1000]
                bounds = part.offsets.to_numpy().astype(np.int64)
                texts = sampler.decode(part.flatten().to_numpy(), bounds - bounds[0])
                found.append(pc.if_else(part.is_valid(), texts, None) if part.null_count else texts)
            yield pa.concat_arrays(found) if found else pa.array([], pa.string())

    return encoded.withColumn(into, F.arrow_udf(decode, "string")(pieces_col))
