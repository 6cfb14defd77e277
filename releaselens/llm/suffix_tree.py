"""Text probabilities from probabilistic suffix trees, over the words of texts and the characters of words.

A token, which is a word or the end of a text, is predicted from up to CONTEXT_WORDS tokens before it.  A
sequence of tokens counts if training texts have it LEAST_COUNT times.  A context is in the tree if what
follows it diverges from what follows its shorter form.  The longest context in the tree gives the
distribution, smoothed with those of its shorter forms, so that every text has a probability.

Without context, a token's probability is its share of all tokens, smoothed with that of its spelling, which
has the weight of the number of distinct words.  The spelling's comes from a tree over the characters of
words: each character, the end of the word and the end of the text are predicted from up to DEPTH characters
before them in the word.

Texts are coded against the distinct words of their block, and written as one file a block in the shared folder.
Every step reads them there, so that only hashes, counts and probabilities move between tasks, packed as bytes.
The hashes of words are dealt into as many shares as there are blocks, and a block gives each share one row, with
its words there and their counts.  The words' total counts and probabilities come back in the same order.
Sequences of tokens do the same, one length after the other, as hashes and counts.  What a context adds is summed
in the blocks, each sequence in one of them, and then by shares too.  So the tree over words is a table that grows
with the corpus, in rows that Spark moves cheaply.  Of the tree over characters, what is broadcast holds at most
(DEPTH + 1) / LEAST_SHARE symbols in context.

A null or empty text has only its end.  Rows with the same id are scored one by one.  Without training texts
every symbol is equally likely.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from releaselens.llm.stored import stored
from releaselens.llm.words import blank_separated, store_of, text_blocks
from releaselens.sources.storage import run_dir

CONTEXT_WORDS = 2  # tokens in the longest context
PARTS = 3  # in which sequences are counted, one after the other, to take less disk
LEAST_COUNT = 4  # occurrences of a sequence of tokens in training texts
DEPTH = 4  # symbols in the longest context within a word
LEAST_SHARE = 1e-6  # of all symbols, for a symbol in a context
LEAST_GAIN = 8.0  # log-likelihood, in nats, that a context must add to stay
SMOOTHING = 4.0  # weight of the shorter context, in symbols
SYMBOLS = 0x110003
LOG2 = float(np.log10(2))
END_OF_TEXT, END, START = 0x110000, 0x110001, 0x110002
FACTOR = np.uint64(0x9E3779B97F4A7C15)
END_KEY = np.uint64(2**64 - 1)  # stands for the end of a text among the hashes of words


def _mix(x: np.ndarray) -> np.ndarray:
    """Hashes that are even over their whole range."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _symbols(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words' symbols in a row, each with its word and how many symbols follow in the word.

    The empty word stands for the end of a text.
    """
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    symbols = np.full(int(sizes.sum()), END, np.uint64)
    stops = np.cumsum(sizes)
    inner = np.ones(len(symbols), bool)
    inner[stops - 1] = inner[stops - sizes] = False
    symbols[inner] = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4")
    symbols[stops - sizes] = START
    symbols[stops[sizes == 2] - 1] = END_OF_TEXT
    owner = np.repeat(np.arange(len(words)), sizes)
    return symbols, owner, stops[owner] - np.arange(len(symbols)) - 1


def _sequences(symbols: np.ndarray, follow: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """For each length, where sequences begin, and hashes: whole, without the last and without the first symbol."""
    starts, context = np.arange(len(symbols)), np.zeros(len(symbols), np.uint64)
    shorter = np.zeros(len(symbols) + 1, np.uint64)
    for length in range(1, DEPTH + 2):
        fits = follow[starts] >= length - 1
        starts, context = starts[fits], context[fits]
        whole = (context ^ (context >> np.uint64(29))) * FACTOR + symbols[starts + length - 1] + np.uint64(1)
        yield starts, whole, context, shorter[starts + 1]
        shorter[starts] = context = whole


COUNTS = ["length", "sequence", "context", "shorter", "count"]


def _count_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each sequence of symbols occurs, given words and their counts."""
    for batch in batches:
        for first in range(0, batch.num_rows, 200_000):
            part = batch.slice(first, 200_000)
            symbols, owner, follow = _symbols(part.column("word").to_pylist())
            weights = part.column("count").to_numpy()[owner]
            for length, (starts, *hashes) in enumerate(_sequences(symbols, follow), 1):
                order = np.argsort(hashes[0])
                whole = hashes[0][order]
                firsts = np.flatnonzero(np.append(True, whole[1:] != whole[:-1])[: len(whole)])
                counts = np.add.reduceat(weights[starts][order], firsts) if len(firsts) else np.zeros(0, np.int64)
                columns = [h[order][firsts].view(np.int64) for h in hashes]
                lengths = np.full(len(firsts), length, np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (lengths, *columns, counts)], COUNTS)


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
    """Values of sorted keys."""
    if not len(keys):
        return np.full(len(wanted), missing)
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[place] == wanted, values[place], missing)


class SuffixTree:
    """For each context length: the contexts with the weight they leave to their shorter form, and the share
    of each symbol that follows them."""

    def __init__(self, counts: dict[str, np.ndarray], total: int):
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
        known, known_counts = np.zeros(1, np.uint64), np.array([float(total)])  # the context of no symbol
        chances = np.zeros(0)
        for length in range(1, DEPTH + 2):
            here = counts["length"] == length
            order = np.lexsort((counts["sequence"][here], counts["context"][here]))
            whole, context, shorter = (counts[c][here][order] for c in ("sequence", "context", "shorter"))
            count = counts["count"][here][order].astype(float)
            contexts, group = np.unique(context, return_inverse=True)
            follows = np.where(whole == np.uint64(START + 1), 0.0, count)  # a start follows nothing
            here = np.bincount(group, follows, len(contexts))
            seen = np.maximum(_look_up(known, known_counts, contexts, 0.0), here)
            rest = (seen - here + SMOOTHING) / (seen + SMOOTHING)
            share = follows / (seen + SMOOTHING)[group]
            expected = _look_up(known, chances, shorter, 1 / SYMBOLS) if length > 1 else np.full(len(whole), 1 / SYMBOLS)
            gain = np.bincount(group, count * np.log(count / np.maximum(seen[group], 1) / expected), len(contexts))
            stays = (gain >= LEAST_GAIN) | (length == 1)
            order = np.argsort(whole)
            known, known_counts, chances = whole[order], count[order], (share + rest[group] * expected)[order]
            order = order[stays[group][order]]
            self.levels.append((contexts[stays], rest[stays], whole[order], share[order]))

    def word_chances(self, words: list[str]) -> np.ndarray:
        """log10 of each word's probability, its end included; the empty word is the end of the text."""
        symbols, owner, follow = _symbols(words)
        chance = np.full(len(symbols), 1 / SYMBOLS)  # of each symbol, given those before it
        for length, (starts, whole, context, _) in enumerate(_sequences(symbols, follow)):
            contexts, rest, sequences, shares = self.levels[length]
            last = starts + length
            chance[last] = _look_up(contexts, rest, context, 1.0) * chance[last] + _look_up(sequences, shares, whole, 0.0)
        chance[symbols == START] = 1.0
        return np.bincount(owner, np.log10(chance), len(words))


def grow_tree(counts: DataFrame) -> SuffixTree:
    """Grow a tree from words and their counts; the end of a text counts as the empty word."""
    kinds = "length int, sequence long, context long, shorter long, count long"
    found = counts.where("count > 0").mapInArrow(_count_sequences, kinds)
    summed = found.groupBy("length", "sequence", "context", "shorter").agg(F.sum("count").alias("count"))
    total = counts.agg(F.sum(F.col("count") * (F.greatest(F.length("word"), F.lit(0)) + 1))).first()[0] or 0
    table = summed.where(F.col("count") >= LEAST_SHARE * total).toArrow()  # bounded by LEAST_SHARE
    columns = {c: table.column(c).to_numpy() for c in COUNTS}
    columns |= {c: columns[c].view(np.uint64) for c in ("sequence", "context", "shorter")}
    return SuffixTree(columns, total)


def _packed(values: np.ndarray) -> bytes:
    """64-bit values, compressed by their first bytes, then their second ones, and so on."""
    return pa.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def _unpacked(rows: pa.Table, name: str, dtype: type = np.int64) -> list[np.ndarray]:
    """The values of each row."""
    sizes, packed = rows.column("size").to_pylist(), rows.column(name).to_pylist()
    planes = (np.frombuffer(pa.decompress(p, 8 * n, "zstd"), np.uint8).reshape(8, n) for n, p in zip(sizes, packed))
    return [np.ascontiguousarray(p.T).view(dtype)[:, 0] for p in planes]


def _flat(rows: pa.Table, name: str, dtype: type = np.int64) -> np.ndarray:
    """The values of all rows."""
    return np.concatenate([np.zeros(0, dtype), *_unpacked(rows, name, dtype)])


def _split(rows: pa.Table) -> pa.Array:
    """The words of all rows; no word has white space."""
    return pc.split_pattern(rows.column("words"), "\n").combine_chunks().flatten()


@dataclass
class Texts:
    """The texts of a block: text i has the words codes[bounds[i]:bounds[i + 1]], whose hashes are `keys`."""

    number: int
    ids: pa.Array
    held_out: np.ndarray
    bounds: np.ndarray
    codes: np.ndarray
    keys: np.ndarray

    def write(self, file: str) -> None:
        columns = {
            "number": pa.array([self.number], pa.int64()),
            "ids": self.ids,
            "held_out": pa.array(self.held_out),
            "bounds": pa.array(self.bounds, pa.int64()),
            "codes": pa.array(self.codes, pa.int32()),
            "keys": pa.array(self.keys),
        }
        lists = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns.values()]
        batch = pa.RecordBatch.from_arrays(lists, list(columns))
        store, path = store_of(file)
        with store.open_output_stream(path) as out:
            with pa.ipc.new_file(out, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                writer.write_batch(batch)

    @classmethod
    def read(cls, file: str) -> Texts:
        store, path = store_of(file)
        with store.open_input_file(path) as source:
            number, ids, *others = (c.flatten() for c in pa.ipc.open_file(source).get_batch(0).columns)
        return cls(number[0].as_py(), ids, *(c.to_numpy(zero_copy_only=False) for c in others))


def _code_blocks(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Write each block of texts as a file, and give its distinct words and their training counts, by their keys."""
    number = TaskContext.get().partitionId() << 32
    store, path = store_of(folder)
    store.create_dir(path)
    for block in (b for batch in batches for b in text_blocks(batch, "text", 12 << 20)):
        words = blank_separated(block.column("text"))
        held_out = block.column("held_out").to_numpy(zero_copy_only=False)
        counts = np.bincount(words.codes[np.repeat(~held_out, np.diff(words.bounds))], minlength=len(words.distinct))
        keys = pd.util.hash_array(np.array([*words.distinct.to_pylist(), ""], object), categorize=False)[:-1]
        file = f"{folder}/{number}-{uuid.uuid4().hex}"
        Texts(number, block.column("id"), held_out, words.bounds, words.codes, keys).write(file)
        order = np.argsort(keys, kind="stable")
        row = {
            "block": number,
            "file": file,
            "training_texts": int(np.count_nonzero(~held_out)),
            "size": len(keys),
            "words": "\n".join(words.distinct.take(pa.array(order)).to_pylist()),
            "counts": _packed(counts[order]),
        }
        yield pa.RecordBatch.from_pylist([row])
        number += 1


BLOCKS = "block long, file string, training_texts long, size long, words string, counts binary"
WORDS, CONTEXTS = 0, -1  # kinds of answers; sequences with n tokens of context have kind n, these contexts -n
QUESTIONS = "kind long, share long, block long, size long, keys binary, counts binary, gains binary"
ANSWERS = "kind long, share long, block long, size long, counts binary, chances binary"


def _dealt(keys: np.ndarray, shares: int) -> dict[int, slice]:
    """Where sorted keys are in each share of the keys' range that has any."""
    edges = np.searchsorted(keys, np.array([i * 2**64 // shares for i in range(1, shares)], np.uint64))
    ends = [0, *edges.tolist(), len(keys)]
    return {share: slice(ends[share], ends[share + 1]) for share in range(shares) if ends[share] < ends[share + 1]}


def _answer(rows: pa.Table, counts: np.ndarray, chances: np.ndarray | None = None) -> pa.Table:
    """The values for each row's keys."""
    ends = np.cumsum(rows.column("size").to_numpy())[:-1]
    columns = {name: rows.column(name) for name in ("kind", "share", "block", "size")}
    columns["counts"] = pa.array(map(_packed, np.split(counts, ends)), pa.binary())
    found = [None] * len(rows) if chances is None else map(_packed, np.split(chances, ends))
    return pa.table({**columns, "chances": pa.array(found, pa.binary())})


def _sum_words(rows: pa.Table) -> pa.Table:
    """The distinct words of a share and their counts."""
    words = _split(rows).dictionary_encode()
    counts = np.bincount(words.indices.to_numpy(), _flat(rows, "counts"), len(words.dictionary)).astype(np.int64)
    share = np.full(len(counts), rows.column("share")[0].as_py())
    return pa.table({"share": share, "word": words.dictionary, "count": counts})


def _sum_up(rows: pa.Table) -> pa.Table:
    """What all blocks together know of each key of a share, for every block that asks.

    Of a sequence that counts, its count, which is negative for one of the blocks; of a context in the tree, how
    often a sequence that counts follows; else 0.
    """
    keys = np.concatenate([np.cumsum(steps, dtype=np.uint64) for steps in _unpacked(rows, "keys", np.uint64)])
    distinct, which = np.unique(keys, return_inverse=True)
    total = np.bincount(which, _flat(rows, "counts"), len(distinct)).astype(np.int64)
    if rows.column("kind")[0].as_py() <= CONTEXTS:
        total[np.bincount(which, _flat(rows, "gains", np.float64), len(distinct)) < LEAST_GAIN] = 0
        return _answer(rows, total[which])
    total[total < LEAST_COUNT] = 0
    found, one = total[which], np.zeros(len(distinct), np.int64)
    one[which] = np.arange(len(which))
    found[one] *= -1
    return _answer(rows, found)


class Tokens:
    """The tokens of a block's texts in a row, with their log10 probabilities by the contexts seen so far.

    `keys` and `counts` describe the distinct sequences of the present length that count, in the order of their
    keys; `number` tells for each token which of them ends there, or is -1.
    """

    def __init__(self, bounds: np.ndarray, codes: np.ndarray, keys: np.ndarray, counts: np.ndarray, chances: np.ndarray):
        """Words by code, with the end of a text as the last one."""
        texts = np.arange(len(bounds) - 1)
        self.starts, self.owner = bounds[:-1] + texts, np.repeat(texts, np.diff(bounds) + 1)
        word = np.full(len(self.owner), len(keys) - 1)
        inner = np.ones(len(word), bool)
        inner[bounds[1:] + texts] = False
        word[inner] = codes
        counted = counts >= LEAST_COUNT
        counted[-1] = True
        order = np.argsort(keys, kind="stable")
        order = order[counted[order]]
        numbers = np.full(len(keys), -1)
        numbers[order] = np.arange(len(order))
        self.chance, self.number = chances[word], numbers[word]
        self.keys, self.counts = keys[order], counts[order]
        self.token = keys[word]

    def lengthen(self, part: int | None = None) -> None:
        """Find the sequences one token longer that may count, as both of their shorter forms do.

        With a part, only those whose keys are in it.
        """
        self.context = np.roll(self.number, 1)
        self.context[self.starts] = -1
        self.here = np.flatnonzero((self.context >= 0) & (self.number >= 0))
        whole = _mix(self.keys[self.context[self.here]] * FACTOR + self.token[self.here])
        if part is not None:
            first, last = (np.uint64(i * 2**64 // PARTS - (i > part)) for i in (part, part + 1))
            own = (whole >= first) & (whole <= last)
            self.here, whole = self.here[own], whole[own]
        self.longer, self.which = np.unique(whole, return_inverse=True)

    def occurrences(self, training: np.ndarray) -> np.ndarray:
        """How often training texts of this block have each of the longer sequences."""
        return np.bincount(self.which, training[self.owner[self.here]], len(self.longer)).astype(np.int64)

    def gains(self, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often sequences that this block speaks for follow each context, and the likelihood it adds to them."""
        one = np.zeros(len(self.longer), np.int64)
        one[self.which] = self.here
        speaks = totals < 0
        total, one = -totals[speaks].astype(float), one[speaks]
        context = self.context[one]
        gain = total * (np.log(total / self.counts[context]) - self.chance[one] * np.log(10))
        size = len(self.keys)
        return np.bincount(context, total, size).astype(np.int64), np.bincount(context, gain, size).astype(float)

    def predict(self, totals: np.ndarray, followed: np.ndarray) -> None:
        """Take contexts of the present length into account, given how often sequences that count follow them."""
        seen = self.counts + SMOOTHING
        rest = np.append(np.where(followed > 0, np.log10((seen - followed) / seen), 0.0), 0.0)  # the last for no context
        self.chance += rest[self.context]
        total = np.abs(totals)[self.which]
        follows = (total > 0) & (followed[self.context[self.here]] > 0)
        here = self.here[follows]
        share = np.log2(total[follows] / seen[self.context[here]])
        self.chance[here] = np.logaddexp2(share, self.chance[here] / LOG2) * LOG2

    def advance(self, totals: np.ndarray) -> None:
        """Go on to the sequences one token longer."""
        counted = totals != 0
        numbers = np.where(counted, np.cumsum(counted) - 1, -1)
        self.number = np.full(len(self.number), -1)
        self.number[self.here] = numbers[self.which]
        self.keys, self.counts = self.longer[counted], np.abs(totals[counted])


def score_documents(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Learn from the documents that aren't held out, and score all.

    Columns: doc_id, held_out, n_tokens (words and the end), n_known (tokens that training texts have),
    train_tokens, base_score (by counts of whole words, plus one) and score (by the tree), both log10.
    """
    spark = docs.sparkSession
    held_out = F.coalesce(held_out, F.lit(False))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), held_out.alias("held_out"), F.col(text_col).alias("text"))
    folder = run_dir(spark, "suffix_tree_texts")
    blocks = stored(rows.mapInArrow(lambda batches: _code_blocks(batches, folder), BLOCKS), "suffix_tree_blocks")
    n_blocks, texts = blocks.agg(F.count("*"), F.coalesce(F.sum("training_texts"), F.lit(0))).first()
    shares = PARTS * (n_blocks // PARTS + 1)

    def deal_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (pa.Table.from_batches([batch.slice(i, 1)]) for batch in batches for i in range(batch.num_rows)):
            found, counts = _split(block), _flat(block, "counts")
            row = {"kind": WORDS, "block": block.column("block")[0].as_py()}
            dealt = _dealt(np.sort(Texts.read(block.column("file")[0].as_py()).keys), shares)
            rows = [
                {**row, "share": share, "size": own.stop - own.start}
                | {"words": "\n".join(found[own].to_pylist()), "counts": _packed(counts[own])}
                for share, own in dealt.items()
            ]
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    kinds = "kind long, block long, share long, size long, words string, counts binary"
    asked = blocks.mapInArrow(deal_words, kinds).groupBy("share")
    words = stored(asked.applyInArrow(_sum_words, "share long, word string, count long"), "suffix_tree_words")
    tokens, distinct = words.agg(F.sum("count"), F.count_if(F.col("count") > 0)).first()
    tokens, distinct = (tokens or 0) + texts, distinct + (texts > 0)
    tree = grow_tree(words.drop("share").unionByName(spark.createDataFrame([("", texts)], "word string, count long")))
    shared = spark.sparkContext.broadcast(tree)

    def base(counts):
        return np.log10((counts + 1.0) / (tokens + distinct + 1))

    def mixed(counts, chance):
        weight = max(distinct, 1)
        seen = np.log10(np.maximum(counts, 1e-300) / (tokens + weight))
        return np.logaddexp2(seen / LOG2, (chance + np.log10(weight / (tokens + weight))) / LOG2) * LOG2

    end = float(mixed(texts, tree.word_chances([""])[0]))

    def describe_words(rows: pa.Table, known: pa.Table) -> pa.Table:
        word, counts = known.column("word").combine_chunks(), known.column("count").to_numpy()
        chances = mixed(counts, shared.value.word_chances(word.to_pylist()))
        places = pc.index_in(_split(rows), value_set=word).to_numpy()
        return _answer(rows, counts[places], chances[places])

    def answered(answers: pa.Table, kind: int, name: str = "counts", dtype: type = np.int64) -> np.ndarray:
        """The answers of a kind, in the order of the keys asked for."""
        return _flat(answers.filter(pc.equal(answers.column("kind"), kind)).sort_by("share"), name, dtype)

    def tokens_of(block: Texts, answers: pa.Table, with_chances: bool = True) -> tuple[Tokens, np.ndarray]:
        """The block's tokens, and its words' counts."""
        counts, chances = np.full(len(block.keys) + 1, texts), np.full(len(block.keys) + 1, end)
        order = np.argsort(block.keys, kind="stable")
        counts[order] = answered(answers, WORDS)
        if with_chances:
            chances[order] = answered(answers, WORDS, "chances", np.float64)
        return Tokens(block.bounds, block.codes, np.append(block.keys, END_KEY), counts, chances), counts[:-1]

    def questions(
        block: Texts, kind: int, keys: np.ndarray, counts: np.ndarray, gains: np.ndarray | None = None
    ) -> pa.Table:
        dealt = _dealt(keys, shares)
        own = list(dealt.values())
        columns = {
            "kind": np.full(len(own), kind),
            "share": pa.array(list(dealt), pa.int64()),
            "block": np.full(len(own), block.number),
            "size": pa.array([o.stop - o.start for o in own], pa.int64()),
            "keys": pa.array([_packed(np.diff(keys[o], prepend=np.uint64(0))) for o in own], pa.binary()),
            "counts": pa.array([_packed(counts[o]) for o in own], pa.binary()),
            "gains": pa.array([None if gains is None else _packed(gains[o]) for o in own], pa.binary()),
        }
        return pa.table(columns)

    def sequences_of(length: int, part: int):
        """Asks for the counts of a part of the sequences with a context of this length."""

        def ask(block: Texts, answers: pa.Table) -> pa.Table:
            row = tokens_of(block, answers, with_chances=False)[0]
            for shorter in range(1, length):
                row.lengthen()
                row.advance(answered(answers, shorter))
            row.lengthen(part)
            return questions(block, length, row.longer, row.occurrences(~block.held_out))

        return ask

    def predict(row: Tokens, answers: pa.Table, longest: int) -> None:
        """Take contexts of up to this length into account."""
        for length in range(1, longest + 1):
            totals = answered(answers, length)
            row.lengthen()
            row.predict(totals, answered(answers, -length))
            row.advance(totals)

    def contexts_of(length: int):
        """Asks which contexts of this length are in the tree."""

        def ask(block: Texts, answers: pa.Table) -> pa.Table:
            row = tokens_of(block, answers)[0]
            predict(row, answers, length - 1)
            row.lengthen()
            followed, gains = row.gains(answered(answers, length))
            return questions(block, -length, row.keys, followed, gains)

        return ask

    def add_up(block: Texts, answers: pa.Table) -> pa.Table:
        row, counts = tokens_of(block, answers)
        predict(row, answers, CONTEXT_WORDS)
        sizes = np.diff(block.bounds)
        owner = np.repeat(np.arange(len(sizes)), sizes)

        def by_text(values: np.ndarray) -> np.ndarray:
            return np.bincount(owner, values[block.codes], len(sizes))

        columns = {
            "doc_id": block.ids,
            "held_out": block.held_out,
            "n_tokens": pa.array(sizes + 1, pa.int64()),
            "n_known": pa.array(by_text(counts > 0).astype(np.int64) + (texts > 0)),
            "train_tokens": pa.array(np.full(len(sizes), tokens, np.int64)),
            "base_score": pa.array(by_text(base(counts)) + base(texts)),
            "score": pa.array(np.bincount(row.owner, row.chance, len(sizes))),
        }
        return pa.table(columns)

    def by_block(work, answers: DataFrame, kinds: str) -> DataFrame:
        def read(own: pa.Table, answers: pa.Table) -> pa.Table:
            return work(Texts.read(own.column("file")[0].as_py()), answers)

        return blocks.select("block", "file").groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(read, kinds)

    def summed(asked: DataFrame) -> DataFrame:
        return stored(asked.groupBy("kind", "share").applyInArrow(_sum_up, ANSWERS), "suffix_tree_answers")

    answers = stored(asked.cogroup(words.groupBy("share")).applyInArrow(describe_words, ANSWERS), "suffix_tree_answers")
    for length in range(1, CONTEXT_WORDS + 1):
        counts = answers.where(F.col("kind") >= WORDS).withColumn("chances", F.lit(None).cast("binary"))
        for part in range(PARTS):
            answers = answers.union(summed(by_block(sequences_of(length, part), counts, QUESTIONS)))
        answers = answers.union(summed(by_block(contexts_of(length), answers, QUESTIONS)))

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return stored(by_block(add_up, answers, schema), "suffix_tree_scores")
