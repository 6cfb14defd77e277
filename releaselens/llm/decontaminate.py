"""Benchmark passages in documents, found with Wu-Manber multi-pattern search over words.

A pattern is a window of consecutive item words.  The text is examined two words at a time: a shift table
tells for each pair how far the search may jump, as no pattern can end before; pairs that the table does
not hold let it jump almost a whole window.  A pair that ends a pattern leads to the bucket of patterns with
that suffix, and comparing all words confirms the occurrence.

Words are lower-case runs of letters, digits and characters beyond ASCII.  A null or empty text has none
and hits nothing.  An item with fewer words than a window is one shorter window; one without words is no
pattern.  Items that share an id count once, and an item without an id marks words but isn't counted.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from releaselens.llm.stored import unused
from releaselens.llm.words import plain_words, text_blocks
from releaselens.sources.storage import shared_dir

WINDOW = 10
PROOF_LETTERS = 24
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
ITEM_BYTES = 16 << 20  # item text searched for in one pass over the documents
PLACES = "array<struct<first:int,last:int,items:array<string>>>"
FOUND = f"struct<n_words:int,places:{PLACES}>"
Hit = tuple[int, int, tuple[str, ...]]


class WuManber:
    """Patterns of one length: tuples of words, each with the ids of its items."""

    def __init__(self, patterns: dict[tuple[bytes, ...], tuple[str, ...]]):
        self.length = len(next(iter(patterns)))
        self.block = min(2, self.length)
        self.shifts: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[tuple[bytes, ...], tuple[str, ...]]] = defaultdict(dict)
        for pattern, items in patterns.items():
            for end in range(self.block, self.length + 1):
                block = pattern[end - self.block : end]
                self.shifts[block] = min(self.shifts.get(block, self.length), self.length - end)
            self.buckets[pattern[-self.block :]][pattern] = items

    def search(self, words: list[bytes]) -> Iterator[Hit]:
        """First word, word after the last, and item ids of every occurrence."""
        length, block, shift_of = self.length, self.block, self.shifts.get
        farthest, end, last = length - block + 1, length, len(words)
        while end <= last:
            suffix = (words[end - 2], words[end - 1]) if block == 2 else (words[end - 1],)
            shift = shift_of(suffix, farthest)
            if shift:
                end += shift
                continue
            items = self.buckets[suffix].get(tuple(words[end - length : end]))
            if items is not None:
                yield end - length, end, items
            end += 1


def matchers(items: list[tuple[object, str | None]], window: int) -> list[WuManber]:
    """One matcher for each pattern length among the items' windows."""
    owners: dict[int, dict[tuple[bytes, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
    for item_id, text in items:
        words = plain_words(text)
        size = min(window, len(words))
        for start in range(len(words) - size + 1 if size else 0):
            owners[size][tuple(words[start : start + size])].update([] if item_id is None else [str(item_id)])
    return [WuManber({p: tuple(sorted(ids)) for p, ids in found.items()}) for found in owners.values()]


def _item_blocks(items: DataFrame, id_col: str, text_col: str, item_bytes: int) -> Iterator[list[tuple]]:
    """The items, in blocks of about `item_bytes`, so that what is broadcast stays bounded."""
    items = items.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text IS NOT NULL").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = int(size // item_bytes) + 1
    for block in range(count):
        part = items if count == 1 else items.where(F.pmod(F.xxhash64("id", "text"), F.lit(count)) == block)
        yield [(r.id, r.text) for r in part.collect()]


def with_benchmark_places(
    docs: DataFrame,
    items: DataFrame,
    window: int = WINDOW,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    into: str = "benchmark",
    item_bytes: int = ITEM_BYTES,
) -> DataFrame:
    """The documents with their number of words and the places of benchmark windows, instead of any column `into`.

    A place has its first word, the word after its last (from 0) and the ids of its items.  A benchmark
    larger than `item_bytes` is searched for block by block; what is found so far is kept with the
    documents in the shared folder between the passes.
    """
    shared_dir(docs.sparkSession)  # checkpoints go there
    found = docs
    for number, block in enumerate(_item_blocks(items, item_id_col, item_text_col, item_bytes)):
        shared = docs.sparkSession.sparkContext.broadcast(block)
        here = _search(shared, window)(F.col(text_col))
        if number:
            now = unused(found, "here")
            found = found.checkpoint().withColumn(now, here)
            places = F.concat(F.col(into)["places"], F.col(now)["places"])
            found = found.withColumn(into, F.struct(F.col(now)["n_words"], places.alias("places"))).drop(now)
        else:
            found = found.withColumn(into, here)
    return found


def _search(shared, window: int):
    built: list[list[WuManber]] = []

    @F.arrow_udf(FOUND)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if not built:
            built.append(matchers(shared.value, window))
        place = pa.struct([("first", pa.int32()), ("last", pa.int32()), ("items", pa.list_(pa.string()))])
        kind = pa.struct([("n_words", pa.int32()), ("places", pa.list_(place))])
        for batch in batches:
            rows = []
            for block in text_blocks(pa.RecordBatch.from_arrays([batch], ["text"]), "text"):
                for text in block.column("text").to_pylist():
                    words = plain_words(text)
                    hits = [hit for matcher in built[0] for hit in matcher.search(words)]
                    places = [{"first": a, "last": b, "items": items} for a, b, items in hits]
                    rows.append({"n_words": len(words), "places": places})
            yield pa.array(rows, kind)

    return search


def words_hit(places) -> F.Column:
    """How many words lie in at least one of the places."""
    inside = F.transform(places, lambda p: F.sequence(p["first"], p["last"] - 1))
    return F.size(F.array_distinct(F.flatten(inside))).cast("long")


def items_found(places) -> F.Column:
    """The ids of the items with an occurring window, sorted as strings."""
    return F.array_sort(F.array_distinct(F.flatten(F.transform(places, lambda p: p["items"]))))


def without_benchmark_documents(docs: DataFrame, items: DataFrame, window: int = WINDOW, **columns: str) -> DataFrame:
    """The documents, with all their columns, that hold no window of a benchmark item.

    An item shorter than a window counts as a whole if its words have PROOF_LETTERS letters or digits together: a
    few short words prove no leak.
    """
    words = F.regexp_extract_all(F.col(columns.get("item_text_col", "text")), F.lit(f"({WORD})"), 1)
    sought = items.where((F.size(words) >= window) | (F.length(F.array_join(words, "")) >= PROOF_LETTERS))
    places = unused(docs, "benchmark")
    found = with_benchmark_places(docs, sought, window, into=places, **columns)
    return found.where(F.size(F.col(places)["places"]) == 0).drop(places)
