"""Documents that share most of their shingles, joined exactly at any size.

A document is the set of its shingles (runs of SHINGLE words).  Two documents are linked if their sets'
intersection has at least `share` of their union; the result names each document's component.

Equal sets are one node from the start, so that copies cost nothing.  The others meet at rare shingles.  All
sets sort their shingles in the same order, by how many texts have them.  Linked sets have so many in common that
they share one among the first of both, and only these few are kept, in a list of sets for each shingle.  Most
texts begin with more shingles of their own than that, and are in no list.

To count them, shingles are dealt into shares by their hashes.  A part of the texts sends each share one row, with
the rest of the hashes.  What comes back are those that other texts have too.  Shingles whose hashes agree count as
one, which can only make more sets meet.

Within a list sets are first compared with its centre only, the member that meets most others in all its lists.
In a group of near copies that is the text they were made from.  Most lists are one component after that, and
are done.  In the others, sets of different components are compared too, so that no link is lost, if enough
shingles follow in both after the one they share.

Before texts are fetched, pairs are compared by marks: bit i of a set tells whether the number of its
shingles with hash i is odd.  Two sets' marks differ in no more bits than the sets do in shingles, so a
pair with too many different bits can't be linked.

Sets are compared by 64-bit hashes of all their shingles.  A document with fewer words than a shingle is one
shingle; one without words, or null, has none and is linked with nothing.  Rows that share an id are linked
by their texts, and a component's id is the smallest id that is not null.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from releaselens.llm.components import connected_components
from releaselens.llm.stored import stored, unused
from releaselens.llm.words import blank_separated, text_blocks

SHINGLE = 3
MARKS = 16  # 64-bit words of marks of each set
PART = 2_000_000  # shingles that are dealt at once, and in a share, about


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text one after another, and where each text's begin and end."""
    words = blank_separated(texts)
    hashes = pd.util.hash_array(np.array(words.distinct.to_pylist() or [""], object), categorize=False)[words.codes]
    counts = np.diff(words.bounds)
    owner = np.repeat(np.arange(len(texts)), counts)
    follow = np.repeat(words.bounds[1:], counts) - np.arange(len(hashes))  # words from here to the text's end
    starts = np.flatnonzero((follow >= size) | ((follow == counts[owner]) & (follow < size)))
    mixed = np.zeros(len(starts), np.uint64)
    for place in range(size):
        inside = follow[starts] > place
        mixed[inside] = _mix(mixed[inside] + hashes[starts[inside] + place] + np.uint64(place + 1))
    ends = np.concatenate([[0], np.cumsum(np.bincount(owner[starts], minlength=len(texts)))])
    sets = [np.unique(mixed[a:b]) for a, b in zip(ends[:-1], ends[1:])]
    return np.concatenate([mixed[:0], *sets]), np.cumsum([0, *map(len, sets)])


def _packed(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Consecutive pieces of an array as binary values."""
    offsets = pa.py_buffer((ends * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, offsets, pa.py_buffer(np.ascontiguousarray(values))])


def _unpacked(rows: pa.Table, name: str, kind: type) -> np.ndarray:
    """The values of all pieces that aren't null."""
    return np.frombuffer(b"".join(rows.column(name).drop_null().to_pylist()), kind)


DEALT = "part long, share int, nodes binary, sizes binary, keys binary, owners binary"
SHARED = "part long, nodes binary, sizes binary, keys binary, owners binary, counts binary"


def _deal(part: int, nodes: list[int], sets: list[np.ndarray], shares: int) -> pa.RecordBatch:
    """A row for each share, with its shingles and the places of their sets, and one with all nodes and sizes."""
    sizes, shingles = np.array(list(map(len, sets)), np.int32), np.concatenate(sets)
    share = ((shingles >> np.uint64(32)) * np.uint64(shares) >> np.uint64(32)).astype(np.int32)
    order = np.argsort(share, kind="stable")
    ends = np.searchsorted(share[order], np.arange(shares + 1))
    keys, owners = shingles.astype(np.uint32)[order], np.repeat(np.arange(len(sets), dtype=np.int32), sizes)[order]
    none, whole = pa.nulls(shares, pa.binary()), np.array([0, len(sets)])
    columns = [
        pa.array(np.full(shares + 1, part)),
        pa.array(np.append(np.arange(shares), part % shares).astype(np.int32)),
        pa.concat_arrays([none, _packed(np.array(nodes, np.int64), whole)]),
        pa.concat_arrays([none, _packed(sizes, whole)]),
        pa.concat_arrays([_packed(keys, ends), none[:1]]),
        pa.concat_arrays([_packed(owners, ends), none[:1]]),
    ]
    return pa.RecordBatch.from_arrays(columns, ["part", "share", "nodes", "sizes", "keys", "owners"])


def _shared(rows: pa.Table) -> pa.Table:
    """A share's shingles without those that only one text has, and how many have them."""
    keys, owners = _unpacked(rows, "keys", np.uint32), _unpacked(rows, "owners", np.int32)
    distinct, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
    several = counts[which] > 1
    lengths = [len(k) // 4 if k else 0 for k in rows.column("keys").to_pylist()]
    ends = np.concatenate([[0], np.cumsum(several)])[np.cumsum([0, *lengths])]
    share = np.uint64(rows.column("share")[0].as_py() << 32)
    found = {name: rows.column(name) for name in ("part", "nodes", "sizes")}
    found["keys"] = _packed(keys[several] + share, ends)
    return pa.table(found | {"owners": _packed(owners[several], ends), "counts": _packed(counts[which][several].astype(np.int32), ends)})


def _first_shingles(rows: pa.Table, percent: int) -> pa.Table:
    """Of each set of a part, the shingles among its first that other texts have too, and their places from 1 on."""
    nodes, sizes = _unpacked(rows, "nodes", np.int64), _unpacked(rows, "sizes", np.int32).astype(np.int64)
    keys, owners = _unpacked(rows, "keys", np.uint64), _unpacked(rows, "owners", np.int32)
    order = np.lexsort((keys, _unpacked(rows, "counts", np.int32), owners))
    keys, owners = keys[order], owners[order]
    last = np.cumsum(np.bincount(owners, minlength=len(nodes)))  # those that no other text has come first
    place = np.arange(1, len(keys) + 1) + (sizes - last)[owners]
    first = 100 * (sizes[owners] - place + 1) >= percent * sizes[owners]
    return pa.table({"key": keys[first].view(np.int64), "node": nodes[owners[first]], "place": place[first]})


def _linked(texts: pa.Array, others: pa.Array, size: int, percent: int) -> np.ndarray:
    """Whether pairs of texts are linked, a few megabytes at a time."""
    pairs = pa.RecordBatch.from_arrays([texts, others], ["text", "other"])
    found = [_linked_block(*block.columns, size, percent) for block in text_blocks(pairs, "text")]
    return np.concatenate([np.zeros(0, bool), *found])


def _linked_block(texts: pa.Array, others: pa.Array, size: int, percent: int) -> np.ndarray:
    distinct = pa.concat_arrays([texts, others]).dictionary_encode()
    shingles, ends = shingle_sets(distinct.dictionary, size)
    codes, found = distinct.indices.to_numpy(), np.zeros(len(texts), bool)
    for i, (a, b) in enumerate(zip(codes[: len(texts)], codes[len(texts) :])):
        one, other = shingles[ends[a] : ends[a + 1]], shingles[ends[b] : ends[b + 1]]
        both = len(np.intersect1d(one, other, assume_unique=True))
        found[i] = 100 * both >= percent * (len(one) + len(other) - both)
    return found


def _marks(shingles: np.ndarray) -> np.ndarray:
    """At least two bits for each shingle; the number of words is MARKS times a power of two."""
    bits = 64 * MARKS
    while bits < 2 * len(shingles):
        bits *= 2
    counts = np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.uint64)


def _differing(marks: pa.Array, others: pa.Array) -> np.ndarray:
    """Bits in which pairs of marks differ, the longer ones folded to the length of the shorter."""
    found = np.zeros(len(marks), np.int64)
    for i, pair in enumerate(zip(marks, others)):
        one, other = sorted((np.frombuffer(m.as_buffer(), np.uint64) for m in pair), key=len)
        found[i] = np.bitwise_count(one ^ np.bitwise_xor.reduce(other.reshape(-1, len(one)))).sum()
    return found


def _may_link(differing: Column, percent: int) -> Column:
    """Whether sets of sizes n_a and n_b can be linked if so many bits of their marks differ."""
    return differing * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent)


def similar_documents(
    docs: DataFrame, percent: int = 90, size: int = SHINGLE, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per document: doc_id, row (a hash of id and text), n_shingles, root (its component) and component_id."""
    row = F.xxhash64(id_col, text_col)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), row.alias("row"), F.col(text_col).alias("text"))

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray], np.ndarray]]:
        """Blocks of texts with their sets and these sets' nodes."""
        for block in (b for batch in batches for b in text_blocks(batch, "text")):
            shingles, ends = shingle_sets(block.column("text"), size)
            sets = [shingles[a:b] for a, b in zip(ends[:-1], ends[1:])]
            yield block, sets, _mix(np.array([_mix(s).sum(dtype=np.uint64) for s in sets], np.uint64)).view(np.int64)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, sets, nodes in sets_of(batches):
            marks = [_marks(s) for s in sets]
            folded = [np.bitwise_xor.reduce(m.reshape(-1, MARKS)).view(np.int64) for m in marks]
            short = pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * MARKS, np.concatenate(folded))
            columns = [block.column("doc_id"), block.column("row"), pa.array(list(map(len, sets))), pa.array(nodes)]
            columns += [short, pa.array([m.tobytes() for m in marks], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row", "n", "node", "short", "marks"])

    kinds = "doc_id long, row long, n long, node long, short array<long>, marks binary"
    sets = stored(texts.mapInArrow(describe, kinds), "shingle_sets")
    nodes = stored(sets.select("node", "row", "n", "short", "marks").dropDuplicates(["node"]), "shingle_nodes")
    shares = 1 + (nodes.agg(F.sum("n")).first()[0] or 0) // PART

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen, waiting = TaskContext.get().partitionId() << 32, set(), {}
        for _, sets, nodes in sets_of(batches):
            waiting |= {n: s for n, s in zip(nodes.tolist(), sets) if len(s) and n not in seen}
            if sum(map(len, waiting.values())) >= PART:
                yield _deal(part, list(waiting), list(waiting.values()), shares)
                part, seen, waiting = part + 1, seen | waiting.keys(), {}
        if waiting:
            yield _deal(part, list(waiting), list(waiting.values()), shares)

    dealt = texts.select("text").mapInArrow(deal, DEALT).groupBy("share").applyInArrow(_shared, SHARED)
    first = dealt.groupBy("part").applyInArrow(lambda rows: _first_shingles(rows, percent), "key long, node long, place long")
    members = stored(first.groupBy("key", "node").agg(F.min("place").alias("place")), "shingle_members")
    sizes = members.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    sized = members.join(sizes, "key")
    met = sized.groupBy("node").agg(F.sum("size").alias("met"))
    centres = sized.join(met, "node").groupBy("key").agg(F.max(F.struct("met", "node"))["node"].alias("centre"))
    lists = stored(members.join(centres, "key"), "shingle_lists")

    same = F.arrow_udf(lambda a, b: pa.array(_linked(a, b, size, percent)), "boolean")
    differing = F.arrow_udf(lambda a, b: pa.array(_differing(a, b)), "long")
    short_differing = sum(F.bit_count(F.col("short_a")[i].bitwiseXOR(F.col("short_b")[i])) for i in range(MARKS))

    def described(pairs: DataFrame, marks: str) -> DataFrame:
        """The pairs with both nodes' sizes and marks."""
        for x in "ab":
            pairs = pairs.join(nodes.select("node", "n", marks).toDF(x, f"n_{x}", f"{marks}_{x}"), x)
        return pairs

    def links(pairs: DataFrame) -> DataFrame:
        """Those of the pairs (a, b) of nodes that are linked, by the texts of one row of each."""
        near = described(pairs, "marks").where(_may_link(differing("marks_a", "marks_b"), percent))
        near = stored(near.select("a", "b"), "shingle_pairs")
        wanted = near.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        rows = nodes.join(wanted, "node").select("node", "row")
        found = stored(texts.join(rows, "row").select("node", "text").dropDuplicates(["node"]), "shingle_texts")
        with_texts = near.join(found.toDF("a", "text_a"), "a").join(found.toDF("b", "text_b"), "b")
        return stored(with_texts.where(same("text_a", "text_b")).select("a", "b"), "shingle_links")

    apart = lists.where("node != centre")
    stars = apart.select(F.greatest("node", "centre").alias("a"), F.least("node", "centre").alias("b")).distinct()
    linked = links(described(stars, "short").where(_may_link(short_differing, percent)).select("a", "b"))
    roots = connected_components(linked)

    root = F.coalesce("root", "node").alias("root")
    placed = lists.join(roots, "node", "left").select("key", "node", "place", "centre", root)
    mixed = placed.groupBy("key").agg(F.min("root").alias("r1"), F.max("root").alias("r2")).where("r1 < r2").select("key")
    open_lists = placed.join(mixed, "key").join(nodes.select("node", "n", "short"), "node")
    open_lists = stored(open_lists, "open_lists")
    one = open_lists.toDF("a", "key", "place_a", "centre", "root_a", "n_a", "short_a")
    other = open_lists.drop("centre").toDF("b", "key", "place_b", "root_b", "n_b", "short_b")
    apart = F.expr("a > b AND root_a != root_b")
    left = F.least(F.expr("n_a - place_a"), F.expr("n_b - place_b")) + 1  # shingles they can have in common from here on
    enough = left * (100 + percent) >= (F.col("n_a") + F.col("n_b")) * percent
    meeting = one.join(other, "key").where(apart & enough & _may_link(short_differing, percent))
    rest = meeting.groupBy("a", "b").agg(F.bool_or(F.col("centre").isin(F.col("a"), F.col("b"))).alias("compared"))
    rest = stored(rest.where("NOT compared").select("a", "b"), "open_pairs")
    if not rest.isEmpty():
        roots = connected_components(linked.union(links(rest)))

    joined = sets.select("doc_id", "row", F.col("n").alias("n_shingles"), "node").join(roots, "node", "left")
    joined = joined.withColumn("root", F.coalesce("root", "node"))
    least_ids = joined.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("smallest"))
    component = F.when(F.col("n_shingles") > 0, F.col("smallest")).otherwise(F.col("doc_id"))
    return joined.join(least_ids, "root", "left").select(
        "doc_id", "row", "n_shingles", "root", component.alias("component_id")
    )


def one_of_each(
    docs: DataFrame, percent: int = 80, size: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The documents, with all their columns, but only one of each component.

    It is the one with the smallest id and, among equal ids, hash of the text.  Of rows that are equal in both,
    any one stays.  Documents without words all stay.
    """
    found = similar_documents(docs, percent, size, id_col, text_col).where("n_shingles > 0")
    found = stored(found.select("doc_id", "row", "root"), "shingle_components")
    order = F.struct("doc_id", "row")
    kept = found.groupBy("root").agg(F.min(order).alias("kept")).select("kept.row")
    gone = found.select("row").join(kept, "row", "left_anti").distinct()
    repeated = found.groupBy("row").count().where("count > 1").join(kept, "row").select("row")
    row, other = unused(docs, "row"), unused(docs, "other_row")
    rows = docs.withColumn(row, F.xxhash64(id_col, text_col))
    same = F.col(row) == F.col(other)
    single = rows.join(gone.union(repeated).toDF(other), same, "left_anti")
    copies = rows.join(repeated.toDF(other), same, "left_semi")
    return single.unionByName(copies.dropDuplicates([row])).drop(row)
