"""A Merkle manifest of a table: one digest for all rows, and a proof for each that it is among them.

Rows are leaves of a tree for each group (a document's language), in the order of their ids.  FAN_OUT
consecutive nodes at a time become one node, whose digest is that of theirs, until one is left.  The groups'
last nodes become one root in the same way.

A node is labelled with the interval of leaf ranks that it covers.  A node's parent is the one of the next
level whose interval contains its own.  Dividing ranks by the number of leaves that a level's nodes cover gives
the bucket in which both are found, so that the join never compares other pairs.  What the parent's interval has
left of the node's and right of it belongs to the node's siblings, whose digests make up the proof.

Ranks come from range partitions and prefix sums, so that a group may hold any share of the rows.  Every level
is a stored table with an eighth of the rows of the one below.

Null groups and ids come first.  Rows with the same id are ordered by their digests, and repeated rows are
leaves of their own.  An empty table gives no proofs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from releaselens.llm.stored import stored

FAN_OUT = 8


def digest(text: Column) -> Column:
    return F.sha2(text, 256)


def row_digest(columns: Sequence[str | Column]) -> Column:
    """The digest of some columns of a row, each with its length in bytes, so that no two rows look alike."""

    def field(column: str | Column) -> Column:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.when(text.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))

    return digest(F.concat(*map(field, columns)))


@dataclass
class Trees:
    """Trees side by side: `leaves` has tree, size, first, last, digest and row; each level adds its children."""

    leaves: DataFrame
    levels: list[DataFrame]

    def tops(self) -> DataFrame:
        """The last node of each tree."""
        nodes = [rows.select("tree", "size", "digest") for rows in [self.leaves, *self.levels]]
        found = nodes[0].where("size = 1")
        for level, rows in enumerate(nodes[1:], 1):
            found = found.union(rows.where(F.col("size") <= FAN_OUT**level))
        return found.select("tree", "digest")


def _ranked(rows: DataFrame) -> DataFrame:
    """Rows (tree, id, digest, row) with their rank among those of their tree, as an interval, and its size."""
    order = ["tree", "id", "digest"]
    numbered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = stored(numbered.withColumn("number", F.monotonically_increasing_id()), "manifest_order")
    numbered = numbered.withColumn("part", F.shiftright("number", 33))  # a partition's numbers share their high bits
    parts = numbered.groupBy("tree", "part").agg(F.min("number").alias("start"), F.count("*").alias("count"))
    before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("tree")
    parts = parts.select(
        "tree", "part", "start", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"), F.sum("count").over(whole).alias("size")
    )
    rank = F.col("number") - F.col("start") + F.col("base")
    return numbered.join(parts, ["tree", "part"]).select("tree", "size", rank.alias("first"), rank.alias("last"), "digest", "row")


def grow_trees(rows: DataFrame) -> Trees:
    """Trees over rows (tree, id, digest, row), with leaves in the order of id and digest."""
    leaves = stored(_ranked(rows), "manifest_leaves")
    largest = leaves.agg(F.max("size")).first()[0] or 0
    nodes, levels, covered = leaves, [], 1
    while covered < largest:
        above = nodes.where(F.col("size") > covered)
        covered *= FAN_OUT
        children = F.sort_array(F.collect_list(F.struct("first", "last", "digest"))).alias("children")
        grouped = above.groupBy("tree", "size", F.floor(F.col("first") / covered).alias("bucket")).agg(children)
        nodes = grouped.select(
            "tree",
            "size",
            F.get("children", F.lit(0))["first"].alias("first"),
            F.element_at("children", -1)["last"].alias("last"),
            digest(F.array_join(F.col("children")["digest"], "")).alias("digest"),
            "children",
        )
        nodes = stored(nodes, "manifest_nodes")
        levels.append(nodes)
    return Trees(leaves, levels)


def _attach_proofs(trees: Trees, above: DataFrame) -> DataFrame:
    """The leaves with `proof`: the digests left and right of the leaf and of each ancestor, lowest first.

    `above` has a row (tree, top, proof) for each tree: what continues the proofs beyond it.
    """
    found = None
    for level in range(len(trees.levels), -1, -1):
        nodes = trees.levels[level - 1] if level else trees.leaves
        covered = FAN_OUT**level
        last = nodes.where(F.col("size") <= covered).join(above, "tree")
        if found is not None:
            parents = found.select(
                "tree", F.floor(F.col("first") / (covered * FAN_OUT)).alias("bucket"), F.col("first").alias("from"),
                F.col("last").alias("to"), F.col("children").alias("beside"), "top", F.col("proof").alias("rest"),
            )
            inner = nodes.where(F.col("size") > covered)
            inner = inner.withColumn("bucket", F.floor(F.col("first") / (covered * FAN_OUT))).join(parents, ["tree", "bucket"])
            inner = inner.where("first >= from AND last <= to")
            left = F.expr("array_join(transform(filter(beside, n -> n.last < first), n -> n.digest), '')")
            right = F.expr("array_join(transform(filter(beside, n -> n.first > last), n -> n.digest), '')")
            proof = F.concat(F.array(F.struct(left.alias("left"), right.alias("right"))), F.col("rest"))
            last = last.unionByName(inner.withColumn("proof", proof).select(*last.columns))
        found = last
    return found


def with_proofs(docs: DataFrame, leaf: Column, group_col: str = "lang", id_col: str = "doc_id", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Columns `keep` of all rows as the struct `row`, with leaf, subroot, root and proof."""
    group = F.col(group_col).cast("string")
    tree = F.when(group.isNull(), "").otherwise(F.concat(F.lit("="), group))
    rows = docs.select(tree.alias("tree"), F.col(id_col).alias("id"), leaf.alias("digest"), F.struct(*keep).alias("row"))
    trees = grow_trees(stored(rows, "manifest_rows"))

    tops = trees.tops().select(F.lit("").alias("tree"), F.col("tree").alias("id"), "digest", F.struct("tree").alias("row"))
    upper = grow_trees(tops)
    nothing = F.array().cast("array<struct<left:string,right:string>>")
    root = upper.tops().select("tree", F.struct(F.col("digest").alias("root")).alias("top"), nothing.alias("proof"))
    groups = _attach_proofs(upper, root)
    top = F.struct(F.col("digest").alias("subroot"), F.col("top.root").alias("root"))
    groups = groups.select(F.col("row.tree").alias("tree"), top.alias("top"), "proof")
    return _attach_proofs(trees, groups).select("row", F.col("digest").alias("leaf"), "top.subroot", "top.root", "proof")


def folded_root(leaf: str | Column, proof: str | Column = "proof") -> Column:
    """The root that a leaf and its proof lead to; another than the manifest's means that the row was altered."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, leaf, lambda node, beside: digest(F.concat(beside["left"], node, beside["right"])))


def proof_digest(proof: str = "proof") -> Column:
    """The digest of all siblings in a proof."""
    return digest(F.array_join(F.transform(proof, lambda beside: F.concat(beside["left"], beside["right"])), ""))
