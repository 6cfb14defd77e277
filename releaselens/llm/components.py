"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from releaselens.sources.storage import shared_dir


def _towards_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours (the larger ones, or the smaller ones and itself) to its smallest one."""
    if larger_only:
        edges = edges.union(edges.select("b", "a"))
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
    if larger_only:
        linked = edges.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        others = edges.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        linked = others.union(least.select("a", F.col("root").alias("b")))
    return linked.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, root) for all linked nodes, root the smallest of the component.

    `links` has two columns of comparable ids.  Alternates two star operations, which need a number of steps
    that grows with the logarithm of the graph's size, also for long chains.  Each step is kept in the
    checkpoint folder.
    """
    shared_dir(links.sparkSession)  # checkpoints go there
    a, b = links.columns
    ordered = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    edges, before = ordered.distinct().checkpoint(), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        edges = _towards_smallest(_towards_smallest(edges, True), False).checkpoint()
    roots = edges.select("b").distinct()
    return edges.toDF("node", "root").union(roots.select("b", "b"))
