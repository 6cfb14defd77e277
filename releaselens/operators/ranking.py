"""Ranking, top-k, shares of a total and leaderboards.

Every ranking breaks ties by its group key, ascending and NULL last, so results
are deterministic.  Top-k goes through `orderBy().limit()`, which Spark plans as
a `TakeOrderedAndProject`: each partition keeps its own k best rows and only
those travel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from releaselens.functions.columns import safe_pct


def desc(c: str) -> Column:
    return F.col(c).desc_nulls_last()


def asc(c: str) -> Column:
    return F.col(c).asc_nulls_last()


def top_ranked(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first n rows under a total order, numbered 1..n.

    The numbering window runs over at most n rows, after the limit.
    """
    limited = df.orderBy(*order).limit(n)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("long"))


def numbered(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """All rows of a small result, such as one row per genre or console, numbered under a total order."""
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("long"))


def share_of_shown(df: DataFrame, value: str, share_col: str = "share_pct") -> DataFrame:
    """Each row's percentage of the total of a bounded result (a top-k list).

    NULL values count as 0 in the total; a zero total gives NULL shares.
    """
    total = F.sum(F.coalesce(F.col(value), F.lit(0.0))).over(Window.partitionBy())
    return df.withColumn(share_col, safe_pct(value, total))


def share_of_total(df: DataFrame, value: str, share_col: str = "share_pct") -> DataFrame:
    """Each row's percentage of the total over all rows of an unbounded result.

    The total is a scalar subquery: one value computed once and handed to every
    task, with no join and no single-partition window.
    """
    total = df.agg(F.sum(F.coalesce(F.col(value), F.lit(0.0)))).scalar()
    return df.withColumn(share_col, safe_pct(value, total))


def share_within(df: DataFrame, value: str, by: Sequence[str], share_col: str = "share_pct") -> DataFrame:
    """Each row's percentage of its group's total (groups are small result rows)."""
    total = F.sum(F.coalesce(F.col(value), F.lit(0.0))).over(Window.partitionBy(*by))
    return df.withColumn(share_col, safe_pct(value, total))


def top_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], n: int,
                  rank_col: str = "rank") -> DataFrame:
    """The n best rows of every group, numbered 1..n.

    Spark plans `row_number() <= n` as a group limit that also runs before the
    shuffle, so even a group holding a third of all rows sends only n rows per
    map task.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return (
        df.withColumn(rank_col, F.row_number().over(w).cast("long"))
        .where(F.col(rank_col) <= n)
    )


def leaderboards(df: DataFrame, boards: dict[str, Sequence[Column]], n: int,
                 tag_col: str = "ranked_by") -> DataFrame:
    """Several top-n lists of one aggregate, tagged by what they rank by."""
    out = None
    for tag, order in boards.items():
        board = top_ranked(df, order, n).withColumn(tag_col, F.lit(tag))
        out = board if out is None else out.unionByName(board)
    return out
