"""Boilerplate lines: templates that recur across documents are dropped from all but one of them.

Lines are sorted into a fixed-depth tree, as log parsers do: by number of tokens, then by their leading
tokens.  At a leaf, a line's template is the line with its variable fields generalised: every number,
and one of PARTS stretches of the remaining tokens.  A line thus has a template for each stretch that
may vary, and belongs with another line if they share one.

Everything is done with DataFrame functions.  A template shared by a large part of all documents is reduced
to one row per task before it is shuffled.

A line stays in the document whose id and text have the smallest hash, and within a document repeated lines
are left alone.  Tokens stand between blanks; lines of fewer than MIN_TOKENS always stay.  Null and empty
texts stay as they are.  Rows that are equal in id and text count as one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from releaselens.llm.stored import stored, unused

MIN_TOKENS = 3
LEADING = 3
PARTS = 4
GENERALISED_FROM = 12  # tokens; a shorter line varies only in its numbers


def _templates(lines: DataFrame) -> DataFrame:
    """A row for each template of each line, with its hash."""
    words = F.split(F.regexp_replace(F.trim("words"), "[0-9]+", "#"), " ")
    tokens = lines.select("document", "line", words.alias("tokens"))
    count = F.size("tokens")
    stretch = F.ceil((count - LEADING) / PARTS).cast("int")
    parts = [F.xxhash64(F.slice("tokens", LEADING + 1 + i * stretch, stretch)) for i in range(PARTS)]
    leaf = F.xxhash64(count, F.slice("tokens", 1, LEADING))
    hashed = tokens.where(count >= MIN_TOKENS).select(
        "document", "line", count.alias("count"), leaf.alias("leaf"), F.array(*parts).alias("parts")
    )
    part = [F.col("parts")[i] for i in range(PARTS)]
    general = [F.xxhash64("leaf", F.lit(i), *part[:i], *part[i + 1 :]) for i in range(PARTS)]
    templates = F.when(F.col("count") >= GENERALISED_FROM, F.array(*general)).otherwise(
        F.array(F.xxhash64("leaf", "parts"))
    )
    return hashed.select("document", "line", F.explode(templates).alias("template"))


def _without(text: str, dropped: str) -> Column:
    """The text without the lines at these sorted positions, in one pass over its lines."""
    edges = F.concat(F.array(F.lit(-1)), F.col(dropped), F.array(F.lit(1 << 30)))

    def between(lines: Column, places: Column) -> Column:
        kept = F.transform(
            F.sequence(F.lit(0), F.size(places) - 2),
            lambda i: F.slice(lines, places[i] + 2, places[i + 1] - places[i] - 1),
        )
        return F.array_join(F.flatten(kept), "\n")

    both = F.array(F.struct(F.split(text, "\n").alias("lines"), edges.alias("edges")))
    return F.transform(both, lambda b: between(b["lines"], b["edges"]))[0]


def drop_recurring_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", dropped_col: str = "n_dropped_lines"
) -> DataFrame:
    """The documents, with all their columns, their text without recurring lines, and how many lines went.

    The number takes the place of any column `dropped_col`.
    """
    document = F.xxhash64(id_col, text_col)
    lines = docs.select(document.alias("document"), F.posexplode(F.split(text_col, "\n")).alias("line", "words"))
    keyed = _templates(lines)
    recurring = (
        keyed.groupBy("template")
        .agg(F.min("document").alias("first"), F.max("document").alias("last"))
        .where("first < last")
        .select("template", "first")
    )
    # From a stored table, Spark can split the lines of a template that a large part of all documents share.
    recurring = stored(recurring, "recurring_templates")
    gone, own, of = unused(docs, "gone"), unused(docs, "document"), unused(docs, "of_document")
    dropped = (
        keyed.join(recurring, "template")
        .where("document > first")
        .groupBy(F.col("document").alias(of))
        .agg(F.sort_array(F.collect_set("line")).alias(gone))
    )
    marked = docs.withColumn(own, document).join(dropped, F.col(own) == F.col(of), "left")
    text = F.when(F.col(gone).isNull(), F.col(text_col)).otherwise(_without(text_col, gone))
    columns = [text.alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns if c != dropped_col]
    return marked.select(*columns, F.coalesce(F.size(gone), F.lit(0)).alias(dropped_col))
