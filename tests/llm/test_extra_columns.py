"""Functions that return the caller's columns keep them, whatever their names, and take very long texts."""

from __future__ import annotations

import pytest
from odd_texts import documents, prose
from pyspark.sql import functions as F

from releaselens.llm.decontaminate import without_benchmark_documents
from releaselens.llm.line_templates import drop_recurring_lines
from releaselens.llm.neighbour_vote import good_documents
from releaselens.llm.shingle_join import one_of_each

NAMES = ["quality", "_quality", "row", "_row", "other_row", "benchmark", "_benchmark", "here", "gone", "_dropped", "document"]
NAMES += ["of_document", "_hash", "template", "node", "key", "Line", "id", "label", "n_dropped_lines"]
TEXTS = [prose(200, 1), prose(200, 1) + " more", prose(60_000, 2), "Some line of boilerplate\n" + prose(90, 3), prose(90, 4) + "\nSome line of boilerplate"]

FUNCTIONS = {
    "lines": lambda docs, few: drop_recurring_lines(docs),
    "copies": lambda docs, few: one_of_each(docs),
    "benchmark": lambda docs, few: without_benchmark_documents(docs, few.select(F.lit(1).alias("item_id"), "text")),
    "quality": lambda docs, few: good_documents(docs, few.select("doc_id", F.lit(1).alias("quality"))),
}


@pytest.mark.parametrize("name", FUNCTIONS)
def test_extra_columns_stay_as_they_are(spark, name):
    docs = documents(spark, TEXTS)
    wide = docs.select("*", *(F.concat(F.lit(n), "doc_id").alias(n) for n in NAMES))
    few = docs.where("doc_id = 3").select("doc_id", "text")
    plain, found = (FUNCTIONS[name](d, few).orderBy("doc_id").collect() for d in (docs, wide))
    assert [tuple(r)[:5] for r in found] == [tuple(r)[:5] for r in plain]
    assert {"lines": 5, "copies": 4, "benchmark": 4, "quality": 5}[name] == len(found)
    for row in found:
        values = {n: row[n] for n in NAMES if (name, n) != ("lines", "n_dropped_lines")}
        assert values == {n: f"{n}{row.doc_id}" for n in values}
