"""License wording in documents, found by matching license templates.

Templates are written in a small markup over words: `[ ... ]` is an optional region and `{n}` a replaceable
one of up to n words, such as a name or a year.  Each is compiled into an automaton over words, which accepts
a passage only if all wording outside these regions is there, exactly and in order.

Besides templates, license names are counted wherever their words stand together.

Words are lower-case runs of letters, digits and characters beyond ASCII, so that punctuation and line
breaks don't matter.  A null or empty text has no words, no labels and score 0.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from releaselens.llm.words import plain_words, text_blocks

NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Label and wording of each template.
TEMPLATES = [
    ("apache-2.0", "licensed under [the terms of] the apache license version 2 0 [the license]"),
    ("gpl-3.0", "licensed under [the terms of] the gnu general public license version 3"),
    ("gpl-2.0", "licensed under [the terms of] the gnu general public license version 2"),
    (
        "gpl-notice",
        "is free software you can redistribute it and or modify it under the terms of the gnu general public"
        " license as published by the free software foundation [either] version {3} [of the license] or at your"
        " option any later version",
    ),
    ("mit-notice", "released under the [terms of the] mit license"),
    (
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
        " documentation files the software to deal in the software without restriction including without"
        " limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the"
        " software and to permit persons to whom the software is furnished to do so subject to the following"
        " conditions the above copyright notice and this permission notice [including the next paragraph] shall be"
        " included in all copies or substantial portions of the software",
    ),
    ("cc-by-4.0", "licensed under [a] cc by 4 0"),
    ("cc-by-nc-4.0", "licensed under [a] cc by nc 4 0"),
    ("cc-by-sa-4.0", "licensed under [a] cc by sa 4 0"),
    ("cc-by-4.0", "licensed under a creative commons attribution 4 0 {3} license"),
    (
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted provided that"
        " the following conditions are met",
    ),
    ("all-rights-reserved", "copyright [c] {8} all rights reserved"),
]
FOUND = "struct<n_words:long,n_names:long,first:long,last:long,names:array<string>,templates:array<string>>"


class TemplateAutomaton:
    """A template's states, each with its ways on: words, and moves that read nothing."""

    def __init__(self, template: str):
        self.words: list[dict[bytes, int]] = [{}]
        self.anything: list[int | None] = [None]
        self.free: list[list[int]] = [[]]
        opened: list[int] = []
        here = 0
        for symbol in re.findall(r"\[|\]|\{\d+\}|[^\s\[\]{}]+", template):
            if symbol == "[":
                opened.append(here)
                here = self._after(here, free=True)
            elif symbol == "]":
                after = self._after(here, free=True)
                self.free[opened.pop()].append(after)
                here = after
            elif symbol[0] == "{":
                skipped = [here]
                for _ in range(int(symbol[1:-1])):
                    self.anything[here] = here = self._new()
                    skipped.append(here)
                end = self._new()
                for state in skipped:
                    self.free[state].append(end)
                here = end
            else:
                self.words[here][symbol.encode()] = after = self._new()
                here = after
        self.accepting = here
        leading = re.match(r"[^\[\]{}]+", template)
        self.anchor = " ".join(leading[0].split()).encode() if leading else b""
        if not self.anchor:
            raise ValueError("a template begins with mandatory wording")

    def _new(self) -> int:
        self.words.append({})
        self.anything.append(None)
        self.free.append([])
        return len(self.words) - 1

    def _after(self, state: int, free: bool) -> int:
        new = self._new()
        if free:
            self.free[state].append(new)
        return new

    def _closed(self, states: set[int]) -> set[int]:
        waiting = list(states)
        while waiting:
            for state in self.free[waiting.pop()]:
                if state not in states:
                    states.add(state)
                    waiting.append(state)
        return states

    def accepts(self, words: list[bytes], start: int) -> bool:
        """Whether the template's wording stands at this word."""
        states = self._closed({0})
        for at in range(start, len(words)):
            if self.accepting in states:
                return True
            states = {self.words[s][words[at]] for s in states if words[at] in self.words[s]} | {
                self.anything[s] for s in states if self.anything[s] is not None
            }
            if not states:
                return False
            states = self._closed(states)
        return self.accepting in states


def _starts(joined: bytes, phrase: bytes) -> Iterator[int]:
    """The word positions at which a phrase begins; words are joined with one blank around each."""
    searched, words, at = 0, 0, joined.find(b" " + phrase + b" ")
    while at >= 0:
        words += joined.count(b" ", searched, at)
        searched = at
        yield words
        at = joined.find(b" " + phrase + b" ", at + 1)


def license_wording(text: str | None, automata: list[tuple[str, TemplateAutomaton]]) -> dict:
    words = plain_words(text)
    joined = b" " + b" ".join(words) + b" "
    places = [(at, label) for phrase, label in NAMES.items() for at in _starts(joined, phrase.encode())]
    accepted = {
        label
        for label, automaton in automata
        if any(automaton.accepts(words, at) for at in _starts(joined, automaton.anchor))
    }
    return {
        "n_words": len(words),
        "n_names": len(places),
        "first": min(places)[0] if places else None,
        "last": max(places)[0] if places else None,
        "names": sorted({label for _, label in places}),
        "templates": sorted(accepted),
    }


def _scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    automata = [(label, TemplateAutomaton(wording)) for label, wording in TEMPLATES]
    words = pa.list_(pa.string())
    kind = pa.struct(
        [(name, pa.int64()) for name in ("n_words", "n_names", "first", "last")]
        + [("names", words), ("templates", words)]
    )
    for batch in batches:
        blocks = text_blocks(pa.RecordBatch.from_arrays([batch], ["text"]), "text")
        yield pa.array([license_wording(t, automata) for b in blocks for t in b.column("text").to_pylist()], kind)


def with_licenses(docs: DataFrame, text_col: str = "text", into: str = "license") -> DataFrame:
    """The documents with a column of what license wording they hold.

    Its fields: n_words, n_names (places of license names), first and last (word positions of the first and
    last such place, from 0), names and templates (labels, sorted), and score: 1 if a template's whole
    wording is there, 0.5 if only names are, else 0.
    """
    found = docs.withColumn(into, F.arrow_udf(_scan, FOUND)(text_col))
    score = F.when(F.size(f"{into}.templates") > 0, 1.0).when(F.size(f"{into}.names") > 0, 0.5).otherwise(0.0)
    return found.withColumn(into, F.col(into).withField("score", score))
