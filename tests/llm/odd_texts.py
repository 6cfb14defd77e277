"""Documents made up for the tests: plain prose beside nulls, blanks, copies and awkward characters."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

ODD = [
    None,
    "",
    " \t\n ",
    "word",
    "It's we'll   DON'T... (really?) 12,345.67 x's 's",
    "naïve café́ ÉCOLE ŒUVRE ß İstanbul 東京都 été fin  wide",
    "tab\tand\r\nlines\n\n\nand\x0bmore\x0cpages \x1cfield\x1dsep \x85next",
    "#### $$$ *** && || <b>bold</b> %% ▁low▁line <|endoftext|> </s> <0x0A>",
    "😀😀 emoji🎉party ﻿bom ​zero",
    "same line\nsame line\nother\nsame line",
    "a b c a b c a b c",
    "x" * 3000 + " end",
]


def prose(words: int, seed: int) -> str:
    """Made-up prose with new lines now and then."""
    rnd = random.Random(seed)
    parts = ["th", "er", "on", "an", "re", "he", "in", "ed", "nd", "ha", "at", "en"]
    made = ["".join(rnd.choices(parts, k=rnd.randint(1, 4))) for _ in range(words)]
    return "".join(w + rnd.choice([" "] * 12 + [", ", ".\n"]) for w in made)


def documents(spark, texts):
    rows = [(i, t, "en", f"host{i % 3}", None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)
