"""Texts as words inside Arrow batches, and files in the shared folder.

Helpers for functions that run in Spark tasks through `mapInArrow`.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs

# Words of letters, digits and everything beyond ASCII: A-Z becomes a-z, other ASCII becomes a blank.
_PLAIN = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def plain_words(text: str | None) -> list[bytes]:
    """Lower-case words without ASCII punctuation, as UTF-8; a null text has none."""
    return text.encode("utf-8", "surrogatepass").translate(_PLAIN).split() if text else []


def text_blocks(batch: pa.RecordBatch, column: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of a batch whose texts hold about `limit` bytes; a longer text comes alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


@dataclass
class Words:
    """The words of several texts: `codes` index `distinct`; text i owns codes[bounds[i]:bounds[i + 1]]."""

    codes: np.ndarray
    bounds: np.ndarray
    distinct: pa.Array


def blank_separated(texts: pa.Array) -> Words:
    """Words between ASCII white space, with A-Z in lower case; a null text has none."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    bounds = lists.offsets.to_numpy().astype(np.int64) - lists.offsets[0].as_py()
    coded = lists.flatten().dictionary_encode()
    codes, distinct = coded.indices.to_numpy(zero_copy_only=False), coded.dictionary
    empty = pc.index(distinct, pa.scalar("", distinct.type)).as_py()  # white space at an end of a text leaves one
    if empty >= 0:
        real = codes != empty
        bounds = np.concatenate([[0], np.cumsum(real)])[bounds]
        codes = codes[real]
    return Words(codes, bounds, distinct)


def ragged_take(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """values[starts[0]:starts[0]+lengths[0]], then the next piece, and so on, in one array."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(starts - (ends - lengths), lengths) + np.arange(total)]


def store_of(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a shared folder and the folder's path in it."""
    return fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else os.path.abspath(folder))
