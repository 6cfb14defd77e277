"""Titles and consoles in a normal form, so that different spellings of one name meet."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

NON_ASCII = r"[^\x00-\x7F]"


@F.pandas_udf(StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC form of each string (NULL stays NULL)."""
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def _spaced_lower(c: str | Column) -> Column:
    """Lower case, white space (no-break spaces too) trimmed and collapsed."""
    collapsed = F.regexp_replace(F.lower(c), r"(?U)\s+", " ")
    return F.regexp_replace(collapsed, r"^ | $", "")


def with_normal_form(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """The rows with normal forms of some columns, given as {new name: column}.

    Plain ASCII is already in NFC, so only rows with other characters take the Python step.
    """
    wide = F.coalesce(F.concat_ws("", *columns.values()).rlike(NON_ASCII), F.lit(False))
    plain = df.where(~wide).withColumns({new: _spaced_lower(c) for new, c in columns.items()})
    other = df.where(wide).withColumns({new: _spaced_lower(nfc(c)) for new, c in columns.items()})
    return plain.unionByName(other)


def title_family(normal: str | Column) -> Column:
    """The series of a title in normal form: without subtitle, and without a number at the end.

    What follows the first colon is a subtitle.  The number is one last word of digits, or of the letters i, v
    and x.  A title that would have nothing left keeps its last state.
    """
    normal = F.col(normal) if isinstance(normal, str) else normal
    name = F.trim(F.substring_index(normal, ":", 1))
    return F.regexp_replace(F.when(name == "", normal).otherwise(name), r" ([0-9]+|[ivx]+)$", "")
