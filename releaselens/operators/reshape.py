"""Reshaping between long and wide forms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pivot_wide(long: DataFrame, row_key: str, column_key: str, value: str,
               column_values: Sequence[str], fill=0) -> DataFrame:
    """Wide form of a long table, one column per listed value, missing cells filled.

    The column values are given explicitly (a short, known list), so Spark
    does not run a job to discover them and the output schema is fixed.
    """
    wide = long.groupBy(row_key).pivot(column_key, list(column_values)).agg(F.sum(value))
    return wide.fillna(fill, subset=list(column_values))
