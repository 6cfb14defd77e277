"""Scalar column expressions shared by the analyses.

Everything here builds a `Column` from built-in Spark functions, so it stays
inside whole-stage code generation and pushes down where Spark can push it.
"""

from __future__ import annotations

import datetime as dt
import warnings
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
HORIZON_DAYS = 365


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round3(c: str | Column, scale: int = 3) -> Column:
    """Round half away from zero; NaN stays NaN and NULL stays NULL."""
    return F.round(col(c), scale)


def usable(c: str | Column) -> Column:
    """A double that is neither NULL nor NaN."""
    c = col(c)
    return c.isNotNull() & ~F.isnan(c)


def filled(c: str | Column, is_double: bool) -> Column:
    return usable(c) if is_double else col(c).isNotNull()


def all_of(preds: Iterable[Column]) -> Column:
    preds = list(preds)
    out = preds[0]
    for p in preds[1:]:
        out = out & p
    return out


def complete(cols: Iterable[str], doubles: Iterable[str] = ()) -> Column:
    """Every named column is non-NULL, and the doubles among them are not NaN."""
    doubles = set(doubles)
    return all_of(filled(c, c in doubles) for c in cols)


def present(cols: Iterable[str]) -> Column:
    """Every named column is non-NULL; NaN passes."""
    return all_of(F.col(c).isNotNull() for c in cols)


def as_date(d: str | dt.date) -> Column:
    if isinstance(d, str):
        d = dt.date.fromisoformat(d)
    return F.lit(d)


def _warn_half_open(start, end) -> None:
    if start is not None or end is not None:
        warnings.warn("a period needs both bounds; all rows are used", stacklevel=4)


def period(c: str | Column, start, end) -> Column | None:
    """Closed date range, or None when either bound is missing.

    A period needs both bounds: with only one, no filter applies.  An active
    filter drops NULL dates because `between` is NULL for them.
    """
    if start is None or end is None:
        _warn_half_open(start, end)
        return None
    return col(c).between(as_date(start), as_date(end))


def year_range(c: str | Column, start_year: int | None, end_year: int | None) -> Column | None:
    """Closed range of calendar years, written as date bounds so it reaches the scan."""
    if start_year is None or end_year is None:
        _warn_half_open(start_year, end_year)
        return None
    return col(c).between(F.lit(dt.date(start_year, 1, 1)), F.lit(dt.date(end_year, 12, 31)))


def contains_text(c: str | Column, phrase: str) -> Column:
    """Literal substring test ignoring case: % and _ are ordinary characters."""
    return F.lower(col(c)).contains(phrase.lower())


def like_text(c: str | Column, phrase: str) -> Column:
    """Substring pattern ignoring case: % and _ in the phrase are wildcards."""
    return F.lower(col(c)).like(f"%{phrase.lower()}%")


def like_whole(c: str | Column, pattern: str) -> Column:
    """Whole-string pattern ignoring case, as a platform filter."""
    return F.lower(col(c)).like(pattern.lower())


def epoch_seconds(d: str | Column) -> Column:
    """Seconds since 1970-01-01 of a date, the same in every session time zone."""
    return F.unix_date(col(d)).cast("long") * SECONDS_PER_DAY


def next_release(d: str | Column, days: int = HORIZON_DAYS) -> Column:
    """A fixed number of days later, not one calendar year."""
    return F.date_add(col(d), days)


def release_year(d: str | Column = "release_date") -> Column:
    return F.year(col(d))


def split_flag(seed: str, parts: Iterable[str] = ("title", "console", "release_date"),
               train_share_hex: str = "cccd") -> Column:
    """Repeatable train flag: the md5 of the seed and the row's parts.

    The parts are joined by '|' with NULL parts left out, dates as yyyy-MM-dd.
    The row trains when the first four hex digits are below 'cccd', about 80% of
    the hash space.  The flag depends on the values only, not on partitioning.
    """
    cols = []
    for p in parts:
        if p == "release_date":
            cols.append(F.date_format(F.col(p), "yyyy-MM-dd"))
        else:
            cols.append(F.col(p))
    digest = F.md5(F.concat_ws("|", F.lit(seed), *cols))
    return F.substring(digest, 1, 4) < F.lit(train_share_hex)


def whole_label(x: str | Column, suffix: str) -> Column:
    """Half-to-even rounding to a whole number followed by a unit, NULL for NULL.

    The rounded value is printed without a cast, so NaN prints as 'NaN'.
    """
    x = col(x)
    return F.when(x.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.format_string("%.0f", F.bround(x, 0)), F.lit(suffix))
    )


def iso_date(d: str | Column) -> Column:
    return F.date_format(col(d), "yyyy-MM-dd")


def safe_pct(part: str | Column, whole: str | Column) -> Column:
    """100 * part / whole, NULL when the whole is 0 or NULL."""
    return F.try_divide(col(part) * F.lit(100.0), col(whole))


def trim_space(c: str | Column) -> Column:
    """Trim any white space (tabs and line breaks included) at both ends."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def round_floats(df, scale: int = 2):
    """Round every float and double column of a frame, leaving the others as they are."""
    from pyspark.sql.types import DoubleType, FloatType

    targets = [f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))]
    return df.withColumns({c: F.round(F.col(c), scale) for c in targets})
