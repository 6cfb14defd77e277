"""Parsing of the comma-separated release exports, line by line, on Spark.

Input is a frame of export lines: file, 1-based line number and text.  Each
file's first line is a header and gives no row, nor does an empty line; a
trailing carriage return is dropped.  Every other line, a repeated header
included, gives one row whose fields bind by position to the 14 export
columns.  Header names mean nothing.

Field rules:
- fields split on commas outside double quotes (a quote toggles quoting);
- a quoted field without inner quotes loses its outer quotes; one with doubled
  quotes inside is kept exactly as written;
- an empty field is NULL; missing fields are NULL and extra ones are ignored;
- a measure, trimmed of white space, is a decimal number or NaN, else NULL;
- a date, trimmed, is yyyy-M-d or a bare year (January 1) when it is a real
  calendar date, else NULL;
- other text stays exactly as written.

Everything is built-in column arithmetic and regular expressions, so parsing
runs inside whole-stage code generation and scales with the number of lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from releaselens.functions.columns import trim_space
from releaselens.operators.ranking import top_ranked
from releaselens.schema import DATE_COLUMNS, EXPORT_COLUMNS, MEASURES

# A field: runs of plain characters or quoted segments; an unterminated quote
# runs to the end of the line.  Each match starts at the comma before a field.
# Possessive repeats never go back, so that a field may have any length.
FIELD_PATTERN = r',((?:[^,"]++|"[^"]*+"|"[^"]*+$)*+)'
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"
YEAR_PATTERN = r"^[0-9]{4}$"
DAY_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
QUOTED_PLAIN = r'^"[^"]*"$'

FIELD_COUNT = len(EXPORT_COLUMNS)


def line_text(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, "\r$", "")


def split_fields(text: Column) -> Column:
    """Array of raw fields of a line (quotes still in place)."""
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), 1)


def clean_field(field: Column) -> Column:
    """Quote rule, then the empty string becomes NULL."""
    stripped = F.when(
        field.rlike(QUOTED_PLAIN), F.substring(field, F.lit(2), F.length(field) - 2)
    ).otherwise(field)
    return F.when(stripped == "", F.lit(None).cast("string")).otherwise(stripped)


def measure_ok(value: Column) -> Column:
    """True for NULL, a decimal number or NaN (white space trimmed)."""
    t = trim_space(value)
    return value.isNull() | t.rlike(DECIMAL_PATTERN) | (t == "NaN")


def to_measure(value: Column) -> Column:
    t = trim_space(value)
    return (
        F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
        .when(t == "NaN", F.lit(float("nan")))
        .otherwise(F.lit(None).cast("double"))
    )


def to_day(value: Column) -> Column:
    t = trim_space(value)
    return (
        F.when(t.rlike(YEAR_PATTERN), F.try_to_date(t, "yyyy"))
        .when(t.rlike(DAY_PATTERN), F.try_to_date(t, "yyyy-M-d"))
        .otherwise(F.lit(None).cast("date"))
    )


def data_lines(lines: DataFrame) -> DataFrame:
    """The lines that give rows: header and empty lines removed."""
    return lines.where((F.col("line_no") != 1) & (line_text(F.col("line")) != ""))


def fields_of(lines: DataFrame, file_col: str = "file_name") -> DataFrame:
    """Data lines with their cleaned fields."""
    fields = split_fields(line_text(F.col("line")))
    raw = data_lines(lines).select(file_col, "line_no", "line", fields.alias("_raw"))
    cleaned = F.transform("_raw", clean_field)
    return raw.select(file_col, "line_no", "line", F.size("_raw").alias("n_fields"), cleaned.alias("_f"))


def typed_columns(fields: Column | None = None) -> list[Column]:
    """The 13 loaded columns from a field array, bound by position (img skipped)."""
    fields = F.col("_f") if fields is None else fields
    out = []
    for pos, name in enumerate(EXPORT_COLUMNS):
        if name == "img":
            continue
        value = F.get(fields, pos)
        if name in MEASURES:
            value = to_measure(value)
        elif name in DATE_COLUMNS:
            value = to_day(value)
        out.append(value.alias(name))
    return out


def parse_release_lines(lines: DataFrame, file_col: str = "file_name") -> DataFrame:
    """Typed release rows from export lines, keyed by source file and line number."""
    fields = fields_of(lines, file_col)
    return fields.select(F.col(file_col).alias("source_file"), "line_no", *typed_columns())


def bad_line_reason(n_fields: Column | None = None, fields: Column | None = None) -> Column:
    """'field_count', 'bad_number' or 'bad_date' for a bad line (first failure), else NULL."""
    n_fields = F.col("n_fields") if n_fields is None else n_fields
    fields = F.col("_f") if fields is None else fields
    number_ok = [measure_ok(F.get(fields, EXPORT_COLUMNS.index(m))) for m in MEASURES]
    date_ok = [
        F.get(fields, EXPORT_COLUMNS.index(d)).isNull() | to_day(F.get(fields, EXPORT_COLUMNS.index(d))).isNotNull()
        for d in DATE_COLUMNS
    ]

    def every(preds):
        out = preds[0]
        for p in preds[1:]:
            out = out & p
        return out

    return (
        F.when(n_fields != FIELD_COUNT, F.lit("field_count"))
        .when(~every(number_ok), F.lit("bad_number"))
        .when(~every(date_ok), F.lit("bad_date"))
    )


def classify_release_lines(lines: DataFrame, file_col: str = "file_name") -> DataFrame:
    """Every data line with its fields and its reason, NULL for a good line."""
    return fields_of(lines, file_col).withColumn("reason", bad_line_reason())


def good_rows(classified: DataFrame, file_col: str = "file_name") -> DataFrame:
    """Typed rows of the good lines, as `parse_release_lines` loads them."""
    return classified.where(F.col("reason").isNull()).select(
        F.col(file_col).alias("source_file"), "line_no", *typed_columns()
    )


def bad_lines(classified: DataFrame, file_col: str = "file_name") -> DataFrame:
    """The bad lines exactly as stored, with their reason."""
    return classified.where(F.col("reason").isNotNull()).select(
        F.col(file_col).alias("file_name"), "line_no", "line", "reason"
    )


def preview_rows(lines: DataFrame, n: int = 50) -> DataFrame:
    """The first n rows of the exports in file order, numbered from 1.

    The first lines are chosen before any is parsed.
    """
    first = data_lines(lines).orderBy("file_name", "line_no").limit(n)
    order = [F.col("source_file"), F.col("line_no")]
    rows = top_ranked(parse_release_lines(first), order, n, "position")
    return rows.select("position", *rows.drop("position").columns)
