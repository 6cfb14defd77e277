"""Writing loaded and validated release rows as stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from releaselens.functions.columns import release_year
from releaselens.schema import LOADED_COLUMNS
from releaselens.sources.feed import bad_lines, classify_release_lines, good_rows
from releaselens.sources.storage import checkpointed, read_snapshot, write_snapshot

RELEASE_KEY = ["title", "console"]


def store_release_table(df: DataFrame, table_dir: str) -> DataFrame:
    """Store the release rows partitioned by release year and return the stored table.

    The cover link is dropped and `release_year` added (NULL for a NULL date).
    Each run writes a new complete snapshot that replaces the previous one for
    readers, so running it again yields the same rows, never twice as many.
    A reader filtering on release_year scans only the matching folders.
    """
    rows = df.select(*LOADED_COLUMNS, release_year().cast("int").alias("release_year"))
    written = write_snapshot(rows, table_dir, partition_by=["release_year"])
    return _typed(df.sparkSession.read.parquet(written))


def read_release_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return _typed(read_snapshot(spark, table_dir))


def _typed(stored: DataFrame) -> DataFrame:
    return stored.select(*LOADED_COLUMNS, F.col("release_year").cast("int"))


def load_release_table(lines: DataFrame, table_dir: str) -> DataFrame:
    """Parse export lines into typed rows, store them, and return the stored table."""
    from releaselens.sources.feed import parse_release_lines

    write_snapshot(parse_release_lines(lines), table_dir)
    return read_snapshot(lines.sparkSession, table_dir)


def quarantine_release_lines(lines: DataFrame, table_dir: str, quarantine_dir: str) -> dict[str, int]:
    """Write good lines as typed rows and bad lines with their reason; return both counts.

    The lines are classified once and kept in the checkpoint folder, so the two
    outputs and the counts come from one parse of the input.
    """
    classified = checkpointed(classify_release_lines(lines))
    write_snapshot(good_rows(classified), table_dir)
    write_snapshot(bad_lines(classified), quarantine_dir)
    counts = classified.agg(
        F.count_if(F.col("reason").isNull()).alias("good"),
        F.count_if(F.col("reason").isNotNull()).alias("bad"),
    ).first()
    return {"good": int(counts["good"]), "bad": int(counts["bad"])}


def newest_lines(good: DataFrame) -> DataFrame:
    """Each release's newest line: the greatest last_update, then file name and line number.

    A release is an exact title and console; lines without either are left out.
    """
    values = [c for c in LOADED_COLUMNS if c not in RELEASE_KEY]
    newest = F.max_by(F.struct(*values), F.struct("last_update", "source_file", "line_no")).alias("line")
    return good.dropna(subset=RELEASE_KEY).groupBy(*RELEASE_KEY).agg(newest)


def _pending(rows: DataFrame, lines: DataFrame) -> DataFrame:
    """The newest lines that change the table: those newer than a stored row, or of no stored release."""
    stored = rows.groupBy(*RELEASE_KEY).agg(
        F.lit(True).alias("known"), F.min("last_update").alias("oldest"), F.bool_or(F.isnull("last_update")).alias("undated")
    )
    newer = F.col("line.last_update").isNotNull() & (F.col("undated") | (F.col("oldest") < F.col("line.last_update")))
    return lines.join(stored, RELEASE_KEY, "left").where(F.isnull("known") | newer).drop("oldest", "undated")


def refresh_release_table(lines: DataFrame, table_dir: str) -> DataFrame:
    """Bring a stored release table up to date from export lines, and return it with what was done to each row.

    Only good lines count.  A stored row takes over all values of its release's newest line if that is newer, and
    releases without a stored row are added.  Lines that change nothing are sorted out before the table is
    touched, so that the table is read once beside the changes only.  When no line changes it, as when the same
    exports come again, no new snapshot is written.
    """
    spark = lines.sparkSession
    rows = read_release_table(spark, table_dir)
    pending = checkpointed(_pending(rows, newest_lines(good_rows(classify_release_lines(lines)))))
    if pending.isEmpty():
        return rows.select(*LOADED_COLUMNS, F.lit("kept").alias("action"))

    joined = rows.join(pending.drop("known"), RELEASE_KEY, "left")
    newer = F.col("line.last_update") > F.col("last_update")
    revised = F.col("line.last_update").isNotNull() & F.coalesce(newer, F.lit(True))
    values = [
        F.col(c) if c in RELEASE_KEY else F.when(revised, F.col(f"line.{c}")).otherwise(F.col(c)).alias(c)
        for c in LOADED_COLUMNS
    ]
    merged = joined.select(*values, F.when(revised, "revised").otherwise("kept").alias("action"))
    added = pending.where("known IS NULL").select(*RELEASE_KEY, "line.*", F.lit("added").alias("action"))
    merged = merged.unionByName(added).withColumn("release_year", release_year().cast("int"))
    written = write_snapshot(merged, table_dir, partition_by=["release_year"])
    return spark.read.parquet(written).select(*LOADED_COLUMNS, "action")
