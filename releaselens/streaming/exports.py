"""Loading export files from a landing folder, in batch or as a stream.

Files are read as text, one row per line (split on '\\n' only, so a carriage
return stays in the line for the parser to drop).  Line numbers are restored
without reading any file whole: Spark reads each file split in order, so the
lines of one split carry consecutive row ids within their partition.  A line
number is the split's offset in its file (the lines of the splits before it)
plus the line's position within the split.

The stream keeps its progress in a checkpoint: a file is read in exactly one
committed micro-batch, and each micro-batch's rows are committed once.  A file
delivered again under another path (e.g. below `resent/`) is a new file.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from releaselens.schema import LOADED_FEED_SCHEMA
from releaselens.sources.feed import parse_release_lines
from releaselens.sources.storage import qualified
from releaselens.streaming.sinks import BatchLog, run_until_caught_up, start_batch_query

TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
# Scheme and authority of a URI ("file:", "file://", "hdfs://host:8020"), stripped
# so that file paths and the landing folder compare by their path part only.
SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def _with_split_info(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_split"),
    )


def number_lines(raw: DataFrame, root_uri: str) -> DataFrame:
    """(file_name, line_no, line) from text rows tagged with their file and split.

    `raw` must come straight from a text scan, so that row ids follow file order.
    """
    ids = raw.withColumn("_rid", F.monotonically_increasing_id())
    splits = ids.groupBy("_path", "_split").agg(
        F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.partitionBy("_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered = ids.join(splits, ["_path", "_split"])
    root_path = re.sub(SCHEME, "", root_uri).rstrip("/")
    relative = F.substring(F.regexp_replace("_path", SCHEME, ""), len(root_path) + 2, 1 << 30)
    return numbered.select(
        relative.alias("file_name"),
        (F.col("_offset") + F.col("_rid") - F.col("_first") + 1).cast("long").alias("line_no"),
        "line",
    )


def read_export_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every line of every export file under a folder, with file name and line number."""
    raw = spark.read.options(**TEXT_OPTIONS).text(landing_dir)
    return number_lines(_with_split_info(raw), qualified(spark, landing_dir))


def ingest_export_files(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Load new export files as they arrive and append their rows to a table.

    Runs until every file present has been loaded, then returns the whole
    table.  Running it again loads only files that arrived since.
    """
    root_uri = qualified(spark, landing_dir)
    reader = spark.readStream.options(**TEXT_OPTIONS).format("text")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = _with_split_info(reader.load(landing_dir))
    table = BatchLog(table_dir)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        table.write(parse_release_lines(number_lines(batch, root_uri)), batch_id)

    run_until_caught_up(start_batch_query(stream, load_batch, checkpoint))
    return read_loaded_table(spark, table_dir)


def read_loaded_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The typed rows loaded so far by `ingest_export_files`."""
    return BatchLog(table_dir).read(spark, LOADED_FEED_SCHEMA).drop("_batch")
