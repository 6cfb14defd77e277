"""Exactly-once sinks for streaming queries, and how their tables are read.

Append-only results use Spark's file sink, whose metadata log already makes
every micro-batch land exactly once.  Results that change a key's value
(update mode) go to a batch log: each micro-batch writes the rows it changed
into its own folder, and a reader merges the log, taking every key's newest
row.  Replaying a batch after a failure is harmless: a batch that already has
a complete attempt is skipped, and an unfinished attempt is never read.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from releaselens.sources.storage import SUCCESS, child_dirs, exists, run_id

BATCH = "batch="
ATTEMPT = "attempt="
COMPACTED = "compacted="


class BatchLog:
    """A folder of per-micro-batch outputs, for `foreachBatch`."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def _batch_dir(self, batch_id: int) -> str:
        return f"{self.path}/{BATCH}{batch_id:012d}"

    def committed_attempt(self, spark: SparkSession, batch_dir: str) -> str | None:
        for name in child_dirs(spark, batch_dir):
            if name.startswith(ATTEMPT) and exists(spark, f"{batch_dir}/{name}/{SUCCESS}"):
                return f"{batch_dir}/{name}"
        return None

    def write(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch_dir = self._batch_dir(batch_id)
        if self.committed_attempt(spark, batch_dir) is not None:
            return
        batch.write.parquet(f"{batch_dir}/{ATTEMPT}{run_id()}")

    def _committed(self, spark: SparkSession, prefix: str) -> list[tuple[int, str]]:
        out = []
        for name in child_dirs(spark, self.path):
            if name.startswith(prefix):
                attempt = self.committed_attempt(spark, f"{self.path}/{name}")
                if attempt is not None:
                    out.append((int(name[len(prefix):]), attempt))
        return out

    def read(self, spark: SparkSession, schema: StructType, first: int = 0, before: float = math.inf) -> DataFrame:
        """All committed rows in one scan, with a `_batch` column numbering them.

        After a compaction, the newest compacted snapshot stands for every
        batch up to its number, and only later batches are read beside it.
        `first` and `before` narrow the rows to those of some batches.
        """
        compacted = [(b, p) for b, p in self._committed(spark, COMPACTED) if b < before and not first]
        upto, paths = first - 1, []
        if compacted:
            upto, snapshot = max(compacted)
            paths.append(snapshot)
        paths += [p for b, p in self._committed(spark, BATCH) if upto < b < before]
        if not paths:
            return spark.createDataFrame([], schema).withColumn("_batch", F.lit(0).cast("long"))
        number = F.regexp_extract(F.col("_metadata.file_path"), f"(?:{BATCH}|{COMPACTED})([0-9]+)", 1)
        return spark.read.schema(schema).parquet(*paths).withColumn("_batch", number.cast("long"))

    def compact(self, spark: SparkSession, schema: StructType, keys: Sequence[str] | None = None,
                order: Sequence[str] = ("_batch",)) -> None:
        """Fold every committed batch into one snapshot that later reads start from.

        With keys, only each key's newest row is kept; without, all rows are.
        Nothing is deleted: older batches simply stop being read.
        """
        batches = self._committed(spark, BATCH)
        if not batches:
            return
        last = max(b for b, _ in batches)
        target = f"{self.path}/{COMPACTED}{last:012d}"
        if self.committed_attempt(spark, target) is not None:
            return
        rows = self.read(spark, schema)
        if keys:
            rows = newest_per_key(rows, keys, order)
        else:
            rows = rows.drop("_batch")
        rows.select(*schema.fieldNames()).write.parquet(f"{target}/{ATTEMPT}{run_id()}")


def newest_per_key(log: DataFrame, keys: Sequence[str], order: Sequence[str] = ("_batch",)) -> DataFrame:
    """Each key's newest row of a batch log: the greatest `order` values win.

    A `max_by` aggregate combines map-side, so a key updated in many batches
    costs one row per task before the shuffle.
    """
    values = [c for c in log.columns if c not in keys and c != "_batch"]
    best = F.max_by(F.struct(*values), F.struct(*order)).alias("_best")
    merged = log.groupBy(*keys).agg(best)
    return merged.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in values])


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an `availableNow` query to finish and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start_update_query(df: DataFrame, log: BatchLog, checkpoint: str, name: str | None = None,
                       available_now: bool = True) -> StreamingQuery:
    writer = df.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(log.write)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_append_query(df: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                       partition_by: Sequence[str] = ()) -> StreamingQuery:
    writer = df.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(path)


def start_batch_query(df: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    writer = df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handler)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
